"""Sensor analytics over tube readings and cycles: anomaly scores and profile clusters.

Per-tube statistics are grouped aggregates joined back to the readings
(never a window over a tube's whole history), and the learning steps use
Spark MLlib estimators, which train on the partitioned data without
gathering it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubewise.session import materialize

# Gas sensors of a reading and the short names used in derived columns.
SENSORS = [
    ("gas_poci_bubb_leve", "level"),
    ("gas_n2_poci3_volume_act", "volume"),
    ("gas_poci_bubb_temp_act", "temp"),
]
MISSING = -100.0


def sensor_value(c: str) -> F.Column:
    """The sensor reading, null where the machine sent nothing (the -100 fallback)."""
    return F.when(F.col(c) != MISSING, F.col(c))


def anomaly_scores(readings: DataFrame) -> DataFrame:
    """Per reading: the z-score of each gas sensor against its tube's mean and standard deviation,
    and ``score``, the largest absolute z-score of the reading (null when it has no sensor values).

    A sensor with no spread on a tube scores 0; a missing value scores null.
    """
    r = readings.select("seq", "prefix", "id", *[sensor_value(c).alias(n) for c, n in SENSORS])
    aggs = []
    for _, n in SENSORS:
        aggs += [F.avg(n).alias(f"{n}_mean"), F.stddev_pop(n).alias(f"{n}_sd")]
    stats = r.groupBy("id").agg(*aggs)
    j = r.join(stats, "id")
    zs = []
    for _, n in SENSORS:
        z = F.when(F.col(n).isNull(), F.lit(None).cast("double")).when(
            F.col(f"{n}_sd") > 0, (F.col(n) - F.col(f"{n}_mean")) / F.col(f"{n}_sd")
        ).otherwise(F.lit(0.0))
        zs.append(z.alias(f"{n}_z"))
    out = j.select("seq", "prefix", "id", *zs)
    score = F.greatest(*[F.abs(F.col(f"{n}_z")) for _, n in SENSORS])
    return out.withColumn("score", score)


def daily_profiles(readings: DataFrame) -> DataFrame:
    """Per (id, ds): readings and the mean of each gas sensor ignoring missing values; only days
    on which all three sensors reported."""
    r = readings.filter(F.col("ds") != "")
    g = r.groupBy("id", "ds").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(sensor_value(c)).alias(f"{n}_avg") for c, n in SENSORS]
    )
    return g.dropna(subset=[f"{n}_avg" for _, n in SENSORS])


def sensor_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster the daily sensor profiles of tubes with k-means on standardised means.

    Per (id, ds): the profile, ``cluster``, ``distance`` to its cluster centre
    (in standardised units) and ``moved``, true when the tube's cluster
    differs from its previous reported day (a drifting tube).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    prof = materialize(daily_profiles(readings))
    cols = [f"{n}_avg" for _, n in SENSORS]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipe.fit(prof)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(prof)
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    x = vector_to_array(F.col("_x"))
    own = F.get(centre, F.col("cluster"))
    dist = F.sqrt(F.aggregate(
        F.zip_with(x, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    ))
    out = scored.select("id", "ds", "readings", *cols, F.col("cluster").cast("int").alias("cluster"),
                        dist.alias("distance"))
    prev = F.lag("cluster").over(Window.partitionBy("id").orderBy("ds"))
    return out.withColumn("moved", F.coalesce(prev != F.col("cluster"), F.lit(False)))
