"""Sensor analytics: anomaly scores against pandas, cluster assignments."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tubewise import queries as q
from tubewise.operators.analytics import SENSORS


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_clusters_are_nearest_centres(spark, sf01):
    out = q.sensor_clusters(spark, sf01).toPandas()
    cols = [f"{n}_avg" for _, n in SENSORS]
    x = (out[cols] - out[cols].mean()) / out[cols].std(ddof=1)
    centres = x.groupby(out["cluster"]).mean()
    d = np.stack([np.linalg.norm(x.to_numpy() - centres.loc[c].to_numpy(), axis=1) for c in centres.index], axis=1)
    nearest = centres.index.to_numpy()[d.argmin(axis=1)]
    assert (nearest == out["cluster"].to_numpy()).mean() > 0.98
    # Centres recomputed from the final assignment differ from the fitted ones by the
    # k-means stopping tolerance only.
    own = d[np.arange(len(out)), np.searchsorted(centres.index, out["cluster"])]
    np.testing.assert_allclose(out["distance"], own, atol=0.05)
