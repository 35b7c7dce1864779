"""Equipment id and site from the raw model string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site prefix given to two-part model names, and the model prefix of furnaces.
DEFAULT_SITE = "Z2"
FURNACE_PREFIX = "DF"


def keep_model(model: Column, prefix: str = FURNACE_PREFIX) -> Column:
    """True when the raw model starts with ``prefix`` (case-sensitive); false for null."""
    return F.coalesce(model.startswith(prefix), F.lit(False))


def normalize_equipment(model: Column, site: str = DEFAULT_SITE) -> tuple[Column, Column]:
    """(eqp_id, site) of a raw model.

    A model that splits on '-' into exactly two parts once trailing dashes are
    dropped gains the site prefix (``DF-01`` -> ``Z2-DF-01``, site ``Z2``);
    any other model is kept and its site is null.
    """
    parts = F.split(F.regexp_replace(model, "-+$", ""), "-")
    two = F.size(parts) == 2
    eqp = F.when(two, F.concat(F.lit(site + "-"), model)).otherwise(model)
    return eqp, F.when(two, F.lit(site))
