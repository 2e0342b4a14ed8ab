"""The catalog's current names, the small side of most joins.

Joins are left to Spark, which broadcasts a side by its size in bytes and can
still change its choice at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def catalog_names(catalog: DataFrame) -> DataFrame:
    """``(arc_id, name)``: one current name per id, the entry with the
    largest ``pos`` winning even when its name is null or empty."""
    latest = catalog.groupBy("arc_id").agg(F.max(F.struct("pos", "name")).alias("_e"))
    return latest.select("arc_id", F.col("_e.name").alias("name"))
