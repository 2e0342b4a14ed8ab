"""Stable row numbering without a single-task window.

A global ``row_number()`` sorts everything in one task. Here each row gets its
rank inside its block (a file split or a sort range) from
``monotonically_increasing_id``; the blocks' row counts, one small row per
block, give each block its starting offset. The tagged rows are checkpointed
first, so the ids are computed once and both uses agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.session import checkpoint_dir


def with_stable_index(df: DataFrame, block_cols: list[str], name: str, start: int = 0) -> DataFrame:
    """Numbers rows from ``start`` in the order of ``block_cols``, then of the
    rows' physical order inside each block."""
    checkpoint_dir(df.sparkSession)
    tagged = df.withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    blocks = tagged.groupBy(*block_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first")
    )
    before = Window.orderBy(*block_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per block: bounded by the number of input splits or sort ranges.
    joined = tagged.join(F.broadcast(offsets.drop("_n")), block_cols)
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_row_id") - F.col("_first") + F.lit(start)).cast("bigint")
    ).drop("_row_id", "_first", "_offset", *[c for c in block_cols if c.startswith("_")])


def number_sorted(df: DataFrame, order_cols: list, name: str, start: int = 1) -> DataFrame:
    """Sorts ``df`` by ``order_cols`` with a range-partitioned sort and numbers
    the rows in that order from ``start``."""
    ranged = df.orderBy(*order_cols).withColumn("_part", F.spark_partition_id())
    return with_stable_index(ranged, ["_part"], name, start)
