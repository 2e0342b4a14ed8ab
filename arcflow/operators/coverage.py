"""How much was collected, and when.

The distinct collection times are few (at most one per minute of the
collection span, whatever the number of sensors), so the ordered pass that
finds gaps runs over that small per-time table, never over the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions import snapshot_timestamp
from arcflow.operators.sqltext import ts_sql
from arcflow.schema import DEFAULT_YEAR


def _seconds_between(a, b):
    return F.timestamp_diff("SECOND", a, b)


def snapshot_times(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(ts, n_rows)``: rows per collection time, with one null-time group.
    Rows are counted per (day, minute) text first, so the time is computed
    once per distinct pair rather than once per reading."""
    pairs = readings.groupBy("day", "minute").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(snapshot_timestamp("day", "minute", year).alias("ts")).agg(
        F.sum("n").cast("bigint").alias("n_rows")
    )


def _with_previous(times: DataFrame) -> DataFrame:
    valid = times.where(F.col("ts").isNotNull()).select("ts")
    return valid.withColumn("prev", F.lag("ts").over(Window.orderBy("ts")))


def dataset_coverage(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: ``n_rows``, ``n_snapshots`` (distinct valid times),
    ``first_ts``, ``last_ts`` and ``max_gap_s`` between consecutive times.

    The readings are first reduced to one row per time; the ordered pass and
    the final aggregate run over that small table only."""
    times = snapshot_times(readings, year)
    prev = F.when(F.col("ts").isNotNull(), F.lag("ts").over(Window.orderBy(F.asc_nulls_first("ts"))))
    gaps = times.withColumn("gap", _seconds_between(prev, F.col("ts")))
    return gaps.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count("ts").alias("n_snapshots"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("gap").cast("bigint").alias("max_gap_s"),
    )


def dataset_coverage_sql(year: int = DEFAULT_YEAR) -> str:
    return f"""
WITH t AS (SELECT {ts_sql('day', 'minute', year)} AS ts FROM arc_readings),
d AS (SELECT DISTINCT ts FROM t WHERE ts IS NOT NULL),
g AS (SELECT ts, ts - LAG(ts) OVER (ORDER BY ts) AS gap FROM d)
SELECT (SELECT COUNT(*) FROM t)::BIGINT AS n_rows,
       (SELECT COUNT(*) FROM d)::BIGINT AS n_snapshots,
       (SELECT MIN(ts) FROM d) AS first_ts, (SELECT MAX(ts) FROM d) AS last_ts,
       (SELECT MAX(epoch(gap))::BIGINT FROM g) AS max_gap_s
"""


def collection_gaps(readings: DataFrame, threshold_s: int = 600, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(gap_start, gap_end, gap_s)`` for consecutive distinct valid times
    more than ``threshold_s`` seconds apart."""
    pairs = readings.select("day", "minute").distinct()
    times = pairs.select(snapshot_timestamp("day", "minute", year).alias("ts")).where(
        F.col("ts").isNotNull()
    ).distinct()
    pairs = _with_previous(times).where(F.col("prev").isNotNull())
    gap = _seconds_between("prev", "ts").cast("bigint")
    return pairs.select(
        F.col("prev").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_s")
    ).where(F.col("gap_s") > threshold_s)


def collection_gaps_sql(threshold_s: int = 600, year: int = DEFAULT_YEAR) -> str:
    return f"""
WITH d AS (SELECT DISTINCT {ts_sql('day', 'minute', year)} AS ts FROM arc_readings),
g AS (SELECT LAG(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM d WHERE ts IS NOT NULL)
SELECT gap_start, gap_end, epoch(gap_end - gap_start)::BIGINT AS gap_s
FROM g WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > {threshold_s}
"""


def daily_coverage(readings: DataFrame) -> DataFrame:
    """``(day, n_rows, n_minutes, n_names)`` per day text: rows, distinct
    minutes and distinct non-empty names, to spot partial days."""
    name = F.col("name")
    return readings.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("minute").alias("n_minutes"),
        F.count_distinct(F.when(name != "", name)).alias("n_names"),
    )


DAILY_COVERAGE_SQL = """
SELECT day, COUNT(*)::BIGINT AS n_rows, COUNT(DISTINCT minute)::BIGINT AS n_minutes,
       COUNT(DISTINCT CASE WHEN name <> '' THEN name END)::BIGINT AS n_names
FROM arc_readings GROUP BY day
"""
