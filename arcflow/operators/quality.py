"""Validation, typing and duplicate checks of the text readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.functions import decimal_value, int32_value, snapshot_timestamp, strict_int32_value
from arcflow.operators.sqltext import int_sql, ts_sql
from arcflow.schema import DEFAULT_YEAR, READING_COLUMNS

_NUMERIC = {"state", "flow"}
#: Rows that one task groups, about.
ROWS_PER_TASK = 500_000


def grouping_tasks(readings: DataFrame) -> int:
    """Tasks among which the readings are dealt before they are grouped, so that the
    groups in a task's memory stay as many however large the table is. A stored
    table is counted without reading its values."""
    return max(readings.sparkSession.sparkContext.defaultParallelism, -(-readings.count() // ROWS_PER_TASK))


def typed_measures(readings: DataFrame, strict: bool = False) -> DataFrame:
    """``(arc_id, name, day, minute, state_num, flow_num)``, one row per input
    row. Lenient: a text that is not a 32-bit whole number gives null.
    Strict: such a text (null aside) makes the query fail."""
    if strict:
        state, flow = strict_int32_value("state", "state"), strict_int32_value("flow", "flow")
    else:
        state, flow = int32_value("state"), int32_value("flow")
    return readings.select("arc_id", "name", "day", "minute", state.alias("state_num"), flow.alias("flow_num"))


TYPED_MEASURES_SQL = f"""
SELECT arc_id, name, day, minute, {int_sql('state')} AS state_num, {int_sql('flow')} AS flow_num FROM arc_readings
"""


def required_fields_filter(readings: DataFrame, columns=("name", "flow")) -> DataFrame:
    """The readings usable by one analysis: every listed column neither null
    nor empty, and ``state``/``flow`` also whole numbers. Rows come back
    unchanged, all twelve columns."""
    cond = F.lit(True)
    for c in columns:
        col = F.col(c)
        cond = cond & col.isNotNull() & (col != "")
        if c in _NUMERIC:
            cond = cond & int32_value(c).isNotNull()
    return readings.where(cond).select(*READING_COLUMNS)


def required_fields_filter_sql(columns=("name", "flow")) -> str:
    conds = []
    for c in columns:
        conds.append(f"{c} IS NOT NULL AND {c} <> ''")
        if c in _NUMERIC:
            conds.append(f"{int_sql(c)} IS NOT NULL")
    return f"SELECT * FROM arc_readings WHERE {' AND '.join(conds)}"


def with_snapshot_ts(readings: DataFrame, year: int = DEFAULT_YEAR, name: str = "_ts") -> DataFrame:
    """Adds the collection time of each row, null without a valid day and
    minute."""
    return readings.withColumn(name, snapshot_timestamp("day", "minute", year))


def invalid_readings(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The twelve columns plus ``reason`` for rows that cannot be used as
    they are, with the first reason that holds: ``no_name``, ``bad_state``
    (missing or not 0-3), ``bad_flow`` (missing or negative) or ``bad_time``
    (no valid date and time in ``year``)."""
    name, state, flow = F.col("name"), int32_value("state"), int32_value("flow")
    reason = (
        F.when(name.isNull() | (name == ""), F.lit("no_name"))
        .when(state.isNull() | ~state.between(0, 3), F.lit("bad_state"))
        .when(flow.isNull() | (flow < 0), F.lit("bad_flow"))
        .when(F.col("_ts").isNull(), F.lit("bad_time"))
    )
    timed = with_snapshot_ts(readings.select(*READING_COLUMNS), year)
    return timed.select(*READING_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def invalid_readings_sql(year: int = DEFAULT_YEAR) -> str:
    s, f = int_sql("state"), int_sql("flow")
    return f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN name IS NULL OR name = '' THEN 'no_name'
    WHEN {s} IS NULL OR {s} NOT BETWEEN 0 AND 3 THEN 'bad_state'
    WHEN {f} IS NULL OR {f} < 0 THEN 'bad_flow'
    WHEN ({ts_sql('day', 'minute', year)}) IS NULL THEN 'bad_time' END AS reason
  FROM arc_readings) r
WHERE reason IS NOT NULL
"""


def deduplicated_readings(readings: DataFrame) -> DataFrame:
    """Each distinct twelve-field row once (null equal to null)."""
    return readings.select(*READING_COLUMNS).repartition(grouping_tasks(readings), *READING_COLUMNS).distinct()


DEDUPLICATED_READINGS_SQL = "SELECT DISTINCT * FROM arc_readings"


def repeated_snapshot_rows(readings: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with ``n_copies``."""
    return (
        readings.repartition(grouping_tasks(readings), *READING_COLUMNS).groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


REPEATED_SNAPSHOT_ROWS_SQL = f"""
SELECT {', '.join(READING_COLUMNS)}, COUNT(*)::BIGINT AS n_copies FROM arc_readings
GROUP BY ALL HAVING COUNT(*) > 1
"""


def typed_readings(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The readings with typed measures and a timestamp: state and flow as
    32-bit integers, rate, smoothed values and speed as doubles (dot as
    decimal separator), ``snapshot_ts`` from the year, day and minute."""
    timed = with_snapshot_ts(readings.select(*READING_COLUMNS), year, "snapshot_ts")
    return timed.select(
        "arc_id",
        "name",
        int32_value("state").alias("state"),
        "op_state",
        "op_state_updated",
        int32_value("flow").alias("flow"),
        decimal_value("rate").alias("rate"),
        decimal_value("flow_smoothed").alias("flow_smoothed"),
        decimal_value("rate_smoothed").alias("rate_smoothed"),
        decimal_value("speed").alias("speed"),
        "day",
        "minute",
        "snapshot_ts",
    )


def unparsable_measures(readings: DataFrame) -> DataFrame:
    """Rows whose state or flow text is present but not a whole number,
    with their original text."""
    bad_state = F.col("state").isNotNull() & int32_value("state").isNull()
    bad_flow = F.col("flow").isNotNull() & int32_value("flow").isNull()
    return readings.where(bad_state | bad_flow).select(*READING_COLUMNS)


def short_row_filter(lines: DataFrame, min_fields: int = 3, column: str = "line") -> DataFrame:
    """Raw comma-separated lines with at least ``min_fields`` fields, and that
    number as ``n_fields``. Trailing empty fields are not counted (a line
    ``a,b,,`` has two), and a line of commas alone has none. Each analysis of
    the flat file needs a different minimum: 3 for state counts, 6 for total
    flow, 11 for daily flow and 12 for the per-minute mean."""
    text = F.rtrim(F.col(column), F.lit(","))
    n_fields = F.when(text == "", F.lit(0)).otherwise(F.size(F.split(text, ",")))
    return lines.withColumn("n_fields", n_fields).where(F.col("n_fields") >= max(1, min_fields))


SHORT_ROW_FILTER_SQL = """
SELECT line_id, line, (1 + length(t) - length(replace(t, ',', '')))::INTEGER AS n_fields
FROM (SELECT line_id, line, rtrim(line, ',') AS t FROM flat_lines)
WHERE t <> '' AND 1 + length(t) - length(replace(t, ',', '')) >= 3
"""
