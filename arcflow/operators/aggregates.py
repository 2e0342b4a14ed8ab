"""Per-name, per-day and per-minute aggregates of the readings.

All of them are plain ``groupBy`` aggregates: Spark runs a partial aggregate
before the shuffle, so a name that holds a large share of the rows still
arrives at its final task as one row per map task.

Conventions shared by the per-name results: names are compared exactly as
stored; rows with a null or empty name are left out; a state or flow text
counts only when it is a 32-bit whole number (see
:func:`arcflow.functions.int32_value`); repeated rows all count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arcflow.functions import int32_value, state_summary
from arcflow.operators.sqltext import NAMED, int_sql


def named(readings: DataFrame) -> DataFrame:
    """Rows whose name is neither null nor empty."""
    return readings.where(F.col("name").isNotNull() & (F.col("name") != ""))


def with_measures(readings: DataFrame) -> DataFrame:
    """Adds ``state_num`` and ``flow_num``, the parsed state and flow."""
    return readings.withColumn("state_num", int32_value("state")).withColumn("flow_num", int32_value("flow"))


def state_count_columns(state: Column | None = None) -> list[Column]:
    state = F.col("state_num") if state is None else state
    return [
        F.count_if(state == 0).alias("n_unknown"),
        F.count_if(state == 1).alias("n_fluid"),
        F.count_if(state == 2).alias("n_dense"),
        F.count_if(state == 3).alias("n_saturated"),
    ]


def mean_known_state(state: Column | None = None) -> Column:
    """Sum of all states (any code) over the number of states above 0; null
    when none is above 0."""
    state = F.col("state_num") if state is None else state
    return F.try_divide(F.sum(state), F.count_if(state > 0))


# -- flow ---------------------------------------------------------------------


def total_flow(readings: DataFrame) -> DataFrame:
    """``(name, total_flow)``: sum of flows per name; zero totals are kept."""
    rows = with_measures(named(readings)).where(F.col("flow_num").isNotNull())
    return rows.groupBy("name").agg(F.sum("flow_num").cast("bigint").alias("total_flow"))


TOTAL_FLOW_SQL = f"""
SELECT name, CAST(SUM({int_sql('flow')}) AS BIGINT) AS total_flow
FROM arc_readings
WHERE {NAMED} AND {int_sql('flow')} IS NOT NULL
GROUP BY name
"""


def daily_flow(readings: DataFrame) -> DataFrame:
    """``(day, name, daily_flow)``: sum of flows per day text and name."""
    rows = with_measures(named(readings)).where(F.col("flow_num").isNotNull())
    return rows.groupBy("day", "name").agg(F.sum("flow_num").cast("bigint").alias("daily_flow"))


DAILY_FLOW_SQL = f"""
SELECT day, name, CAST(SUM({int_sql('flow')}) AS BIGINT) AS daily_flow
FROM arc_readings
WHERE {NAMED} AND {int_sql('flow')} IS NOT NULL
GROUP BY day, name
"""


def mean_of_daily(daily: DataFrame) -> DataFrame:
    """``(name, avg_daily_flow)`` from daily totals: the mean over the days on
    which a name has rows. Spark's partial ``avg`` keeps a (sum, count) pair,
    so the result does not depend on how the input is split."""
    return daily.groupBy("name").agg(F.avg("daily_flow").cast("double").alias("avg_daily_flow"))


def avg_daily_flow(readings: DataFrame) -> DataFrame:
    """Mean over days of each name's daily flow total (not the mean of single
    flows); partial days weigh as much as full ones."""
    return mean_of_daily(daily_flow(readings))


AVG_DAILY_FLOW_SQL = f"""
SELECT name, AVG(daily_flow)::DOUBLE AS avg_daily_flow
FROM ({DAILY_FLOW_SQL}) d
GROUP BY name
"""


def flow_consistency(readings: DataFrame) -> DataFrame:
    """``(n_names, correlation)``: Pearson correlation across names of total
    flow and mean daily flow; null with fewer than two names or when either
    has no variance."""
    per_name = daily_flow(readings).groupBy("name").agg(
        F.sum("daily_flow").cast("double").alias("t"), F.avg("daily_flow").alias("m")
    )
    return per_name.agg(
        F.count(F.lit(1)).alias("n_names"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.var_pop("t") > 0) & (F.var_pop("m") > 0), F.corr("t", "m")
        ).alias("correlation"),
    )


FLOW_CONSISTENCY_SQL = f"""
WITH d AS ({DAILY_FLOW_SQL}),
p AS (SELECT name, SUM(daily_flow)::DOUBLE AS t, AVG(daily_flow)::DOUBLE AS m FROM d GROUP BY name)
SELECT COUNT(*)::BIGINT AS n_names,
       CASE WHEN COUNT(*) >= 2 AND var_pop(t) > 0 AND var_pop(m) > 0 THEN corr(t, m) END AS correlation
FROM p
"""


def inactive_sensors(readings: DataFrame) -> DataFrame:
    """Names with at least one flow and a zero flow total, with all their
    rows (``n_readings``) and their rows in a known state 1-3
    (``n_known_states``), which tells silent sensors from live ones."""
    rows = with_measures(named(readings))
    per_name = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("state_num").isin(1, 2, 3)).alias("n_known_states"),
        F.count("flow_num").alias("_n_flows"),
        F.sum("flow_num").alias("_total"),
    )
    return per_name.where((F.col("_n_flows") > 0) & (F.col("_total") == 0)).select(
        "name", "n_readings", "n_known_states"
    )


INACTIVE_SENSORS_SQL = f"""
SELECT name, COUNT(*)::BIGINT AS n_readings,
       COUNT(*) FILTER (WHERE {int_sql('state')} IN (1, 2, 3))::BIGINT AS n_known_states
FROM arc_readings
WHERE {NAMED}
GROUP BY name
HAVING COUNT({int_sql('flow')}) > 0 AND SUM({int_sql('flow')}) = 0
"""


def name_totals(readings: DataFrame, keep_empty: bool = False) -> DataFrame:
    """``(name, total_flow, n_flows)`` over every name; total is null for a
    name without any flow. With ``keep_empty`` the empty name is a name too."""
    rows = readings.where(F.col("name").isNotNull()) if keep_empty else named(readings)
    return with_measures(rows).groupBy("name").agg(
        F.sum("flow_num").cast("bigint").alias("total_flow"), F.count("flow_num").alias("n_flows")
    )


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def direction_balance(readings: DataFrame) -> DataFrame:
    """``(road, low_flow, high_flow, ratio)`` for roads written
    ``<road> -> <place>`` that have exactly two distinct names; ``ratio`` is
    low / high, null when high is 0."""
    totals = name_totals(readings).where(F.col("name").contains("->"))
    totals = totals.select(
        _trim_ws(F.substring_index("name", "->", 1)).alias("road"),
        F.coalesce("total_flow", F.lit(0)).alias("total_flow"),
    )
    roads = totals.groupBy("road").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("total_flow").alias("low_flow"),
        F.max("total_flow").alias("high_flow"),
    )
    return roads.where(F.col("_n") == 2).select(
        "road",
        "low_flow",
        "high_flow",
        F.when(F.col("high_flow") != 0, F.col("low_flow") / F.col("high_flow")).alias("ratio"),
    )


DIRECTION_BALANCE_SQL = f"""
WITH t AS (
  SELECT name, COALESCE(SUM({int_sql('flow')}), 0)::BIGINT AS total_flow
  FROM arc_readings WHERE {NAMED} AND contains(name, '->') GROUP BY name
), r AS (
  SELECT regexp_replace(split_part(name, '->', 1), '^\\s+|\\s+$', '', 'g') AS road, total_flow FROM t
)
SELECT road, MIN(total_flow) AS low_flow, MAX(total_flow) AS high_flow,
       CASE WHEN MAX(total_flow) <> 0 THEN MIN(total_flow) / MAX(total_flow) END AS ratio
FROM r GROUP BY road HAVING COUNT(*) = 2
"""


def direction_balance_listed(readings: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(road, name_a, name_b, flow_a, flow_b, ratio)`` for each distinct
    listed pair: flow totals of the two names (null for a name without a
    flow) and smaller / larger, null when either is null or the larger is 0.

    Only the listed names are aggregated: a semi join against the pair names
    runs before the aggregate's shuffle."""

    distinct_pairs = pairs.select("road", "name_a", "name_b").distinct()
    # One row per (pair, side): a single aggregate and a single join serve
    # both names of every pair.
    sides = distinct_pairs.select(
        "road", "name_a", "name_b",
        F.explode(F.array(
            F.struct(F.lit("a").alias("side"), F.col("name_a").alias("name")),
            F.struct(F.lit("b").alias("side"), F.col("name_b").alias("name")),
        )).alias("s"),
    ).select("road", "name_a", "name_b", "s.side", "s.name")
    listed = sides.select("name").distinct()
    wanted = readings.join(listed, "name", "left_semi")
    totals = name_totals(wanted, keep_empty=True).select("name", "total_flow")
    joined = sides.join(totals, "name", "left")
    out = joined.groupBy("road", "name_a", "name_b").agg(
        F.max(F.when(F.col("side") == "a", F.col("total_flow"))).alias("flow_a"),
        F.max(F.when(F.col("side") == "b", F.col("total_flow"))).alias("flow_b"),
    )
    hi = F.greatest("flow_a", "flow_b")
    ratio = F.when(
        F.col("flow_a").isNotNull() & F.col("flow_b").isNotNull() & (hi != 0),
        F.least("flow_a", "flow_b") / hi,
    )
    return out.select("road", "name_a", "name_b", "flow_a", "flow_b", ratio.alias("ratio"))


DIRECTION_BALANCE_LISTED_SQL = f"""
WITH p AS (SELECT DISTINCT road, name_a, name_b FROM direction_pairs),
t AS (SELECT name, SUM({int_sql('flow')})::BIGINT AS total_flow FROM arc_readings
      WHERE name IS NOT NULL GROUP BY name)
SELECT p.road, p.name_a, p.name_b, a.total_flow AS flow_a, b.total_flow AS flow_b,
       CASE WHEN a.total_flow IS NOT NULL AND b.total_flow IS NOT NULL
                 AND greatest(a.total_flow, b.total_flow) <> 0
            THEN least(a.total_flow, b.total_flow) / greatest(a.total_flow, b.total_flow) END AS ratio
FROM p LEFT JOIN t a ON a.name = p.name_a LEFT JOIN t b ON b.name = p.name_b
"""


# -- states -------------------------------------------------------------------


def state_counts(readings: DataFrame) -> DataFrame:
    """``(name, n_unknown, n_fluid, n_dense, n_saturated, summary)``. Other
    codes and missing states count nowhere, but the name still appears."""
    rows = with_measures(named(readings))
    counts = rows.groupBy("name").agg(*state_count_columns())
    return counts.withColumn(
        "summary", state_summary("n_unknown", "n_fluid", "n_dense", "n_saturated")
    )


STATE_COUNTS_SQL = f"""
SELECT name,
  COUNT(*) FILTER (WHERE {int_sql('state')} = 0)::BIGINT AS n_unknown,
  COUNT(*) FILTER (WHERE {int_sql('state')} = 1)::BIGINT AS n_fluid,
  COUNT(*) FILTER (WHERE {int_sql('state')} = 2)::BIGINT AS n_dense,
  COUNT(*) FILTER (WHERE {int_sql('state')} = 3)::BIGINT AS n_saturated,
  'Inconnu : ' || n_unknown || ' / Fluide : ' || n_fluid || ' / Dense : ' || n_dense
    || ' / Saturé : ' || n_saturated AS summary
FROM arc_readings WHERE {NAMED} GROUP BY name
"""


def state_summary_text(readings: DataFrame) -> DataFrame:
    """``(name, summary)``: the one-line French state summary per name."""
    return state_counts(readings).select("name", "summary")


STATE_SUMMARY_TEXT_SQL = f"SELECT name, summary FROM ({STATE_COUNTS_SQL}) s"


def mean_state_by_minute(readings: DataFrame, days: Column | None = None) -> DataFrame:
    """``(minute, mean_state)`` per minute text over all days and sensors:
    the sum of all states (codes outside 0-3 and negative ones included)
    over the number of states above 0; null, and kept, when none is above 0.
    ``days`` optionally restricts the rows by a predicate on ``day``."""
    rows = with_measures(readings).where(F.col("state_num").isNotNull() & F.col("minute").isNotNull())
    if days is not None:
        rows = rows.where(days)
    return rows.groupBy("minute").agg(mean_known_state().alias("mean_state"))


MEAN_STATE_BY_MINUTE_SQL = f"""
SELECT minute,
  CASE WHEN COUNT(*) FILTER (WHERE {int_sql('state')} > 0) > 0
       THEN SUM({int_sql('state')})::DOUBLE / COUNT(*) FILTER (WHERE {int_sql('state')} > 0) END AS mean_state
FROM arc_readings WHERE {int_sql('state')} IS NOT NULL AND minute IS NOT NULL
GROUP BY minute
"""


def mean_state_by_name(readings: DataFrame) -> DataFrame:
    """``(name, mean_state, n_known_states)`` per name over the whole period;
    rows without a state are left out."""
    rows = with_measures(named(readings)).where(F.col("state_num").isNotNull())
    return rows.groupBy("name").agg(
        mean_known_state().alias("mean_state"),
        F.count_if(F.col("state_num") > 0).alias("n_known_states"),
    )


MEAN_STATE_BY_NAME_SQL = f"""
SELECT name,
  CASE WHEN COUNT(*) FILTER (WHERE {int_sql('state')} > 0) > 0
       THEN SUM({int_sql('state')})::DOUBLE / COUNT(*) FILTER (WHERE {int_sql('state')} > 0) END AS mean_state,
  COUNT(*) FILTER (WHERE {int_sql('state')} > 0)::BIGINT AS n_known_states
FROM arc_readings WHERE {NAMED} AND {int_sql('state')} IS NOT NULL
GROUP BY name
"""


def state_totals(readings: DataFrame) -> DataFrame:
    """``(state, n_rows)``: rows per parsed state over the whole table, one
    row for missing states; the counts add up to the table's row count."""
    return with_measures(readings).groupBy(F.col("state_num").alias("state")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


STATE_TOTALS_SQL = f"""
SELECT {int_sql('state')} AS state, COUNT(*)::BIGINT AS n_rows FROM arc_readings GROUP BY 1
"""


def shared_names(readings: DataFrame) -> DataFrame:
    """``(name, n_arcs, n_readings)`` for names standing for more than one
    sensor id. The distinct count is planned as a partial aggregate on
    (name, arc_id) first, so a name shared by many sensors does not load one
    task with its raw rows."""
    return (
        named(readings)
        .groupBy("name")
        .agg(F.count_distinct("arc_id").alias("n_arcs"), F.count(F.lit(1)).alias("n_readings"))
        .where(F.col("n_arcs") > 1)
    )


SHARED_NAMES_SQL = f"""
SELECT name, COUNT(DISTINCT arc_id)::BIGINT AS n_arcs, COUNT(*)::BIGINT AS n_readings
FROM arc_readings WHERE {NAMED} GROUP BY name HAVING COUNT(DISTINCT arc_id) > 1
"""


# -- approximate --------------------------------------------------------------


def approx_distinct_arcs_per_name(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``(name, n_arcs_est)``: HyperLogLog++ estimate of the distinct sensor
    ids per name in one pass with a fixed-size sketch per name."""
    return named(readings).groupBy("name").agg(
        F.approx_count_distinct("arc_id", rsd).cast("bigint").alias("n_arcs_est")
    )


def approx_flow_percentiles_by_name(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(name, n, p50, p95)``: approximate median and 95th percentile of the
    3-minute flows per name; each is a flow value of that name whose rank is
    within ``n / accuracy`` of the exact one."""
    rows = with_measures(named(readings)).where(F.col("flow_num").isNotNull())
    q = F.percentile_approx("flow_num", [0.5, 0.95], accuracy)
    return rows.groupBy("name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "name", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p95")
    )
