"""How sensors behave over time: how often each one reports, how flow is
spread over the hours of the day, and how congestion states follow each
other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions import int32_value, snapshot_timestamp
from arcflow.operators.aggregates import named
from arcflow.operators.quality import grouping_tasks, with_snapshot_ts
from arcflow.schema import DEFAULT_YEAR


def sensor_uptime(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(arc_id, n_snapshots, n_all_snapshots, uptime)`` per sensor id: the
    distinct valid collection times it appears in, the distinct valid times
    of the whole collection, and their ratio. A sensor that drops out of the
    feed has a low uptime; one that reports zero flow does not."""
    # Distinct (sensor, day, minute) first; a valid pair of texts is exactly
    # one time, so the time is only checked on the distinct rows.
    seen = readings.select("arc_id", "day", "minute").distinct()
    timed = seen.where(snapshot_timestamp("day", "minute", year).isNotNull())
    per_arc = timed.groupBy("arc_id").agg(F.count(F.lit(1)).alias("n_snapshots"))
    # One number: the distinct times of the whole collection.
    times = readings.select("day", "minute").distinct()
    n_all = times.where(snapshot_timestamp("day", "minute", year).isNotNull()).count()
    return per_arc.select(
        "arc_id",
        "n_snapshots",
        F.lit(n_all).cast("bigint").alias("n_all_snapshots"),
        (F.col("n_snapshots") / F.lit(n_all)).alias("uptime"),
    )


SENSOR_UPTIME_SQL = """
WITH t AS (
  SELECT arc_id,
         CASE WHEN regexp_full_match(day, '[0-9]{2}-[0-9]{2}') AND regexp_full_match(minute, '([01][0-9]|2[0-3])-[0-5][0-9]')
              THEN TRY_CAST(('2031-' || day || ' ' || replace(minute, '-', ':') || ':00') AS TIMESTAMP) END AS ts
  FROM arc_readings
), v AS (SELECT * FROM t WHERE ts IS NOT NULL),
n AS (SELECT COUNT(DISTINCT ts) AS n_all FROM v)
SELECT arc_id, COUNT(DISTINCT ts)::BIGINT AS n_snapshots, (SELECT n_all FROM n)::BIGINT AS n_all_snapshots,
       COUNT(DISTINCT ts)::DOUBLE / (SELECT n_all FROM n) AS uptime
FROM v GROUP BY arc_id
"""


def hourly_flow_profile(readings: DataFrame) -> DataFrame:
    """``(hour, n_days, total_flow, mean_daily_flow)`` per hour of the day
    (``HH`` of the minute text): the flow of that hour summed over all named
    sensors, and its mean over the day texts that have readings in that
    hour."""
    rows = named(readings).select(
        "day", F.substring("minute", 1, 2).alias("hour"), int32_value("flow").alias("flow_num")
    ).where(F.col("flow_num").isNotNull() & F.col("minute").rlike("^([01][0-9]|2[0-3])-[0-5][0-9]$"))
    per_day = rows.groupBy("hour", "day").agg(F.sum("flow_num").alias("f"))
    return per_day.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("f").cast("bigint").alias("total_flow"),
        F.avg("f").alias("mean_daily_flow"),
    )


HOURLY_FLOW_PROFILE_SQL = r"""
WITH r AS (
  SELECT day, substr(minute, 1, 2) AS hour,
         TRY_CAST(NULLIF(regexp_extract(flow, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS f
  FROM arc_readings
  WHERE name IS NOT NULL AND name <> '' AND regexp_full_match(minute, '([01][0-9]|2[0-3])-[0-5][0-9]')
), d AS (SELECT hour, day, SUM(f) AS f FROM r WHERE f IS NOT NULL GROUP BY hour, day)
SELECT hour, COUNT(*)::BIGINT AS n_days, SUM(f)::BIGINT AS total_flow, AVG(f)::DOUBLE AS mean_daily_flow
FROM d GROUP BY hour
"""


def state_transitions(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(name, from_state, to_state, n)``: per name, how often a sensor went
    from one known state to another between consecutive collection times.
    A sensor's readings at one time (a snapshot saved twice) count once, with
    the highest state. An unknown or invalid state in between is no change. A sensor's
    changes count under its name (the greatest, should its rows disagree).

    The ordered pass is partitioned by sensor id and runs on one row per
    sensor and time, reduced by a partial aggregate before the shuffle. Names
    join in only after the changes are counted per sensor, so the large
    aggregates carry numbers, not texts."""
    state = int32_value("state")
    rows = with_snapshot_ts(named(readings), year, "ts").where(F.col("ts").isNotNull())
    per_time = rows.groupBy("arc_id", "ts").agg(F.max(F.when(state.between(1, 3), state).otherwise(0)).alias("s"))
    w = Window.partitionBy("arc_id").orderBy("ts")
    steps = per_time.withColumn("prev", F.lag("s").over(w)).where(
        (F.col("prev") > 0) & (F.col("s") > 0) & (F.col("prev") != F.col("s"))
    )
    per_arc = steps.groupBy("arc_id", F.col("prev").alias("from_state"), F.col("s").alias("to_state")).agg(
        F.count(F.lit(1)).alias("n")
    )
    arc_names = (
        named(readings).select("arc_id", "name").distinct().groupBy("arc_id").agg(F.max("name").alias("name"))
    )
    return per_arc.join(arc_names, "arc_id").groupBy("name", "from_state", "to_state").agg(
        F.sum("n").alias("n")
    )


def daily_state_mix(readings: DataFrame) -> DataFrame:
    """``(day, n_unknown, n_fluid, n_dense, n_saturated, congested_share)``
    per day text over all named readings: how the congestion of a day
    compares with the others; the share is dense plus saturated over the
    known states, null when none is known."""
    rows = named(readings).select("day", int32_value("state").alias("state_num"))
    counts = rows.groupBy("day").agg(
        F.count_if(F.col("state_num") == 0).alias("n_unknown"),
        F.count_if(F.col("state_num") == 1).alias("n_fluid"),
        F.count_if(F.col("state_num") == 2).alias("n_dense"),
        F.count_if(F.col("state_num") == 3).alias("n_saturated"),
    )
    known = F.col("n_fluid") + F.col("n_dense") + F.col("n_saturated")
    return counts.withColumn(
        "congested_share", F.when(known > 0, (F.col("n_dense") + F.col("n_saturated")) / known)
    )


DAILY_STATE_MIX_SQL = r"""
WITH r AS (
  SELECT day, TRY_CAST(NULLIF(regexp_extract(state, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS s
  FROM arc_readings WHERE name IS NOT NULL AND name <> ''
), c AS (
  SELECT day,
         COUNT(*) FILTER (WHERE s = 0)::BIGINT AS n_unknown, COUNT(*) FILTER (WHERE s = 1)::BIGINT AS n_fluid,
         COUNT(*) FILTER (WHERE s = 2)::BIGINT AS n_dense, COUNT(*) FILTER (WHERE s = 3)::BIGINT AS n_saturated
  FROM r GROUP BY day
)
SELECT *, CASE WHEN n_fluid + n_dense + n_saturated > 0
               THEN (n_dense + n_saturated)::DOUBLE / (n_fluid + n_dense + n_saturated) END AS congested_share
FROM c
"""


def stuck_sensors(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """``(arc_id, name, n_flows, flow)`` for sensor ids whose flow never
    changes over at least ``min_readings`` readings with a flow: a stuck
    counter rather than a quiet road when the value is not 0. ``name`` is
    the sensor's greatest non-empty name."""
    rows = readings.select("arc_id", "name", int32_value("flow").alias("f")).where(F.col("f").isNotNull())
    per_arc = rows.groupBy("arc_id").agg(
        F.count(F.lit(1)).alias("n_flows"),
        F.min("f").alias("_lo"),
        F.max("f").alias("flow"),
    )
    stuck = per_arc.where((F.col("n_flows") >= min_readings) & (F.col("_lo") == F.col("flow")))
    names = named(readings).select("arc_id", "name").distinct().groupBy("arc_id").agg(F.max("name").alias("name"))
    return stuck.join(names, "arc_id", "left").select("arc_id", "name", "n_flows", "flow")


STUCK_SENSORS_SQL = r"""
WITH r AS (
  SELECT arc_id, TRY_CAST(NULLIF(regexp_extract(flow, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS INTEGER) AS f
  FROM arc_readings
), a AS (
  SELECT arc_id, COUNT(*)::BIGINT AS n_flows, MIN(f) AS lo, MAX(f) AS flow FROM r WHERE f IS NOT NULL GROUP BY arc_id
), n AS (
  SELECT arc_id, MAX(name) AS name FROM arc_readings WHERE name IS NOT NULL AND name <> '' GROUP BY arc_id
)
SELECT a.arc_id, n.name, a.n_flows, a.flow FROM a LEFT JOIN n ON a.arc_id = n.arc_id
WHERE a.n_flows >= 20 AND a.lo = a.flow
"""


def congestion_episodes(readings: DataFrame, gap_s: int = 600, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(arc_id, start_ts, end_ts, n_times, n_saturated)`` per traffic jam: a
    longest run of a sensor's successive times that are all dense or saturated
    and lie at most ``gap_s`` seconds apart. At a time with several readings the
    highest known state counts; a fluid or unknown one ends the jam."""
    state = int32_value("state")
    rows = with_snapshot_ts(readings.select("arc_id", "state", "day", "minute"), year, "ts")
    per_time = rows.where("ts IS NOT NULL").groupBy("arc_id", "ts").agg(
        F.max(F.when(state.between(1, 3), state).otherwise(0)).alias("s")
    )
    w = Window.partitionBy("arc_id").orderBy("ts")
    late = F.col("ts") > F.lag("ts").over(w) + F.make_dt_interval(secs=F.lit(gap_s))
    starts = F.coalesce((F.lag("s").over(w) < 2) | late, F.lit(True))
    runs = per_time.withColumn("_new", starts).where("s >= 2").withColumn("_run", F.count_if("_new").over(w))
    return runs.groupBy("arc_id", "_run").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_times"),
        F.count_if(F.col("s") == 3).alias("n_saturated"),
    ).drop("_run")


def exceptional_traffic(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(name, day, hour, mean_flow, usual_flow, n_days, ratio)``: the mean flow
    of a place in an hour against the median of that hour over its days, to show
    events. The ratio is null where the usual flow is 0."""
    rows = with_snapshot_ts(named(readings), year, "ts").withColumn("f", int32_value("flow"))
    per_hour = rows.where("ts IS NOT NULL AND f IS NOT NULL").groupBy("name", "day", F.hour("ts").alias("hour")).agg(
        F.avg("f").alias("mean_flow")
    )
    usual = per_hour.groupBy("name", "hour").agg(F.median("mean_flow").alias("usual_flow"), F.count("*").alias("n_days"))
    return per_hour.join(usual, ["name", "hour"]).select(
        "name", "day", "hour", "mean_flow", "usual_flow", "n_days",
        (F.col("mean_flow") / F.nullif("usual_flow", F.lit(0.0))).alias("ratio"),
    )


#: Minutes between two updates of the feed.
UPDATE_MINUTES = 3


def three_minute_series(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(arc_id, slot_ts, flow, state, n_readings)`` per sensor and update of
    the feed, so that vehicles saved by two pollers count once. Flow and state
    are those of the latest minute of the slot that has one, the largest if
    several do. Rows without a valid time are left out."""
    timed = with_snapshot_ts(readings, year, "_ts").where(F.col("_ts").isNotNull())
    late = F.minute("_ts") % UPDATE_MINUTES
    slots = timed.select(
        "arc_id",
        (F.col("_ts") - F.make_dt_interval(mins=late)).alias("slot_ts"),
        late.alias("late"),
        int32_value("flow").alias("flow"),
        int32_value("state").alias("state"),
    )

    def latest(c: str):
        return F.coalesce(*[F.max(F.when(F.col("late") == k, F.col(c))) for k in reversed(range(UPDATE_MINUTES))]).alias(c)

    dealt = slots.repartition(grouping_tasks(readings), "arc_id", "slot_ts")
    return dealt.groupBy("arc_id", "slot_ts").agg(latest("flow"), latest("state"), F.count(F.lit(1)).alias("n_readings"))


THREE_MINUTE_SERIES_SQL = """
WITH t AS (
  SELECT arc_id,
         CASE WHEN regexp_full_match(day, '[0-9]{2}-[0-9]{2}') AND regexp_full_match(minute, '([01][0-9]|2[0-3])-[0-5][0-9]')
              THEN TRY_CAST(('2031-' || day || ' ' || replace(minute, '-', ':') || ':00') AS TIMESTAMP) END AS ts,
         TRY_CAST(CASE WHEN regexp_full_match(trim(flow), '[-+]?[0-9]+') THEN trim(flow) END AS INTEGER) AS flow,
         TRY_CAST(CASE WHEN regexp_full_match(trim(state), '[-+]?[0-9]+') THEN trim(state) END AS INTEGER) AS state
  FROM arc_readings
)
SELECT arc_id, time_bucket(INTERVAL 3 MINUTE, ts) AS slot_ts,
       arg_max(flow, (ts, flow)) FILTER (WHERE flow IS NOT NULL) AS flow,
       arg_max(state, (ts, state)) FILTER (WHERE state IS NOT NULL) AS state, COUNT(*)::BIGINT AS n_readings
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""
