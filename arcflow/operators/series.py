"""Flow over time: series without gaps, and a forecast of the next day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions import file_time_keys, int32_value, snapshot_timestamp
from arcflow.operators.behaviour import UPDATE_MINUTES
from arcflow.operators.quality import with_snapshot_ts
from arcflow.schema import DEFAULT_PREFIX, DEFAULT_YEAR
from arcflow.sources.snapshots import arc_elements, snapshot_files


def _measured(readings: DataFrame, year: int) -> DataFrame:
    """``(arc_id, ts, flow)`` of the readings with a valid time and a flow of at least 0."""
    rows = with_snapshot_ts(readings.select("arc_id", "flow", "day", "minute"), year, "ts")
    return rows.select("arc_id", "ts", int32_value("flow").alias("flow")).where("ts IS NOT NULL AND flow >= 0")


def gap_filled_series(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(arc_id, slot_ts, flow, is_measured)``: a row for every three minutes from a
    sensor's first measured flow to its last, so that totals of different days compare.

    The latest flow of a slot counts, the largest if several share its time. Slots
    without one lie on the straight line between the measured slots around them.
    A sensor is reduced to one row a slot before its slots are put in order.
    """
    slot = F.col("ts") - F.make_dt_interval(mins=F.minute("ts") % UPDATE_MINUTES)
    slots = _measured(readings, year).groupBy("arc_id", slot.alias("slot_ts")).agg(F.max(F.struct("ts", "flow")).alias("last"))
    order = Window.partitionBy("arc_id").orderBy("slot_ts")
    steps = F.timestamp_diff("MINUTE", F.col("slot_ts"), F.lead("slot_ts").over(order)) / UPDATE_MINUTES
    ahead = slots.select(
        "arc_id",
        "slot_ts",
        F.col("last.flow").cast("double").alias("flow"),
        F.lead("last.flow").over(order).alias("next_flow"),
        F.coalesce(steps, F.lit(1)).cast("int").alias("steps"),
    )
    between = ahead.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    return between.select(
        "arc_id",
        (F.col("slot_ts") + F.make_dt_interval(mins=F.col("k") * UPDATE_MINUTES)).alias("slot_ts"),
        F.when(F.col("k") == 0, F.col("flow"))
        .otherwise(F.col("flow") + (F.col("next_flow") - F.col("flow")) * F.col("k") / F.col("steps"))
        .alias("flow"),
        (F.col("k") == 0).alias("is_measured"),
    )


GAP_FILLED_SERIES_SQL = """
WITH t AS (
  SELECT arc_id,
         CASE WHEN regexp_full_match(day, '[0-9]{2}-[0-9]{2}') AND regexp_full_match(minute, '([01][0-9]|2[0-3])-[0-5][0-9]')
              THEN TRY_CAST(('2031-' || day || ' ' || replace(minute, '-', ':') || ':00') AS TIMESTAMP) END AS ts,
         TRY_CAST(CASE WHEN regexp_full_match(trim(flow), '[-+]?[0-9]+') THEN trim(flow) END AS INTEGER) AS flow
  FROM arc_readings
), s AS (
  SELECT arc_id, time_bucket(INTERVAL 3 MINUTE, ts) AS slot_ts, arg_max(flow, (ts, flow)) AS flow
  FROM t WHERE ts IS NOT NULL AND flow >= 0 GROUP BY ALL
), grid AS (
  SELECT arc_id, unnest(generate_series(MIN(slot_ts), MAX(slot_ts), INTERVAL 3 MINUTE)) AS slot_ts FROM s GROUP BY arc_id
), around AS (
  SELECT g.arc_id, g.slot_ts, s.flow,
         last_value(CASE WHEN s.flow IS NOT NULL THEN g.slot_ts END IGNORE NULLS) OVER before AS t0,
         last_value(s.flow IGNORE NULLS) OVER before AS f0,
         first_value(CASE WHEN s.flow IS NOT NULL THEN g.slot_ts END IGNORE NULLS) OVER after AS t1,
         first_value(s.flow IGNORE NULLS) OVER after AS f1
  FROM grid g LEFT JOIN s ON g.arc_id = s.arc_id AND g.slot_ts = s.slot_ts
  WINDOW before AS (PARTITION BY g.arc_id ORDER BY g.slot_ts ROWS UNBOUNDED PRECEDING),
         after AS (PARTITION BY g.arc_id ORDER BY g.slot_ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT arc_id, slot_ts,
       CASE WHEN flow IS NOT NULL THEN flow::DOUBLE
            ELSE f0 + (f1 - f0) * (epoch(slot_ts) - epoch(t0)) / (epoch(t1) - epoch(t0)) END AS flow,
       flow IS NOT NULL AS is_measured
FROM around
"""

#: Readings that a sensor's usual flow counts for against those of one hour, and
#: those of the hour against the hour's readings on days of the same kind.
PRIOR = 4


def flow_forecast(readings: DataFrame, files: DataFrame, year: int = DEFAULT_YEAR, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """``(arc_id, hour_ts, forecast_flow, actual_flow)``: each sensor's mean flow in the 24 whole
    hours after the latest reading, as expected and as landed ``files`` show it.

    The forecast is the sensor's mean flow at that hour of the day, on days of the same kind
    (working days or weekends) as far as there are enough readings, else on all
    days, else at any hour. Landed files never change it.
    """
    rows = _measured(readings, year)
    weekend = lambda ts: F.weekday(ts) >= 5
    sums = rows.groupBy("arc_id", F.hour("ts").alias("hour"), weekend("ts").alias("weekend")).agg(
        F.sum("flow").alias("s"), F.count("*").alias("n")
    )

    def over(*keys: str) -> tuple[Column, Column]:
        return tuple(F.sum(c).over(Window.partitionBy(*keys)) for c in ("s", "n"))

    def blended(own: tuple[Column, Column], usual: Column) -> Column:
        return (own[0] + PRIOR * usual) / (own[1] + PRIOR)

    # A row for every hour of both kinds of day, also those without readings.
    every = (
        sums.select("arc_id").distinct()
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("weekend", F.explode(F.array(F.lit(False), F.lit(True))))
        .join(sums, ["arc_id", "hour", "weekend"], "left").fillna(0, ["s", "n"])
    )
    of_sensor, of_hour = over("arc_id"), over("arc_id", "hour")
    usual = every.select(
        "arc_id", "hour", "weekend", blended((F.col("s"), F.col("n")), blended(of_hour, of_sensor[0] / of_sensor[1])).alias("forecast_flow")
    )
    whole_hour = F.col("ts") - F.make_dt_interval(mins=F.minute("ts"))
    latest = rows.agg(F.max("ts").alias("ts")).where("ts IS NOT NULL")
    hours = latest.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(24)))).select(
        (whole_hour + F.make_dt_interval(hours=F.col("k"))).alias("hour_ts")
    ).select("hour_ts", F.hour("hour_ts").alias("hour"), weekend("hour_ts").alias("weekend"))
    day, minute = file_time_keys("file_name")
    actual = (
        arc_elements(snapshot_files(files, prefix))
        .select(F.col("ident").alias("arc_id"), snapshot_timestamp(day, minute, year).alias("ts"), int32_value("debit").alias("f"))
        .where("ts IS NOT NULL AND f >= 0")
        .groupBy("arc_id", whole_hour.alias("hour_ts"))
        .agg(F.avg("f").alias("actual_flow"))
    )
    return usual.join(hours, ["hour", "weekend"]).join(actual, ["arc_id", "hour_ts"], "left").select(
        "arc_id", "hour_ts", "forecast_flow", "actual_flow"
    )
