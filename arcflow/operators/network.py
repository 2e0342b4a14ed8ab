"""The sensors as a network: how jams spread, and how long it takes from one place
to every other."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions import decimal_value, int32_value
from arcflow.operators.quality import with_snapshot_ts
from arcflow.operators.zones import sensor_places
from arcflow.schema import DEFAULT_YEAR
from arcflow.session import checkpoint_dir


def within(places: DataFrame, others: DataFrame, radius: float) -> DataFrame:
    """Pairs of a row of ``places`` (x, y) and one of ``others`` (to_x, to_y) at most ``radius``
    apart, with their ``gap``. Only rows in the same or neighbouring squares of the
    map are compared; column names must differ."""
    side = radius or 1.0
    cell = lambda c: F.floor(F.col(c) / side)
    near = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    spread = places.withColumn("_dx", near).withColumn("_dy", near).withColumns({"_cx": cell("x") + F.col("_dx"), "_cy": cell("y") + F.col("_dy")})
    pairs = spread.drop("_dx", "_dy").join(others.withColumns({"_cx": cell("to_x"), "_cy": cell("to_y")}), ["_cx", "_cy"])
    gap = F.sqrt((F.col("x") - F.col("to_x")) ** 2 + (F.col("y") - F.col("to_y")) ** 2)
    return pairs.withColumn("gap", gap).where(F.col("gap") <= radius).drop("_cx", "_cy")


def congestion_onsets(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(arc_id, ts)``: the times at which a sensor is dense or saturated but was not at
    its time before."""
    rows = with_snapshot_ts(readings.select("arc_id", "state", "day", "minute"), year, "ts")
    jammed = F.coalesce(int32_value("state").isin(2, 3), F.lit(False))
    times = rows.where("ts IS NOT NULL").groupBy("arc_id", "ts").agg(F.max(jammed).alias("jam"))
    before = F.lag("jam", 1, False).over(Window.partitionBy("arc_id").orderBy("ts"))
    return times.withColumn("_before", before).where("jam AND NOT _before").select("arc_id", "ts")


#: Sensors of a map square that one task compares with as many others.
SENSORS = 128


def congestion_spread(
    readings: DataFrame, catalog: DataFrame, radius: float = 1000.0, window_s: int = 1800, year: int = DEFAULT_YEAR
) -> DataFrame:
    """``(arc_id, near_arc_id, n_onsets, n_followed, mean_delay_s)`` per ordered pair of sensors at most
    ``radius`` apart that both have jams: how many jams of the first are followed by one of
    the second within ``window_s`` seconds, and after how long on average.

    A sensor travels as one row with the times of its jams, to the tasks of its own and the
    neighbouring squares of the map. Squares with many sensors are dealt in blocks.
    """
    checkpoint_dir(readings.sparkSession)
    second = F.timestamp_diff("SECOND", F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    times = congestion_onsets(readings, year).groupBy("arc_id").agg(F.sort_array(F.collect_list(second)).alias("times"))
    cell = lambda c: F.floor(F.col(c) / (radius or 1.0))
    sensors = times.join(sensor_places(catalog), "arc_id").select("arc_id", "x", "y", "times", cell("x").alias("cx"), cell("y").alias("cy")).checkpoint()
    squares = sensors.groupBy("cx", "cy").agg(F.ceil(F.count("*") / SENSORS).cast("int").alias("blocks"))
    step = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    beside = squares.withColumn("dx", step).withColumn("dy", step).select(
        "cx", "cy", "blocks", (F.col("cx") + F.col("dx")).alias("to_cx"), (F.col("cy") + F.col("dy")).alias("to_cy")
    )
    meetings = beside.join(squares.toDF("to_cx", "to_cy", "to_blocks"), ["to_cx", "to_cy"])
    own, every = F.pmod(F.xxhash64("arc_id"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("to_blocks") - 1))
    dealt = sensors.join(meetings, ["cx", "cy"]).withColumn("own", own).withColumn("other", every)
    kept = ["arc_id", "x", "y", "times"]
    first = dealt.select(*kept, F.lit(True).alias("leads"), "cx", "cy", "own", "to_cx", "to_cy", "other")
    later = dealt.select(*kept, F.lit(False), "to_cx", "to_cy", "other", "cx", "cy", "own")

    def follow(block: pd.DataFrame) -> pd.DataFrame:
        leads, found = block[block["leads"]], []
        ids, x, y = (leads[c].to_numpy() for c in ("arc_id", "x", "y"))
        n = np.array([len(t) for t in leads["times"]], np.int64)
        t, sensor = np.concatenate([np.zeros(0, np.int64), *leads["times"]]), np.repeat(np.arange(len(ids)), n)
        for other in block[~block["leads"]].itertuples():
            near = (ids != other.arc_id) & (np.sqrt((x - other.x) ** 2 + (y - other.y) ** 2) <= radius)
            if near.any():
                delay = np.append(other.times, np.iinfo(np.int64).max)[np.searchsorted(other.times, t, side="right")] - t
                soon = near[sensor] & (delay <= window_s)
                followed = np.bincount(sensor[soon], minlength=len(ids))
                total = np.bincount(sensor[soon], delay[soon], minlength=len(ids))
                found.append(pd.DataFrame({"arc_id": ids, "near_arc_id": other.arc_id, "n_onsets": n, "n_followed": followed, "total": total})[near])
        return pd.concat(found) if found else pd.DataFrame(columns=["arc_id", "near_arc_id", "n_onsets", "n_followed", "total"])

    pairs = first.union(later).groupBy("cx", "cy", "own", "to_cx", "to_cy", "other").applyInPandas(
        follow, "arc_id string, near_arc_id string, n_onsets long, n_followed long, total double"
    )
    mean = F.when(F.col("n_followed") > 0, F.col("total") / F.col("n_followed"))
    return pairs.select("arc_id", "near_arc_id", "n_onsets", "n_followed", mean.alias("mean_delay_s"))


CONGESTION_SPREAD_SQL = r"""
WITH p AS (
  SELECT arc_id, arg_max(regexp_extract(geometry, '^\s*([-+.0-9]+)', 1)::DOUBLE, pos) AS x,
         arg_max(regexp_extract(geometry, '^\s*[-+.0-9]+\s+([-+.0-9]+)', 1)::DOUBLE, pos) AS y
  FROM arc_catalog WHERE regexp_matches(geometry, '^\s*[-+]?[0-9]+\.?[0-9]*\s+[-+]?[0-9]+\.?[0-9]*(\s|$)')
  GROUP BY arc_id
), t AS (
  SELECT arc_id, coalesce(bool_or(trim(state) IN ('2', '3')), false) AS jam,
         CASE WHEN regexp_full_match(day, '[0-9]{2}-[0-9]{2}') AND regexp_full_match(minute, '([01][0-9]|2[0-3])-[0-5][0-9]')
              THEN TRY_CAST(('2031-' || day || ' ' || replace(minute, '-', ':') || ':00') AS TIMESTAMP) END AS ts
  FROM arc_readings GROUP BY arc_id, ts
), o AS (
  SELECT arc_id, ts FROM (SELECT *, lag(jam, 1, false) OVER (PARTITION BY arc_id ORDER BY ts) AS was FROM t WHERE ts IS NOT NULL)
  JOIN p USING (arc_id) WHERE jam AND NOT was
), s AS (SELECT arc_id, x, y, COUNT(*)::BIGINT AS n FROM o JOIN p USING (arc_id) GROUP BY ALL
), pairs AS (
  SELECT a.arc_id, b.arc_id AS near_arc_id, a.n FROM s a JOIN s b ON a.arc_id <> b.arc_id AND sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 1000
), d AS (
  SELECT q.arc_id, near_arc_id, n, a.ts, MIN(epoch(b.ts) - epoch(a.ts)) AS delay
  FROM pairs q JOIN o a ON a.arc_id = q.arc_id
  LEFT JOIN o b ON b.arc_id = near_arc_id AND b.ts > a.ts AND b.ts <= a.ts + INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT arc_id, near_arc_id, n AS n_onsets, COUNT(delay)::BIGINT AS n_followed, AVG(delay) AS mean_delay_s FROM d GROUP BY ALL
"""


def road_segments(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(arc_id, pos, x, y, end_x, end_y, length, speed)`` of the sensors that have both a
    segment and a speed: first and last point, metres, metres a second and first catalog position.

    The segment is the latest catalog geometry of two or more whole points; the
    speed is the mean of the sensor's speeds above 0, read as km/h.
    """
    numbers = F.transform(F.split(F.trim("geometry"), r"\s+"), decimal_value)
    listed = catalog.select("arc_id", "pos", numbers.alias("p"))
    whole = (F.size("p") >= 4) & (F.size("p") % 2 == 0) & F.forall("p", lambda v: v.isNotNull())
    segments = listed.groupBy("arc_id").agg(F.min("pos").alias("pos"), F.max(F.when(whole, F.struct("pos", "p"))).alias("last"))

    def step(k: Column) -> Column:
        at = lambda i: F.get("p", 2 * k + i)
        return F.sqrt((at(2) - at(0)) ** 2 + (at(3) - at(1)) ** 2)

    length = F.aggregate(F.sequence(F.lit(0), (F.size("p") / 2).cast("int") - 2), F.lit(0.0), lambda sum, k: sum + step(k))
    speed = decimal_value("speed")
    speeds = readings.select("arc_id", speed.alias("v")).where("v > 0").groupBy("arc_id").agg((F.avg("v") / 3.6).alias("speed"))
    return segments.where("last IS NOT NULL").select("arc_id", "pos", F.col("last.p").alias("p")).select(
        "arc_id", "pos", F.get("p", F.lit(0)).alias("x"), F.get("p", F.lit(1)).alias("y"),
        F.element_at("p", -2).alias("end_x"), F.element_at("p", -1).alias("end_y"), length.alias("length"),
    ).join(speeds, "arc_id")


#: Links between sensors that one task holds, about.
LINKS_PER_TASK = 1_000_000


def travel_times(readings: DataFrame, catalog: DataFrame, start: str | None = None, link: float = 1000.0) -> DataFrame:
    """``(arc_id, travel_s)``: the least time in seconds from the sensor ``start`` (the catalog's first, if
    None) over the road network to every sensor that can be reached.

    A sensor leads to those whose first point lies at most ``link`` metres from its last
    one; the gap and the next segment are driven at the next one's speed. Times
    are passed on from the sensors that got a better one, until none does. Each turn is
    cut off by a checkpoint.
    """
    spark = readings.sparkSession
    checkpoint_dir(spark)
    roads = road_segments(readings, catalog).checkpoint()
    ends = roads.select("arc_id", F.col("end_x").alias("x"), F.col("end_y").alias("y"))
    starts = roads.select(F.col("arc_id").alias("to"), F.col("x").alias("to_x"), F.col("y").alias("to_y"), "length", "speed")
    links = within(ends, starts, link).where("arc_id != to")
    links = links.select("arc_id", "to", ((F.col("gap") + F.col("length")) / F.col("speed")).alias("s")).checkpoint()
    # Kept dealt by sensor, so that a turn moves only the sensors with a better time.
    links = links.repartition(max(spark.sparkContext.defaultParallelism, -(-links.count() // LINKS_PER_TASK)), "arc_id").persist()
    first = roads.where(F.col("arc_id") == start) if start is not None else roads.orderBy("pos").limit(1)
    best = first.select("arc_id", (F.col("length") / F.col("speed")).alias("travel_s"), F.lit(True).alias("better")).checkpoint()
    while best.where("better").limit(1).count():
        found = best.where("better").join(links, "arc_id").groupBy(F.col("to").alias("arc_id")).agg(F.min(F.col("travel_s") + F.col("s")).alias("found"))
        best = best.join(found, "arc_id", "full").select(
            "arc_id",
            F.least("travel_s", "found").alias("travel_s"),
            F.coalesce(F.col("found") < F.col("travel_s"), F.col("found").isNotNull()).alias("better"),
        ).checkpoint()
    links.unpersist()
    return best.select("arc_id", "travel_s")
