"""Traffic by place on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.functions import int32_value

_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_START = rf"^\s*({_DECIMAL})\s+({_DECIMAL})(?:\s|$)"


def sensor_places(catalog: DataFrame) -> DataFrame:
    """``(arc_id, x, y)``: the first point of each sensor's geometry, from its
    latest catalog entry whose geometry starts with two decimal numbers."""
    x, y = (F.regexp_extract("geometry", _START, k).try_cast("double") for k in (1, 2))
    points = catalog.select("arc_id", "pos", x.alias("x"), y.alias("y")).where("x IS NOT NULL AND y IS NOT NULL")
    last = points.groupBy("arc_id").agg(F.max(F.struct("pos", "x", "y")).alias("p"))
    return last.select("arc_id", "p.x", "p.y")


def zone_congestion(readings: DataFrame, catalog: DataFrame, side: float = 1000.0) -> DataFrame:
    """``(zone_x, zone_y, n_arcs, total_flow, mean_state)`` per square of the
    map with sides of ``side`` units: its sensors with readings, their flow and
    their mean known state. Readings are summed per sensor before they meet the
    map, so a busy zone is never gathered in one task."""
    state = int32_value("state")
    per_arc = readings.groupBy("arc_id").agg(
        F.sum(int32_value("flow")).alias("flow"), F.sum(state).alias("states"), F.count_if(state > 0).alias("n_known")
    )
    zones = sensor_places(catalog).select(
        "arc_id", *[F.floor(F.col(c) / side).cast("bigint").alias(f"zone_{c}") for c in ("x", "y")]
    )
    return per_arc.join(zones, "arc_id").groupBy("zone_x", "zone_y").agg(
        F.count(F.lit(1)).alias("n_arcs"),
        F.sum("flow").cast("bigint").alias("total_flow"),
        F.try_divide(F.sum("states"), F.sum("n_known")).cast("double").alias("mean_state"),
    )


ZONE_CONGESTION_SQL = r"""
WITH p AS (
  SELECT arc_id, arg_max(regexp_extract(geometry, '^\s*([-+.0-9]+)', 1)::DOUBLE, pos) AS x,
         arg_max(regexp_extract(geometry, '^\s*[-+.0-9]+\s+([-+.0-9]+)', 1)::DOUBLE, pos) AS y
  FROM arc_catalog WHERE regexp_matches(geometry, '^\s*[-+]?[0-9]+\.?[0-9]*\s+[-+]?[0-9]+\.?[0-9]*(\s|$)')
  GROUP BY arc_id
), r AS (
  SELECT arc_id, TRY_CAST(CASE WHEN regexp_full_match(trim(flow), '[-+]?[0-9]+') THEN trim(flow) END AS INTEGER) AS flow,
         TRY_CAST(CASE WHEN regexp_full_match(trim(state), '[-+]?[0-9]+') THEN trim(state) END AS INTEGER) AS state
  FROM arc_readings
)
SELECT floor(x / 1000)::BIGINT AS zone_x, floor(y / 1000)::BIGINT AS zone_y, COUNT(DISTINCT arc_id)::BIGINT AS n_arcs,
       SUM(flow)::BIGINT AS total_flow, SUM(state)::DOUBLE / nullif(COUNT(*) FILTER (WHERE state > 0), 0) AS mean_state
FROM r JOIN p USING (arc_id) GROUP BY ALL
"""
