"""Top-k rankings of the report.

``top_k`` sorts by the metric descending (nulls last) and the key ascending
in UTF-8 byte order, keeps k rows (planned as ``TakeOrderedAndProject``:
each task keeps its own k best, one task merges them) and numbers them 1..k.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arcflow.functions import decimal_comma_display, snapshot_timestamp
from arcflow.operators.aggregates import (
    AVG_DAILY_FLOW_SQL,
    DAILY_FLOW_SQL,
    MEAN_STATE_BY_MINUTE_SQL,
    TOTAL_FLOW_SQL,
    avg_daily_flow,
    daily_flow,
    mean_known_state,
    mean_state_by_minute,
    named,
    state_count_columns,
    total_flow,
    with_measures,
)
from arcflow.operators.sqltext import NAMED, int_sql, ts_sql
from arcflow.schema import DEFAULT_YEAR


def top_k(df: DataFrame, metric: str, key: str, k: int) -> DataFrame:
    """The k rows with the largest ``metric`` (nulls last), ties to the
    smaller ``key``, with ``rank`` 1..k first."""
    order = [F.desc_nulls_last(metric), F.asc(key)]
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[c for c in df.columns])


def _top_sql(inner: str, metric: str, key: str, cols: str, k: int) -> str:
    return (
        f"SELECT CAST(ROW_NUMBER() OVER (ORDER BY {metric} DESC NULLS LAST, {key}) AS INTEGER) AS rank, {cols} "
        f"FROM ({inner}) q ORDER BY {metric} DESC NULLS LAST, {key} LIMIT {k}"
    )


def top_total_flow(readings: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, name, total_flow)``: the k busiest names."""
    return top_k(total_flow(readings), "total_flow", "name", k)


TOP_TOTAL_FLOW_SQL = _top_sql(TOTAL_FLOW_SQL, "total_flow", "name", "name, total_flow", 10)


def top_avg_daily_flow(readings: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, name, avg_daily_flow, display)``; display is the value with
    two decimals and a decimal comma."""
    top = top_k(avg_daily_flow(readings), "avg_daily_flow", "name", k)
    return top.withColumn("display", decimal_comma_display("avg_daily_flow"))


TOP_AVG_DAILY_FLOW_SQL = (
    "SELECT rank, name, avg_daily_flow, replace(printf('%.2f', round(avg_daily_flow, 2)), '.', ',') AS display "
    f"FROM ({_top_sql(AVG_DAILY_FLOW_SQL, 'avg_daily_flow', 'name', 'name, avg_daily_flow', 10)}) t"
)


def name_profile(readings: DataFrame) -> DataFrame:
    """Per name: total flow, number of flows and the four state counts, in
    one aggregate."""
    rows = with_measures(named(readings))
    return rows.groupBy("name").agg(
        F.sum("flow_num").cast("bigint").alias("total_flow"),
        F.count("flow_num").alias("n_flows"),
        *state_count_columns(),
    )


def most_saturated(readings: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, name, n_unknown, n_fluid, n_dense, n_saturated,
    saturated_share)``: places to improve, by saturated readings; the share
    is of the known states 1-3, null when there are none."""
    counts = with_measures(named(readings)).groupBy("name").agg(*state_count_columns())
    known = F.col("n_fluid") + F.col("n_dense") + F.col("n_saturated")
    counts = counts.withColumn(
        "saturated_share", F.when(known > 0, F.col("n_saturated") / known)
    )
    return top_k(counts, "n_saturated", "name", k)


MOST_SATURATED_SQL = _top_sql(
    f"""SELECT name,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 0)::BIGINT AS n_unknown,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 1)::BIGINT AS n_fluid,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 2)::BIGINT AS n_dense,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 3)::BIGINT AS n_saturated,
      CASE WHEN COUNT(*) FILTER (WHERE {int_sql('state')} IN (1, 2, 3)) > 0
           THEN (COUNT(*) FILTER (WHERE {int_sql('state')} = 3))::DOUBLE
                / COUNT(*) FILTER (WHERE {int_sql('state')} IN (1, 2, 3)) END AS saturated_share
    FROM arc_readings WHERE {NAMED} GROUP BY name""",
    "n_saturated",
    "name",
    "name, n_unknown, n_fluid, n_dense, n_saturated, saturated_share",
    10,
)


def peak_minutes(readings: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, minute, mean_state)``: rush hour, the k minutes of the day
    with the highest mean known state."""
    return top_k(mean_state_by_minute(readings), "mean_state", "minute", k)


PEAK_MINUTES_SQL = _top_sql(MEAN_STATE_BY_MINUTE_SQL, "mean_state", "minute", "minute, mean_state", 10)


def busiest_state_profile(readings: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, name, total_flow, n_unknown, n_fluid, n_dense,
    n_saturated)``: the state mix of the k busiest names, to see whether high
    flow goes with saturation. One aggregate gives both the totals and the
    counts, so no join is needed."""
    profile = name_profile(readings).where(F.col("n_flows") > 0).drop("n_flows")
    return top_k(profile, "total_flow", "name", k)


BUSIEST_STATE_PROFILE_SQL = _top_sql(
    f"""SELECT name, SUM({int_sql('flow')})::BIGINT AS total_flow,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 0)::BIGINT AS n_unknown,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 1)::BIGINT AS n_fluid,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 2)::BIGINT AS n_dense,
      COUNT(*) FILTER (WHERE {int_sql('state')} = 3)::BIGINT AS n_saturated
    FROM arc_readings WHERE {NAMED} GROUP BY name HAVING COUNT({int_sql('flow')}) > 0""",
    "total_flow",
    "name",
    "name, total_flow, n_unknown, n_fluid, n_dense, n_saturated",
    10,
)


def _score(rows: DataFrame, metric: str) -> DataFrame:
    if metric == "flow":
        return rows.groupBy("name").agg(
            F.count("flow_num").alias("_n"), F.sum("flow_num").cast("double").alias("score")
        ).where(F.col("_n") > 0).drop("_n")
    if metric == "state":
        return rows.groupBy("name").agg(mean_known_state().alias("score"))
    raise ValueError("metric must be 'flow' or 'state'")


def latest_time(readings: DataFrame, year: int = DEFAULT_YEAR) -> datetime | None:
    """The latest valid collection time of the readings (one scalar)."""
    return readings.agg(F.max(snapshot_timestamp("day", "minute", year))).first()[0]


def slowest_at_instant(
    readings: DataFrame,
    at: datetime,
    tolerance: timedelta = timedelta(minutes=3),
    metric: str = "flow",
    k: int = 10,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """``(rank, name, score)`` at instant ``at``: each sensor's one latest
    reading in ``(at - tolerance, at]`` (largest state, then flow, wins a tie
    of times), then per name the summed flow or the mean known state."""
    ts = snapshot_timestamp("day", "minute", year)
    # The day texts the time window touches: a plain IN filter on ``day``
    # that reaches the scan (row-group statistics, or partitions of a table
    # stored by day) before any time is computed.
    first = (at - tolerance).date()
    days = sorted({(first + timedelta(days=i)).strftime("%m-%d") for i in range((at.date() - first).days + 1)})
    window = with_measures(readings.where(F.col("day").isin(days))).withColumn("_ts", ts).where(
        (F.col("_ts") > F.lit(at - tolerance)) & (F.col("_ts") <= F.lit(at))
    )
    latest = window.groupBy("arc_id").agg(
        F.max(F.struct("_ts", "state_num", "flow_num", "name")).alias("_r")
    )
    rows = named(latest.select(
        F.col("_r.name").alias("name"),
        F.col("_r.state_num").alias("state_num"),
        F.col("_r.flow_num").alias("flow_num"),
    ))
    return top_k(_score(rows, metric), "score", "name", k)


def slowest_at_instant_sql(at: datetime, tolerance: timedelta, metric: str, k: int, year: int) -> str:
    lo = (at - tolerance).strftime("%Y-%m-%d %H:%M:%S")
    hi = at.strftime("%Y-%m-%d %H:%M:%S")
    score = (
        "SUM(f)::DOUBLE" if metric == "flow"
        else "CASE WHEN COUNT(*) FILTER (WHERE s > 0) > 0 THEN SUM(s)::DOUBLE / COUNT(*) FILTER (WHERE s > 0) END"
    )
    having = "HAVING COUNT(f) > 0" if metric == "flow" else ""
    inner = f"""
WITH r AS (
  SELECT arc_id, name, {int_sql('state')} AS s, {int_sql('flow')} AS f, {ts_sql('day', 'minute', year)} AS ts
  FROM arc_readings
), w AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY arc_id ORDER BY ts DESC, s DESC NULLS LAST, f DESC NULLS LAST,
                                name DESC NULLS LAST) AS rn
  FROM r WHERE ts > TIMESTAMP '{lo}' AND ts <= TIMESTAMP '{hi}'
)
SELECT name, {score} AS score FROM w WHERE rn = 1 AND {NAMED} GROUP BY name {having}
"""
    return _top_sql(inner, "score", "name", "name, score", k)


def slowest_over_period(
    readings: DataFrame,
    first_day: str | None = None,
    last_day: str | None = None,
    metric: str = "flow",
    k: int = 10,
) -> DataFrame:
    """``(rank, name, score)`` over the days between ``first_day`` and
    ``last_day`` (``MM-dd`` texts, inclusive, compared as text; None leaves
    that end open): the mean daily flow, or the mean known state."""
    rows = readings
    if first_day is not None:
        rows = rows.where(F.col("day") >= first_day)
    if last_day is not None:
        rows = rows.where(F.col("day") <= last_day)
    if metric == "flow":
        scores = avg_daily_flow(rows).select("name", F.col("avg_daily_flow").alias("score"))
    elif metric == "state":
        scores = with_measures(named(rows)).groupBy("name").agg(mean_known_state().alias("score"))
    else:
        raise ValueError("metric must be 'flow' or 'state'")
    return top_k(scores, "score", "name", k)


def slowest_over_period_sql(first_day: str | None, last_day: str | None, metric: str, k: int) -> str:
    conds = [NAMED]
    if first_day is not None:
        conds.append(f"day >= '{first_day}'")
    if last_day is not None:
        conds.append(f"day <= '{last_day}'")
    where = " AND ".join(conds)
    if metric == "flow":
        inner = (
            f"SELECT name, AVG(d)::DOUBLE AS score FROM (SELECT day, name, SUM({int_sql('flow')}) AS d "
            f"FROM arc_readings WHERE {where} AND {int_sql('flow')} IS NOT NULL GROUP BY day, name) x GROUP BY name"
        )
    else:
        inner = (
            f"SELECT name, CASE WHEN COUNT(*) FILTER (WHERE {int_sql('state')} > 0) > 0 THEN "
            f"SUM({int_sql('state')})::DOUBLE / COUNT(*) FILTER (WHERE {int_sql('state')} > 0) END AS score "
            f"FROM arc_readings WHERE {where} GROUP BY name"
        )
    return _top_sql(inner, "score", "name", "name, score", k)


def daily_top_names(readings: DataFrame, k: int = 3) -> DataFrame:
    """``(day, rank, name, daily_flow)``: for every day text, its k busiest
    names. ``row_number() <= k`` lets Spark cut each day to k rows inside
    every task before the shuffle by day (a group limit), so a day holding
    many names never reaches one task whole."""
    daily = daily_flow(readings)
    w = Window.partitionBy("day").orderBy(F.desc("daily_flow"), F.asc("name"))
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "name", "daily_flow")


DAILY_TOP_NAMES_SQL = f"""
SELECT day, rank, name, daily_flow FROM (
  SELECT day, name, daily_flow,
         CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY daily_flow DESC, name) AS INTEGER) AS rank
  FROM ({DAILY_FLOW_SQL}) d) x
WHERE rank <= 3
"""


def working_days(year: int = DEFAULT_YEAR) -> Column:
    """Predicate on ``day``: the day text is a Monday to Friday of ``year``."""
    d = F.try_to_date(F.concat(F.lit(f"{year}-"), F.col("day")), "yyyy-MM-dd")
    return F.coalesce(F.dayofweek(d).between(2, 6), F.lit(False))


def mean_state_by_minute_over_period(readings: DataFrame, days=None, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(minute, mean_state)`` restricted to chosen days: a list of ``MM-dd``
    texts, or None for the working days (Monday to Friday) of ``year``."""
    pred = working_days(year) if days is None else F.col("day").isin(list(days))
    return mean_state_by_minute(readings, pred)


def mean_state_by_minute_over_period_sql(days=None, year: int = DEFAULT_YEAR) -> str:
    if days is None:
        cond = (
            f"isodow(TRY_CAST(('{year}-' || day) AS DATE)) BETWEEN 1 AND 5 "
            f"AND regexp_full_match(day, '[0-9]{{2}}-[0-9]{{2}}')"
        )
    else:
        cond = "day IN (" + ", ".join(f"'{d}'" for d in days) + ")"
    return MEAN_STATE_BY_MINUTE_SQL.replace("FROM arc_readings WHERE ", f"FROM arc_readings WHERE {cond} AND ", 1)


__all__ = [
    "top_k",
    "top_total_flow",
    "top_avg_daily_flow",
    "most_saturated",
    "peak_minutes",
    "busiest_state_profile",
    "slowest_at_instant",
    "slowest_over_period",
    "daily_top_names",
    "mean_state_by_minute_over_period",
    "latest_time",
]
