"""The traffic report: the busiest names, the busiest names on a mean day,
the most saturated places and the rush-hour minutes, with the comparisons
that go with them (silent sensors, the two directions of roads, the state mix
of the busiest names, agreement of totals and daily means).

The report is one long table ``(section, rank, label, value, display)`` so
that every section, however different, is one row per line of the report.
It is also written as tab-separated text.

All sections come from three summaries of the readings: one row per name
(flow total and state counts), one row per day and name (daily totals) and
one row per minute of the day (mean known state). The job stores the three
summaries, so the readings are scanned three times whatever the number of
sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions import decimal_comma_display, state_summary
from arcflow.operators import aggregates as agg
from arcflow.operators.rankings import name_profile, top_k
from arcflow.plans.jobs import _store, job_dir, readings
from arcflow.session import mark_done

REPORT_COLUMNS = ["section", "rank", "label", "value", "display"]


def name_summary(readings_df: DataFrame) -> DataFrame:
    """One row per name: ``total_flow`` (null without flows), ``n_flows``,
    the four state counts and ``n_known`` (states 1-3)."""
    return name_profile(readings_df).withColumn(
        "n_known", F.col("n_fluid") + F.col("n_dense") + F.col("n_saturated")
    )


def _section(df: DataFrame, name: str, label, value, display=None) -> DataFrame:
    v = F.col(value) if isinstance(value, str) else value
    shown = display if display is not None else v.cast("string")
    return df.select(
        F.lit(name).alias("section"),
        F.col("rank").cast("int").alias("rank"),
        (F.col(label) if isinstance(label, str) else label).alias("label"),
        v.cast("double").alias("value"),
        shown.alias("display"),
    )


def _one_line(df: DataFrame, name: str, label: str, value, display) -> DataFrame:
    return df.select(
        F.lit(name).alias("section"),
        F.lit(1).alias("rank"),
        F.lit(label).alias("label"),
        value.cast("double").alias("value"),
        display.alias("display"),
    )


def report_from_summaries(per_name: DataFrame, daily: DataFrame, per_minute: DataFrame, k: int = 10) -> DataFrame:
    """The report's sections from the three summaries (see
    :func:`name_summary`, :func:`arcflow.operators.aggregates.daily_flow`,
    :func:`arcflow.operators.aggregates.mean_state_by_minute`)."""
    flowing = per_name.where(F.col("n_flows") > 0)
    busiest = _section(
        top_k(flowing.select("name", "total_flow"), "total_flow", "name", k),
        "busiest_total_flow", "name", "total_flow",
    )
    means = agg.mean_of_daily(daily)
    mean_day = _section(
        top_k(means, "avg_daily_flow", "name", k),
        "busiest_mean_day", "name", "avg_daily_flow", decimal_comma_display("avg_daily_flow"),
    )
    share = F.when(F.col("n_known") > 0, F.col("n_saturated") / F.col("n_known"))
    saturated = _section(
        top_k(per_name.select("name", "n_saturated", share.alias("saturated_share")), "n_saturated", "name", k),
        "most_saturated",
        "name",
        "n_saturated",
        F.concat_ws(
            " / ",
            F.concat(F.lit("saturated "), F.col("n_saturated").cast("string")),
            F.concat(F.lit("share "), decimal_comma_display(F.col("saturated_share") * 100), F.lit(" %")),
        ),
    )
    peaks = _section(
        top_k(per_minute, "mean_state", "minute", k),
        "rush_hour_minutes", "minute", "mean_state", decimal_comma_display("mean_state"),
    )
    mix = top_k(
        flowing.select("name", "total_flow", "n_unknown", "n_fluid", "n_dense", "n_saturated"),
        "total_flow", "name", k,
    )
    profile = _section(
        mix, "busiest_state_mix", "name", "n_saturated",
        state_summary("n_unknown", "n_fluid", "n_dense", "n_saturated"),
    )
    roads = per_name.where(F.col("name").contains("->")).select(
        F.regexp_replace(F.substring_index("name", "->", 1), r"^\s+|\s+$", "").alias("road"),
        F.coalesce("total_flow", F.lit(0)).alias("total_flow"),
    ).groupBy("road").agg(
        F.count(F.lit(1)).alias("_n"), F.min("total_flow").alias("low_flow"), F.max("total_flow").alias("high_flow")
    ).where((F.col("_n") == 2) & (F.col("high_flow") != 0))
    roads = roads.withColumn("ratio", F.col("low_flow") / F.col("high_flow")).withColumn("_imb", 1 - F.col("ratio"))
    directions = _section(
        top_k(roads.select("road", "low_flow", "high_flow", "ratio", "_imb"), "_imb", "road", k),
        "unbalanced_roads", "road", "ratio",
        F.concat(F.col("low_flow").cast("string"), F.lit(" / "), F.col("high_flow").cast("string")),
    )
    zero = (F.col("n_flows") > 0) & (F.col("total_flow") == 0)
    counts = per_name.agg(
        F.count(F.lit(1)).alias("n_names"),
        F.count_if(zero).alias("n_zero"),
        F.count_if(zero & (F.col("n_known") == 0)).alias("n_silent"),
    )
    summary = _one_line(
        counts, "zero_flow_names", "names with zero total flow", F.col("n_zero"),
        F.format_string("%d of %d names; %d never report a known state", "n_zero", "n_names", "n_silent"),
    )
    per_name_daily = daily.groupBy("name").agg(
        F.sum("daily_flow").cast("double").alias("t"), F.avg("daily_flow").alias("m")
    )
    agreement = per_name_daily.agg(
        F.count(F.lit(1)).alias("n_names"),
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.var_pop("t") > 0) & (F.var_pop("m") > 0), F.corr("t", "m")
        ).alias("correlation"),
    )
    consistency = _one_line(
        agreement, "flow_consistency", "correlation of total and mean daily flow",
        F.col("correlation"), F.format_string("%d names", "n_names"),
    )
    parts = [busiest, mean_day, saturated, peaks, profile, directions, summary, consistency]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def traffic_report(readings_df: DataFrame, k: int = 10) -> DataFrame:
    """All sections of the report as one DataFrame, from the readings."""
    return report_from_summaries(
        name_summary(readings_df), agg.daily_flow(readings_df), agg.mean_state_by_minute(readings_df), k
    )


def traffic_report_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stores the three summaries, builds the report from them, stores it and
    writes it as tab-separated text."""
    out = job_dir(spark, "traffic_report", tables_dir, out)
    r = readings(spark, tables_dir)
    per_name = _store(name_summary(r), f"{out}/summary_name")
    daily = _store(agg.daily_flow(r), f"{out}/summary_daily")
    per_minute = _store(agg.mean_state_by_minute(r), f"{out}/summary_minute")
    report = _store(report_from_summaries(per_name, daily, per_minute), f"{out}/table")
    lines = report.select(
        F.concat_ws("\t", "section", F.col("rank").cast("string"), "label", F.coalesce("display", F.lit(""))).alias("value"),
        "section", "rank",
    )
    lines.orderBy("section", "rank").select("value").coalesce(1).write.text(f"{out}/text")
    mark_done(spark, out)
    return report
