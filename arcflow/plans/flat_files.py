"""The main analyses, run from flat readings files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions import int32_value
from arcflow.operators import aggregates as agg
from arcflow.plans.jobs import _store, job_dir
from arcflow.session import mark_done, table_path
from arcflow.sinks import tsv_result_sink
from arcflow.sources.readings import parse_flat_lines


def flat_file_results(lines: DataFrame, out: str) -> DataFrame:
    """``(analysis, key, measure, value)``: total flow and mean daily flow per
    name, state counts per name, and mean state per minute of the day. Every
    line (column ``line``) counts that has the fields of an analysis, however
    short it is. Each analysis also writes its ``key<TAB>value`` lines under
    ``out``."""
    fields = parse_flat_lines(lines).select("name", "state", "flow", "day", "minute")
    rows = _store(fields, f"{out}/fields")
    analyses = {
        "total_flow": ("name", agg.total_flow(rows), ["total_flow"]),
        "avg_daily_flow": ("name", agg.avg_daily_flow(rows.where("day IS NOT NULL")), ["avg_daily_flow"]),
        "state_counts": (
            "name",
            agg.state_counts(rows.where(int32_value("state").isNotNull())),
            ["n_unknown", "n_fluid", "n_dense", "n_saturated"],
        ),
        "mean_state_by_minute": ("minute", agg.mean_state_by_minute(rows), ["mean_state"]),
    }
    results = []
    for analysis, (key, result, measures) in analyses.items():
        result = _store(result, f"{out}/{analysis}/table")
        shown = "summary" if analysis == "state_counts" else F.coalesce(F.col(measures[0]).cast("string"), F.lit("NaN"))
        tsv_result_sink(result, key, shown, f"{out}/{analysis}/tsv")
        named = [
            F.struct(F.lit(m if len(measures) > 1 else analysis).alias("measure"), F.col(m).cast("double").alias("value"))
            for m in measures
        ]
        results.append(
            result.select(F.lit(analysis).alias("analysis"), F.col(key).alias("key"), F.inline(F.array(*named)))
        )
    return reduce(DataFrame.unionByName, results)


def flat_file_results_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = job_dir(spark, "flat_file_results", tables_dir, out)
    result = flat_file_results(spark.read.parquet(table_path(tables_dir, "flat_lines")).select("line"), out)
    mark_done(spark, out)
    return result
