"""End-to-end batch jobs over a folder of stored tables.

Each job takes a Spark session and the folder that holds the tables
(``<folder>/<table>.parquet``), runs one analysis and returns its result as a
DataFrame. Jobs that produce files write them into a new run folder,
``<output root>/<job>/<input digest>/run=<id>`` (see :mod:`arcflow.session`),
and mark it done at the end: the newest done run is the job's current output
and replaces earlier runs for every reader (:func:`current_output`), while
nothing an earlier run wrote is removed. ``out`` names the run folder
explicitly. The returned DataFrame reads the written result back, so the
analysis runs once.
"""

from __future__ import annotations

import hashlib
import posixpath
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions import day_name_key
from arcflow.operators import aggregates as agg
from arcflow.operators import behaviour, network, profiles, series, zones
from arcflow.operators import catalog as cat
from arcflow.operators import coverage as cov
from arcflow.operators import files as fil
from arcflow.operators import quality as qual
from arcflow.operators import rankings as rank
from arcflow.operators.indexing import number_sorted
from arcflow.schema import DEFAULT_PREFIX, DEFAULT_YEAR
from arcflow.session import latest_run, mark_done, new_run_id, output_path, table_path
from arcflow.sinks import csv_compaction_sink, daily_result_scan, tsv_result_sink, write_single_text_file
from arcflow.sources import read_catalog, read_feed_files, read_pairs, read_readings


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_readings(spark, table_path(tables_dir, "arc_readings"))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_catalog(spark, table_path(tables_dir, "arc_catalog"))


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_files(spark, table_path(tables_dir, "feed_files"))


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_pairs(spark, table_path(tables_dir, "direction_pairs"))


def job_home(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Folder holding the runs of one job for one input folder."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, job, digest)


def job_dir(spark: SparkSession, job: str, tables_dir: str, out: str | None = None) -> str:
    """The run folder for one run of a job: ``out`` if given, else a new
    ``run=<id>`` folder under :func:`job_home`."""
    return out or posixpath.join(job_home(spark, job, tables_dir), f"run={new_run_id()}")


def current_output(spark: SparkSession, job: str, tables_dir: str) -> str | None:
    """The newest completed run folder of a job for an input folder."""
    return latest_run(spark, job_home(spark, job, tables_dir))


def _store(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` (a new folder) and returns the
    stored table, which cuts the lineage for later steps."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns)


# -- the core analyses, with the result files they print ------------------------


def total_flow_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Total flow per name; also writes ``name<TAB>total`` lines in byte
    order of the name."""
    out = job_dir(spark, "total_flow", tables_dir, out)
    result = _store(agg.total_flow(readings(spark, tables_dir)), f"{out}/table")
    tsv_result_sink(result, "name", "total_flow", f"{out}/tsv")
    mark_done(spark, out)
    return result


def daily_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow total per day text and name."""
    return agg.daily_flow(readings(spark, tables_dir))


def avg_daily_flow_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Mean daily flow per name in two stages: the daily totals are stored
    as ``day|name<TAB>total`` lines, read back, averaged per name and written
    as ``name<TAB>mean`` lines into a separate output."""
    out = job_dir(spark, "avg_daily_flow", tables_dir, out)
    daily = agg.daily_flow(readings(spark, tables_dir))
    tsv_result_sink(daily, day_name_key("day", "name"), "daily_flow", f"{out}/daily")
    means = _store(agg.mean_of_daily(daily_result_scan(spark, f"{out}/daily")), f"{out}/table")
    tsv_result_sink(means, "name", "avg_daily_flow", f"{out}/final")
    mark_done(spark, out)
    return means


def state_counts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """State counts per name with their summary; also writes
    ``name<TAB>summary`` lines."""
    out = job_dir(spark, "state_counts", tables_dir, out)
    result = _store(agg.state_counts(readings(spark, tables_dir)), f"{out}/table")
    tsv_result_sink(result, "name", "summary", f"{out}/tsv")
    mark_done(spark, out)
    return result


def mean_state_by_minute_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Mean known state per minute of the day; also writes
    ``minute<TAB>mean`` lines with ``NaN`` where no state is known."""
    out = job_dir(spark, "mean_state_by_minute", tables_dir, out)
    result = _store(agg.mean_state_by_minute(readings(spark, tables_dir)), f"{out}/table")
    shown = F.coalesce(F.col("mean_state").cast("string"), F.lit("NaN"))
    tsv_result_sink(result, "minute", shown, f"{out}/tsv")
    mark_done(spark, out)
    return result


def total_flow_tsv_lines_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """``(line_no, line)``: the exact lines of the total-flow result file,
    numbered in byte order of the name; also writes them as one text file."""
    out = job_dir(spark, "total_flow_tsv_lines", tables_dir, out)
    totals = agg.total_flow(readings(spark, tables_dir))
    lines = totals.select(
        "name", F.concat(F.col("name"), F.lit("\t"), F.col("total_flow").cast("string")).alias("line")
    )
    numbered = number_sorted(lines, [F.col("name")], "line_no", start=1)
    result = _store(numbered.select(F.col("line_no").cast("int").alias("line_no"), "line"), f"{out}/table")
    write_single_text_file(result.withColumnRenamed("line", "value"), "line_no", f"{out}/text")
    mark_done(spark, out)
    return result


def state_summary_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.state_summary_text(readings(spark, tables_dir))


# -- more per-name and data-set analyses ------------------------------------------


def inactive_sensors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.inactive_sensors(readings(spark, tables_dir))


def state_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.state_totals(readings(spark, tables_dir))


def shared_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.shared_names(readings(spark, tables_dir))


def mean_state_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.mean_state_by_name(readings(spark, tables_dir))


def dataset_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.dataset_coverage(readings(spark, tables_dir))


def daily_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.daily_coverage(readings(spark, tables_dir))


def collection_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cov.collection_gaps(readings(spark, tables_dir))


def flow_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.flow_consistency(readings(spark, tables_dir))


def direction_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.direction_balance(readings(spark, tables_dir))


def direction_balance_listed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.direction_balance_listed(readings(spark, tables_dir), pairs(spark, tables_dir))


def busiest_state_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.busiest_state_profile(readings(spark, tables_dir))


def deduplicated_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.deduplicated_readings(readings(spark, tables_dir))


def repeated_snapshot_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.repeated_snapshot_rows(readings(spark, tables_dir))


def typed_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.typed_measures(readings(spark, tables_dir))


def required_fields_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qual.required_fields_filter(readings(spark, tables_dir))


def invalid_readings_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Unusable readings with their first reason, written to a quarantine
    table."""
    out = job_dir(spark, "invalid_readings", tables_dir, out)
    result = _store(qual.invalid_readings(readings(spark, tables_dir)), f"{out}/quarantine")
    mark_done(spark, out)
    return result


def approx_distinct_arcs_per_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_distinct_arcs_per_name(readings(spark, tables_dir))


def approx_flow_percentiles_by_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agg.approx_flow_percentiles_by_name(readings(spark, tables_dir))


# -- rankings ---------------------------------------------------------------------


def top_total_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.top_total_flow(readings(spark, tables_dir))


def top_avg_daily_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.top_avg_daily_flow(readings(spark, tables_dir))


def most_saturated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.most_saturated(readings(spark, tables_dir))


def peak_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.peak_minutes(readings(spark, tables_dir))


def daily_top_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank.daily_top_names(readings(spark, tables_dir))


def slowest_at_instant_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest names at the latest collection time of the readings, from
    each sensor's reading within the 3 minutes before it."""
    r = readings(spark, tables_dir)
    at = rank.latest_time(r, DEFAULT_YEAR)
    if at is None:
        return rank.slowest_at_instant(r.limit(0), datetime(1970, 1, 1))
    return rank.slowest_at_instant(r, at, timedelta(minutes=3), "flow", 10, DEFAULT_YEAR)


def slowest_over_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest names on a mean day over the whole collection."""
    return rank.slowest_over_period(readings(spark, tables_dir))


def mean_state_by_minute_over_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day congestion profile of the working days."""
    return rank.mean_state_by_minute_over_period(readings(spark, tables_dir), None, DEFAULT_YEAR)


# -- catalog ----------------------------------------------------------------------


def catalog_last_wins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_last_wins(catalog(spark, tables_dir))


def catalog_name_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_name_changes(catalog(spark, tables_dir))


def suspect_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.suspect_names(catalog(spark, tables_dir))


def silent_catalog_arcs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.silent_catalog_arcs(catalog(spark, tables_dir), readings(spark, tables_dir))


# -- landed snapshot files --------------------------------------------------------


def snapshot_discovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fil.snapshot_discovery(feed(spark, tables_dir), DEFAULT_PREFIX)


def snapshot_time_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fil.snapshot_time_keys(feed(spark, tables_dir), DEFAULT_PREFIX, DEFAULT_YEAR)


def xml_snapshot_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fil.xml_snapshot_scan(feed(spark, tables_dir), DEFAULT_PREFIX)


def bad_snapshot_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fil.bad_snapshot_report(feed(spark, tables_dir), DEFAULT_PREFIX)


def unknown_arc_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    arcs = fil.xml_snapshot_scan(feed(spark, tables_dir), DEFAULT_PREFIX)
    return cat.unknown_arc_ids(arcs, catalog(spark, tables_dir))


def feed_attribute_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fil.feed_attribute_gaps(feed(spark, tables_dir), DEFAULT_PREFIX)


def duplicate_snapshot_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fil.duplicate_snapshot_files(feed(spark, tables_dir), DEFAULT_PREFIX)


def late_snapshot_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fil.late_snapshot_files(feed(spark, tables_dir), 600, DEFAULT_PREFIX, DEFAULT_YEAR)


def snapshot_union_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings plus the readings converted from the landed files."""
    converted = fil.convert_snapshots(feed(spark, tables_dir), catalog(spark, tables_dir), DEFAULT_PREFIX)
    return fil.snapshot_union(readings(spark, tables_dir), converted)


def csv_compaction_roundtrip_job(
    spark: SparkSession, tables_dir: str, out: str | None = None
) -> DataFrame:
    """Compacts the readings into a few headerless CSV files and reads
    them back by position."""
    out = job_dir(spark, "csv_compaction", tables_dir, out)
    csv_compaction_sink(readings(spark, tables_dir), f"{out}/csv")
    mark_done(spark, out)
    return read_readings(spark, f"{out}/csv", fmt="csv")


# -- sensor behaviour -------------------------------------------------------------


def sensor_uptime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.sensor_uptime(readings(spark, tables_dir))


def hourly_flow_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.hourly_flow_profile(readings(spark, tables_dir))


def state_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.state_transitions(readings(spark, tables_dir))


def congestion_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.congestion_episodes(readings(spark, tables_dir))


def exceptional_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.exceptional_traffic(readings(spark, tables_dir))


def three_minute_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.three_minute_series(readings(spark, tables_dir))


def zone_congestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    entries = spark.read.parquet(table_path(tables_dir, "arc_catalog")).select("arc_id", "pos", "geometry")
    return zones.zone_congestion(readings(spark, tables_dir), entries)


def short_row_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = spark.read.parquet(table_path(tables_dir, "flat_lines")).select("line_id", "line")
    return qual.short_row_filter(lines)


def daily_state_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.daily_state_mix(readings(spark, tables_dir))


def stuck_sensors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.stuck_sensors(readings(spark, tables_dir))


# -- series, network and groups of sensors ------------------------------------------


def _geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "arc_catalog")).select("arc_id", "pos", "geometry")


def gap_filled_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.gap_filled_series(readings(spark, tables_dir))


def flow_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.flow_forecast(readings(spark, tables_dir), feed(spark, tables_dir))


def congestion_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.congestion_spread(readings(spark, tables_dir), _geometries(spark, tables_dir))


def travel_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.travel_times(readings(spark, tables_dir), _geometries(spark, tables_dir))


def sensor_profile_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.sensor_profile_groups(readings(spark, tables_dir))
