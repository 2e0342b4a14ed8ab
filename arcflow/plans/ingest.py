"""Snapshot ingest: landed XML files and the catalog to twelve-field
readings, the typed readings table, and a re-runnable incremental append.

Each file body is parsed once: the parsed elements, with each file's status,
are stored as a table in the job's folder, and the readings, the broken-file
report and the unknown-id report are all read from it.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcflow.functions import file_time_keys, int32_value, snapshot_timestamp
from arcflow.operators import quality as qual
from arcflow.operators.catalog import unknown_arc_ids
from arcflow.operators.files import arcs_to_readings
from arcflow.operators.joins import catalog_names
from arcflow.plans.jobs import _store, catalog, feed, job_dir, job_home, readings
from arcflow.session import checkpoint_dir, mark_done, write_settings
from arcflow.schema import DEFAULT_PREFIX, DEFAULT_YEAR
from arcflow.sinks import csv_compaction_sink
from arcflow.sources import gml_catalog_scan, read_landing_folder, read_readings, scan_snapshots, snapshot_files


def convert_landed_files(
    files: DataFrame, catalog_df: DataFrame, out: str, prefix: str = DEFAULT_PREFIX
) -> dict[str, DataFrame]:
    """Converts landed files into readings under ``out``:

    * ``scan``         parsed elements and file status (Parquet)
    * ``bad_files``    ``(file_name, reason)`` of files that gave no readings
    * ``unknown_ids``  ``(file_name, pos, arc_id)`` of elements set aside
    * ``csv``          the readings as headerless twelve-field CSV

    and returns those tables, ``readings`` read back from the CSV by
    position."""
    spark = files.sparkSession
    scan = _store(scan_snapshots(snapshot_files(files, prefix)), f"{out}/scan")
    bad = _store(
        scan.where(F.col("reason").isNotNull()).select("file_name", "reason").dropDuplicates(["file_name"]),
        f"{out}/bad_files",
    )
    arcs = scan.where(F.col("pos").isNotNull()).drop("reason")
    unknown = _store(unknown_arc_ids(arcs, catalog_df), f"{out}/unknown_ids")
    csv_compaction_sink(arcs_to_readings(arcs, catalog_names(catalog_df)), f"{out}/csv")
    return {
        "readings": read_readings(spark, f"{out}/csv", fmt="csv"),
        "bad_files": bad,
        "unknown_ids": unknown,
    }


def landing_folder_to_readings(
    spark: SparkSession,
    folder: str,
    catalog_document: str,
    out: str,
    prefix: str = DEFAULT_PREFIX,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """From a folder of snapshot files and the catalog's GML document to typed
    readings ``(file_name, pos, arc_id, name, state, flow, snapshot_ts)``, one
    per sensor element with a known id.

    Stored under ``out``: ``readings``; ``bad_files`` with each file that gave
    none and why, files of zero bytes and undecodable ones included; and
    ``unknown_ids``, the elements set aside."""
    entries = _store(gml_catalog_scan(spark, catalog_document), f"{out}/catalog")
    scan = _store(scan_snapshots(read_landing_folder(spark, folder, prefix)), f"{out}/scan")
    _store(scan.where(F.col("reason").isNotNull()).select("file_name", "reason"), f"{out}/bad_files")
    arcs = scan.where(F.col("pos").isNotNull()).drop("reason")
    _store(unknown_arc_ids(arcs, entries), f"{out}/unknown_ids")
    day, minute = file_time_keys("file_name")
    readings_df = arcs.withColumnRenamed("ident", "arc_id").join(catalog_names(entries), "arc_id").select(
        "file_name",
        "pos",
        "arc_id",
        "name",
        int32_value("etat").alias("state"),
        int32_value("debit").alias("flow"),
        snapshot_timestamp(day, minute, year).alias("snapshot_ts"),
    )
    result = _store(readings_df, f"{out}/readings")
    mark_done(spark, out)
    return result


def snapshot_conversion_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Landed snapshot files and the catalog to twelve-field readings; broken
    files and unknown ids are reported beside the CSV output."""
    out = job_dir(spark, "snapshot_conversion", tables_dir, out)
    result = convert_landed_files(feed(spark, tables_dir), catalog(spark, tables_dir), out)["readings"]
    mark_done(spark, out)
    return result


#: Files of different days that a task writes at the same time. Only rows of further days
#: are sorted by day first, which takes memory for all of them.
OPEN_DAYS = 64


def build_readings_table(readings_df: DataFrame, out: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stores the readings as a typed table partitioned by day under
    ``out/table``, and rows whose state or flow text is present but not a
    number, with their original text, under ``out/quarantine``."""
    spark = readings_df.sparkSession
    typed = qual.typed_readings(readings_df, year)
    with write_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_DAYS)}):
        typed.write.partitionBy("day").parquet(f"{out}/table")
    qual.unparsable_measures(readings_df).write.parquet(f"{out}/quarantine")
    return read_typed_readings(spark, f"{out}/table")


TYPED_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("arc_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("op_state", T.StringType()),
        T.StructField("op_state_updated", T.StringType()),
        T.StructField("flow", T.IntegerType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("flow_smoothed", T.DoubleType()),
        T.StructField("rate_smoothed", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("day", T.StringType()),
        T.StructField("minute", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
    ]
)


def read_typed_readings(spark: SparkSession, path: str) -> DataFrame:
    """The typed readings table written by :func:`build_readings_table`. Every
    operator accepts it in place of the text readings (a whole number parses
    to itself), and filters on ``day`` then prune partitions."""
    stored = spark.read.schema(TYPED_READINGS_SCHEMA).parquet(path)
    # An empty day is stored as the null partition; days are never null, so
    # a null read back is the empty day.
    day = F.coalesce(F.col("day"), F.lit(""))
    return stored.select(*[day.alias("day") if c == "day" else F.col(c) for c in TYPED_READINGS_SCHEMA.fieldNames()])


def readings_table_build_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = job_dir(spark, "readings_table", tables_dir, out)
    result = build_readings_table(readings(spark, tables_dir), out, DEFAULT_YEAR)
    mark_done(spark, out)
    return result


# -- re-runnable incremental append -------------------------------------------------

_LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_runs(spark: SparkSession, target: str) -> list[str]:
    """Ids of the runs whose ledger entry is complete: folders
    ``_ledger/run_id=<id>`` holding a ``_DONE`` marker."""
    base, fs = _fs(spark, posixpath.join(target, "_ledger"))
    if not fs.exists(base):
        return []
    runs = []
    for st in fs.listStatus(base):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("run_id=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_DONE")
        ):
            runs.append(name[len("run_id="):])
    return sorted(runs)


def _ledger(spark: SparkSession, target: str) -> DataFrame:
    """``(file_name)`` of every file a committed run took in."""
    runs = committed_runs(spark, target)
    if not runs:
        return spark.createDataFrame([], _LEDGER_SCHEMA)
    paths = [posixpath.join(target, "_ledger", f"run_id={r}") for r in runs]
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """The committed rows of an incrementally built table: rows of runs that
    completed their ledger entry. Rows of a run stopped before that are never
    read."""
    from arcflow.schema import READINGS_TEXT_SCHEMA

    runs = committed_runs(spark, target)
    if not runs:
        return spark.createDataFrame([], READINGS_TEXT_SCHEMA)
    paths = [posixpath.join(target, "data", f"run_id={r}") for r in runs]
    return spark.read.schema(READINGS_TEXT_SCHEMA).parquet(*paths)


def append_new_snapshots(
    files: DataFrame, catalog_df: DataFrame, target: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Appends the readings of snapshot files not yet taken in to the table at
    ``target`` and returns the table's committed rows.

    A run (1) fixes the set of new file names by checkpointing it, (2) writes
    their rows into a folder of its own, ``data/run_id=<id>``, (3) records the
    file names in ``_ledger/run_id=<id>`` and (4) only then creates that
    ledger folder's ``_DONE`` marker, a single step that commits the run. A
    run stopped before (4) leaves rows that no reader sees and files that the
    next run takes in again; a repeated run finds nothing new. A run whose
    data write fails removes its own run folder before it stops."""
    spark = files.sparkSession
    checkpoint_dir(spark)
    taken = _ledger(spark, target).select("file_name")
    snapshots = snapshot_files(files, prefix)
    names = snapshots.select("file_name").join(taken, "file_name", "left_anti")
    names = names.checkpoint(eager=True)
    if names.limit(1).count() == 0:
        return read_appended(spark, target)
    pending = snapshots.join(names, "file_name", "left_semi").select("file_name", "body")
    run_id = uuid.uuid4().hex
    arcs = scan_snapshots(pending).where(F.col("pos").isNotNull())
    rows = arcs_to_readings(arcs, catalog_names(catalog_df))
    run_data = posixpath.join(target, "data", f"run_id={run_id}")
    try:
        rows.write.parquet(run_data)
    except BaseException:
        # This run's own folder: remove what it wrote before failing.
        _remove_own(spark, run_data)
        raise
    ledger = posixpath.join(target, "_ledger", f"run_id={run_id}")
    names.write.parquet(ledger)
    # The marker is one file created in one step: the run counts from here.
    mark_done(spark, ledger)
    return read_appended(spark, target)


def _remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this run created (never one it was given)."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def incremental_snapshot_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the incremental append over the landed files into this input
    folder's target table; any number of runs leaves one copy per file."""
    target = job_home(spark, "incremental_append", tables_dir)
    return append_new_snapshots(feed(spark, tables_dir), catalog(spark, tables_dir), target)
