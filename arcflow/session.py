"""Session settings and the shared working folder.

Jobs write their results and intermediate tables under one shared folder, the
one the cluster names in ``spark.checkpoint.dir``. On a cluster that setting
must be present; only a local session without it gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "arcflow.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local temporary folder
    when the session is local and names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="arcflow-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their results: ``arcflow.output.dir`` if
    set, else ``arcflow`` inside the checkpoint folder."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    return posixpath.join(checkpoint_dir(spark).rstrip("/"), "arcflow")


def output_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(output_root(spark), *parts)


def new_run_id() -> str:
    """A run id that sorts by start time: ``20310320T101500123456-1a2b3c4d``."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def done_runs(spark: SparkSession, folder: str) -> list[str]:
    """The ``run=<id>`` sub-folders of ``folder`` whose writes all completed (their
    ``_DONE`` marker exists), oldest first."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    return sorted(
        st.getPath().toString()
        for st in fs.listStatus(base)
        if st.isDirectory()
        and st.getPath().getName().startswith("run=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_DONE"))
    )


def latest_run(spark: SparkSession, folder: str) -> str | None:
    """The newest of :func:`done_runs`, or None."""
    return max(done_runs(spark, folder), default=None)


def mark_done(spark: SparkSession, run_dir: str) -> None:
    """Writes the empty ``_DONE`` marker of a run folder."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(run_dir, "_DONE")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(path, False).close()


@contextmanager
def write_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for one write."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the jobs are designed for: adaptive execution with partition
    coalescing and skew handling, a fixed session time zone and a RocksDB
    state store for the streaming aggregates."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        # Running aggregates keep one state row per name (or day and name);
        # RocksDB keeps large state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def table_path(tables_dir: str, table: str) -> str:
    """Location of a stored table: ``<tables_dir>/<table>.parquet``."""
    return posixpath.join(tables_dir.rstrip("/"), f"{table}.parquet")
