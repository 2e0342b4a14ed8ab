"""Text interchange formats.

Result files hold one ``key<TAB>value`` line per group in ascending byte
order of the key. They are written from a range-partitioned sort, so part
files taken in name order give the lines in key order, and no single task
receives every line.

Writers refuse to write into an existing folder unless the caller asks for
another save mode: jobs write each run into a new folder, so nothing an
earlier run left is ever removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcflow.functions import one_line, split_day_name_key
from arcflow.sources.readings import CSV_OPTIONS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tsv_result_sink(df: DataFrame, key, value, path: str, mode: str = "errorifexists") -> None:
    """Writes ``key<TAB>value`` lines in ascending byte order of the key at
    ``path``."""
    k, v = _col(key), _col(value)
    lines = df.select(k.alias("_k"), F.concat(k, F.lit("\t"), v.cast("string")).alias("value"))
    lines.orderBy("_k").select("value").write.mode(mode).text(path)


def write_single_text_file(lines: DataFrame, order_col: str, path: str, mode: str = "errorifexists") -> None:
    """Writes the ``value`` column of ``lines`` in ``order_col`` order as one
    text file. Use only for result-sized data."""
    lines.repartition(1).sortWithinPartitions(order_col).select("value").write.mode(mode).text(path)


def daily_result_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reads stored ``day|name<TAB>total`` lines back as
    ``(day, name, daily_flow)``. The total never holds a tab, so a line
    splits at its last tab. Days and names come back unchanged, null ones and
    those with bars or line breaks included."""
    raw = spark.read.option("lineSep", "\n").text(path)
    total = F.substring_index("value", "\t", -1)
    key = F.left("value", F.length("value") - F.length(total) - 1)
    day, name = split_day_name_key(key)
    return raw.select(day.alias("day"), name.alias("name"), total.cast("bigint").alias("daily_flow"))


#: Size of a compacted file that is aimed at, before it is written as text.
FILE_BYTES = 256 * 1024 * 1024
#: Length of a reading's line, about.
LINE_BYTES = 80


def csv_compaction_sink(readings: DataFrame, path: str, file_bytes: int = FILE_BYTES, mode: str = "errorifexists") -> None:
    """Compacts readings into headerless twelve-field CSV files of about
    ``file_bytes`` at ``path``: a small table gives one file, a large one as many as
    its size asks for. The rows are written where they are read, without a shuffle.
    Every value survives a read with :func:`arcflow.sources.read_readings`
    unchanged. Line breaks are escaped, so that large files can be read in parts."""
    per_file = max(1, file_bytes // LINE_BYTES)
    lines = readings.select([one_line(c).alias(c) for c in readings.columns])
    writer = lines.coalesce(max(1, -(-readings.count() // per_file))).write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        if k not in ("multiLine",):
            writer = writer.option(k, v)
    writer.option("maxRecordsPerFile", per_file).csv(path)


TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType())])
