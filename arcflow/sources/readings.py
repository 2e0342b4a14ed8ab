"""Readers for the stored tables.

Readings are twelve text fields addressed by position: whatever the stored
column names, the i-th column is the i-th field of :data:`READING_COLUMNS`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arcflow.functions import from_one_line
from arcflow.schema import READING_COLUMNS, READINGS_TEXT_SCHEMA

# Options that make Spark's CSV reader and writer agree on every value: a
# doubled quote inside a quoted field, a quoted empty field for '' and an
# unquoted empty field for null, and no white space trimming.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "encoding": "UTF-8",
}

CSV_NULL_MARKER = "\u0000"


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The readings as twelve text columns, taken by position.

    ``fmt`` is ``parquet`` (a stored table) or ``csv`` (headerless
    twelve-field files, read with an explicit text schema). Line breaks that
    :func:`arcflow.sinks.csv_compaction_sink` escaped are restored."""
    if fmt == "csv":
        reader = spark.read.schema(READINGS_TEXT_SCHEMA)
        for k, v in CSV_OPTIONS.items():
            reader = reader.option(k, v)
        # An unquoted empty field is null and a quoted one is ''. The parser
        # gives the null marker for the former only, so the marker must be a
        # text that cannot occur in a field.
        reader = reader.option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
        lines = reader.option("mode", "PERMISSIVE").csv(path)
        return lines.select([from_one_line(c).alias(c) for c in lines.columns])
    if fmt != "parquet":
        raise ValueError(f"unknown readings format {fmt!r}")
    df = spark.read.parquet(path)
    if len(df.columns) < len(READING_COLUMNS):
        raise ValueError(f"readings need {len(READING_COLUMNS)} columns, found {len(df.columns)}")
    stored = df.columns[: len(READING_COLUMNS)]
    return df.select(
        [F.col(f"`{s}`").cast("string").alias(c) for s, c in zip(stored, READING_COLUMNS)]
    )


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Catalog entries ``(pos, arc_id, name)``; the geometry is not read."""
    return spark.read.parquet(path).select("pos", "arc_id", "name")


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files ``(file_name, landed_at, collector, body)``."""
    return spark.read.parquet(path).select("file_name", "landed_at", "collector", "body")


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept direction pairs ``(road, name_a, name_b)``."""
    return spark.read.parquet(path).select("road", "name_a", "name_b")


# A field with the comma before it. Commas between double quotes belong to the
# field; a quote that is never closed reaches to the end of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'


def parse_flat_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines of flat readings files as the twelve text columns, however short
    a line is: absent and empty fields are null, fields after the twelfth are
    left out. Enclosing quotes are dropped and doubled inner ones are one."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(column)), F.lit(_FIELD), F.lit(1))
    split = lines.select(fields.alias("_fields"))

    def value(k: int):
        text = F.get("_fields", F.lit(k))
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
        return F.nullif(F.when(quoted, inner).otherwise(text), F.lit(""))

    return split.select([value(k).alias(c) for k, c in enumerate(READING_COLUMNS)])
