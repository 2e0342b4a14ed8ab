"""The sensor catalog in its GML document form.

The document's root holds one ``pktd:ArcFeature`` per catalog entry with
child elements ``id`` and ``name``. Spark's XML reader streams each document
record by record in one task (documents, such as one per district, are read
in parallel). Each entry's position is rebuilt from the file and block it
came from and its order inside that block, so the numbering stays right
however the input is divided, and no single-task window is needed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcflow.operators.indexing import with_stable_index

FEATURE_TAG = "pktd:ArcFeature"

_FEATURE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]
)


def gml_catalog_scan(spark: SparkSession, path: str, row_tag: str = FEATURE_TAG) -> DataFrame:
    """One row per ``ArcFeature``: ``pos`` (0-based document position; with
    several documents, the position in their concatenation in path order),
    ``arc_id`` and ``name`` exactly as written. A missing ``name`` element gives
    null, an empty one ``''``; repeated entries all appear. Documents are
    decoded as the first of them declares, else as UTF-8."""
    first_line = spark.read.text(path).first()
    declared = re.search(r"""<\?xml[^>]*?\sencoding\s*=\s*["']([^"']+)""", first_line[0]) if first_line else None
    features = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .option("encoding", declared[1] if declared else "UTF-8")
        .schema(_FEATURE_SCHEMA)
        .load(path)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("id").alias("arc_id"),
            "name",
        )
    )
    indexed = with_stable_index(features, ["_file", "_block"], "pos")
    return indexed.select("pos", "arc_id", "name")

