"""The sensor catalog: current names, renames, damaged labels, and ids seen
on one side only (catalog vs feed)."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arcflow.operators.joins import catalog_names


def catalog_last_wins(catalog: DataFrame) -> DataFrame:
    """``(arc_id, name)``: one name per id, from its entry with the largest
    ``pos``; repeated entries change nothing."""
    return catalog_names(catalog)


CATALOG_LAST_WINS_SQL = """
SELECT arc_id, name FROM (
  SELECT arc_id, name, ROW_NUMBER() OVER (PARTITION BY arc_id ORDER BY pos DESC) AS rn FROM arc_catalog
) c WHERE rn = 1
"""


def catalog_name_changes(catalog: DataFrame) -> DataFrame:
    """``(arc_id, n_entries, first_name, last_name)`` for ids whose entries
    carry more than one distinct name (null counts as one value)."""
    per_id = catalog.groupBy("arc_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        (F.count_distinct("name") + F.max(F.col("name").isNull().cast("int"))).alias("_names"),
        F.min(F.struct("pos", "name")).alias("_first"),
        F.max(F.struct("pos", "name")).alias("_last"),
    )
    return per_id.where(F.col("_names") > 1).select(
        "arc_id",
        "n_entries",
        F.col("_first.name").alias("first_name"),
        F.col("_last.name").alias("last_name"),
    )


CATALOG_NAME_CHANGES_SQL = """
SELECT arc_id, COUNT(*)::BIGINT AS n_entries,
       (SELECT name FROM arc_catalog c2 WHERE c2.arc_id = c.arc_id ORDER BY pos LIMIT 1) AS first_name,
       (SELECT name FROM arc_catalog c2 WHERE c2.arc_id = c.arc_id ORDER BY pos DESC LIMIT 1) AS last_name
FROM arc_catalog c GROUP BY arc_id
HAVING COUNT(DISTINCT name) + MAX(CASE WHEN name IS NULL THEN 1 ELSE 0 END) > 1
"""


@F.pandas_udf(T.BooleanType())
def _not_nfc(names: pd.Series) -> pd.Series:
    """True where a text differs from its Unicode NFC form."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s) != s)


def suspect_names(catalog: DataFrame, max_length: int = 200) -> DataFrame:
    """``(name, issue, n_ids)`` for distinct non-null names that look
    damaged, with the first issue that holds: ``empty``, ``lost_accent``
    (holds ``??``), ``decomposed`` (not in NFC form), ``outer_space`` or
    ``too_long``. The Unicode check runs once per distinct name, after the
    aggregate."""
    names = catalog.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count_distinct("arc_id").alias("n_ids")
    )
    name = F.col("name")
    issue = (
        F.when(name == "", F.lit("empty"))
        .when(name.contains("??"), F.lit("lost_accent"))
        .when(_not_nfc(name), F.lit("decomposed"))
        .when(F.regexp_like(name, F.lit(r"^\s|\s$")), F.lit("outer_space"))
        .when(F.length(name) > max_length, F.lit("too_long"))
    )
    return names.select("name", issue.alias("issue"), "n_ids").where(F.col("issue").isNotNull())


def silent_catalog_arcs(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """``(arc_id, name)`` for catalog ids that no reading carries, with the
    current catalog name. The readings are reduced to their distinct ids
    (partial aggregate) before the anti join."""
    seen = readings.select("arc_id").distinct()
    return catalog_names(catalog).join(seen, "arc_id", "left_anti")


SILENT_CATALOG_ARCS_SQL = f"""
SELECT arc_id, name FROM ({CATALOG_LAST_WINS_SQL}) c
WHERE arc_id NOT IN (SELECT arc_id FROM arc_readings WHERE arc_id IS NOT NULL)
"""


def unknown_arc_ids(arcs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(file_name, pos, arc_id)`` for sensor elements whose id is missing or
    matches no catalog id as exact text (``'042'`` is not ``'42'``)."""
    ids = catalog.select("arc_id").distinct()
    return arcs.join(ids, arcs["ident"] == ids["arc_id"], "left_anti").select(
        "file_name", "pos", F.col("ident").alias("arc_id")
    )
