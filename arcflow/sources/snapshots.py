"""Landed snapshot files and the sensor elements inside them.

A snapshot is a ``<donnees>`` document whose ``<TableDonneesArcs>`` children
hold one ``<ARC .../>`` per sensor. Bodies are parsed on the executors with the
built-in ``from_xml`` in permissive mode, so a broken file becomes a flagged
row instead of a failed job. Only ``ARC`` children of ``TableDonneesArcs``
under a ``donnees`` root count; ``ARC`` elements under other parents are
ignored.
"""

from __future__ import annotations

from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arcflow.schema import ARC_ATTRIBUTES, ARC_SCAN_COLUMNS, DEFAULT_PREFIX, SNAPSHOT_XML_SCHEMA

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Attribute values keep their spaces; leading zeros survive because every
    # attribute is read as text.
    "ignoreSurroundingSpaces": "false",
}

# Byte order mark, declaration, comments, processing instructions and document
# type before the root element; each may span lines.
_PROLOG = (
    r"^\uFEFF?\s*(?:<\?(?s:.*?)\?>\s*|<!--(?s:.*?)-->\s*|<!DOCTYPE[^\[>]*(?:\[[^\]]*\]\s*)?>\s*)*"
)
_ROOT_TAG = r"^<([^\s/>!?]+)"

# XML names count as they are written, but columns match in any case: elements
# and attributes that differ from the expected ones in case alone are renamed.
_ELEMENTS = "donnees|TableDonneesArcs|ARC"
_OTHER_ELEMENT = rf"(</?)(?!(?:{_ELEMENTS})[\s/>])((?i:{_ELEMENTS})[\s/>])"
_ATTRIBUTES = "|".join(ARC_ATTRIBUTES)
# An attribute's name stands behind the element's name or the value before it.
_OTHER_ATTRIBUTE = rf"""((?:<(?i:{_ELEMENTS})|["'])\s+)(?!(?:{_ATTRIBUTES})\s*=)((?i:{_ATTRIBUTES})\s*=\s*(?=["']))"""

# White space, comments and processing instructions up to the end of a body.
_MISC_TAIL = r"\s*(?:<!--(?s:.*?)-->\s*|<\?(?s:.*?)\?>\s*)*$"


def snapshot_files(feed: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Files named ``<prefix>...xml``, compared case-sensitively. Partial
    downloads (``.xml.part``) and notes are not snapshots. The filter is pushed
    down to the Parquet scan."""
    name = F.col("file_name")
    return feed.where(name.startswith(prefix) & name.endswith(".xml"))


_ENCODING = r"""^(?:\xEF\xBB\xBF)?<\?xml[^>]*?\sencoding\s*=\s*["']([^"']*)"""


#: Single-byte encodings of European texts, by the names that documents declare.
_CODE_PAGES = {f"WINDOWS-{n}": f"cp{n}" for n in range(1250, 1259)} | {
    f"ISO-8859-{n}": f"iso8859-{n}" for n in (2, 3, 4, 5, 7, 9, 10, 13, 14, 15, 16)
}


def _from_code_page(latin: Column, name: str) -> Column:
    """Text of a single-byte encoding, from its bytes read as ISO-8859-1; null if a
    byte has no meaning there."""
    high = [bytes([b]) for b in range(128, 256)]
    known = [b for b in high if b.decode(name, "ignore")]
    unknown = "".join(f"\\x{{{b[0]:x}}}" for b in high if b not in known)
    text = F.translate(latin, b"".join(known).decode("ISO-8859-1"), b"".join(known).decode(name))
    return F.when(~F.regexp_like(latin, F.lit(f"[{unknown}]")), text) if unknown else text


@F.pandas_udf(StringType())
def _from_utf16(content: pd.Series) -> pd.Series:
    """Text of two-byte encodings, null where the bytes are not valid. The built-in
    function would stop the job there."""

    def text(data: bytes | None) -> str | None:
        try:
            return data and data.decode("utf-16-be" if data[:1] in (b"\xfe", b"\0") else "utf-16-le")
        except UnicodeDecodeError:
            return None

    return content.map(text)


def xml_text(content) -> Column:
    """The text of an XML file's bytes, decoded as the file declares, else as
    UTF-8: UTF-8, ASCII, UTF-16, ISO-8859 and the Windows code pages. Null for
    bytes that are not valid in that encoding, and for other encodings."""
    content = F.col(content) if isinstance(content, str) else content
    latin = F.decode(content, "ISO-8859-1")
    encoding = F.upper(F.regexp_extract(F.decode(F.substring(content, 1, 200), "ISO-8859-1"), _ENCODING, 1))
    two_bytes = F.hex(F.substring(content, 1, 2)).isin("FEFF", "FFFE", "003C", "3C00")
    text = (
        F.when(two_bytes, _from_utf16(F.when(two_bytes, content)))
        .when(encoding.isin("ISO-8859-1", "LATIN1"), latin)
        .when(encoding.isin("", "UTF-8", "UTF8", "US-ASCII", "ASCII"), F.try_validate_utf8(content.cast("string")))
    )
    for declared, name in _CODE_PAGES.items():
        text = text.when(encoding == declared, _from_code_page(latin, name))
    return text


def read_landing_folder(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """A landing folder read directly: one row per ``<prefix>*.xml`` file in the
    folder (no recursion) as ``(file_name, landed_at, collector, body)``;
    ``landed_at`` is the file's modification time. Files that cannot be decoded
    have a null body. Failed downloads leave files of zero bytes, which Spark's
    readers skip: they come from the listing, with an empty body and no time."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{prefix}*.xml")
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    found = files.select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("string").alias("collector"),
        xml_text("content").alias("body"),
    )
    listed = [(unquote(path).rsplit("/", 1)[-1],) for path in files.inputFiles()]
    empty = snapshot_files(spark.createDataFrame(listed, "file_name string"), prefix).join(
        found.select("file_name"), "file_name", "left_anti"
    )
    return found.unionByName(empty.withColumn("body", F.lit("")), allowMissingColumns=True)


def parse_snapshot_bodies(files: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed document), ``root`` (root element name) and
    ``well_formed`` to rows carrying a ``body``."""
    files = files.withColumn("_rest", F.regexp_replace("body", _PROLOG, ""))
    exact = F.regexp_replace(F.regexp_replace("_rest", _OTHER_ELEMENT, "$1other-$2"), _OTHER_ATTRIBUTE, "$1other-$2")
    # The parser stops at the end of its root element. In one more element it
    # reads everything, and reports what is left open or closed twice.
    doc = F.from_xml(F.concat(F.lit("<file>"), exact, F.lit("</file>")), SNAPSHOT_XML_SCHEMA, XML_OPTIONS)
    # The parse is produced by a generator (one row in, one row out): a
    # filter on its result then stays above it, instead of being pushed down
    # with a copy of the parse inlined wherever its result is used.
    parsed = files.select("*", F.inline(F.array(F.struct(doc.alias("doc"))))).withColumn(
        "root", F.nullif(F.regexp_extract("_rest", _ROOT_TAG, 1), F.lit(""))
    )
    # One root, and after it only white space, comments and instructions.
    closed_root = F.concat(F.lit(r"</\Q"), F.col("root"), F.lit(r"\E\s*>" + _MISC_TAIL))
    self_closed = F.concat(F.lit(r"<\Q"), F.col("root"), F.lit(r"\E(?:\s[^>]*)?/>" + _MISC_TAIL))
    tail_ok = F.regexp_like("_rest", closed_root) | F.regexp_like("_rest", self_closed)
    one_root = F.coalesce(F.size("doc.donnees"), F.lit(0)) <= 1
    well_formed = F.col("doc._corrupt_record").isNull() & F.col("root").isNotNull() & tail_ok & one_root
    return parsed.withColumn("well_formed", well_formed).drop("_rest")


def _arc_tables(parsed: DataFrame) -> Column:
    """The TableDonneesArcs of a well-formed donnees document, else empty."""
    return F.when(
        F.col("well_formed") & (F.col("root") == "donnees"), F.get("doc.donnees", F.lit(0))["TableDonneesArcs"]
    )


def _file_reason(parsed: DataFrame):
    tables = F.coalesce(_arc_tables(parsed), F.array())
    n_arcs = F.aggregate(
        tables,
        F.lit(0),
        lambda acc, t: acc + F.when(t["ARC"].isNull(), F.lit(0)).otherwise(F.size(t["ARC"])),
    )
    blank = F.regexp_like(F.col("body"), F.lit(r"^\s*$"))
    reason = (
        F.when(blank, F.lit("empty"))
        .when(~F.col("well_formed"), F.lit("malformed"))
        .when(n_arcs <= 0, F.lit("no_snapshot"))
    )
    return tables, reason


def scan_snapshots(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Parses every file once and returns its sensor elements together with
    the file's status: ``file_name``, ``reason`` (why the file gives no
    readings: ``empty``, ``malformed`` or ``no_snapshot``; null when it gives
    some), ``pos`` (0-based among the ARC children of its table; null on the
    single row of a file without elements) and the nine attributes as text in
    ``ident`` .. ``vitesse_brp``. With ``keep_empty`` an empty attribute stays
    ``''``; otherwise missing and empty both give null."""
    parsed = parse_snapshot_bodies(files)
    tables, reason = _file_reason(parsed)
    # Tables without elements are dropped, so a file without readings gives
    # exactly one row (with null pos) and a file with readings none.
    filled = F.filter(tables, lambda t: F.coalesce(F.size(t["ARC"]), F.lit(0)) > 0)
    per_file = parsed.select("file_name", reason.alias("reason"), filled.alias("tables"))
    per_table = per_file.select("file_name", "reason", F.explode_outer("tables").alias("tbl"))
    arcs = per_table.select(
        "file_name", "reason", F.posexplode_outer("tbl.ARC").alias("pos", "arc")
    )
    cols = []
    for attr, out in zip(ARC_ATTRIBUTES, ARC_SCAN_COLUMNS):
        v = F.col(f"arc._{attr}")
        cols.append((v if keep_empty else F.nullif(v, F.lit(""))).alias(out))
    return arcs.select("file_name", "reason", F.col("pos").cast("int").alias("pos"), *cols)


def arc_elements(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per ``ARC`` child of a ``TableDonneesArcs`` of a well-formed
    ``donnees`` document: ``file_name``, ``pos`` and the nine attributes (see
    :func:`scan_snapshots`)."""
    return scan_snapshots(files, keep_empty).where(F.col("pos").isNotNull()).drop("reason")


def snapshot_status(files: DataFrame) -> DataFrame:
    """Per file: ``file_name`` and the ``reason`` it gives no readings, null
    when it gives some."""
    parsed = parse_snapshot_bodies(files)
    _, reason = _file_reason(parsed)
    return parsed.select("file_name", reason.alias("reason"))
