"""Column names and schemas shared by every part of the package."""

from pyspark.sql import types as T

# The twelve text fields of a flattened reading, in storage order.
READING_COLUMNS = [
    "arc_id",
    "name",
    "state",
    "op_state",
    "op_state_updated",
    "flow",
    "rate",
    "flow_smoothed",
    "rate_smoothed",
    "speed",
    "day",
    "minute",
]

READINGS_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in READING_COLUMNS])

# Attributes of one <ARC/> element of a snapshot, in the order they map onto
# the reading columns state .. speed (Ident maps onto arc_id).
ARC_ATTRIBUTES = [
    "Ident",
    "Etat",
    "EtatExp",
    "DMajEtatExp",
    "Debit",
    "Taux",
    "DebitLisse",
    "TauxLisse",
    "VitesseBRP",
]

# Output column names of the raw snapshot scan, one per attribute above.
ARC_SCAN_COLUMNS = [
    "ident",
    "etat",
    "etat_exp",
    "dmaj_etat_exp",
    "debit",
    "taux",
    "debit_lisse",
    "taux_lisse",
    "vitesse_brp",
]

# Reading columns filled from the attributes Etat .. VitesseBRP.
MEASURE_COLUMNS = READING_COLUMNS[2:10]

_ARC_STRUCT = T.StructType([T.StructField("_" + a, T.StringType()) for a in ARC_ATTRIBUTES])

# Schema of one snapshot document read with from_xml. TableDonneesArcs is an
# array so that a document with several tables keeps all of them.
_ARC_TABLES = T.ArrayType(T.StructType([T.StructField("ARC", T.ArrayType(_ARC_STRUCT))]))

# A snapshot file within one outer element.
SNAPSHOT_XML_SCHEMA = T.StructType(
    [
        T.StructField("donnees", T.ArrayType(T.StructType([T.StructField("TableDonneesArcs", _ARC_TABLES)]))),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

FEED_FILE_COLUMNS = ["file_name", "landed_at", "collector", "body"]

FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("collector", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("arc_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

# Traffic state codes.
STATE_UNKNOWN, STATE_FLUID, STATE_DENSE, STATE_SATURATED = 0, 1, 2, 3

DEFAULT_PREFIX = "trafic-z"
DEFAULT_YEAR = 2031
