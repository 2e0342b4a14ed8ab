"""Readers of raw inputs: a landing folder of XML files (batch and stream)
and raw CSV lines."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from arcflow.operators.quality import short_row_filter

# Made-up snapshot files for the test.
FILES = {
    "trafic-z1-03-07-23-57.xml": '<?xml version="1.0" encoding="UTF-8"?>\n<donnees><TableDonneesArcs>'
    '<ARC Ident="1" Etat="1" Debit="10"/><ARC Ident="7" Etat="2" Debit="3"/></TableDonneesArcs></donnees>\n',
    "trafic-z1-03-08-00-00.xml": '<donnees><TableDonneesArcs><ARC Ident="1" Etat="3" Debit="4"/>',
    "trafic-z1-03-08-00-03.xml.part": "<donnees>",
    "notes.txt": "poller restarted",
}


def _landing():
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, body in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    return folder


def test_short_row_filter(spark):
    lines = spark.createDataFrame([("a,b,c,d,e,f",), ("a,b,c,,,",), ("a,b,,d",), ("",), (",,,",)], "value string")
    assert [r.value for r in short_row_filter(lines, 3, "value").collect()] == ["a,b,c,d,e,f", "a,b,c,,,", "a,b,,d"]
    assert [r.value for r in short_row_filter(lines, 6, "value").collect()] == ["a,b,c,d,e,f"]
    assert short_row_filter(lines.where(F.lit(False)), 1, "value").count() == 0
