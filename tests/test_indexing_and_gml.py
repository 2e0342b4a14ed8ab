"""Row numbering across many partitions and GML positions with small file
splits, against plain Python."""

from __future__ import annotations

import os
import random
import tempfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from arcflow.operators.indexing import number_sorted
from arcflow.sources import gml_catalog_scan


def test_number_sorted_over_many_partitions(spark):
    rnd = random.Random(5)
    # Made-up keys for the test, with non-ASCII text to check byte order.
    keys = list({"".join(rnd.choice("abcéz ?ÅA") for _ in range(rnd.randint(0, 6))) for _ in range(3000)})
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(13)
    got = [(r.n, r.k) for r in number_sorted(df, [F.col("k")], "n").collect()]
    want = list(enumerate(sorted(keys, key=lambda s: s.encode("utf-8")), start=1))
    assert sorted(got) == want


def test_gml_positions_survive_file_splits(spark):
    rnd = random.Random(9)
    folder = tempfile.mkdtemp(prefix="gml-")
    path = os.path.join(folder, "catalog.gml")
    entries = []
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('<?xml version="1.0" encoding="UTF-8"?>\n<pktd:Cat xmlns:pktd="urn:example:test">\n')
        for i in range(20000):
            arc = str(rnd.randint(1, 5000))
            # Made-up names for the test: spaces, entities, empty and missing.
            name = rnd.choice([f"Rue {i} -> Nord", f"  Quai & {i} ", "", None, "Zone \"P\" <b>"])
            entries.append((i, arc, name))
            child = "" if name is None else f"<name>{escape(name)}</name>"
            fh.write(f"  <pktd:ArcFeature><id>{arc}</id>{child}</pktd:ArcFeature>\n")
        fh.write("</pktd:Cat>\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scanned = gml_catalog_scan(spark, path)
        got = sorted(tuple(r) for r in scanned.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == entries


def test_gml_positions_run_across_documents_in_path_order(spark):
    folder = tempfile.mkdtemp(prefix="gml-many-")
    expected = []
    pos = 0
    for doc in ("a", "b", "c"):
        with open(os.path.join(folder, f"{doc}.gml"), "w", encoding="utf-8") as fh:
            fh.write('<pktd:Cat xmlns:pktd="urn:example:test">\n')
            for i in range(50):
                # Made-up entries for the test.
                fh.write(f"<pktd:ArcFeature><id>{doc}{i}</id><name>N {doc} {i}</name></pktd:ArcFeature>\n")
                expected.append((pos, f"{doc}{i}", f"N {doc} {i}"))
                pos += 1
            fh.write("</pktd:Cat>\n")
    got = sorted(tuple(r) for r in gml_catalog_scan(spark, folder).collect())
    assert got == expected
