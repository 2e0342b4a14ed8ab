"""Landed snapshot files against a plain-Python parse of every body, on the
regular tables and on the odd ones."""

from __future__ import annotations

import collections
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from arcflow.operators.catalog import unknown_arc_ids
from arcflow.plans import ingest, jobs
from arcflow.sources import scan_snapshots
from arcflow.sources.snapshots import arc_elements
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_xml_snapshot_scan(spark, folder):
    got = [tuple(r) for r in jobs.xml_snapshot_scan_job(spark, folder).collect()]
    assert collections.Counter(got) == collections.Counter(brute.scan(folder))


def test_bad_snapshot_report(spark, folder):
    got = {(r.file_name, r.reason) for r in jobs.bad_snapshot_report_job(spark, folder).collect()}
    want = set()
    for f in brute.table(folder, "feed_files"):
        if brute.is_snapshot(f["file_name"]):
            reason, _ = brute.parse(f["body"])
            if reason:
                want.add((f["file_name"], reason))
    assert got == want
    assert {r for _, r in want} >= {"empty", "malformed", "no_snapshot"}


def test_snapshot_time_keys(spark, folder):
    got = {tuple(r) for r in jobs.snapshot_time_keys_job(spark, folder).collect()}
    want = set()
    for f in brute.table(folder, "feed_files"):
        if brute.is_snapshot(f["file_name"]):
            day, minute = brute.time_keys(f["file_name"])
            ts = None
            if day:
                try:
                    ts = datetime.strptime(f"2031-{day} {minute}", "%Y-%m-%d %H-%M")
                except ValueError:
                    ts = None
            want.add((f["file_name"], day, minute, ts))
    assert got == want


def test_unknown_arc_ids(spark, folder):
    got = collections.Counter(tuple(r) for r in jobs.unknown_arc_ids_job(spark, folder).collect())
    ids = {e["arc_id"] for e in brute.table(folder, "arc_catalog")}
    want = collections.Counter((r[0], r[1], r[2]) for r in brute.scan(folder) if r[2] not in ids)
    assert got == want
    assert any(a is not None and a.startswith("0") for _, _, a in want)


def test_feed_attribute_gaps(spark, folder):
    got = {r.file_name: tuple(r)[1:] for r in jobs.feed_attribute_gaps_job(spark, folder).collect()}
    want = {}
    for f in brute.table(folder, "feed_files"):
        if not brute.is_snapshot(f["file_name"]):
            continue
        _, arcs = brute.parse(f["body"])
        if arcs:
            debit = [a.get("Debit") for _, a in arcs]
            etat = [a.get("Etat") for _, a in arcs]
            want[f["file_name"]] = (
                len(arcs),
                sum(1 for d in debit if not d),
                sum(1 for e in etat if not e),
                sum(1 for d in debit if d and brute.int32(d) is None),
            )
    assert got == want


def test_snapshot_conversion_reports_and_rows(spark, folder):
    got = [tuple(r) for r in ingest.snapshot_conversion_job(spark, folder).collect()]
    assert collections.Counter(got) == collections.Counter(brute.converted(folder))


def test_snapshot_union_keeps_both_sides(spark, folder):
    union = jobs.snapshot_union_job(spark, folder)
    n_readings = len(brute.table(folder, "arc_readings"))
    assert union.count() == n_readings + len(brute.converted(folder))


def test_duplicate_bodies_give_rows_for_both_names(spark, folder):
    dups = jobs.duplicate_snapshot_files_job(spark, folder).collect()
    scan = jobs.xml_snapshot_scan_job(spark, folder)
    per_file = {r.file_name: r["count"] for r in scan.groupBy("file_name").count().collect()}
    for d in dups:
        if d.file_name in per_file:
            assert per_file[d.file_name] == per_file[d.first_file]


def test_conversion_side_reports(spark, folder):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="convert-"), "run")
    tables = ingest.convert_landed_files(jobs.feed(spark, folder), jobs.catalog(spark, folder), out)
    bad = {tuple(r) for r in tables["bad_files"].collect()}
    assert bad == {tuple(r) for r in jobs.bad_snapshot_report_job(spark, folder).collect()}
    unknown = collections.Counter(tuple(r) for r in tables["unknown_ids"].collect())
    assert unknown == collections.Counter(tuple(r) for r in jobs.unknown_arc_ids_job(spark, folder).collect())


def test_well_formed_bodies_are_told_apart(spark):
    """Bodies made up for the test, deliberately damaged or unusual."""
    one = '<donnees><TableDonneesArcs><ARC Ident="1" Etat="2"/></TableDonneesArcs></donnees>'
    cases = {
        "plain": (one, None, 1),
        "twice": (one + one, "malformed", 0),
        "closed_again": (one + "junk</donnees>", "malformed", 0),
        "comment": (f"<?xml version='1.0'?>\n<!-- a\nb -->\n<?x a\nb?>{one}", None, 1),
        "mark": ("\ufeff" + one, None, 1),
        "doctype": (f"<!DOCTYPE donnees [\n<!ELEMENT donnees ANY>\n]>\n{one}", None, 1),
        "element_case": ('<donnees><tabledonneesarcs><arc ident="1"/></tabledonneesarcs></donnees>', "no_snapshot", 0),
        "attribute_case": (one.replace("Ident", "ident"), None, 1),
    }
    files = spark.createDataFrame([(k, v[0]) for k, v in cases.items()], "file_name string, body string")
    rows = scan_snapshots(files).collect()
    for name, (_, reason, n) in cases.items():
        own = [r for r in rows if r["file_name"] == name]
        assert [r["reason"] for r in own] == [reason], name
        assert sum(r["pos"] is not None for r in own) == n, name
    idents = {r["file_name"]: r["ident"] for r in rows}
    assert idents["plain"] == "1" and idents["attribute_case"] is None


def test_names_in_another_case_are_not_renamed_inside_values(spark):
    body = (
        """<donnees><TableDonneesArcs><ARC ident="x" Ident="1" EtatExp="voir debit = 3" etat='2' debit="7" Debit="5"/>"""
        """<arc Ident="9"/></TableDonneesArcs></donnees>"""
    )
    rows = arc_elements(spark.createDataFrame([("f", body)], "file_name string, body string")).collect()
    assert [(r.ident, r.etat, r.etat_exp, r.debit) for r in rows] == [("1", None, "voir debit = 3", "5")]
