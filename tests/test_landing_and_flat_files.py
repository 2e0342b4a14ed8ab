"""The folder job, the analyses of flat files, zones and the three-minute
series, on small hand-computed cases. All files and rows are made up."""

from __future__ import annotations

import os
import tempfile

from arcflow.operators.behaviour import THREE_MINUTE_SERIES_SQL, three_minute_series
from arcflow.operators.zones import ZONE_CONGESTION_SQL, zone_congestion
from arcflow.plans import jobs
from arcflow.plans.flat_files import flat_file_results
from arcflow.plans.ingest import landing_folder_to_readings
from arcflow.schema import READINGS_TEXT_SCHEMA
from arcflow.sources.readings import parse_flat_lines
from tests.conftest import assert_matches_sql

ARC = '<donnees><TableDonneesArcs><ARC Ident="{}" Etat="1" Debit="4" DMajEtatExp="é"/></TableDonneesArcs></donnees>'
LATIN = '<?xml version="1.0" encoding="ISO-8859-1"?>'


def test_landing_folder_to_readings(spark):
    top = tempfile.mkdtemp(prefix="landing-")
    os.mkdir(f"{top}/in")
    files = {
        "trafic-z1-10-14-08-03.xml": (LATIN + ARC.format(1)).encode("latin-1"),
        "trafic-z1-10-14-08-06.xml": ARC.format(2).encode(),
        "trafic-z1-10-14-08-09.xml": ARC.format(1).encode("latin-1"),
        "trafic-z1-10-14-08-12.xml": b"",
        "trafic-z1-10-14-08-15.xml.part": b"",
        "trafic-z1-10-14-08-18.xml": (LATIN.replace("ISO-8859-1", "Windows-1252") + ARC.format(1) + "<!--\u20ac-->").encode("cp1252"),
        "trafic-z1-10-14-08-21.xml": (LATIN.replace("ISO-8859-1", "utf-16") + ARC.format(1)).encode("utf-16"),
        "trafic-z1-10-14-08-24.xml": (LATIN.replace("ISO-8859-1", "utf-16") + ARC.format(1)).encode("utf-16")[:-1],
        "trafic-z1-10-14-08-27.xml": LATIN.replace("ISO-8859-1", "windows-1252").encode() + b"<donnees>\x81</donnees>",
    }
    for name, content in files.items():
        with open(f"{top}/in/{name}", "wb") as f:
            f.write(content)
    with open(f"{top}/catalog.gml", "w", encoding="latin-1") as f:
        f.write(
            LATIN + '\n<c xmlns:pktd="urn:x">\n<pktd:ArcFeature><id>1</id><name>old</name></pktd:ArcFeature>\n'
            "<pktd:ArcFeature><id>1</id><name>Qu\xe9 &#8217;</name></pktd:ArcFeature>\n</c>"
        )
    rows = landing_folder_to_readings(spark, f"{top}/in", f"{top}/catalog.gml", f"{top}/out").collect()
    assert sorted((r.file_name[-9:], r.pos, r.arc_id, r.name, r.state, r.flow, str(r.snapshot_ts)) for r in rows) == [
        (f"08-{m}.xml", 0, "1", "Qu\xe9 \u2019", 1, 4, f"2031-10-14 08:{m}:00") for m in ("03", "18", "21")
    ]
    bad = {r.file_name[-9:]: r.reason for r in spark.read.parquet(f"{top}/out/bad_files").collect()}
    assert bad == {"08-09.xml": "malformed", "08-12.xml": "empty", "08-24.xml": "malformed", "08-27.xml": "malformed"}
    assert [r.arc_id for r in spark.read.parquet(f"{top}/out/unknown_ids").collect()] == ["2"]


def test_flat_lines_are_parsed_by_quotes(spark):
    lines = ['1,"a, ""b""",2,,,7', "", '2,"cut, sh', "3,x,1,,,5,,,,,10-14,08-03,more,fields", ",,"]
    rows = parse_flat_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [(r.arc_id, r.name, r.state, r.flow, r.minute) for r in rows] == [
        ("1", 'a, "b"', "2", "7", None),
        (None, None, None, None, None),
        ("2", '"cut, sh', None, None, None),
        ("3", "x", "1", "5", "08-03"),
        (None, None, None, None, None),
    ]


def test_flat_file_results(spark):
    lines = ["3,x,1,,,5,,,,,10-14,08-03", "3,x,3,,,6,,,,,10-15,08-03", "3,x,0,,,9", "4,y,n/d", "5,z,0,,,,,,,,10-14,09-00"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {(r.analysis, r.key, r.measure): r.value for r in flat_file_results(df, tempfile.mkdtemp() + "/out").collect()}
    counts = {("x", "n_unknown"): 1, ("x", "n_fluid"): 1, ("x", "n_dense"): 0, ("x", "n_saturated"): 1}
    counts |= {("z", "n_unknown"): 1, ("z", "n_fluid"): 0, ("z", "n_dense"): 0, ("z", "n_saturated"): 0}
    assert got == {("state_counts", *k): v for k, v in counts.items()} | {
        ("total_flow", "x", "total_flow"): 20,
        ("avg_daily_flow", "x", "avg_daily_flow"): 5.5,
        ("mean_state_by_minute", "08-03", "mean_state_by_minute"): 2,
        ("mean_state_by_minute", "09-00", "mean_state_by_minute"): None,
    }


def _readings(spark, rows):
    full = [(a, None, state, None, None, flow, None, None, None, None, day, minute) for a, state, flow, day, minute in rows]
    return spark.createDataFrame(full, READINGS_TEXT_SCHEMA)


def test_three_minute_series(spark, odd_dir):
    rows = [("1", "1", "5", "10-14", "08-03"), ("1", "n/d", "7", "10-14", "08-04"), ("1", "2", "6", "10-14", "08-04"),
            ("1", None, None, "10-14", "08-05"), ("1", "1", "1", "atest", "ml"), ("1", None, None, "10-14", "08-06")]
    got = three_minute_series(_readings(spark, rows)).orderBy("slot_ts").collect()
    assert [(str(r.slot_ts)[11:], r.flow, r.state, r.n_readings) for r in got] == [("08:03:00", 7, 2, 4), ("08:06:00", None, None, 1)]
    assert_matches_sql(three_minute_series(jobs.readings(spark, odd_dir)), odd_dir, THREE_MINUTE_SERIES_SQL)


def test_zone_congestion(spark, odd_dir):
    entries = [("1", 0, "5 5"), ("1", 1, "-1.5 1000 7 7"), ("1", 2, "n/a"), ("2", 3, "-3 1999.9"), ("3", 4, None)]
    catalog = spark.createDataFrame(entries, "arc_id string, pos long, geometry string")
    rows = [("1", "1", "5", "", ""), ("1", "2", "x", "", ""), ("2", "0", "1", "", ""), ("3", "3", "3", "", "")]
    assert [tuple(r) for r in zone_congestion(_readings(spark, rows), catalog).collect()] == [(-1, 1, 2, 6, 1.5)]
    assert_matches_sql(jobs.zone_congestion_job(spark, odd_dir), odd_dir, ZONE_CONGESTION_SQL)
