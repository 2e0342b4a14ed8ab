"""Exact round trips through the text formats, and the typed table."""

from __future__ import annotations

import collections
import glob
import os
import tempfile

import pytest

from arcflow.operators import aggregates
from arcflow.plans import ingest, jobs
from arcflow.schema import READINGS_TEXT_SCHEMA
from arcflow.sinks import csv_compaction_sink, daily_result_scan, tsv_result_sink
from arcflow.sources import read_readings
from arcflow.functions import day_name_key
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_csv_compaction_roundtrip_is_exact(spark, folder):
    got = collections.Counter(tuple(r) for r in jobs.csv_compaction_roundtrip_job(spark, folder).collect())
    want = collections.Counter(tuple(r.values()) for r in brute.table(folder, "arc_readings"))
    assert got == want


def test_csv_keeps_awkward_values(spark):
    # Made-up values for the test.
    rows = [
        ("1", "", None, " a ", 'x"y', "a,b", "p|q", "é", "", None, "10-13", "12-00"),
        ("2", None, "", "", "", "", "", "", "", "", "", ""),
        ("3", 'say "hi", then |go| ', "\\", "\\N", "NULL", "null", "  ", "é", "-", "12,5", "atest", "ml"),
    ]
    df = spark.createDataFrame(rows, READINGS_TEXT_SCHEMA)
    out = tempfile.mkdtemp(prefix="csv-")
    csv_compaction_sink(df, f"{out}/c", 1000)
    back = read_readings(spark, f"{out}/c", "csv")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert len(glob.glob(f"{out}/c/part-*")) <= 2


def test_total_flow_file_is_in_byte_order(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="total-"), "run")
    result = jobs.total_flow_job(spark, folder, out=out)
    lines = []
    for part in sorted(glob.glob(f"{out}/tsv/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    keys = [line.rsplit("\t", 1)[0].encode("utf-8") for line in lines]
    assert keys == sorted(keys)
    assert len(lines) == result.count()
    out_lines = os.path.join(tempfile.mkdtemp(prefix="lines-"), "run")
    tsv = jobs.total_flow_tsv_lines_job(spark, folder, out=out_lines).orderBy("line_no").collect()
    assert [r.line_no for r in tsv] == list(range(1, len(tsv) + 1))
    assert [r.line for r in tsv] == lines
    with open(glob.glob(f"{out_lines}/text/part-*")[0], encoding="utf-8") as fh:
        assert fh.read().splitlines() == lines


def test_daily_totals_read_back_exactly(spark, folder):
    daily = aggregates.daily_flow(jobs.readings(spark, folder))
    out = tempfile.mkdtemp(prefix="daily-")
    tsv_result_sink(daily, day_name_key("day", "name"), "daily_flow", f"{out}/d")
    back = daily_result_scan(spark, f"{out}/d")
    assert sorted(back.collect()) == sorted(daily.collect())


# Made-up names and days for the test.
AWKWARD = [None, "", "a|b", "x\ny", "x\r\ny", "\x85", "\u2028", "tab\there", "\\n", "\x1an", "\x1a", "é "]


def test_daily_totals_keep_any_day_and_name(spark):
    rows = [(day, name, 5) for day in AWKWARD for name in AWKWARD]
    daily = spark.createDataFrame(rows, "day string, name string, daily_flow long")
    out = tempfile.mkdtemp(prefix="daily-")
    tsv_result_sink(daily, day_name_key("day", "name"), "daily_flow", f"{out}/d")
    back = daily_result_scan(spark, f"{out}/d")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_keeps_line_breaks(spark):
    rows = [(str(k), name, *[name] * 10) for k, name in enumerate(AWKWARD)]
    out = tempfile.mkdtemp(prefix="csv-")
    csv_compaction_sink(spark.createDataFrame(rows, READINGS_TEXT_SCHEMA), f"{out}/c", 1000)
    assert sorted(map(tuple, read_readings(spark, f"{out}/c", "csv").collect()), key=repr) == sorted(rows, key=repr)


def test_mean_state_file_writes_nan(spark, odd_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="minute-"), "run")
    result = jobs.mean_state_by_minute_job(spark, odd_dir, out=out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/tsv/part-*")))
    n_null = result.where("mean_state IS NULL").count()
    assert text.count("\tNaN\n") == n_null


def test_readings_table_build(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="typed-"), "run")
    typed = ingest.readings_table_build_job(spark, folder, out=out)
    rows = brute.table(folder, "arc_readings")
    assert typed.count() == len(rows)
    days = {os.path.basename(p) for p in glob.glob(f"{out}/table/day=*")}
    assert days == {f"day={r['day']}" for r in rows}
    bad = [r for r in rows if (r["state"] is not None and brute.int32(r["state"]) is None)
           or (r["flow"] is not None and brute.int32(r["flow"]) is None)]
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == len(bad)
    s = typed.where("rate IS NOT NULL").select("rate").limit(1).collect()
    assert s and isinstance(s[0].rate, float)


def test_typed_measures_strict_fails_on_bad_text(spark, odd_dir):
    from arcflow.operators.quality import typed_measures

    r = jobs.readings(spark, odd_dir)
    with pytest.raises(Exception):
        typed_measures(r, strict=True).collect()
    clean = r.where("flow IS NULL OR flow RLIKE '^[0-9]+$'").where("state IS NULL OR state RLIKE '^[0-9]+$'")
    assert typed_measures(clean, strict=True).count() == clean.count()


def test_runs_are_kept_and_the_newest_is_current(spark, odd_dir):
    from arcflow.session import latest_run

    first = jobs.total_flow_job(spark, odd_dir)
    home = jobs.job_home(spark, "total_flow", odd_dir)
    run_a = latest_run(spark, home)
    jobs.total_flow_job(spark, odd_dir)
    run_b = jobs.current_output(spark, "total_flow", odd_dir)
    assert run_a is not None and run_b is not None and run_b > run_a
    assert sorted(spark.read.parquet(f"{run_a}/table").collect()) == sorted(first.collect())
    assert sorted(spark.read.parquet(f"{run_b}/table").collect()) == sorted(first.collect())


def _decimal(text):
    import re

    if text is None or not re.fullmatch(r"\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*", text):
        return None
    return float(text)


def test_typed_values_match_python(spark, folder):
    from datetime import datetime

    out = os.path.join(tempfile.mkdtemp(prefix="typed-values-"), "run")
    got = collections.Counter(tuple(r) for r in ingest.readings_table_build_job(spark, folder, out=out).collect())
    want = collections.Counter()
    for r in brute.table(folder, "arc_readings"):
        try:
            ts = datetime.strptime(f"2031-{r['day']} {r['minute']}", "%Y-%m-%d %H-%M")
            ok = len(r["day"]) == 5 and len(r["minute"]) == 5
        except (TypeError, ValueError):
            ts, ok = None, False
        want[(
            r["arc_id"], r["name"], brute.int32(r["state"]), r["op_state"], r["op_state_updated"],
            brute.int32(r["flow"]), _decimal(r["rate"]), _decimal(r["flow_smoothed"]),
            _decimal(r["rate_smoothed"]), _decimal(r["speed"]), r["day"], r["minute"], ts if ok else None,
        )] += 1
    assert got == want


def test_failed_append_leaves_nothing_behind(spark, sf_dir):
    from pyspark.sql import functions as F

    from arcflow.plans.ingest import append_new_snapshots, read_appended

    target = tempfile.mkdtemp(prefix="append-fail-")
    feed, cat = jobs.feed(spark, sf_dir), jobs.catalog(spark, sf_dir)
    broken = cat.withColumn("name", F.raise_error(F.lit("catalog unavailable")))
    with pytest.raises(Exception):
        append_new_snapshots(feed, broken, target)
    assert glob.glob(f"{target}/data/run_id=*") == []
    assert read_appended(spark, target).count() == 0
    assert append_new_snapshots(feed, cat, target).count() == len(brute.converted(sf_dir))


def test_operators_accept_the_typed_table_and_prune_days(spark, sf_dir):
    from arcflow.operators import aggregates, rankings
    from arcflow.plans.ingest import read_typed_readings

    out = os.path.join(tempfile.mkdtemp(prefix="typed-ops-"), "run")
    ingest.readings_table_build_job(spark, sf_dir, out=out)
    typed = read_typed_readings(spark, f"{out}/table")
    text = jobs.readings(spark, sf_dir)
    assert sorted(aggregates.total_flow(typed).collect()) == sorted(aggregates.total_flow(text).collect())
    period = rankings.slowest_over_period(typed, "10-15", "10-17", "state", 5)
    assert period.collect() == rankings.slowest_over_period(text, "10-15", "10-17", "state", 5).collect()
    plan = period._jdf.queryExecution().executedPlan().toString()
    import re

    partition_filters = re.search(r"PartitionFilters: \[([^\]]*)\]", plan).group(1)
    assert "day" in partition_filters and "10-15" in partition_filters
