"""Laws the results obey, checks on generated readings, and the shape of the
physical plans (pruned scans, pushed filters, broadcast lookups, top-k
without a global sort, no Python in the hot paths)."""

from __future__ import annotations

import collections

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arcflow.operators import aggregates, rankings
from arcflow.plans import jobs
from arcflow.schema import READINGS_TEXT_SCHEMA
from tests import brute


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_sums_add_up_to_totals(spark, odd_dir):
    r = jobs.readings(spark, odd_dir)
    rolled = aggregates.daily_flow(r).groupBy("name").agg(F.sum("daily_flow").alias("total_flow"))
    assert sorted(rolled.collect()) == sorted(aggregates.total_flow(r).collect())


def test_state_counts_add_up_to_known_codes(spark, odd_dir):
    r = jobs.readings(spark, odd_dir)
    c = aggregates.state_counts(r).agg(
        F.sum(F.col("n_unknown") + F.col("n_fluid") + F.col("n_dense") + F.col("n_saturated"))
    ).first()[0]
    want = sum(
        1 for row in brute.table(odd_dir, "arc_readings")
        if row["name"] and brute.int32(row["state"]) in (0, 1, 2, 3)
    )
    assert c == want
    totals = aggregates.state_totals(r).agg(F.sum("n_rows")).first()[0]
    assert totals == len(brute.table(odd_dir, "arc_readings"))


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    r = jobs.readings(spark, sf_dir)
    base = sorted(aggregates.avg_daily_flow(r).collect())
    for n in (1, 3, 17):
        assert sorted(aggregates.avg_daily_flow(r.repartition(n)).collect()) == base


# Made-up readings: a few names, days, minutes and dirty texts.
_text_num = st.one_of(st.none(), st.sampled_from(["0", "1", "2", "3", "4", "-1", "n/d", "", " 7", "12,5"]),
                      st.integers(-5, 40).map(str))
_row = st.tuples(
    st.sampled_from(["1", "2", "3", "042"]),
    st.sampled_from(["A -> B", "A -> C", "Zone", "", None, "Zoné"]),
    _text_num,
    _text_num,
    st.sampled_from(["10-14", "10-15", "atest"]),
    st.sampled_from(["08-00", "08-03", "ml", None]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(_row, min_size=0, max_size=40))
def test_generated_readings_match_python(spark, rows):
    full = [(a, n, s, None, None, f, None, None, None, None, d, m) for a, n, s, f, d, m in rows]
    df = spark.createDataFrame(full, READINGS_TEXT_SCHEMA)
    totals = collections.Counter()
    seen = set()
    minutes = collections.defaultdict(lambda: [0, 0])
    for a, n, s, f, d, m in rows:
        fv, sv = brute.int32(f), brute.int32(s)
        if n and fv is not None:
            totals[n] += fv
            seen.add(n)
        if sv is not None and m is not None:
            minutes[m][0] += sv
            minutes[m][1] += 1 if sv > 0 else 0
    got = {r.name: r.total_flow for r in aggregates.total_flow(df).collect()}
    assert got == {n: totals[n] for n in seen}
    got_m = {r.minute: r.mean_state for r in aggregates.mean_state_by_minute(df).collect()}
    want_m = {m: (v[0] / v[1] if v[1] else None) for m, v in minutes.items()}
    assert got_m.keys() == want_m.keys()
    for m, v in want_m.items():
        assert (got_m[m] is None and v is None) or abs(got_m[m] - v) < 1e-9


def test_scan_is_pruned_and_filtered(spark, sf_dir):
    plan = _plan(aggregates.total_flow(jobs.readings(spark, sf_dir)))
    assert "ReadSchema: struct<name:string,flow:string>" in plan
    assert "IsNotNull(name)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_topk_without_global_sort(spark, sf_dir):
    plan = _plan(rankings.top_total_flow(jobs.readings(spark, sf_dir)))
    assert "TakeOrderedAndProject" in plan


def test_daily_top_names_limits_before_shuffle(spark, sf_dir):
    plan = _plan(rankings.daily_top_names(jobs.readings(spark, sf_dir)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
