"""Catalog checks against plain Python, the approximate aggregates against
exact counts, and the report's shape."""

from __future__ import annotations

import collections
import unicodedata

import pytest

from arcflow.plans import jobs, report
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_suspect_names(spark, folder):
    got = {(r.name, r.issue, r.n_ids) for r in jobs.suspect_names_job(spark, folder).collect()}
    ids = collections.defaultdict(set)
    for e in brute.table(folder, "arc_catalog"):
        if e["name"] is not None:
            ids[e["name"]].add(e["arc_id"])
    want = set()
    for name, s in ids.items():
        if name == "":
            issue = "empty"
        elif "??" in name:
            issue = "lost_accent"
        elif unicodedata.normalize("NFC", name) != name:
            issue = "decomposed"
        elif name[:1] in " \t\n\r\f\v" or name[-1:] in " \t\n\r\f\v":
            issue = "outer_space"
        elif len(name) > 200:
            issue = "too_long"
        else:
            continue
        want.add((name, issue, len(s)))
    assert got == want
    assert {i for _, i, _ in want} >= {"lost_accent", "decomposed", "outer_space"}


def test_approx_distinct_arcs(spark, folder):
    got = {r.name: r.n_arcs_est for r in jobs.approx_distinct_arcs_per_name_job(spark, folder).collect()}
    exact = collections.defaultdict(set)
    for r in brute.table(folder, "arc_readings"):
        if r["name"]:
            exact[r["name"]].add(r["arc_id"])
    assert set(got) == set(exact)
    close = sum(1 for n, ids in exact.items() if abs(got[n] - len(ids)) <= max(0.1 * len(ids), 1 if len(ids) == 1 else 0))
    assert close >= 0.95 * len(exact)


def test_approx_percentiles(spark, folder):
    got = {r.name: (r.n, r.p50, r.p95) for r in jobs.approx_flow_percentiles_by_name_job(spark, folder).collect()}
    flows = collections.defaultdict(list)
    for r in brute.table(folder, "arc_readings"):
        v = brute.int32(r["flow"])
        if r["name"] and v is not None:
            flows[r["name"]].append(v)
    assert set(got) == set(flows)
    for name, values in flows.items():
        values.sort()
        n, p50, p95 = got[name]
        assert n == len(values)
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, p50), (0.95, p95)):
            lo, hi = values.index(v), len(values) - 1 - values[::-1].index(v)
            assert lo - slack <= q * n <= hi + 1 + slack, (name, q, v)


def test_gml_free_catalog_views(spark, folder):
    changes = {r.arc_id: (r.n_entries, r.first_name, r.last_name) for r in jobs.catalog_name_changes_job(spark, folder).collect()}
    entries = collections.defaultdict(list)
    for e in brute.table(folder, "arc_catalog"):
        entries[e["arc_id"]].append((e["pos"], e["name"]))
    want = {}
    for arc, es in entries.items():
        es.sort(key=lambda x: x[0])
        if len({n for _, n in es}) > 1:
            want[arc] = (len(es), es[0][1], es[-1][1])
    assert changes == want


def test_traffic_report_sections(spark, folder):
    from arcflow.operators import aggregates, rankings

    rows = jobs.readings(spark, folder)
    rep = report.traffic_report(rows).collect()
    sections = collections.defaultdict(list)
    for r in rep:
        sections[r.section].append(r)
    for v in sections.values():
        v.sort(key=lambda r: r.rank)

    def labels(name):
        return [(r.rank, r.label) for r in sections[name]]

    assert labels("busiest_total_flow") == [(r.rank, r.name) for r in rankings.top_total_flow(rows).collect()]
    top_avg = rankings.top_avg_daily_flow(rows).collect()
    assert labels("busiest_mean_day") == [(r.rank, r.name) for r in top_avg]
    assert [r.display for r in sections["busiest_mean_day"]] == [r.display for r in top_avg]
    assert labels("most_saturated") == [(r.rank, r.name) for r in rankings.most_saturated(rows).collect()]
    assert labels("rush_hour_minutes") == [(r.rank, r.minute) for r in rankings.peak_minutes(rows).collect()]
    assert labels("busiest_state_mix") == [(r.rank, r.name) for r in rankings.busiest_state_profile(rows).collect()]
    balance = {r.road: r.ratio for r in aggregates.direction_balance(rows).collect()}
    for r in sections["unbalanced_roads"]:
        assert r.value == pytest.approx(balance[r.label])
    want = aggregates.flow_consistency(rows).first().correlation
    got = sections["flow_consistency"][0].value
    assert (got is None and want is None) or got == pytest.approx(want)
    zero = aggregates.inactive_sensors(rows).count()
    assert sections["zero_flow_names"][0].value == zero
