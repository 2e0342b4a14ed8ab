"""Sensor behaviour analyses against their SQL statements and a brute-force
Python count of state changes."""

from __future__ import annotations

import collections
from datetime import datetime

import duckdb
import pytest

from arcflow.operators import behaviour, quality
from arcflow.plans import jobs
from tests import brute
from tests.conftest import assert_matches_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_root

    return f"{data_root()}/{request.param}"


def test_sensor_uptime(spark, folder):
    assert_matches_sql(jobs.sensor_uptime_job(spark, folder), folder, behaviour.SENSOR_UPTIME_SQL)


def test_hourly_flow_profile(spark, folder):
    assert_matches_sql(jobs.hourly_flow_profile_job(spark, folder), folder, behaviour.HOURLY_FLOW_PROFILE_SQL)


def test_daily_state_mix(spark, folder):
    assert_matches_sql(jobs.daily_state_mix_job(spark, folder), folder, behaviour.DAILY_STATE_MIX_SQL)


def test_stuck_sensors(spark, folder):
    assert_matches_sql(jobs.stuck_sensors_job(spark, folder), folder, behaviour.STUCK_SENSORS_SQL)


def _ts(day, minute):
    try:
        return datetime.strptime(f"2031-{day} {minute}", "%Y-%m-%d %H-%M")
    except (TypeError, ValueError):
        return None


def test_state_transitions(spark, folder):
    got = {(r.name, r.from_state, r.to_state): r.n for r in jobs.state_transitions_job(spark, folder).collect()}
    per = collections.defaultdict(dict)
    names = collections.defaultdict(str)
    for r in brute.table(folder, "arc_readings"):
        if r["name"]:
            names[r["arc_id"]] = max(names[r["arc_id"]], r["name"])
        s = brute.int32(r["state"])
        ts = _ts(r["day"], r["minute"]) if r["day"] and r["minute"] and len(r["day"]) == 5 and len(r["minute"]) == 5 else None
        if not r["name"] or ts is None:
            continue
        s = s if s is not None and 1 <= s <= 3 else 0
        per[r["arc_id"]][ts] = max(per[r["arc_id"]].get(ts, 0), s)
    want = collections.Counter()
    for arc, states in per.items():
        seq = [states[t] for t in sorted(states)]
        for a, b in zip(seq, seq[1:]):
            if a != b and a and b:
                want[(names[arc], a, b)] += 1
    assert got == dict(want)


def _readings(spark, rows):
    columns = "arc_id string, name string, state string, flow string, day string, minute string"
    return spark.createDataFrame(rows, columns)


def test_unknown_states_between_two_known_ones_are_no_change(spark):
    times = ["08-00", "08-03", "08-06", "08-09"]
    rows = [("1", "a", s, "1", "10-14", m) for s, m in zip(["1", "0", "3", "2"], times)]
    found = [tuple(r) for r in behaviour.state_transitions(_readings(spark, rows)).collect()]
    assert found == [("a", 3, 2, 1)]


def test_congestion_episodes_by_hand(spark):
    states = [("08-00", "2"), ("08-03", "3"), ("08-03", "1"), ("08-06", "1"), ("08-09", " 3 "), ("08-30", "2"), ("ml", "3")]
    rows = [("1", None, s, "1", "10-14", m) for m, s in states]
    found = behaviour.congestion_episodes(_readings(spark, rows + rows[:1])).orderBy("start_ts").collect()
    clock = lambda t: t.strftime("%H-%M")
    assert [(clock(r.start_ts), clock(r.end_ts), r.n_times, r.n_saturated) for r in found] == [
        ("08-00", "08-03", 2, 1), ("08-09", "08-09", 1, 1), ("08-30", "08-30", 1, 0),
    ]


def test_exceptional_traffic_by_hand(spark):
    flows = [("10-14", "08-00", "2"), ("10-14", "08-30", "4"), ("10-15", "08-00", "9"), ("10-15", "09-00", "0"), ("10-15", "25-00", "7")]
    rows = [("1", "a", "1", f, d, m) for d, m, f in flows] + [("1", "", "1", "5", "10-14", "08-00"), ("1", "a", "1", "x", "10-16", "08-00")]
    found = sorted(tuple(r) for r in behaviour.exceptional_traffic(_readings(spark, rows)).collect())
    assert found == [("a", "10-14", 8, 3.0, 6.0, 2, 0.5), ("a", "10-15", 8, 9.0, 6.0, 2, 1.5), ("a", "10-15", 9, 0.0, 0.0, 1, None)]


def test_short_row_filter_matches_sql(spark, sf_dir):
    found = {tuple(r) for r in jobs.short_row_filter_job(spark, sf_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flat_lines AS FROM read_parquet('{sf_dir}/flat_lines.parquet')")
    assert found == set(con.execute(quality.SHORT_ROW_FILTER_SQL).fetchall())
