"""Series, forecast, spread of jams, travel times, groups of sensors and live
alerts, against SQL or plain Python on the stored tables. Landed files of the
alerts are made up."""

from __future__ import annotations

import heapq
import math
import os
import random
import re
import tempfile
from collections import defaultdict

import numpy as np

from arcflow.operators import network
from arcflow.operators.network import CONGESTION_SPREAD_SQL
from arcflow.operators.profiles import daily_profiles
from arcflow.operators.series import GAP_FILLED_SERIES_SQL
from arcflow.plans import jobs
from tests.conftest import assert_matches_sql, duck_for


def test_series_without_gaps(spark, odd_dir):
    assert_matches_sql(jobs.gap_filled_series_job(spark, odd_dir), odd_dir, GAP_FILLED_SERIES_SQL)


def test_spread_of_jams(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_matches_sql(jobs.congestion_spread_job(spark, folder), folder, CONGESTION_SPREAD_SQL)


def test_spread_of_jams_in_crowded_squares(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(network, "SENSORS", 3)
    found = jobs.congestion_spread_job(spark, sf_dir)
    assert_matches_sql(found, sf_dir, CONGESTION_SPREAD_SQL)
    # A sensor travels with all its jams: the table is not joined jam by jam.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "times" in plan and "slot" not in plan


def test_travel_times_are_the_shortest_ways(spark, sf_dir):
    con = duck_for(sf_dir)
    decimal = re.compile(r"[+-]?(?:\d+\.?\d*|\.\d+)$")
    segments, first = {}, {}
    for arc, pos, text in con.execute("SELECT arc_id, pos, geometry FROM arc_catalog ORDER BY pos").fetchall():
        first.setdefault(arc, pos)
        numbers = (text or "").split()
        if len(numbers) >= 4 and len(numbers) % 2 == 0 and all(map(decimal.match, numbers)):
            v = list(map(float, numbers))
            segments[arc] = list(zip(v[::2], v[1::2]))
    speeds = defaultdict(list)
    for arc, text in con.execute("SELECT arc_id, trim(speed) FROM arc_readings WHERE speed IS NOT NULL").fetchall():
        if decimal.match(text) and float(text) > 0:
            speeds[arc].append(float(text) / 3.6)
    roads = {a: (p, sum(map(math.dist, p, p[1:])), sum(speeds[a]) / len(speeds[a])) for a, p in segments.items() if speeds[a]}
    start = min(roads, key=first.get)
    done, todo = {}, [(roads[start][1] / roads[start][2], start)]
    while todo:
        t, a = heapq.heappop(todo)
        if a not in done:
            done[a] = t
            for b, (points, length, speed) in roads.items():
                if b not in done and (gap := math.dist(roads[a][0][-1], points[0])) <= 1000:
                    heapq.heappush(todo, (t + (gap + length) / speed, b))
    found = {r.arc_id: r.travel_s for r in jobs.travel_times_job(spark, sf_dir).collect()}
    assert found.keys() == done.keys() and all(math.isclose(found[a], done[a]) for a in done)


def test_groups_have_the_nearest_centres(spark, sf_dir):
    rows = jobs.sensor_profile_groups_job(spark, sf_dir).collect()
    profiles = {r.arc_id: np.array(r.profile) for r in daily_profiles(jobs.readings(spark, sf_dir)).collect()}
    assert {r.arc_id for r in rows} == set(profiles) and {r.group_no for r in rows} == set(range(1, 7))
    centres = {g: np.mean([profiles[r.arc_id] for r in rows if r.group_no == g], axis=0) for g in range(1, 7)}
    strays = 0
    for r in rows:
        own = np.linalg.norm(profiles[r.arc_id] - centres[r.group_no])
        assert math.isclose(own, r.distance, abs_tol=1e-9)
        strays += any(np.linalg.norm(profiles[r.arc_id] - c) < own - 1e-9 for c in centres.values())
    assert strays <= len(rows) // 100


def test_forecast_beats_the_mean_flow(spark, sf_dir):
    rows = jobs.flow_forecast_job(spark, sf_dir).collect()
    assert len(rows) == 24 * len({r.arc_id for r in rows})
    sql = "SELECT arc_id, avg(TRY_CAST(flow AS INTEGER)) FROM arc_readings WHERE TRY_CAST(flow AS INTEGER) >= 0 GROUP BY 1"
    mean = dict(duck_for(sf_dir).execute(sql).fetchall())
    known = [r for r in rows if r.actual_flow is not None]
    error = sum(abs(r.forecast_flow - r.actual_flow) for r in known)
    usual = sum(abs(mean[r.arc_id] - r.actual_flow) for r in known)
    assert known and error < 0.9 * usual, error / usual
