"""Every analysis that DuckDB SQL can state is compared with that SQL over
the same tables, on a regular table folder and on the one with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from arcflow.operators import aggregates, catalog, rankings
from arcflow.plans import jobs
from tests.conftest import assert_matches_sql


def test_slowest_at_instant_matches_sql(spark, sf_dir):
    from datetime import timedelta

    r = jobs.readings(spark, sf_dir)
    at = rankings.latest_time(r)
    for metric in ("flow", "state"):
        for tol in (timedelta(minutes=3), timedelta(hours=2)):
            got = rankings.slowest_at_instant(r, at, tol, metric, 10)
            assert_matches_sql(got, sf_dir, rankings.slowest_at_instant_sql(at, tol, metric, 10, 2031))


def test_slowest_over_period_state_and_bounds(spark, odd_dir):
    r = jobs.readings(spark, odd_dir)
    for first, last, metric in (("10-15", "10-17", "state"), ("10-16", "10-16", "flow"), (None, "10-15", "state")):
        got = rankings.slowest_over_period(r, first, last, metric, 7)
        assert_matches_sql(got, odd_dir, rankings.slowest_over_period_sql(first, last, metric, 7))


def test_period_profile_with_all_days_equals_full_profile(spark, odd_dir):
    r = jobs.readings(spark, odd_dir)
    days = [row.day for row in r.select("day").distinct().collect()]
    a = rankings.mean_state_by_minute_over_period(r, days)
    b = aggregates.mean_state_by_minute(r)
    assert sorted(a.collect()) == sorted(b.collect())
