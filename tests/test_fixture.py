"""A small hand-computed fixture (all values made up for the test): a name
shared by two sensors, an all-unknown minute, a name seen on one day only
and an accented name."""

from __future__ import annotations

import pytest

from arcflow.functions import decimal_comma_display, state_summary
from arcflow.operators import aggregates, rankings
from arcflow.schema import READINGS_TEXT_SCHEMA

ROWS = [
    "1,Quai Nord -> Centre,1,1,,10,4,9,4,50,03-07,23-57",
    "2,Quai Nord -> Port,2,1,,8,12,8,10,30,03-07,23-57",
    "3,Zone P,0,0,,0,0,0,0,0,03-07,23-57",
    "4,Zone P,0,0,,0,0,0,0,0,03-07,23-57",
    "3,Zone P,0,0,,0,0,0,0,0,03-08,04-00",
    "1,Quai Nord -> Centre,3,1,,30,40,22,31,10,03-08,08-42",
    "2,Quai Nord -> Port,1,1,,12,5,10,6,50,03-08,08-42",
    "5,Allée Sud,3,1,,7,55,6,48,5,03-08,08-42",
    "1,Quai Nord -> Centre,1,1,,5,2,7,3,50,03-08,23-57",
]


@pytest.fixture(scope="module")
def readings(spark):
    rows = [tuple(None if v == "" else v for v in line.split(",")) for line in ROWS]
    return spark.createDataFrame(rows, READINGS_TEXT_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_flows(readings):
    assert as_dict(aggregates.total_flow(readings), "name", "total_flow") == {
        "Allée Sud": 7, "Quai Nord -> Centre": 45, "Quai Nord -> Port": 20, "Zone P": 0,
    }
    assert as_dict(aggregates.avg_daily_flow(readings), "name", "avg_daily_flow") == {
        "Allée Sud": 7.0, "Quai Nord -> Centre": 22.5, "Quai Nord -> Port": 10.0, "Zone P": 0.0,
    }
    daily = {(r.day, r.name): r.daily_flow for r in aggregates.daily_flow(readings).collect()}
    assert daily[("03-07", "Quai Nord -> Centre")] == 10 and daily[("03-08", "Quai Nord -> Centre")] == 35
    assert ("03-07", "Allée Sud") not in daily


def test_states(readings):
    counts = {r.name: (r.n_unknown, r.n_fluid, r.n_dense, r.n_saturated) for r in aggregates.state_counts(readings).collect()}
    assert counts == {
        "Allée Sud": (0, 0, 0, 1), "Quai Nord -> Centre": (0, 2, 0, 1),
        "Quai Nord -> Port": (0, 1, 1, 0), "Zone P": (3, 0, 0, 0),
    }
    minutes = as_dict(aggregates.mean_state_by_minute(readings), "minute", "mean_state")
    assert minutes["04-00"] is None
    assert minutes["08-42"] == pytest.approx(7 / 3) and minutes["23-57"] == pytest.approx(4 / 3)
    summary = as_dict(aggregates.state_counts(readings), "name", "summary")["Quai Nord -> Centre"]
    assert summary == "Inconnu : 0 / Fluide : 2 / Dense : 0 / Saturé : 1"


def test_report_pieces(readings):
    inactive = aggregates.inactive_sensors(readings).collect()
    assert [(r.name, r.n_readings, r.n_known_states) for r in inactive] == [("Zone P", 3, 0)]
    balance = aggregates.direction_balance(readings).collect()
    assert [(r.road, r.low_flow, r.high_flow) for r in balance] == [("Quai Nord", 20, 45)]
    assert balance[0].ratio == pytest.approx(20 / 45)
    top = rankings.top_total_flow(readings, 2).collect()
    assert [(r.rank, r.name) for r in top] == [(1, "Quai Nord -> Centre"), (2, "Quai Nord -> Port")]
    peak = rankings.peak_minutes(readings, 3).collect()
    assert [r.minute for r in peak] == ["08-42", "23-57", "04-00"]
    shared = aggregates.shared_names(readings).collect()
    assert [(r.name, r.n_arcs, r.n_readings) for r in shared] == [("Zone P", 2, 3)]


def test_display_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(25356.125,), (7.0,), (-0.125,), (1234567.0,)], "x double")
    shown = [r.d for r in df.select(decimal_comma_display("x").alias("d")).collect()]
    assert shown == ["25356,13", "7,00", "-0,13", "1234567,00"]


def test_summary_accent_is_composed(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a long, b long, c long, d long")
    text = df.select(state_summary("a", "b", "c", "d").alias("s")).first().s
    assert text.endswith("Satur\u00e9 : 4") and "e\u0301" not in text


def test_numbers_follow_the_text_rule(spark):
    from arcflow.functions import int32_value

    # Made-up texts for the test.
    texts = ["12", " 12 ", "+5", "-0", "007", "2147483647", "2147483648", "-2147483648", "12,5", "n/d", "", "1.0", "-", None]
    want = [12, 12, 5, 0, 7, 2147483647, None, -2147483648, None, None, None, None, None, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.v for r in df.select(int32_value("t").alias("v")).collect()] == want


def test_time_keys(spark):
    from arcflow.functions import file_time_keys, snapshot_timestamp

    names = ["trafic-z000-10-20-11-12.xml", "trafic-z000b-10-20-11-37.xml", "trafic-z000-latest.xml",
             "x-02-30-10-00.xml", "x-10-20-24-00.xml"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    day, minute = file_time_keys("f")
    rows = df.select(day.alias("d"), minute.alias("m"), snapshot_timestamp(day, minute, 2031).alias("ts")).collect()
    assert [(r.d, r.m) for r in rows] == [("10-20", "11-12"), ("10-20", "11-37"), (None, None), ("02-30", "10-00"), ("10-20", "24-00")]
    assert rows[0].ts.isoformat() == "2031-10-20T11:12:00"
    assert rows[2].ts is None and rows[3].ts is None and rows[4].ts is None
