"""What keeps a task's memory and the shuffled data small on large tables. All rows are made up."""

import glob
import re
import tempfile

import pytest

from arcflow.operators import quality
from arcflow.operators.behaviour import three_minute_series
from arcflow.operators.network import travel_times
from arcflow.plans.ingest import build_readings_table
from arcflow.schema import READINGS_TEXT_SCHEMA
from arcflow.sinks import csv_compaction_sink
from arcflow.sources import read_readings


def readings(spark, n):
    rows = [(str(k % 400), "a", "1", *[None] * 2, "5", *[None] * 3, "36", f"03-{k % 9 + 10}", "12-00") for k in range(n)]
    return spark.createDataFrame(rows, READINGS_TEXT_SCHEMA)


def plans(spark, run):
    """The plans of the queries that ``run`` executes."""
    store = spark._jsparkSession.sharedState().statusStore()
    before = store.executionsCount()
    run()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    found = store.executionsList()
    return [found.apply(i).physicalPlanDescription() for i in range(before, found.size())]


@pytest.mark.parametrize("group", [quality.deduplicated_readings, quality.repeated_snapshot_rows, three_minute_series])
def test_readings_are_grouped_by_more_tasks_the_more_there_are(spark, monkeypatch, group):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    assert group(readings(spark, 1000)).rdd.getNumPartitions() == 10
    assert group(readings(spark, 2000)).rdd.getNumPartitions() == 20


def test_csv_files_are_cut_by_size_without_a_shuffle(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/c"
    rows = readings(spark, 100).coalesce(1)
    written = [p for p in plans(spark, lambda: csv_compaction_sink(rows, out, 800)) if "InsertIntoHadoopFs" in p]
    assert written and not any("Exchange" in p for p in written)
    assert len(glob.glob(f"{out}/part-*")) == 10
    assert sorted(read_readings(spark, out, "csv").collect(), key=repr) == sorted(rows.collect(), key=repr)


def test_days_are_written_without_sorting_the_readings(spark):
    out = tempfile.mkdtemp(prefix="table-")
    written = [p for p in plans(spark, lambda: build_readings_table(readings(spark, 100), out)) if "InsertIntoHadoopFs" in p]
    assert written and not any(re.search(r"\bSort\b", p) for p in written)
    assert len(glob.glob(f"{out}/table/day=*")) == 9


def test_links_between_sensors_stay_in_place_over_all_turns(spark):
    places = [(str(k), k, f"{20 * k} 0 {20 * k + 10} 0") for k in range(3)]
    found = []
    catalog = spark.createDataFrame(places, "arc_id string, pos long, geometry string")
    used = plans(spark, lambda: found.extend(travel_times(readings(spark, 100), catalog, link=10.0).collect()))
    assert {r["arc_id"]: round(r["travel_s"], 6) for r in found} == {"0": 1.0, "1": 3.0, "2": 5.0}
    assert any("InMemoryTableScan" in p for p in used)
