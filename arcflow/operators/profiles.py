"""Sensors grouped by the shape of their day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arcflow.functions import int32_value
from arcflow.operators.quality import with_snapshot_ts
from arcflow.schema import DEFAULT_YEAR
from arcflow.session import checkpoint_dir

#: Clusterings from different starts, of which the closest one counts.
STARTS = 6


def daily_profiles(readings: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(arc_id, profile)``: a sensor's mean flow in each of the 24 hours of the day, over their
    sum. Sensors without any flow are left out."""
    rows = with_snapshot_ts(readings.select("arc_id", "flow", "day", "minute"), year, "ts")
    hours = (
        rows.withColumn("f", int32_value("flow")).where("ts IS NOT NULL AND f >= 0")
        .groupBy("arc_id", F.hour("ts").alias("hour")).agg(F.avg("f").alias("f"))
    )
    day = hours.groupBy("arc_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "f"))).alias("f"), F.sum("f").alias("all"))
    share = lambda h: F.coalesce(F.col("f")[h], F.lit(0.0)) / F.col("all")
    return day.where(F.col("all") > 0).select("arc_id", F.transform(F.sequence(F.lit(0), F.lit(23)), share).alias("profile"))


def sensor_profile_groups(readings: DataFrame, k: int = 6, year: int = DEFAULT_YEAR) -> DataFrame:
    """``(arc_id, group_no, distance)``: ``k`` groups of sensors with like days, such as morning
    or evening traffic whatever its size, and each sensor's distance from the mean
    profile of its group. There are fewer groups if there are fewer profiles."""
    checkpoint_dir(readings.sparkSession)
    profiles = daily_profiles(readings, year).withColumn("features", array_to_vector("profile")).checkpoint()
    if profiles.isEmpty():
        return profiles.select("arc_id", F.lit(1).alias("group_no"), F.lit(0.0).alias("distance"))
    models = [KMeans(k=k, seed=s, maxIter=100, tol=1e-7, initSteps=5).fit(profiles) for s in range(STARTS)]
    best = min(models, key=lambda m: (-sum(n > 0 for n in m.summary.clusterSizes), m.summary.trainingCost))
    grouped = best.transform(profiles).select("arc_id", "profile", (F.col("prediction") + 1).alias("group_no"))
    centres = grouped.groupBy("group_no").agg(F.array(*(F.avg(F.get("profile", F.lit(h))) for h in range(24))).alias("centre"))
    square = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) ** 2), F.lit(0.0), lambda sum, d: sum + d)
    return grouped.join(centres, "group_no").select("arc_id", "group_no", F.sqrt(square).alias("distance"))
