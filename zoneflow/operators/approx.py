"""Approximate distinct counts and quantiles for very large feeds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) aggregate map-side with fixed-size buffers, so a hot key never
needs its raw values gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.quality import QUANTILE_ACCURACY
from zoneflow.operators.spatial import with_venue

# Relative standard deviation of the distinct-count sketches.
VISITORS_RSD = 0.01
UNIQUES_RSD = 0.004


def approx_hourly_visitors(members: DataFrame) -> DataFrame:
    """Approximate distinct agents and exact membership rows per zone-hour."""
    return members.groupBy("scenario_id", "zone_name", "hour").agg(
        F.approx_count_distinct("agent_id", VISITORS_RSD).cast("long").alias("visitors"),
        F.count(F.lit(1)).alias("members"))


def approx_hourly_uniques(clean: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Approximate distinct (scenario, agent) per venue and hour of day."""
    pts = with_venue(clean.select("scenario_id", "agent_id", "minute"), scenarios)
    return pts.groupBy("venue_id", F.floor(F.col("minute") / 60).cast("int").alias("hour")).agg(
        F.approx_count_distinct(F.xxhash64("scenario_id", "agent_id"), UNIQUES_RSD).cast("long").alias("people"))


def approx_dwell_percentiles(runs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Exact run count and approximate median / 90th percentile run length per venue zone."""
    return (with_venue(runs, scenarios).groupBy("venue_id", "zone_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("ticks", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
        .select("venue_id", "zone_name", F.col("runs").cast("long"),
                F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))
