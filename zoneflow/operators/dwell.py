"""Measured dwell: unbroken runs of ticks an agent spends in a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.sizing import broadcast_if_small

# Planned dwell (minutes) assumed for a zone without a zone_dwell row.
DEFAULT_PLANNED_DWELL = 2.0

RUN_COLUMNS = ["scenario_id", "zone_name", "agent_id", "start_minute", "end_minute", "ticks"]


def dwell_runs(members: DataFrame) -> DataFrame:
    """Maximal runs of consecutive ticks per (scenario, zone, agent).

    One window pass marks run starts and ends (lag/lead of the tick); a
    second window with the same partitioning pairs each start with the next
    end.  Membership rows arrive clustered by (scenario, agent) from the
    clean pings, which already satisfies both windows: no exchange is added.
    """
    w = Window.partitionBy("scenario_id", "zone_name", "agent_id").orderBy("minute")
    marked = members.select(
        "scenario_id", "zone_name", "agent_id", "minute",
        F.coalesce(F.lag("minute").over(w) != F.col("minute") - 1, F.lit(True)).alias("is_start"),
        F.coalesce(F.lead("minute").over(w) != F.col("minute") + 1, F.lit(True)).alias("is_end"))
    bounds = marked.where(F.col("is_start") | F.col("is_end"))
    paired = bounds.withColumn(
        "end_minute",
        F.when(F.col("is_end"), F.col("minute")).otherwise(F.lead("minute").over(w)))
    return (paired.where(F.col("is_start"))
            .select("scenario_id", "zone_name", "agent_id",
                    F.col("minute").alias("start_minute"),
                    F.col("end_minute").cast("int").alias("end_minute"),
                    (F.col("end_minute") - F.col("minute") + 1).cast("int").alias("ticks")))


def dwell_overstays(runs: DataFrame, zone_dwell: DataFrame) -> DataFrame:
    """The tick at which each run first reaches the zone's planned dwell
    (needed = max(1, ceil(threshold)) ticks); runs that never reach it drop out."""
    planned = broadcast_if_small(zone_dwell.select("scenario_id", "zone_name", "dwell_min"))
    threshold = F.coalesce(F.col("dwell_min"), F.lit(DEFAULT_PLANNED_DWELL))
    needed = F.greatest(F.lit(1), F.ceil(threshold)).cast("int")
    return (runs.join(planned, ["scenario_id", "zone_name"], "left")
            .withColumn("threshold", threshold).withColumn("needed", needed)
            .where(F.col("ticks") >= F.col("needed"))
            .select("scenario_id", "zone_name", "agent_id", "start_minute",
                    (F.col("start_minute") + F.col("needed") - 1).cast("int").alias("overstay_minute"),
                    "threshold"))


def overstay_hotspots(overstays: DataFrame, members: DataFrame, frame: DataFrame) -> DataFrame:
    """Per scenario, zone and hour: overstays reached in the hour, people present, their ratio."""
    over = (overstays.withColumn("hour", F.floor(F.col("overstay_minute") / 60).cast("int"))
            .groupBy("scenario_id", "zone_name", "hour").agg(F.count(F.lit(1)).alias("overstays")))
    present = (members.groupBy("scenario_id", "zone_name", "hour", "agent_id").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("scenario_id", "zone_name", "hour").agg(F.count(F.lit(1)).alias("present")))
    grid = frame.select("scenario_id", "zone_name", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    out = (grid.join(over, ["scenario_id", "zone_name", "hour"], "left")
           .join(present, ["scenario_id", "zone_name", "hour"], "left")
           .select("scenario_id", "zone_name", "hour",
                   F.coalesce(F.col("overstays"), F.lit(0)).cast("long").alias("overstays"),
                   F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present")))
    return out.withColumn("rate", F.when(F.col("present") > 0, F.col("overstays") / F.col("present")))
