"""What late positions change in hourly figures that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.numeric import round_half_even
from zoneflow.functions.time import epoch_micros
from zoneflow.operators.labelled import congestion_label, hour_grid
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.snapshot import OCCUPANCY_CAP
from zoneflow.operators.spatial import zone_membership
from zoneflow.sources.pings import PING_KEY, with_bad_reason

MINUTE_MICROS = 60_000_000


def late_data_revisions(pings: DataFrame, scenarios: DataFrame, zones: DataFrame, frame: DataFrame,
                        publish_after_min: int = 5) -> DataFrame:
    """Headcount, peak occupancy and label of each zone-hour as published
    ``publish_after_min`` minutes after the hour, and from all positions.

    Both versions come from one pass: a person's minute keeps the ping that
    counts in the end and the one that counted when the hour was published.
    Only where they differ do they go to the zones as two positions.
    """
    days = broadcast_if_small(scenarios.select("scenario_id", "sim_date"))
    good = with_bad_reason(pings, scenarios).where(F.col("bad_reason").isNull()).join(days, "scenario_id")
    hour_end = F.unix_date("sim_date").cast("long") * 1440 + (F.floor(F.col("minute") / 60) + 1) * 60
    live = epoch_micros(F.col("arrived_at")) <= (hour_end + publish_after_min) * MINUTE_MICROS
    latest = F.struct("ts", "arrived_at", (-F.col("x")).alias("west"), (-F.col("y")).alias("south"))
    chosen = good.groupBy(*PING_KEY).agg(F.max(latest).alias("final"), F.max(F.when(live, latest)).alias("live"))

    def position(version: str, counts_final: int, counts_live: int):
        return F.struct((-F.col(version)["west"]).alias("x"), (-F.col(version)["south"]).alias("y"),
                        F.lit(counts_final).alias("in_final"), F.lit(counts_live).alias("in_live"))

    place = [F.struct(F.col(v)["west"], F.col(v)["south"]) for v in ("final", "live")]
    versions = (F.when(F.col("live").isNull(), F.array(position("final", 1, 0)))
                .when(place[0] == place[1], F.array(position("final", 1, 1)))
                .otherwise(F.array(position("final", 1, 0), position("live", 0, 1))))
    members = zone_membership(chosen.select(*PING_KEY, F.inline(versions)), scenarios, zones, keep=["in_final", "in_live"])
    minutes = members.groupBy("scenario_id", "zone_name", "hour", "minute").agg(
        F.sum("in_final").alias("n_final"), F.sum("in_live").alias("n_live"))
    names = ("live", "final")
    hours = minutes.groupBy("scenario_id", "zone_name", "hour").agg(
        *(F.sum(f"n_{v}").alias(f"sum_{v}") for v in names), *(F.max(f"n_{v}").alias(f"peak_{v}") for v in names))

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    def occupancy(version: str):
        return round_half_even(F.least(F.try_divide(zero(f"peak_{version}"), F.col("capacity")), F.lit(OCCUPANCY_CAP)), 4)

    figures = hour_grid(frame.select("scenario_id", "zone_name", "capacity")).join(
        hours, ["scenario_id", "zone_name", "hour"], "left").select(
        "scenario_id", "zone_name", "hour",
        *(round_half_even(zero(f"sum_{v}") / F.col("n_ticks"), 2).alias(f"count_{v}") for v in names),
        *(F.coalesce(occupancy(v), F.lit(0.0)).alias(f"occupancy_{v}") for v in names))
    return figures.select("*", *(congestion_label(F.col(f"occupancy_{v}")).alias(f"label_{v}") for v in names)).withColumn(
        "revised", (F.col("count_live") != F.col("count_final")) | (F.col("occupancy_live") != F.col("occupancy_final"))
        | (F.col("label_live") != F.col("label_final")))
