"""Snapshot dialect, hourly stage: the labelled 39-column zone-hour table.

Hourly values are rolled up from the sparse per-minute activity; a minute
without activity contributes zeros, so means divide by the hour's tick count
(59 in hour 0, 60 otherwise) instead of by the rows seen.  Means of values
that were rounded per minute are summed as exact integers and divided once,
which makes them independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.numeric import EPS, clip, round_half_even, scaled_long
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.snapshot import blocked_flag, event_offset, minute_values
from zoneflow.operators.spatial import FIRST_TICK, LAST_TICK
from zoneflow.schemas import SNAPSHOT_FEATURES
from zoneflow.sources.zones import zone_edges

# Congestion label thresholds on the hour's peak (rounded) occupancy ratio:
# below LOW is Normal (0), below HIGH is Congested (1), otherwise Surge (2).
LABEL_LOW = 0.40
LABEL_HIGH = 0.75
LABEL_NAMES = {0: "Normal", 1: "Congested", 2: "Surge"}

_FRAME_KEY = ["scenario_id", "zone_name"]


def ticks_in_hour(hour: Column) -> Column:
    """Number of ticks (minutes FIRST_TICK..LAST_TICK) falling in ``hour``."""
    lo = F.greatest(hour * 60, F.lit(FIRST_TICK))
    hi = F.least(hour * 60 + 59, F.lit(LAST_TICK))
    return F.greatest(hi - lo + 1, F.lit(0)).cast("long")


def congestion_label(occupancy: Column, low: float = LABEL_LOW, high: float = LABEL_HIGH) -> Column:
    return (F.when(occupancy < low, F.lit(0)).when(occupancy < high, F.lit(1))
            .otherwise(F.lit(2)).cast("int"))


def z(c: str) -> Column:
    """Column ``c`` with NULL (no activity) read as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def hourly_activity(activity: DataFrame, frame: DataFrame) -> DataFrame:
    """Per (scenario, zone, hour) sums and peaks of the rounded minute values,
    over the minutes with activity only."""
    attrs = frame.select(*_FRAME_KEY, "area", "capacity", "num_exits", "venue_type",
                         "closing_hour", "exit_blocked_h", "exit_blocked_z", "dwell_min")
    mv = minute_values(activity.join(attrs, _FRAME_KEY)
                       .withColumn("hour", F.floor(F.col("minute") / 60).cast("int")))
    return mv.groupBy(*_FRAME_KEY, "hour").agg(
        F.sum("_count").alias("sum_count"),
        F.max("_density").alias("max_density"),
        F.sum(scaled_long(F.col("_density"), 5)).alias("sum_density_e5"),
        F.sum(scaled_long(F.col("_speed"), 4)).alias("sum_speed_e4"),
        F.max("_occ").alias("max_occ"),
        F.sum("_fin").alias("flow_in"),
        F.sum("_fout").alias("flow_out"),
        F.max("_pressure").alias("max_pressure"),
    )


def hour_grid(frame: DataFrame) -> DataFrame:
    """Every scenario, zone and hour 0-23 with the hour's tick count."""
    return (frame.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
            .withColumn("n_ticks", ticks_in_hour(F.col("hour"))))


def neighbor_stats(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (scenario, zone, hour): summed mean-minute densities (scaled), number
    of neighbours and summed inflow over the zone's listed, known neighbours.

    Each zone-hour row is sent to the zones that list it as a neighbour via a
    broadcast of the (fixed) edge list, then summed: one join, one aggregate.
    """
    edges = broadcast_if_small(zone_edges(zones).select(
        "venue_id", F.col("zone_name").alias("src_zone"), F.col("neighbor").alias("zone_name")))
    contrib = hourly.select("scenario_id", "venue_id", "zone_name", "hour",
                            "sum_density_e5", "flow_in").join(edges, ["venue_id", "zone_name"])
    return contrib.groupBy("scenario_id", F.col("src_zone").alias("zone_name"), "hour").agg(
        F.sum("sum_density_e5").alias("nb_density_e5"),
        F.count(F.lit(1)).alias("nb_n"),
        F.sum("flow_in").alias("nb_flow_in"),
    )


def labelled_features(activity: DataFrame, frame: DataFrame, zones: DataFrame) -> DataFrame:
    """The 39-column labelled feature table, one row per scenario, zone and hour."""
    sums = hourly_activity(activity, frame)
    grid = hour_grid(frame).join(sums, [*_FRAME_KEY, "hour"], "left")
    base = (grid
            .withColumn("count_mean", z("sum_count") / F.col("n_ticks"))
            .withColumn("density_max", F.coalesce(F.col("max_density"), F.lit(0.0)))
            .withColumn("flow_in", z("flow_in").cast("long"))
            .withColumn("flow_out", z("flow_out").cast("long"))
            .withColumn("sum_density_e5", z("sum_density_e5").cast("long")))

    nb = neighbor_stats(base, zones)
    w = Window.partitionBy(*_FRAME_KEY).orderBy("hour")
    prior3 = w.rangeBetween(-3, -1)
    prev_count = F.lag("count_mean", 1, 0.0).over(w)
    prev_density = F.lag("density_max", 1, 0.0).over(w)
    rolling = F.sum(z("sum_count")).over(prior3) / F.sum("n_ticks").over(prior3)
    d_change = F.col("density_max") - prev_density
    d_change = F.when(F.col("density_change_clip").isNull(), d_change).otherwise(
        clip(d_change, -F.col("density_change_clip"), F.col("density_change_clip")))
    occupancy = round_half_even(F.coalesce(F.col("max_occ"), F.lit(0.0)), 4)
    flag = blocked_flag(F.col("hour"))

    feats = base.join(nb, [*_FRAME_KEY, "hour"], "left").select(
        F.col("zone_name"), F.col("venue_type"),
        round_half_even(F.col("count_mean"), 2).alias("count"),
        round_half_even(F.col("density_max"), 5).alias("density"),
        occupancy.alias("occupancy_ratio"),
        round_half_even(z("sum_speed_e4") / (F.col("n_ticks") * F.lit(1e4)), 4).alias("avg_speed"),
        F.col("flow_in"),
        round_half_even(F.coalesce(F.col("dwell_min"), F.lit(1.0)), 2).alias("avg_dwelltime"),
        F.col("flow_out"),
        (F.col("flow_in") - F.col("flow_out")).alias("flow_imbalance"),
        round_half_even(F.col("flow_in") / (F.col("flow_out") + F.lit(EPS)), 4).alias("flow_ratio"),
        round_half_even(prev_count, 2).alias("count_t_1"),
        round_half_even(prev_density, 5).alias("density_t_1"),
        F.lag("flow_in", 1, 0).over(w).cast("long").alias("flow_in_t_1"),
        round_half_even(F.col("count_mean") - prev_count, 2).alias("count_trend"),
        round_half_even(d_change, 5).alias("density_change_rate"),
        round_half_even(F.coalesce(rolling, F.col("count_mean")), 2).alias("rolling_count_3h"),
        round_half_even(F.when(F.col("nb_n") > 0, F.col("nb_density_e5")
                               / (F.col("nb_n") * F.col("n_ticks") * F.lit(1e5))).otherwise(0.0), 5)
        .alias("neighbor_density_avg"),
        round_half_even(F.coalesce(F.col("nb_flow_in"), F.lit(0)).cast("double"), 2).alias("neighbor_flow_in"),
        F.col("event_type"), F.col("event_scale"),
        event_offset("ev_start", F.col("hour")).alias("time_to_event_start"),
        event_offset("ev_end", F.col("hour")).alias("time_to_event_end"),
        F.col("hour").alias("hour_of_day"),
        F.lit(1).alias("day_of_week"),
        F.col("is_holiday").alias("is_weekend"),
        round_half_even(F.coalesce(F.col("max_pressure"), F.lit(0.0)), 5).alias("pressure_score"),
        flag.alias("exit_blocked_flag"),
        F.greatest(F.lit(1), F.col("num_exits") - flag).alias("exits_open_count"),
        F.col("capacity").alias("zone_capacity"),
        F.col("area_sqm").alias("zone_area_sqm"),
        F.col("num_exits"),
        F.col("weather"), F.col("temperature_c"),
        F.col("scenario_id"), F.col("name").alias("scenario_name"),
        F.col("model").alias("model_used"), F.col("cat").alias("category"),
        congestion_label(occupancy).alias("label"),
    )
    return feats.select(*[F.col(c).cast(t).alias(c) for c, t in SNAPSHOT_FEATURES])
