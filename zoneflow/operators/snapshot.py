"""Snapshot dialect, minute stage: per scenario, zone and tick.

Membership rows (one per agent, zone and tick) are turned into sparse
per-minute activity in one windowed pass: an agent enters a zone at a tick
when it was not a member at the previous tick, and leaves at the first tick
of absence.  The dense minute table is the activity left-joined onto the
scenario x zone x tick grid, so empty minutes are rows too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.geometry import shoelace_area
from zoneflow.functions.numeric import EPS, round_half_even
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.spatial import FIRST_TICK, LAST_TICK, zone_membership
from zoneflow.sources.zones import zone_geometry

# Closing hour assumed for malls whose scenario leaves it unset.
DEFAULT_CLOSING_HOUR = 22
# Planned dwell (minutes) for a zone without a zone_dwell row.
DEFAULT_DWELL = 1.0
SPEED_CAP = 2.0
OCCUPANCY_CAP = 2.0


def member_speed() -> Column:
    """First available of velocity length, reported speed, 0.65 x desired speed."""
    return F.coalesce(F.sqrt(F.col("vx") * F.col("vx") + F.col("vy") * F.col("vy")),
                      F.col("speed"), F.col("desired_speed") * F.lit(0.65))


def membership_with_speed(clean: DataFrame, scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    return zone_membership(clean.withColumn("spd", member_speed()), scenarios, zones, keep=["spd"])


def minute_activity(members: DataFrame) -> DataFrame:
    """Sparse per (scenario_id, zone_name, minute): members, speed sum, entries, exits.

    The lag/lead window runs inside the (scenario, agent) clustering the
    clean pings already have; only the partially aggregated per-minute sums
    are shuffled, by (scenario, zone, minute).  Both layouts spread a busy
    scenario over many tasks.  An exit is booked at the first tick of
    absence, never after the last tick.
    """
    w = Window.partitionBy("scenario_id", "zone_name", "agent_id").orderBy("minute")
    seq = members.select("scenario_id", "zone_name", "minute", "spd",
                         F.lag("minute").over(w).alias("prev_m"),
                         F.lead("minute").over(w).alias("next_m"))
    prev_m, next_m = F.col("prev_m"), F.col("next_m")
    entered = F.when(prev_m.isNull() | (prev_m != F.col("minute") - 1), 1).otherwise(0)
    leaves = (next_m.isNull() | (next_m != F.col("minute") + 1)) & (F.col("minute") < LAST_TICK)
    here = F.struct(F.col("minute").alias("m"), F.lit(1).alias("present"), F.col("spd").alias("spd"),
                    entered.alias("fin"), F.lit(0).alias("fout"))
    gone = F.struct((F.col("minute") + 1).alias("m"), F.lit(0).alias("present"),
                    F.lit(None).cast("double").alias("spd"), F.lit(0).alias("fin"), F.lit(1).alias("fout"))
    events = seq.select(
        "scenario_id", "zone_name",
        F.explode(F.filter(F.array(here, F.when(leaves, gone)), lambda e: e.isNotNull())).alias("e"))
    return events.groupBy("scenario_id", "zone_name", F.col("e.m").alias("minute")).agg(
        F.sum("e.present").cast("long").alias("count"),
        F.sum("e.spd").alias("speed_sum"),
        F.count("e.spd").alias("speed_n"),
        F.sum("e.fin").cast("long").alias("flow_in"),
        F.sum("e.fout").cast("long").alias("flow_out"),
    )


def scenario_zone_frame(scenarios: DataFrame, zones: DataFrame, zone_dwell: DataFrame) -> DataFrame:
    """One row per scenario and zone of its venue, with every attribute the
    features need.  Zones are a fixed catalogue and are broadcast."""
    zg = broadcast_if_small(zone_geometry(zones).select(
        "venue_id", "zone_name", "zone_order", "capacity", "num_exits",
        F.col("area_sqm"), F.col("polygon")))
    sz = scenarios.join(zg, "venue_id")
    dwell = broadcast_if_small(zone_dwell.select("scenario_id", "zone_name", "dwell_min"))
    return (sz.join(dwell, ["scenario_id", "zone_name"], "left")
            .withColumn("area", shoelace_area(F.col("polygon")))
            .drop("polygon"))


def speed_factor(hour: Column) -> Column:
    """Mall closing rush: from hour c-1 mean speed is multiplied by 1 + 0.3 (hour - c + 1)."""
    closing = F.coalesce(F.col("closing_hour"), F.lit(DEFAULT_CLOSING_HOUR))
    return F.when((F.col("venue_type") == "mall") & (hour >= closing - 1),
                  F.lit(1.0) + F.lit(0.3) * (hour - (closing - 1))).otherwise(F.lit(1.0))


def blocked_flag(hour: Column) -> Column:
    """1 when the scenario blocks this zone's exits from an hour at or before ``hour``."""
    listed = F.coalesce(F.array_contains(F.col("exit_blocked_z"), F.col("zone_name")), F.lit(False))
    return F.when(F.col("exit_blocked_h").isNotNull() & (F.col("exit_blocked_h") <= hour) & listed,
                  F.lit(1)).otherwise(F.lit(0))


def event_offset(c: str, hour: Column) -> Column:
    """Signed hours to the event's start/end, -1 when unset."""
    unset = F.col(c).isNull() | (F.col(c) == -1)
    return F.when(unset, F.lit(-1)).otherwise(F.col(c) - hour).cast("int")


def minute_values(df: DataFrame) -> DataFrame:
    """Per-minute snapshot columns from counts, speed sums and flows plus
    scenario/zone attributes (missing activity counts as zero)."""
    hour = F.col("hour")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    fin = F.coalesce(F.col("flow_in"), F.lit(0)).cast("long")
    fout = F.coalesce(F.col("flow_out"), F.lit(0)).cast("long")
    raw_density = F.try_divide(count, F.col("area"))
    mean_speed = F.when(F.coalesce(F.col("speed_n"), F.lit(0)) > 0,
                        F.col("speed_sum") / F.col("speed_n")).otherwise(F.lit(0.0))
    flag = blocked_flag(hour)
    return df.select(
        "*",
        count.alias("_count"), fin.alias("_fin"), fout.alias("_fout"),
        round_half_even(raw_density, 5).alias("_density"),
        round_half_even(F.least(F.try_divide(count, F.col("capacity")), F.lit(OCCUPANCY_CAP)), 4).alias("_occ"),
        round_half_even(F.least(mean_speed * speed_factor(hour), F.lit(SPEED_CAP)), 4).alias("_speed"),
        round_half_even(fin / (fout + F.lit(EPS)), 4).alias("_ratio"),
        F.coalesce(F.col("dwell_min"), F.lit(DEFAULT_DWELL)).alias("_dwell"),
        round_half_even(raw_density * F.greatest(F.abs(fin - fout).cast("double"), F.lit(0.1)), 5)
        .alias("_pressure"),
        flag.alias("_flag"),
        F.greatest(F.lit(1), F.col("num_exits") - flag).alias("_exits_open"),
    )


def minute_snapshots(activity: DataFrame, frame: DataFrame) -> DataFrame:
    """Dense snapshot table: every scenario, zone and tick 1-1439."""
    ticks = frame.select("*", F.explode(F.sequence(F.lit(FIRST_TICK), F.lit(LAST_TICK))).alias("minute"))
    dense = ticks.join(activity, ["scenario_id", "zone_name", "minute"], "left") \
        .withColumn("hour", F.floor(F.col("minute") / 60).cast("int"))
    v = minute_values(dense)
    return v.select(
        "scenario_id", "zone_name", "minute", "hour",
        F.col("_count").alias("count"), F.col("_density").alias("density"),
        F.col("_occ").alias("occupancy_ratio"), F.col("_speed").alias("avg_speed"),
        F.col("_fin").alias("flow_in"), F.col("_fout").alias("flow_out"),
        (F.col("_fin") - F.col("_fout")).alias("flow_imbalance"),
        F.col("_ratio").alias("flow_ratio"), F.col("_dwell").alias("avg_dwelltime"),
        F.col("_pressure").alias("pressure_score"), F.col("_flag").alias("exit_blocked_flag"),
        F.col("_exits_open").cast("int").alias("exits_open_count"),
        event_offset("ev_start", F.col("hour")).alias("time_to_event_start"),
        event_offset("ev_end", F.col("hour")).alias("time_to_event_end"),
    )


def sampled_zone_speed(members: DataFrame, frame: DataFrame, cap: int = 40) -> DataFrame:
    """Mean zone speed per tick from at most ``cap`` members (lowest agent ids).

    The cheaper variant of the snapshot speed: ``row_number() <= cap`` is
    planned as a group limit, so a crowded zone-tick never keeps more than
    ``cap`` rows.
    """
    w = Window.partitionBy("scenario_id", "zone_name", "minute").orderBy("agent_id")
    sample = members.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= cap)
    agg = sample.groupBy("scenario_id", "zone_name", "minute").agg(
        F.count(F.lit(1)).cast("int").alias("sampled"),
        F.sum("spd").alias("speed_sum"), F.count("spd").alias("speed_n"))
    attrs = frame.select("scenario_id", "zone_name", "venue_type", "closing_hour")
    hour = F.floor(F.col("minute") / 60)
    mean_speed = F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")).otherwise(F.lit(0.0))
    return agg.join(attrs, ["scenario_id", "zone_name"]).select(
        "scenario_id", "zone_name", "minute", "sampled",
        round_half_even(F.least(mean_speed * speed_factor(hour), F.lit(SPEED_CAP)), 4).alias("avg_speed"))
