"""Venue population per tick, entry saturation, busiest zones and daily peaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.numeric import round_half_even
from zoneflow.operators.labelled import congestion_label, hour_grid
from zoneflow.operators.snapshot import OCCUPANCY_CAP
from zoneflow.operators.spatial import FIRST_TICK, LAST_TICK

# Admission rule per venue type: (population limit, admission batch per tick).
ENTRY_LIMITS = {"stadium": (2000, 25)}
DEFAULT_ENTRY_LIMIT = (1400, 20)
# Entry pauses when the gate zones hold this share of their joint capacity.
GATE_FILL_PAUSE = 0.85
GATE_ORDERS = (0, 1)


def scenario_ticks(scenarios: DataFrame) -> DataFrame:
    """Every scenario and tick 1-1439."""
    return scenarios.select("scenario_id", F.explode(F.sequence(F.lit(FIRST_TICK), F.lit(LAST_TICK)))
                            .alias("minute"))


def venue_population(clean: DataFrame, members: DataFrame, scenarios: DataFrame) -> DataFrame:
    """People in the venue per tick beside people inside any zone and the sum of zone counts.

    Membership is first reduced per (scenario, tick, agent), so the distinct
    count per tick is a plain count of a pre-aggregated table.
    """
    pop = (clean.where(F.col("minute").between(FIRST_TICK, LAST_TICK))
           .groupBy("scenario_id", "minute").agg(F.count(F.lit(1)).alias("population")))
    per_agent = members.groupBy("scenario_id", "minute", "agent_id").agg(F.count(F.lit(1)).alias("n"))
    inside = per_agent.groupBy("scenario_id", "minute").agg(
        F.count(F.lit(1)).alias("in_zones"), F.sum("n").alias("zone_sum"))
    return (scenario_ticks(scenarios)
            .join(pop, ["scenario_id", "minute"], "left")
            .join(inside, ["scenario_id", "minute"], "left")
            .select("scenario_id", "minute",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("population", "in_zones", "zone_sum")]))


def _limit_and_batch():
    limit = F.lit(DEFAULT_ENTRY_LIMIT[0])
    batch = F.lit(DEFAULT_ENTRY_LIMIT[1])
    for vt, (lim, bat) in ENTRY_LIMITS.items():
        limit = F.when(F.col("venue_type") == vt, F.lit(lim)).otherwise(limit)
        batch = F.when(F.col("venue_type") == vt, F.lit(bat)).otherwise(batch)
    return limit, batch


def entry_saturation(members: DataFrame, population: DataFrame, scenarios: DataFrame,
                     zones: DataFrame) -> DataFrame:
    """Per tick: gate headcount and capacity, population, pause flag and admission headroom."""
    gate_counts = (members.where(F.col("zone_order").isin(*GATE_ORDERS))
                   .groupBy("scenario_id", "minute").agg(F.count(F.lit(1)).alias("gate_count")))
    gate_cap = (zones.where(F.col("zone_order").isin(*GATE_ORDERS))
                .groupBy("venue_id").agg(F.sum("capacity").alias("gate_capacity")))
    scen = scenarios.select("scenario_id", "venue_id", "venue_type").join(gate_cap, "venue_id", "left")
    limit, batch = _limit_and_batch()
    df = (population.select("scenario_id", "minute", "population")
          .join(gate_counts, ["scenario_id", "minute"], "left")
          .join(scen, "scenario_id")
          .withColumn("gate_count", F.coalesce(F.col("gate_count"), F.lit(0)).cast("long"))
          .withColumn("gate_capacity", F.coalesce(F.col("gate_capacity"), F.lit(0)).cast("long"))
          .withColumn("limit", limit).withColumn("batch", batch))
    paused = ((F.col("gate_count") >= F.lit(GATE_FILL_PAUSE) * F.col("gate_capacity"))
              | (F.col("population") >= F.col("limit")))
    return df.select(
        "scenario_id", "minute", "gate_count", "gate_capacity", "population",
        paused.alias("paused"),
        F.when(paused, F.lit(0)).otherwise(F.least(F.col("limit") - F.col("population"), F.col("batch")))
        .cast("int").alias("headroom"))


def busiest_zones(activity: DataFrame, frame: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` zones by headcount at each on-the-hour tick (60 ... 1380).

    Zones with nobody take part; ties go to declaration order.  The
    ``row_number() <= k`` filter is planned as a group limit, so each
    scenario-tick keeps only k rows before anything is gathered.
    """
    hours = frame.select("scenario_id", "zone_name", "zone_order",
                         F.explode(F.sequence(F.lit(60), F.lit(1380), F.lit(60))).alias("minute"))
    counts = activity.where(F.col("minute") % 60 == 0).select("scenario_id", "zone_name", "minute", "count")
    w = Window.partitionBy("scenario_id", "minute").orderBy(F.col("count").desc(), F.col("zone_order"))
    ranked = (hours.join(counts, ["scenario_id", "zone_name", "minute"], "left")
              .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    whole = Window.partitionBy("scenario_id", "minute")
    entries = F.array_sort(F.collect_list(F.struct("rank", F.concat_ws("=", "zone_name", F.col("count").cast("string"))
                                                    .alias("txt"))).over(whole))
    return ranked.select("scenario_id", "minute", F.col("rank").cast("int").alias("rank"), "zone_name", "count",
                         F.array_join(F.transform(entries, lambda e: e["txt"]), ", ").alias("top_list"))


def daily_zone_peaks(activity: DataFrame, frame: DataFrame) -> DataFrame:
    """Per scenario and zone: the day's peak headcount, its earliest tick,
    peak occupancy and ticks over capacity."""
    cap = frame.select("scenario_id", "zone_name", "capacity")
    per = (activity.join(cap, ["scenario_id", "zone_name"])
           .groupBy("scenario_id", "zone_name").agg(
               F.max(F.struct(F.col("count"), (-F.col("minute")).alias("neg_minute"))).alias("peak"),
               F.count_if(F.col("count") > F.col("capacity")).alias("over")))
    peak = F.coalesce(F.col("peak")["count"], F.lit(0)).cast("long")
    return (frame.select("scenario_id", "zone_name", "capacity")
            .join(per, ["scenario_id", "zone_name"], "left")
            .select("scenario_id", "zone_name", peak.alias("peak_count"),
                    F.when(peak > 0, -F.col("peak")["neg_minute"]).cast("int").alias("peak_minute"),
                    round_half_even(F.least(F.try_divide(peak, F.col("capacity")), F.lit(OCCUPANCY_CAP)), 4)
                    .alias("peak_occupancy"),
                    F.coalesce(F.col("over"), F.lit(0)).cast("long").alias("over_capacity_minutes")))


# Share of capacity from which a zone counts as nearly full (the same fill
# level at which entry through the gates pauses).
NEAR_CAPACITY = GATE_FILL_PAUSE


def zone_capacity_utilisation(activity: DataFrame, frame: DataFrame) -> DataFrame:
    """Per scenario, zone and hour 0-23: ticks at or above 85% of capacity,
    their share of the hour's ticks, and the hour's peak headcount.

    Only minutes with members can be near capacity, so the sparse minute
    activity is aggregated and then placed on the full zone-hour grid.
    """
    cap = frame.select("scenario_id", "zone_name", "capacity")
    near = F.col("count") >= F.lit(NEAR_CAPACITY) * F.col("capacity")
    per_hour = (activity.join(cap, ["scenario_id", "zone_name"])
                .groupBy("scenario_id", "zone_name", F.floor(F.col("minute") / 60).cast("int").alias("hour"))
                .agg(F.count_if(near).alias("near"), F.max("count").alias("peak")))
    grid = hour_grid(frame.select("scenario_id", "zone_name"))
    out = grid.join(per_hour, ["scenario_id", "zone_name", "hour"], "left")
    near_ticks = F.coalesce(F.col("near"), F.lit(0)).cast("long")
    return out.select("scenario_id", "zone_name", F.col("hour").cast("int"),
                      near_ticks.alias("ticks_near_capacity"),
                      (near_ticks / F.col("n_ticks")).alias("near_share"),
                      F.coalesce(F.col("peak"), F.lit(0)).cast("long").alias("peak_count"))


def density_heatmap(clean: DataFrame, square_m: float = 5.0) -> DataFrame:
    """People per square of the venue's plane and hour, inside zones or not.

    Counts per square and minute are summed up first, so only they, and never
    pings, meet again per hour.  A point on a grid line belongs to the square
    with the greater number.
    """
    def cell(c: str) -> Column:
        return F.floor(F.col(c) / square_m).cast("long").alias(f"cell_{c}")

    per_minute = (clean.where(F.col("minute").between(FIRST_TICK, LAST_TICK))
                  .groupBy("scenario_id", cell("x"), cell("y"), "minute").agg(F.count(F.lit(1)).alias("people")))
    peak = F.max(F.struct("people", (-F.col("minute")).alias("earliest")))
    return (per_minute.groupBy("scenario_id", F.floor(F.col("minute") / 60).cast("int").alias("hour"), "cell_x", "cell_y")
            .agg(F.sum("people").alias("person_minutes"), peak.alias("peak"))
            .select("scenario_id", "hour", "cell_x", "cell_y", "person_minutes", F.col("peak.people").alias("peak_people"),
                    (-F.col("peak.earliest")).alias("peak_minute"),
                    (F.col("peak.people") / F.lit(square_m * square_m)).alias("peak_density")))


def boundary_rule_impact(members: DataFrame, frame: DataFrame) -> DataFrame:
    """What changes if people standing exactly on a zone's boundary count as inside.

    ``members`` is the zone membership with walls.  ``unplaced_minutes`` are
    those on a wall and strictly inside no zone, whom strict membership loses.
    """
    point = Window.partitionBy("scenario_id", "agent_id", "minute")
    wall = F.col("on_wall").cast("long")
    minutes = (members.withColumn("lost", F.min(wall).over(point))
               .groupBy("scenario_id", "zone_name", "minute").agg(
                   F.count(F.lit(1)).alias("closed"), F.sum(wall).alias("walls"), F.sum("lost").alias("lost")))
    hours = minutes.groupBy("scenario_id", "zone_name", F.floor(F.col("minute") / 60).alias("hour")).agg(
        F.sum(F.col("closed") - F.col("walls")).alias("inside"), F.sum("walls").alias("walls"), F.sum("lost").alias("lost"),
        F.max("closed").alias("peak_closed"), F.max(F.col("closed") - F.col("walls")).alias("peak_strict"))

    def label(peak: str) -> Column:
        occupancy = F.least(F.try_divide(F.col(peak), F.col("capacity")), F.lit(OCCUPANCY_CAP))
        return congestion_label(round_half_even(occupancy, 4))

    def total(c: Column, kind: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(kind)

    return (frame.select("scenario_id", "zone_name", "capacity").join(hours, ["scenario_id", "zone_name"], "left")
            .groupBy("scenario_id", "zone_name").agg(
                total(F.col("inside"), "long").alias("inside_minutes"), total(F.col("walls"), "long").alias("wall_minutes"),
                total(F.col("lost"), "long").alias("unplaced_minutes"),
                total((label("peak_closed") != label("peak_strict")).cast("int"), "int").alias("relabelled_hours")))
