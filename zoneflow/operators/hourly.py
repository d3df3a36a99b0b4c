"""Hourly-distinct dialect: samples -> zone-hour feature table.

Samples are positions taken a few times per agent and hour.  Per zone-hour
the dialect counts distinct agents and averages the sampled speed and
planned dwell; every other column derives from that count and the zone and
scenario attributes.  Both flows equal the count (first and last sighting
are grouped by hour), so the inflow/outflow figures are carried as such;
``first_last_flows`` gives the flows across hours instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.numeric import EPS, clip, round_half_even
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.spatial import OUTSIDE, first_zone, venue_zone_arrays
from zoneflow.schemas import HOURLY_FEATURES
from zoneflow.sources.zones import zone_edges, zone_geometry

HOURS = 24
# Marker agent id of an hour with nobody in the venue.
EMPTY_HOUR_AGENT = -1
# Sentinel for an unset event hour in the countdown columns.
UNSET_COUNTDOWN = 99


def hourly_scenarios(valid: DataFrame) -> DataFrame:
    """Flat per-scenario attributes of the valid documents."""
    d = F.col("doc")
    return valid.select(
        "scenario_id",
        d["scenario"]["name"].alias("scenario_name"),
        d["scenario"]["venue"].alias("venue_id"),
        d["scenario"]["venue_type"].alias("venue_type"),
        F.to_date(d["scenario"]["simulation_date"]).alias("simulation_date"),
        d["event"]["type"].alias("event_type"), d["event"]["scale"].alias("event_scale"),
        d["event"]["start_hour"].alias("event_start"), d["event"]["end_hour"].alias("event_end"),
        d["exits"]["blocked"].alias("blocked_exits"), d["exits"]["open_count"].alias("open_count"),
        d["external"]["weather"].alias("weather"), d["external"]["temperature_c"].alias("temperature_c"),
        F.coalesce(d["congestion"]["density_change_rate_clip"], F.lit(100.0)).alias("clip"),
    )


def clean_samples(trajectories: DataFrame, scen: DataFrame, zones: DataFrame) -> DataFrame:
    """Samples of the given scenarios with a zone: exact repeats and empty-hour
    markers dropped; a missing zone is the first containing zone of the
    venue; samples outside every zone are dropped.

    The per-venue zone arrays are broadcast, so assigning zones is a map-side
    step.  Samples are clustered by (scenario, agent) once: the
    de-duplication and every later per-agent grouping reuse that layout.
    """
    keys = broadcast_if_small(scen.select("scenario_id", "venue_id"))
    arrays = broadcast_if_small(venue_zone_arrays(zones))
    s = (trajectories.join(keys, "scenario_id")
         .where(F.col("agent_id") != EMPTY_HOUR_AGENT)
         .repartition("scenario_id", "agent_id")
         .dropDuplicates())
    located = s.join(arrays, "venue_id", "left").withColumn(
        "zone_name",
        F.when(F.col("zone_name").isNotNull(), F.col("zone_name"))
        .otherwise(F.coalesce(first_zone(F.col("zones"), F.col("x"), F.col("y"))["zone_name"],
                              F.lit(OUTSIDE))))
    return located.where(F.col("zone_name") != OUTSIDE).drop("zones")


def hourly_frame(scen: DataFrame, zones: DataFrame) -> DataFrame:
    """Every scenario x zone of its venue x hour 0-23, with zone attributes
    (area rounded to 2 places, as the dialect uses it)."""
    zg = broadcast_if_small(zone_geometry(zones).select(
        "venue_id", "zone_name", "zone_order", "capacity", "num_exits", "area_sqm"))
    return (scen.join(zg, "venue_id")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour")))


def visitors_per_hour(samples: DataFrame) -> DataFrame:
    """Exact distinct agents and per-sample means per (scenario, zone, hour)."""
    return samples.groupBy("scenario_id", "zone_name", F.col("sim_hour").alias("hour")).agg(
        F.count_distinct("agent_id").alias("count"),
        F.avg("speed").alias("avg_speed"),
        F.avg("dwell_time_min").alias("avg_dwelltime"))


def _in_order_sum(values: Column) -> Column:
    """Sum of an array of (pos, v) structs in ``pos`` order (deterministic)."""
    return F.aggregate(F.array_sort(values), F.lit(0.0), lambda acc, e: acc + e["v"])


def neighbor_means(dense: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (scenario, zone, hour): mean of the listed neighbours' count/(area+eps)
    in list order, and the sum of their inflow.  Unknown names are skipped."""
    listed = zones.select("venue_id", F.col("zone_name").alias("src_zone"),
                          F.posexplode("neighbors").alias("pos", "zone_name"))
    known = zone_edges(zones).select("venue_id", F.col("zone_name").alias("src_zone"),
                                     F.col("neighbor").alias("zone_name"))
    edges = broadcast_if_small(listed.join(known, ["venue_id", "src_zone", "zone_name"], "left_semi"))
    contrib = dense.select("scenario_id", "venue_id", "zone_name", "hour", "count", "flow_in", "area_sqm") \
        .join(edges, ["venue_id", "zone_name"])
    return contrib.groupBy("scenario_id", F.col("src_zone").alias("zone_name"), "hour").agg(
        _in_order_sum(F.collect_list(F.struct(
            F.col("pos").alias("pos"),
            (F.col("count") / (F.col("area_sqm") + F.lit(EPS))).alias("v")))).alias("nb_density_sum"),
        F.count(F.lit(1)).alias("nb_n"),
        F.sum("flow_in").alias("nb_flow_in"))


def hourly_features(samples: DataFrame, scen: DataFrame, zones: DataFrame, across_hours: bool = False) -> DataFrame:
    """The hourly-dialect zone-hour table: scenario tags plus 34 features.

    Both flows equal the visitor count, as agents are seen anew each hour.  With
    ``across_hours`` they are those of ``first_last_flows`` instead, and so is
    every column that derives from them.
    """
    agg = visitors_per_hour(samples)
    dense = (hourly_frame(scen, zones).join(agg, ["scenario_id", "zone_name", "hour"], "left")
             .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))
             .withColumn("avg_speed", F.coalesce(F.col("avg_speed"), F.lit(0.0)))
             .withColumn("avg_dwelltime", F.coalesce(F.col("avg_dwelltime"), F.lit(0.0))))
    if across_hours:
        dense = dense.join(first_last_flows(samples, scen, zones), ["scenario_id", "zone_name", "hour"])
    else:
        dense = dense.withColumn("flow_in", F.col("count")).withColumn("flow_out", F.col("count"))
    nb = neighbor_means(dense, zones)
    w = Window.partitionBy("scenario_id", "zone_name").orderBy("hour")
    count = F.col("count")
    area = F.col("area_sqm") + F.lit(EPS)
    flow_in, flow_out = F.col("flow_in"), F.col("flow_out")
    prev = F.lag(count, 1, 0).over(w).cast("double")
    density = count / area
    prev_density = prev / area
    change = clip((density - prev_density) / (prev_density + F.lit(EPS)), -F.col("clip"), F.col("clip"))
    active = (F.col("event_type") != "none") & F.col("event_start").isNotNull() \
        & (F.col("event_start") <= F.col("hour")) & F.coalesce(F.col("hour") < F.col("event_end"), F.lit(False))

    def countdown(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.lit(UNSET_COUNTDOWN)).otherwise(
            F.greatest(F.lit(0), F.col(c) - F.col("hour")))

    weekday = F.weekday(F.col("simulation_date"))

    def r4(c: Column) -> Column:
        return round_half_even(c, 4)

    feats = dense.join(nb, ["scenario_id", "zone_name", "hour"], "left").select(
        "scenario_id", "scenario_name", "simulation_date", "zone_name", "venue_type",
        count.alias("count"),
        r4(density).alias("density"),
        r4(count / (F.col("capacity") + F.lit(EPS))).alias("occupancy_ratio"),
        r4(F.col("avg_speed")).alias("avg_speed"),
        flow_in,
        r4(F.col("avg_dwelltime")).alias("avg_dwelltime"),
        flow_out,
        (flow_in - flow_out).alias("flow_imbalance"),
        r4(flow_in / (flow_out + F.lit(EPS))).alias("flow_ratio"),
        r4(prev).alias("count_t_1"),
        r4(prev_density).alias("density_t_1"),
        r4(F.lag(flow_in, 1, 0).over(w).cast("double")).alias("flow_in_t_1"),
        r4(count - prev).alias("count_trend"),
        r4(change).alias("density_change_rate"),
        r4(F.avg(count).over(w.rowsBetween(-2, 0))).alias("rolling_count_3h"),
        r4(round_half_even(F.when(F.col("nb_n") > 0, F.col("nb_density_sum") / F.col("nb_n"))
                           .otherwise(F.lit(0.0)), 6)).alias("neighbor_density_avg"),
        r4(F.coalesce(F.col("nb_flow_in"), F.lit(0)).cast("double")).alias("neighbor_flow_in"),
        F.when(active, F.col("event_type")).otherwise(F.lit("none")).alias("event_type"),
        F.when(active, F.col("event_scale")).otherwise(F.lit("none")).alias("event_scale"),
        countdown("event_start").alias("time_to_event_start"),
        countdown("event_end").alias("time_to_event_end"),
        F.col("hour").alias("hour_of_day"),
        weekday.alias("day_of_week"),
        (weekday >= 5).cast("int").alias("is_weekend"),
        r4(density * F.col("avg_speed")).alias("pressure_score"),
        F.coalesce((F.size(F.col("blocked_exits")) > 0).cast("int"), F.lit(0)).alias("exit_blocked_flag"),
        F.coalesce(F.col("open_count"), F.lit(0)).alias("exits_open_count"),
        F.col("capacity").alias("zone_capacity"),
        r4(F.col("area_sqm")).alias("zone_area_sqm"),
        F.col("num_exits"),
        "weather", "temperature_c",
    )
    return feats.select(*[F.col(c).cast(t).alias(c) for c, t in HOURLY_FEATURES])


def first_last_flows(samples: DataFrame, scen: DataFrame, zones: DataFrame) -> DataFrame:
    """Flows across hours: an agent enters a zone in the hour it is first seen
    there and leaves in the hour it is last seen there (zero-filled grid)."""
    span = samples.groupBy("scenario_id", "zone_name", "agent_id").agg(
        F.min("sim_hour").alias("first_h"), F.max("sim_hour").alias("last_h"))
    ins = span.groupBy("scenario_id", "zone_name", F.col("first_h").alias("hour")).agg(
        F.count(F.lit(1)).alias("flow_in"))
    outs = span.groupBy("scenario_id", "zone_name", F.col("last_h").alias("hour")).agg(
        F.count(F.lit(1)).alias("flow_out"))
    grid = hourly_frame(scen, zones).select("scenario_id", "zone_name", "hour")
    return (grid.join(ins, ["scenario_id", "zone_name", "hour"], "left")
            .join(outs, ["scenario_id", "zone_name", "hour"], "left")
            .select("scenario_id", "zone_name", F.col("hour").cast("int"),
                    F.coalesce(F.col("flow_in"), F.lit(0)).cast("long").alias("flow_in"),
                    F.coalesce(F.col("flow_out"), F.lit(0)).cast("long").alias("flow_out")))


def zone_hour_matrix(features: DataFrame) -> DataFrame:
    """Per scenario and hour: maps zone -> visitors and zone -> inflow."""
    return features.groupBy("scenario_id", F.col("hour_of_day").cast("int").alias("hour")).agg(
        F.map_from_entries(F.collect_list(F.struct("zone_name", "count"))).alias("counts"),
        F.map_from_entries(F.collect_list(F.struct("zone_name", "flow_in"))).alias("flows_in"))


def dataset_summary(features: DataFrame) -> DataFrame:
    """Scenarios, rows and columns of the combined hourly dataset."""
    return features.agg(
        F.count_distinct("scenario_id").cast("long").alias("n_scenarios"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    ).withColumn("n_columns", F.lit(len(features.columns)).cast("int"))


def feature_preview(features: DataFrame, n: int = 2) -> DataFrame:
    """The first ``n`` rows in canonical order (scenario, hour, zone)."""
    return features.orderBy("scenario_id", "hour_of_day", "zone_name").limit(n)
