"""Analytics over the snapshot pipeline: population, entry control, dwell,
movement, feed quality, approximate counts and venue reports.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame over the
whole input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.operators import (approx, dwell, insights, movement, population, quality, reports, revisions, routes, snapshot,
                                spatial)
from zoneflow.plans.snapshot_jobs import SnapshotInputs, labelled_features_from
from zoneflow.sources import tables


def venue_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    members = spatial.zone_membership(inp.clean, inp.scenarios, inp.zones)
    return population.venue_population(inp.clean, members, inp.scenarios)


def entry_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    members = spatial.zone_membership(inp.clean, inp.scenarios, inp.zones)
    pop = population.venue_population(inp.clean, members, inp.scenarios)
    return population.entry_saturation(members, pop, inp.scenarios, inp.zones)


def busiest_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return population.busiest_zones(inp.activity(), inp.frame())


def zone_capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return population.zone_capacity_utilisation(inp.activity(), inp.frame())


def daily_zone_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return population.daily_zone_peaks(inp.activity(), inp.frame())


def sampled_zone_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return snapshot.sampled_zone_speed(inp.members(), inp.frame())


def dwell_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return dwell.dwell_runs(spatial.zone_membership(inp.clean, inp.scenarios, inp.zones))


def dwell_overstays(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    runs = dwell.dwell_runs(spatial.zone_membership(inp.clean, inp.scenarios, inp.zones))
    return dwell.dwell_overstays(runs, inp.zone_dwell)


def overstay_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    members = spatial.zone_membership(inp.clean, inp.scenarios, inp.zones)
    over = dwell.dwell_overstays(dwell.dwell_runs(members), inp.zone_dwell)
    return dwell.overstay_hotspots(over, members, inp.frame())


def zone_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    members = spatial.zone_membership(inp.clean, inp.scenarios, inp.zones)
    return movement.zone_transitions(members, inp.scenarios, inp.zones)


def gate_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.gate_reachability(spark, tables.zones(spark, tables_dir))


def ping_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.ping_quality_report(tables.pings(spark, tables_dir), tables.scenarios(spark, tables_dir),
                                       tables.zones(spark, tables_dir))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.arrival_delay_profile(tables.pings(spark, tables_dir))


def approx_hourly_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return approx.approx_hourly_visitors(spatial.zone_membership(inp.clean, inp.scenarios, inp.zones))


def approx_hourly_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return approx.approx_hourly_uniques(inp.clean, inp.scenarios)


def approx_dwell_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    runs = dwell.dwell_runs(spatial.zone_membership(inp.clean, inp.scenarios, inp.zones))
    return approx.approx_dwell_percentiles(runs, inp.scenarios)


def blocked_exit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return insights.blocked_exit_impact(inp.activity(), inp.scenarios, inp.zones)


def event_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return insights.event_uplift(labelled_features_from(inp), inp.scenarios)


def top_pressure_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return insights.top_pressure_hours(labelled_features_from(inp), inp.scenarios)


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return insights.congestion_episodes(labelled_features_from(inp))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_distribution(labelled_features_from(SnapshotInputs(spark, tables_dir)))


def label_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return reports.label_breakdown(labelled_features_from(inp), inp.scenarios)


def grid_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return reports.grid_completeness(labelled_features_from(inp), inp.scenarios, inp.zones)


def _daily_summary(inp: SnapshotInputs) -> DataFrame:
    members = spatial.zone_membership(inp.clean, inp.scenarios, inp.zones)
    pop = population.venue_population(inp.clean, members, inp.scenarios)
    return insights.venue_daily_summary(pop, inp.clean, inp.activity(), inp.frame(),
                                        labelled_features_from(inp), inp.scenarios)


def venue_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_summary(SnapshotInputs(spark, tables_dir))


def weather_footfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return insights.weather_footfall(_daily_summary(inp), inp.scenarios)


def zone_hour_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return insights.zone_hour_anomalies(labelled_features_from(inp), inp.scenarios)


def egress_time_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return movement.egress_time_estimate(inp.activity(), inp.frame(), movement.gate_distances(spark, inp.zones))


def neighbor_spillover(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    moves = movement.zone_transitions(spatial.zone_membership(inp.clean, inp.scenarios, inp.zones), inp.scenarios, inp.zones)
    return movement.neighbor_spillover(moves, inp.activity(), inp.frame(), inp.zones)


def visitor_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return movement.visitor_journeys(spatial.ping_zone_tagging(inp.clean, inp.scenarios, inp.zones))


def density_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.density_heatmap(SnapshotInputs(spark, tables_dir).clean)


def boundary_rule_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    members = spatial.zone_membership(inp.clean, inp.scenarios, inp.zones, with_walls=True)
    return population.boundary_rule_impact(members, inp.frame())


def evacuation_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    tagged = spatial.ping_zone_tagging(inp.clean, inp.scenarios, inp.zones)
    return routes.evacuation_bottlenecks(tagged, inp.frame(), inp.zones, movement.gate_distances(spark, inp.zones))


def frequent_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.frequent_paths(visitor_journeys(spark, tables_dir), tables.scenarios(spark, tables_dir))


def late_data_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = SnapshotInputs(spark, tables_dir)
    return revisions.late_data_revisions(tables.pings(spark, tables_dir), inp.scenarios, inp.zones, inp.frame())
