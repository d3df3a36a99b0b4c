"""Snapshot-dialect queries against their DuckDB SQL statements, on the dirty tables."""

from __future__ import annotations

import pytest

from oracle import compare, duck
from zoneflow.plans import snapshot_analytics as sa
from zoneflow.plans import snapshot_jobs as sj
from zoneflow.plans import snapshot_sql as ss

CASES = {
    "clean_pings": (sj.ping_ingest, ss.CLEAN_PINGS_SQL),
    "zone_catalog": (sj.zone_catalog_load, ss.ZONE_CATALOG_SQL),
    "zone_membership": (sj.zone_membership, ss.ZONE_MEMBERSHIP_SQL),
    "ping_zone_tagging": (sj.ping_zone_tagging, ss.PING_ZONE_TAGGING_SQL),
    "minute_snapshots": (sj.minute_snapshot_job, ss.MINUTE_SNAPSHOT_SQL),
    "labelled_features": (sj.labelled_feature_job, ss.LABELLED_FEATURES_SQL),
    "label_distribution": (sa.label_distribution, ss.LABEL_DISTRIBUTION_SQL),
    "label_breakdown": (sa.label_breakdown, ss.LABEL_BREAKDOWN_SQL),
    "grid_completeness": (sa.grid_completeness, ss.GRID_COMPLETENESS_SQL),
    "venue_population": (sa.venue_population, ss.VENUE_POPULATION_SQL),
    "entry_saturation": (sa.entry_saturation, ss.ENTRY_SATURATION_SQL),
    "busiest_zones": (sa.busiest_zones, ss.BUSIEST_ZONES_SQL),
    "daily_zone_peaks": (sa.daily_zone_peaks, ss.DAILY_ZONE_PEAKS_SQL),
    "zone_capacity_utilisation": (sa.zone_capacity_utilisation, ss.ZONE_CAPACITY_UTILISATION_SQL),
    "sampled_zone_speed": (sa.sampled_zone_speed, ss.SAMPLED_ZONE_SPEED_SQL),
    "dwell_runs": (sa.dwell_runs, ss.DWELL_RUNS_SQL),
    "dwell_overstays": (sa.dwell_overstays, ss.DWELL_OVERSTAYS_SQL),
    "overstay_hotspots": (sa.overstay_hotspots, ss.OVERSTAY_HOTSPOTS_SQL),
    "zone_transitions": (sa.zone_transitions, ss.ZONE_TRANSITIONS_SQL),
    "ping_quality_report": (sa.ping_quality_report, ss.PING_QUALITY_REPORT_SQL),
    "blocked_exit_impact": (sa.blocked_exit_impact, ss.BLOCKED_EXIT_IMPACT_SQL),
    "event_uplift": (sa.event_uplift, ss.EVENT_UPLIFT_SQL),
    "top_pressure_hours": (sa.top_pressure_hours, ss.TOP_PRESSURE_HOURS_SQL),
    "congestion_episodes": (sa.congestion_episodes, ss.CONGESTION_EPISODES_SQL),
    "venue_daily_summary": (sa.venue_daily_summary, ss.VENUE_DAILY_SUMMARY_SQL),
    "weather_footfall": (sa.weather_footfall, ss.WEATHER_FOOTFALL_SQL),
}


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, odd_dir, odd_con, name):
    job, sql = CASES[name]
    ok, msg = compare(job(spark, odd_dir), odd_con, sql)
    assert ok, msg
