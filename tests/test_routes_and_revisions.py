"""Evacuation, shared paths, late revisions, table audit and fitted arrival
curves against plain loops over the tables they start from."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.operators import audit, curve_fit, routes
from zoneflow.plans import dataset_jobs
from zoneflow.plans import snapshot_analytics as sa
from zoneflow.plans.snapshot_jobs import (SnapshotInputs, labelled_feature_job, labelled_features_from, ping_zone_tagging)
from zoneflow.schemas import SNAPSHOT_FEATURES
from zoneflow.sources import tables


@pytest.mark.parametrize("tables_of", ["odd_dir", "sf001"])
def test_evacuation_bottlenecks(spark, request, tables_of):
    """Walks every person out of the venue, zone by zone."""
    folder = request.getfixturevalue(tables_of)
    zones = defaultdict(dict)
    for z in tables.zones(spark, folder).collect():
        zones[z.venue_id][z.zone_name] = z
    inside, population = Counter(), defaultdict(Counter)
    for r in ping_zone_tagging(spark, folder).where("minute > 0").collect():
        population[r.scenario_id][r.minute] += 1
        inside[r.scenario_id, r.minute, r.zone_name if r.inside else None] += 1
    expected = {}
    for s in tables.scenarios(spark, folder).collect():
        venue, seen = zones[s.venue_id], population[s.scenario_id]
        minute = min(seen, key=lambda m: (-seen[m], m)) if seen else 1
        closed = set(s.exit_blocked_z or []) if s.exit_blocked_h is not None and s.exit_blocked_h <= minute // 60 else set()
        hops = {name: 0 for name, z in venue.items() if z.zone_order < 2 and name not in closed}
        for step in range(1, len(venue)):
            hops |= {name: step for name, z in venue.items() if name not in hops and any(hops.get(n) == step - 1 for n in z.neighbors)}
        passing = Counter()
        for name in hops:
            people, at = inside[s.scenario_id, minute, name], name
            passing[at] += people
            while hops[at]:
                at = min((n for n in venue[at].neighbors if n in hops), key=lambda n: (hops[n], venue[n].zone_order))
                passing[at] += people
        for name, z in venue.items():
            expected[s.scenario_id, name] = (minute, inside[s.scenario_id, minute, name], hops.get(name), passing[name],
                                             passing[name] / z.capacity if z.capacity else None)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in sa.evacuation_bottlenecks(spark, folder).collect()} == expected


def shared_stretches(journeys, share):
    """Every stretch of every route, counted once per visitor."""
    visitors, counts = Counter(), Counter()
    for venue, route in journeys:
        if route:
            visitors[venue] += 1
            counts.update({(venue, tuple(route[i:j])) for i, j in combinations(range(len(route) + 1), 2) if j - i > 1})
    return {k: (len(k[1]), n, n / visitors[k[0]]) for k, n in counts.items() if n * 100 >= share * visitors[k[0]]}


def test_frequent_paths(spark, odd_dir):
    venue = {s.scenario_id: s.venue_id for s in tables.scenarios(spark, odd_dir).collect()}
    journeys = [(venue[r.scenario_id], r.route) for r in sa.visitor_journeys(spark, odd_dir).collect()]
    found = {(r.venue_id, tuple(r.path)): tuple(r)[2:] for r in sa.frequent_paths(spark, odd_dir).collect()}
    assert found and found == shared_stretches(journeys, 5)


def test_paths_that_repeat_zones(spark):
    """Made-up routes; one of 20 visitors is exactly the share asked for."""
    walks = [list("ABABABA"), list("ABC"), list("CBA"), ["A"], []] + [["B", "A"]] * 17
    scenarios = spark.createDataFrame([("s", "v")], "scenario_id string, venue_id string")

    def found(rows):
        journeys = spark.createDataFrame([("s", r) for r in rows], "scenario_id string, route array<string>")
        return {(r.venue_id, tuple(r.path)): tuple(r)[2:] for r in routes.frequent_paths(journeys, scenarios).collect()}

    twenty = walks[:3] + walks[4:]
    assert found(twenty) == shared_stretches([("v", w) for w in twenty], 5)
    assert ("v", tuple("ABABABA")) in found(twenty) and ("v", tuple("ABABABA")) not in found(walks)
    assert found([]) == found([["A"]]) == {}


def test_late_data_revisions(spark, odd_dir):
    """Each hour's published figures equal the labelled features of the rows
    that had arrived by then."""
    rows = {tuple(r)[:3]: r for r in sa.late_data_revisions(spark, odd_dir).collect()}
    features = {(r.scenario_id, r.zone_name, r.hour_of_day): (r["count"], r.occupancy_ratio, r.label)
                for r in labelled_feature_job(spark, odd_dir).select(
                    "scenario_id", "zone_name", "hour_of_day", "count", "occupancy_ratio", "label").collect()}
    assert {k: (r.count_final, r.occupancy_final, r.label_final) for k, r in rows.items()} == features
    assert any(r.revised for r in rows.values())
    pings = tables.pings(spark, odd_dir).join(tables.scenarios(spark, odd_dir).select("scenario_id", "sim_date"), "scenario_id")
    for hour in (9, 13, 18):
        published = F.expr(f"cast(sim_date as timestamp_ntz) + interval '{hour + 1}:05' hour to minute")
        known = pings.where(F.col("arrived_at") <= published).drop("sim_date")
        live = labelled_features_from(SnapshotInputs(spark, odd_dir, known)).where(f"hour_of_day = {hour}").collect()
        assert live
        for r in live:
            found = rows[r.scenario_id, r.zone_name, hour]
            assert (found.count_live, found.occupancy_live, found.label_live) == (r["count"], r.occupancy_ratio, r.label)
            assert found.revised == (tuple(found)[3:9:2] != tuple(found)[4:9:2])


def test_training_table_audit(spark):
    """Made-up rows, one per fault."""
    def row(file, hour, **values):
        usual = dict(scenario_id="s", zone_name="A", hour_of_day=hour, count=float(hour), count_t_1=max(hour - 1.0, 0.0), label=0,
                     occupancy_ratio=0.1, flow_in=3, flow_out=1, flow_imbalance=2)
        return tuple((usual | values).get(n) for n, _ in SNAPSHOT_FEATURES) + (file,)

    rows = [row("a", 0), row("a", 1), row("a", 2, label=1), row("b", 3, count_t_1=9.0), row("b", 4, flow_imbalance=-2),
            row("b", 5, zone_name=None), row("b", 6), row("a", 6), row("a", 7, count_t_1=0.0), row("b", 9, count_t_1=0.0),
            row("b", 0, scenario_id="t", count_t_1=1.0), row("b", 1, scenario_id="t", label=None, count=None, flow_in=None),
            row("b", 2, scenario_id="t", occupancy_ratio=0.75, label=2)]
    merged = spark.createDataFrame(rows, ", ".join(f"`{n}` {k}" for n, k in SNAPSHOT_FEATURES) + ", source_file string")
    audited = audit.audited_rows(merged)
    files = spark.createDataFrame([("a",), ("b",), ("none",)], "source_file string")
    found = {(r.source_file, r.check): (r.checked, r.failed) for r in audit.audit_report(audited, files).collect()}
    assert found == {
        ("a", "missing_key"): (5, 0), ("b", "missing_key"): (8, 1), ("a", "repeated_key"): (5, 1), ("b", "repeated_key"): (7, 1),
        ("a", "label"): (5, 1), ("b", "label"): (7, 0), ("a", "flow_imbalance"): (5, 0), ("b", "flow_imbalance"): (7, 1),
        ("a", "count_lag"): (3, 0), ("b", "count_lag"): (4, 2),
        **{("none", c): (0, 0) for c in ("missing_key", "repeated_key", "label", "flow_imbalance", "count_lag")}}
    failing = {(r.source_file, r.scenario_id, r.hour_of_day): r.failed_checks for r in audit.failing_rows(audited).collect()}
    assert failing == {("a", "s", 2): ["label"], ("b", "s", 3): ["count_lag"], ("b", "s", 4): ["flow_imbalance"],
                       ("b", "s", 5): ["missing_key"], ("a", "s", 6): ["repeated_key"], ("b", "s", 6): ["repeated_key"],
                       ("b", "t", 0): ["count_lag"]}


def test_audit_of_exported_files(spark, odd_dir, tmp_path):
    report = dataset_jobs.training_table_audit(spark, odd_dir, out_dir=str(tmp_path)).collect()
    rows = Counter(r.source_file for r in dataset_jobs.master_dataset_merge(spark, odd_dir).select("source_file").collect())
    files = [r.file_name for r in tables.feature_exports(spark, odd_dir).collect()]
    assert {r.source_file: r.checked for r in report if r.check == "missing_key"} == {f: rows[f] for f in files}
    assert len(report) == 5 * len(set(files)) and all(0 <= r.failed <= r.checked for r in report)
    written = spark.read.parquet(f"{tmp_path}/failing_rows")
    failed = Counter(c for r in written.select("failed_checks").collect() for c in r.failed_checks)
    assert failed == +Counter({c: sum(r.failed for r in report if r.check == c) for c in {r.check for r in report}})


@pytest.mark.parametrize("hours", [1, 2, 5, 24])
def test_planted_curves_are_found(hours):
    draw = np.random.default_rng(hours)
    at = np.arange(hours)
    for _ in range(5):
        planted = [(draw.integers(hours), draw.choice(curve_fit.WIDTHS), draw.random() * 9) for _ in range(3)]
        rates = draw.random() + sum(h * np.exp(-0.5 * ((at - p) / w) ** 2) for p, w, h in planted)
        constant, peaks = curve_fit.best_curve(rates)
        fitted = constant + sum(h * np.exp(-0.5 * ((at - p) / w) ** 2) for p, w, h in peaks)
        assert ((rates - fitted) ** 2).sum() <= 1e-6 and len(peaks) <= 3
