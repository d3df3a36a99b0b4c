"""Journeys, egress, anomalies and drift against plain loops over the tables
they start from."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from test_snapshot_semantics import DAY, rect
from zoneflow import schemas
from zoneflow.operators import drift, insights, movement, population, snapshot, spatial
from zoneflow.plans import snapshot_analytics as sa
from zoneflow.plans.snapshot_jobs import SnapshotInputs, labelled_feature_job, minute_snapshot_job, ping_zone_tagging
from zoneflow.sources import tables


@pytest.fixture(scope="module")
def minutes(spark, odd_dir):
    return minute_snapshot_job(spark, odd_dir).toPandas()


def test_visitor_journeys(spark, odd_dir):
    agents = defaultdict(list)
    for r in ping_zone_tagging(spark, odd_dir).collect():
        agents[r.scenario_id, r.agent_id].append((r.minute, r.zone_name if r.inside else None))
    found = {(r.scenario_id, r.agent_id): tuple(r)[2:] for r in sa.visitor_journeys(spark, odd_dir).collect()}
    assert found.keys() == agents.keys()
    for key, seen in agents.items():
        seen.sort()
        route = [zone for zone, _ in groupby(z for _, z in seen if z)]
        assert found[key] == (seen[0][0], seen[-1][0], route[0] if route else None, route[-1] if route else None,
                              len(set(route)), route)


def test_egress_time_estimate(spark, odd_dir, minutes):
    """A search per zone and set of open gates, then a sum over all ticks."""
    zones = defaultdict(dict)
    for z in tables.zones(spark, odd_dir).collect():
        zones[z.venue_id][z.zone_name] = z
    venue = {s.scenario_id: s.venue_id for s in tables.scenarios(spark, odd_dir).collect()}

    def hops(start, venue_id, gates):
        seen, layer, steps = {start}, {start}, 0
        while layer:
            if layer & gates:
                return steps
            layer = {n for z in layer for n in zones[venue_id][z].neighbors if n in zones[venue_id]} - seen
            seen |= layer
            steps += 1
        return None

    closed = defaultdict(set)
    for r in minutes[minutes.exit_blocked_flag == 1].itertuples():
        closed[r.scenario_id, r.minute].add(r.zone_name)
    expected, known = defaultdict(lambda: [0, 0, 0, None]), {}
    for r in minutes.itertuples():
        own = expected[r.scenario_id, r.zone_name]
        if r.count:
            gates = frozenset(z.zone_name for z in zones[venue[r.scenario_id]].values() if z.zone_order < 2)
            key = r.zone_name, venue[r.scenario_id], gates - closed[r.scenario_id, r.minute]
            away = known[key] if key in known else known.setdefault(key, hops(*key))
            own[0] += r.count
            if away is None:
                own[1] += r.count
            else:
                own[2] += r.count * away * 60
                own[3] = max(own[3] or 0, away * 60)
    found = {(r.scenario_id, r.zone_name): tuple(r)[2:] for r in sa.egress_time_estimate(spark, odd_dir).collect()}
    assert found == {k: (n, lost, total / (n - lost) if n > lost else None, most) for k, (n, lost, total, most) in expected.items()}


def test_egress_with_closed_gates(spark):
    """Made-up venue: gate A, gate B, and C beyond A.  A closes at hour 1, B
    never does in the first scenario and does in the second."""
    zones = spark.createDataFrame([("v", 0, "A", None, rect(0, 0, 1, 1), 4, 1, ["B"]), ("v", 1, "B", None, rect(1, 0, 2, 1), 4, 1, []),
                                   ("v", 2, "C", None, rect(2, 0, 3, 1), 4, 1, ["A", "nowhere"])], schemas.ZONES)
    frame = spark.createDataFrame([(s, "v", z, 1, closed) for s, closed in (("one", ["A"]), ("all", ["A", "B"])) for z in "ABC"],
                                  "scenario_id string, venue_id string, zone_name string, exit_blocked_h int, exit_blocked_z array<string>")
    activity = spark.createDataFrame([(s, "C", m, n) for s in ("one", "all") for m, n in ((59, 3), (60, 1), (61, 0))],
                                     "scenario_id string, zone_name string, minute int, count bigint")
    found = movement.egress_time_estimate(activity, frame, movement.gate_distances(spark, zones)).where("zone_name = 'C'")
    assert sorted(map(tuple, found.collect())) == [("all", "C", 4, 1, 60.0, 60), ("one", "C", 4, 0, 75.0, 120)]


def test_neighbor_spillover(spark, odd_dir, minutes):
    moves = {(r.scenario_id, r.to_zone, r.hour, r.from_zone): r.moves for r in sa.zone_transitions(spark, odd_dir).collect()}
    entered = minutes.groupby(["scenario_id", "zone_name", "hour"]).flow_in.sum().to_dict()
    names = defaultdict(dict)
    for z in tables.zones(spark, odd_dir).collect():
        names[z.venue_id][z.zone_name] = set(z.neighbors) - {z.zone_name}
    expected = {}
    for s in tables.scenarios(spark, odd_dir).collect():
        for zone, listed in names[s.venue_id].items():
            for key in ((s.scenario_id, zone, h, n) for h in range(24) for n in listed & names[s.venue_id].keys()):
                n, total = moves.get(key, 0), entered[key[:3]]
                expected[key] = (n, total, n / total if total else None)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in sa.neighbor_spillover(spark, odd_dir).collect()} == expected


def test_density_heatmap(spark, odd_dir):
    people = Counter((r.scenario_id, r.minute // 60, math.floor(r.x / 5), math.floor(r.y / 5), r.minute)
                     for r in SnapshotInputs(spark, odd_dir).clean.collect() if r.minute > 0)
    squares = defaultdict(list)
    for (*square, minute), n in people.items():
        squares[tuple(square)].append((-n, minute))
    expected = {k: (-sum(n for n, _ in v), -min(v)[0], min(v)[1], -min(v)[0] / 25) for k, v in squares.items()}
    assert {tuple(r)[:4]: tuple(r)[4:] for r in sa.density_heatmap(spark, odd_dir).collect()} == expected
    points = spark.createDataFrame([("s", 60, x, y) for x, y in ((-0.1, 0.0), (-5.0, 4.9), (5.0, 5.0))],
                                   "scenario_id string, minute int, x double, y double")
    assert {(r.cell_x, r.cell_y, r.person_minutes) for r in population.density_heatmap(points).collect()} == {(-1, 0, 2), (1, 1, 1)}


def test_boundary_rule_on_shared_walls_and_corners(spark):
    """Made-up zones: A and B share a wall, the triangle C lies on its own."""
    triangle = [{"x": 20.0, "y": 0.0}, {"x": 30.0, "y": 0.0}, {"x": 20.0, "y": 10.0}]
    zones = spark.createDataFrame([("v", 0, "A", None, rect(0, 0, 10, 10), 4, 1, []), ("v", 1, "B", None, rect(10, 0, 15, 10), 4, 1, []),
                                   ("v", 2, "C", None, triangle, 4, 1, []), ("v", 3, "D", None, rect(8, 4, 12, 6), 4, 1, [])], schemas.ZONES)
    scenarios = spark.createDataFrame([("s", "v", "mall", "n", "c", "m", "none", 0, 0, 0, None, None, -1, -1, None, None, None, None,
                                        DAY.date())], schemas.SCENARIOS)
    places = [(10, 5), (10, 10), (0, 0), (5, 5), (25, 5), (20, 3), (22, 2), (28, 8), (15, 11)]
    pings = spark.createDataFrame([("s", k, 60, float(x), float(y)) for k, (x, y) in enumerate(places)],
                                  "scenario_id string, agent_id bigint, minute int, x double, y double")
    members = spatial.zone_membership(pings, scenarios, zones, with_walls=True)
    strict = spatial.zone_membership(pings, scenarios, zones)
    assert sorted(map(tuple, members.where("NOT on_wall").drop("on_wall").collect())) == sorted(map(tuple, strict.collect()))
    frame = snapshot.scenario_zone_frame(scenarios, zones, spark.createDataFrame([], schemas.ZONE_DWELL))
    found = {r.zone_name: tuple(r)[2:] for r in population.boundary_rule_impact(members, frame).collect()}
    # Capacity 4: one person is Normal, two are Congested, three Surge.
    assert found == {"A": (1, 3, 2, 1), "B": (0, 2, 1, 1), "C": (1, 2, 2, 1), "D": (1, 0, 0, 0)}


def test_zone_hour_anomalies(spark, odd_dir):
    features = labelled_feature_job(spark, odd_dir).select("scenario_id", "zone_name", "hour_of_day", "count").collect()
    venue = {s.scenario_id: s.venue_id for s in tables.scenarios(spark, odd_dir).collect()}
    same = defaultdict(dict)
    for s, zone, hour, count in features:
        same[venue[s], zone, hour][s] = count
    rows = sa.zone_hour_anomalies(spark, odd_dir).collect()
    assert len(rows) == len(features)
    for r in rows:
        others = [c for s, c in same[venue[r.scenario_id], r.zone_name, r.hour].items() if s != r.scenario_id]
        assert r.other_days == len(others) and (r.usual_count is None) == (not others) and (r.spread is None) == (len(others) < 2)
        if others:
            assert r.usual_count == pytest.approx(statistics.fmean(others), abs=1e-9)
        if len(others) > 1:
            assert r.spread == pytest.approx(statistics.stdev(others), rel=1e-9, abs=1e-9)
            assert (r.spread == 0) == (len(set(others)) == 1) and (r.deviation is None) == (r.spread == 0)


def test_equal_days_have_no_spread(spark):
    scenarios = spark.createDataFrame([(f"s{k}", "v") for k in range(4)], "scenario_id string, venue_id string")
    features = spark.createDataFrame([(f"s{k}", "A", 9, 0.1 if k else 7.77) for k in range(4)],
                                     "scenario_id string, zone_name string, hour_of_day int, count double")
    found = {r.scenario_id: tuple(r)[4:] for r in insights.zone_hour_anomalies(features, scenarios).collect()}
    assert found["s0"] == (3, 0.1, 0.0, None)
    assert found["s1"][1:] == pytest.approx((7.97 / 3, statistics.stdev([7.77, 0.1, 0.1]), (0.1 - 7.97 / 3) / statistics.stdev([7.77, 0.1, 0.1])))


def test_feature_drift(spark):
    """Made-up features that differ in some columns only."""
    def table(rows):
        return spark.createDataFrame([tuple(r.get(n) for n, _ in schemas.SNAPSHOT_FEATURES) for r in rows],
                                     ", ".join(f"`{n}` {k}" for n, k in schemas.SNAPSHOT_FEATURES))

    left = [{"count": float(k % 7), "label": 1, "weather": "sunny" if k % 4 else "Sunny ", "flow_in": k} for k in range(400)]
    right = [{"count": float(k % 11), "label": None, "weather": "sunny", "flow_in": k} for k in range(100)] * 3
    found = {r.column_name: tuple(r)[1:] for r in drift.feature_drift(table(left), table(right)).collect()}
    assert len(found) == len(schemas.SNAPSHOT_FEATURES)

    def gap(name):
        a, b = ([r[name] for r in rows] for rows in (left, right))
        return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b})

    assert found["count"] == (400, 0, 300, 0, pytest.approx(gap("count")))
    assert found["flow_in"] == (400, 0, 300, 0, pytest.approx(gap("flow_in")))
    assert found["label"] == (400, 0, 0, 300, None)
    assert found["weather"] == (400, 0, 300, 0, pytest.approx(0.25))
    assert found["zone_name"] == (0, 400, 0, 300, None)
    same = drift.feature_drift(table(left), table(left * 2)).where("exported_values > 0").collect()
    assert {r.shift for r in same} == {0.0}
