"""Snapshot-dialect rules on tiny tables with hand-computed expectations.

Venue, zones, scenario and people below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from zoneflow import schemas
from zoneflow.operators import labelled, population, snapshot, spatial
from zoneflow.sources import pings as ping_source

DAY = dt.datetime(2025, 6, 1)


def rect(x0, y0, x1, y1):
    x0, y0, x1, y1 = map(float, (x0, y0, x1, y1))
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}]


@pytest.fixture(scope="module")
def world(spark):
    zones = spark.createDataFrame([
        ("v", 0, "A", None, rect(0, 0, 10, 10), 4, 1, ["B"]),
        ("v", 1, "B", "shop", rect(10, 0, 30, 10), 2, 3, ["A", "nowhere"]),
    ], schemas.ZONES)
    scen = spark.createDataFrame([(
        "s", "v", "mall", "Test day", "c", "m", "sale", 2, 0, 0, "sunny", 20.0, 1, 2, 1, ["A"], 22, None,
        DAY.date())], schemas.SCENARIOS)
    dwell = spark.createDataFrame([("s", "A", 3.0)], schemas.ZONE_DWELL)

    def p(agent, minute, x, y, speed):
        ts = DAY + dt.timedelta(minutes=minute, seconds=10)
        return ("s", agent, minute, float(x), float(y), None, None, speed, None, ts, ts)

    rows = [
        # agent 1 in A at ticks 1-2, gone at 3, back at 4: two entries, one exit at tick 3
        p(1, 1, 5, 5, 1.0), p(1, 2, 5, 5, 1.0), p(1, 4, 5, 5, 1.0),
        # agent 2 on the wall between A and B at tick 1: in no zone
        p(2, 1, 10, 5, 1.0),
        # agents 3-8 in B at tick 60: three times its capacity
        *[p(a, 60, 20, 5, 1.5) for a in range(3, 9)],
        # agent 9 in A at the last tick: no exit booked
        p(9, 1439, 5, 5, None),
        # agent 10 in B at hours 21, 22, 23 with speed 1.5 (closing factor)
        p(10, 21 * 60, 20, 5, 1.5), p(10, 22 * 60, 20, 5, 1.5), p(10, 23 * 60, 20, 5, 1.5),
    ]
    raw = spark.createDataFrame(rows, schemas.PINGS)
    clean = ping_source.clean_pings(raw, scen)
    members = snapshot.membership_with_speed(clean, scen, zones)
    frame = snapshot.scenario_zone_frame(scen, zones, dwell)
    activity = snapshot.minute_activity(members)
    minutes = snapshot.minute_snapshots(activity, frame).toPandas().set_index(["zone_name", "minute"])
    features = labelled.labelled_features(activity, frame, zones).toPandas().set_index(["zone_name", "hour_of_day"])
    tags = spatial.ping_zone_tagging(clean, scen, zones).toPandas().set_index(["agent_id", "minute"])
    near = population.zone_capacity_utilisation(activity, frame).toPandas().set_index(["zone_name", "hour"])
    return minutes, features, tags, near


def test_wall_point_is_outside(world):
    minutes, _, tags, _ = world
    assert tags.loc[(2, 1)].zone_name == "Outside" and not tags.loc[(2, 1)].inside
    assert minutes.loc[("A", 1)]["count"] == 1 and minutes.loc[("B", 1)]["count"] == 0


def test_leave_and_return_gives_two_entries(world):
    minutes = world[0]
    a = minutes.loc["A"]
    assert list(a.loc[[1, 2, 3, 4, 5], "flow_in"]) == [1, 0, 0, 1, 0]
    assert list(a.loc[[1, 2, 3, 4, 5], "flow_out"]) == [0, 0, 1, 0, 1]
    assert a.loc[1439, "flow_in"] == 1 and a.loc[1439, "flow_out"] == 0
    assert a.loc[1439, "avg_speed"] == 0.0  # the only member has no speed at all


def test_occupancy_cap_ratio_and_exits(world):
    minutes = world[0]
    b60 = minutes.loc[("B", 60)]
    assert b60["count"] == 6 and b60.occupancy_ratio == 2.0
    assert b60.flow_ratio == 6_000_000.0 and b60.density == 0.03
    assert b60.pressure_score == 0.18  # density x |imbalance|
    # A has one exit and is blocked from hour 1: its open count stays 1
    assert minutes.loc[("A", 59)].exits_open_count == 1 and minutes.loc[("A", 59)].exit_blocked_flag == 0
    assert minutes.loc[("A", 60)].exits_open_count == 1 and minutes.loc[("A", 60)].exit_blocked_flag == 1
    assert minutes.loc[("A", 1)].avg_dwelltime == 3.0 and minutes.loc[("B", 1)].avg_dwelltime == 1.0
    assert minutes.loc[("A", 59)].time_to_event_start == 1 and minutes.loc[("A", 120)].time_to_event_end == 0


def test_closing_speed_factor(world):
    minutes = world[0]
    assert [minutes.loc[("B", h * 60)].avg_speed for h in (21, 22, 23)] == [1.5, 1.95, 2.0]


def test_hourly_roll_up(world):
    features = world[1]
    a0 = features.loc[("A", 0)]
    # hour 0 has 59 ticks; agent 1 is in A at ticks 1, 2 and 4
    assert a0["count"] == round(3 / 59, 2) and a0.flow_in == 2 and a0.flow_out == 2
    b1 = features.loc[("B", 1)]
    assert b1.occupancy_ratio == 2.0 and b1.label == 2 and b1["count"] == 0.1
    assert b1.neighbor_flow_in == 0.0 and features.loc[("A", 1)].neighbor_flow_in == 6.0
    # A's peak occupancy in hour 0 is 1/4: Normal
    assert features.loc[("A", 0)].occupancy_ratio == 0.25 and features.loc[("A", 0)].label == 0


def test_capacity_utilisation(world):
    near = world[3]
    assert len(near) == 2 * 24
    b1 = near.loc[("B", 1)]
    assert b1.ticks_near_capacity == 1 and b1.near_share == 1 / 60 and b1.peak_count == 6
    a0 = near.loc[("A", 0)]  # one person of a capacity of four is not near it
    assert a0.ticks_near_capacity == 0 and a0.peak_count == 1
