"""Recalibrated scenario documents plan the crowds that were observed."""

from __future__ import annotations

import pytest
import yaml

from zoneflow.operators import calibration
from zoneflow.sources import scenario_docs, tables


def test_profiles_of_one_type_share_it_and_unseen_types_change_nothing():
    doc = {"peak_footfall": 9, "time_of_day_multipliers": {"7": 0.5}, "event": {"crowd_multiplier": 2},
           "agent_profiles": [{"type": t, "fraction": 0.3} for t in ("a", "a", "b")]}
    new, changes = calibration.recalibrated(doc, {7: 4, 8: 2}, {"a": 3, "b": 1, "other": 5})
    assert [p["fraction"] for p in new["agent_profiles"]] == [0.375, 0.375, 0.25]
    assert ("time_of_day_multipliers.7", 0.5, 1.0) in changes and ("time_of_day_multipliers.8", None, 0.5) in changes
    kept, _ = calibration.recalibrated(doc, {7: 4}, {"other": 5})
    assert [p["fraction"] for p in kept["agent_profiles"]] == [0.3] * 3
