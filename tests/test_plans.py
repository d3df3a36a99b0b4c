"""Physical plans of the main jobs: no cartesian products, nested-loop joins
or Python over pings, and ping-sized data shuffled once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from zoneflow.plans import snapshot_analytics as sa
from zoneflow.plans import snapshot_jobs as sj

JOBS = {
    "ping_ingest": sj.ping_ingest,
    "zone_membership": sj.zone_membership,
    "minute_snapshot_job": sj.minute_snapshot_job,
    "labelled_feature_job": sj.labelled_feature_job,
    "dwell_runs": sa.dwell_runs,
    "zone_transitions": sa.zone_transitions,
    "venue_population": sa.venue_population,
    "ping_quality_report": sa.ping_quality_report,
}


def plan_text(df) -> str:
    """The formatted physical plan, planned without adaptive execution so
    that reused exchanges show as such (adaptive execution reuses them too,
    but only at run time)."""
    spark = df.sparkSession
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairwise_or_python_work(spark, sf01, name):
    plan = plan_text(JOBS[name](spark, sf01))
    assert "ReusedExchange" in plan or "Exchange" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("name", ["labelled_feature_job", "dwell_runs", "zone_transitions", "ping_quality_report"])
def test_pings_are_shuffled_once(spark, sf01, name):
    df = JOBS[name](spark, sf01)
    plan = plan_text(df)
    agent_shuffles = re.findall(r"Exchange[^\n]*\n[^\n]*\nArguments: hashpartitioning\(scenario_id#\d+, agent_id#\d+L?, \d+\)",
                                plan)
    assert len(agent_shuffles) == 1, f"{name}: {len(agent_shuffles)} shuffles by (scenario, agent)"
