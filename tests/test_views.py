"""Queries without a DuckDB statement, checked against plain pandas computations."""

from __future__ import annotations

import hashlib
import math
from collections import deque

import numpy as np
import pandas as pd
import yaml

from zoneflow.plans import hourly_jobs
from zoneflow.plans import snapshot_analytics as sa
from zoneflow.plans import snapshot_jobs as sj


def test_gate_reachability_matches_bfs(spark, sf01):
    zones = pd.read_parquet(f"{sf01}/zones.parquet")
    want = {}
    for venue, vz in zones.groupby("venue_id"):
        names = set(vz.zone_name)
        order = dict(zip(vz.zone_name, vz.zone_order))
        edges = {z: [n for n in nb if n in names and n != z] for z, nb in zip(vz.zone_name, vz.neighbors)}
        for start in vz.zone_name:
            seen, queue, best = {start: 0}, deque([start]), None
            while queue:
                cur = queue.popleft()
                if order[cur] in (0, 1):
                    cand = (seen[cur], order[cur], cur)
                    best = cand if best is None or cand < best else best
                for nxt in edges[cur]:
                    if nxt not in seen:
                        seen[nxt] = seen[cur] + 1
                        queue.append(nxt)
            want[(venue, start)] = (best[0], best[2]) if best else (None, None)
    got = {(r.venue_id, r.zone_name): (r.hops, r.nearest_gate)
           for r in sa.gate_reachability(spark, sf01).collect()}
    assert got == want


def test_approximate_counts_within_bounds(spark, sf01):
    members = sj.zone_membership(spark, sf01).toPandas()
    exact = members.groupby(["scenario_id", "zone_name", "hour"]).agg(
        exact=("agent_id", "nunique"), rows=("agent_id", "size"))
    got = sa.approx_hourly_visitors(spark, sf01).toPandas().set_index(["scenario_id", "zone_name", "hour"])
    joined = got.join(exact, how="outer")
    assert joined.notna().all().all()
    assert ((joined.visitors - joined.exact).abs() <= 0.05 * joined.exact + 1).all()
    assert (joined.members == joined.rows).all()

    clean = sj.ping_ingest(spark, sf01).toPandas()
    venues = pd.read_parquet(f"{sf01}/scenarios.parquet")[["scenario_id", "venue_id"]]
    c = clean.merge(venues, on="scenario_id").assign(hour=lambda d: d.minute // 60)
    ex = c.groupby(["venue_id", "hour"]).apply(
        lambda g: len(set(zip(g.scenario_id, g.agent_id))), include_groups=False).rename("exact")
    got = sa.approx_hourly_uniques(spark, sf01).toPandas().set_index(["venue_id", "hour"]).join(ex, how="outer")
    assert got.notna().all().all()
    assert ((got.people - got.exact).abs() <= 0.02 * got.exact + 1).all()


def _rank_ok(values: np.ndarray, v: float, q: float, tol: float) -> bool:
    return (values <= v).mean() >= q - tol and (values < v).mean() <= q + tol


def test_approximate_quantiles_within_rank_error(spark, sf01):
    runs = sa.dwell_runs(spark, sf01).toPandas().merge(
        pd.read_parquet(f"{sf01}/scenarios.parquet")[["scenario_id", "venue_id"]], on="scenario_id")
    got = sa.approx_dwell_percentiles(spark, sf01).toPandas()
    for r in got.itertuples():
        ticks = runs[(runs.venue_id == r.venue_id) & (runs.zone_name == r.zone_name)].ticks.to_numpy()
        assert r.runs == len(ticks)
        assert r.p50 in set(ticks) and r.p90 in set(ticks)
        assert _rank_ok(ticks, r.p50, 0.5, 0.01) and _rank_ok(ticks, r.p90, 0.9, 0.01)

    pings = pd.read_parquet(f"{sf01}/pings.parquet")
    pings["delay"] = (pings.arrived_at - pings.ts).dt.total_seconds()
    got = sa.arrival_delay_profile(spark, sf01).toPandas()
    for r in got.itertuples():
        d = pings[pings.scenario_id == r.scenario_id].delay.to_numpy()
        assert r.rows == len(d) and r.late_rows == (d > 300).sum()
        assert math.isclose(r.max_delay_s, d.max(), abs_tol=1e-6)
        assert _rank_ok(d, r.p50_s, 0.5, 0.005) and _rank_ok(d, r.p99_s, 0.99, 0.005)


def _valid_docs(tables_dir):
    docs = pd.read_parquet(f"{tables_dir}/scenario_docs.parquet")
    out = {}
    for d in docs.itertuples():
        doc = yaml.safe_load(d.body)
        out[d.path.split("/")[-1][:-5]] = (d.doc_id, doc)
    return out


def test_scenario_catalog_valid_rows(spark, sf01):
    got = hourly_jobs.scenario_catalog_load(spark, sf01).toPandas().set_index("scenario_id")
    assert got.error.notna().eq(~got.valid).all()
    for sid, (doc_id, doc) in _valid_docs(sf01).items():
        row = got.loc[sid]
        assert row.doc_id == doc_id
        if not row.valid:
            continue
        assert row["name"] == doc["scenario"]["name"] and row.venue == doc["scenario"]["venue"]
        assert row.peak_footfall == doc["peak_footfall"]
        assert row.n_profiles == len(doc["agent_profiles"])
        assert math.isclose(row.share_total, sum(p["fraction"] for p in doc["agent_profiles"]))
        assert row["clip"] == (doc.get("congestion") or {}).get("density_change_rate_clip", 100.0)
        assert list(row.blocked_exits) == list(doc["exits"]["blocked"])


def test_expected_footfall_and_gap(spark, sf01):
    cat = hourly_jobs.scenario_catalog_load(spark, sf01).toPandas()
    valid = set(cat[cat.valid].scenario_id)
    docs = _valid_docs(sf01)
    exp = hourly_jobs.expected_footfall(spark, sf01).toPandas().set_index(["scenario_id", "hour"])
    assert set(exp.index.get_level_values(0)) == valid
    for sid in valid:
        doc = docs[sid][1]
        ev = doc["event"]
        for h in range(24):
            mult = float(doc["time_of_day_multipliers"].get(h, 0.0))
            active = ev["type"] != "none" and ev["start_hour"] is not None and \
                ev["end_hour"] is not None and ev["start_hour"] <= h < ev["end_hour"]
            want = max(0, math.floor((doc["peak_footfall"] * mult) * (ev["crowd_multiplier"] if active else 1.0)))
            row = exp.loc[(sid, h)]
            assert row.expected == want and bool(row.event_active) == active
    traj = pd.read_parquet(f"{sf01}/trajectories.parquet")
    traj = traj[(traj.agent_id != -1) & traj.scenario_id.isin(valid)]
    observed = traj.groupby(["scenario_id", "sim_hour"]).agent_id.nunique()
    gap = hourly_jobs.footfall_gap(spark, sf01).toPandas()
    for r in gap.itertuples():
        assert r.observed == observed.get((r.scenario_id, r.hour), 0)
        assert r.gap == r.observed - r.expected


def test_attractor_ranking_and_profile_mix(spark, sf01):
    zones = pd.read_parquet(f"{sf01}/zones.parquet")
    docs = _valid_docs(sf01)
    ranking = hourly_jobs.attractor_ranking(spark, sf01).toPandas()
    for sid, part in ranking.groupby("scenario_id"):
        doc = docs[sid][1]
        vz = zones[(zones.venue_id == doc["scenario"]["venue"]) & (zones.zone_order >= 2)]
        weights = [(-float(doc["zone_attractors"].get(t, 0.0)) if isinstance(t, str) else 0.0, o, n)
                   for t, o, n in zip(vz.zone_type, vz.zone_order, vz.zone_name)]
        want = [n for _, _, n in sorted(weights)]
        assert list(part.sort_values("rank").zone_name) == want
    traj = pd.read_parquet(f"{sf01}/trajectories.parquet")
    mix = hourly_jobs.profile_mix_check(spark, sf01).toPandas()
    for sid, part in mix.groupby("scenario_id"):
        t = traj[(traj.scenario_id == sid) & (traj.agent_id != -1)]
        total = t.agent_id.nunique()
        per = t.groupby("agent_type").agent_id.nunique()
        shares = {}
        fr = [p["fraction"] for p in docs[sid][1]["agent_profiles"]]
        for p in docs[sid][1]["agent_profiles"]:
            shares[p["type"]] = shares.get(p["type"], 0.0) + p["fraction"] / sum(fr)
        assert set(part.agent_type) == set(per.index) | set(shares)
        for r in part.itertuples():
            assert r.agents == per.get(r.agent_type, 0)
            assert math.isclose(r.observed_share, per.get(r.agent_type, 0) / total if total else 0.0)
            assert math.isclose(r.planned_share, shares.get(r.agent_type, 0.0), abs_tol=1e-12)


def test_dataset_summary_and_preview(spark, sf01):
    feats = hourly_jobs.hourly_feature_job(spark, sf01).toPandas()
    summary = hourly_jobs.dataset_summary(spark, sf01).collect()[0]
    assert (summary.n_scenarios, summary.n_rows, summary.n_columns) == (feats.scenario_id.nunique(), len(feats), 37)
    preview = hourly_jobs.feature_preview(spark, sf01).toPandas()
    keys = sorted(zip(feats.scenario_id, feats.hour_of_day, feats.zone_name),
                  key=lambda k: (k[0].encode(), k[1], k[2].encode()))[:2]
    assert list(zip(preview.scenario_id, preview.hour_of_day, preview.zone_name)) == keys


def test_profile_assignment_uses_md5_draw(spark, sf01):
    a = hourly_jobs.profile_assignment(spark, sf01).toPandas()
    shares = hourly_jobs.profile_shares(spark, sf01).toPandas()
    docs = _valid_docs(sf01)
    for r in a.head(200).itertuples():
        seed = docs[r.scenario_id][1]["scenario"]["seed"]
        u = int(hashlib.md5(f"{seed}:{r.agent_id}".encode()).hexdigest()[:13], 16) / 16 ** 13
        s = shares[shares.scenario_id == r.scenario_id].sort_values("position")
        pick = s[s.cum_share >= u]
        want = (pick.iloc[0] if len(pick) else s.iloc[-1]).type
        assert math.isclose(r.u, u) and r.type == want
