"""The hourly-dialect feature table against a plain pandas computation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from zoneflow.plans import hourly_jobs
from zoneflow.sources.scenario_docs import validate_document

EPS = 1e-6


def inside(poly, x, y) -> bool:
    """Strict point-in-polygon: even-odd crossings, boundary excluded."""
    n = len(poly)
    hits = 0
    for i in range(n):
        ax, ay = poly[i]["x"], poly[i]["y"]
        bx, by = poly[(i + 1) % n]["x"], poly[(i + 1) % n]["y"]
        cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return False
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            hits += 1
    return hits % 2 == 1


def area(poly) -> float:
    s = 0.0
    for i in range(len(poly)):
        a, b = poly[i], poly[(i + 1) % len(poly)]
        s += a["x"] * b["y"] - b["x"] * a["y"]
    return abs(s) / 2.0


def r(v, d):
    return float(np.rint(v * 10 ** d) / 10 ** d)


def expected_rows(tables_dir: str) -> list[dict]:
    docs = pd.read_parquet(f"{tables_dir}/scenario_docs.parquet")
    zones = pd.read_parquet(f"{tables_dir}/zones.parquet").sort_values("zone_order")
    traj = pd.read_parquet(f"{tables_dir}/trajectories.parquet")
    out = []
    for _, d in docs.iterrows():
        try:
            doc = validate_document(d["body"])
        except ValueError:
            continue
        sid = d["path"].split("/")[-1][: -len(".yaml")]
        meta, ev = doc["scenario"], doc["event"]
        vz = zones[zones.venue_id == meta["venue"]]
        zmeta = {z.zone_name: (round(area(list(z.polygon)), 2), z.capacity, z.num_exits, list(z.neighbors))
                 for z in vz.itertuples()}
        s = traj[(traj.scenario_id == sid) & (traj.agent_id != -1)].drop_duplicates()

        def zone_of(row):
            if row.zone_name is not None and not (isinstance(row.zone_name, float)):
                return row.zone_name
            for z in vz.itertuples():
                if inside(list(z.polygon), row.x, row.y):
                    return z.zone_name
            return "Outside"

        s = s.assign(zone=[zone_of(t) for t in s.itertuples()])
        s = s[s.zone != "Outside"]
        g = s.groupby(["zone", "sim_hour"]).agg(count=("agent_id", "nunique"), spd=("speed", "mean"),
                                                dw=("dwell_time_min", "mean"))
        counts = {}
        for z in zmeta:
            for h in range(24):
                if (z, h) in g.index:
                    row = g.loc[(z, h)]
                    counts[(z, h)] = (int(row["count"]), float(row.spd) if not pd.isna(row.spd) else 0.0,
                                      float(row.dw) if not pd.isna(row.dw) else 0.0)
                else:
                    counts[(z, h)] = (0, 0.0, 0.0)
        clip = (doc.get("congestion") or {}).get("density_change_rate_clip", 100.0)
        date = pd.Timestamp(str(meta["simulation_date"]))
        for z, (ar, cap, nex, nbs) in zmeta.items():
            for h in range(24):
                c, spd, dw = counts[(z, h)]
                prev = counts[(z, h - 1)][0] if h > 0 else 0
                dens, pdens = c / (ar + EPS), prev / (ar + EPS)
                window = [counts[(z, k)][0] for k in range(max(0, h - 2), h + 1)]
                nd = [counts[(n, h)][0] / (zmeta[n][0] + EPS) for n in nbs if n in zmeta]
                nf = [counts[(n, h)][0] for n in nbs if n in zmeta]
                active = ev["type"] != "none" and ev["start_hour"] is not None and \
                    ev["end_hour"] is not None and ev["start_hour"] <= h < ev["end_hour"]
                out.append({
                    "scenario_id": sid, "zone_name": z, "hour_of_day": h, "count": c,
                    "density": r(dens, 4), "occupancy_ratio": r(c / (cap + EPS), 4),
                    "avg_speed": r(spd, 4), "avg_dwelltime": r(dw, 4), "flow_in": c, "flow_out": c,
                    "flow_ratio": r(c / (c + EPS), 4), "count_t_1": float(prev), "count_trend": float(c - prev),
                    "density_t_1": r(pdens, 4),
                    "density_change_rate": r(min(max((dens - pdens) / (pdens + EPS), -clip), clip), 4),
                    "rolling_count_3h": r(sum(window) / len(window), 4),
                    "neighbor_density_avg": r(r(float(np.mean(nd)) if nd else 0.0, 6), 4),
                    "neighbor_flow_in": float(sum(nf)),
                    "event_type": ev["type"] if active else "none",
                    "time_to_event_start": 99 if ev["start_hour"] is None else max(0, ev["start_hour"] - h),
                    "time_to_event_end": 99 if ev["end_hour"] is None else max(0, ev["end_hour"] - h),
                    "day_of_week": date.weekday(), "is_weekend": int(date.weekday() >= 5),
                    "pressure_score": r(dens * spd, 4),
                    "exit_blocked_flag": int(len(set(doc["exits"]["blocked"] or [])) > 0),
                    "exits_open_count": doc["exits"]["open_count"], "zone_capacity": cap,
                    "zone_area_sqm": ar, "num_exits": nex, "venue_type": meta["venue_type"],
                })
    return out


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_hourly_features_match_pandas(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = expected_rows(tables_dir)
    got = hourly_jobs.hourly_feature_job(spark, tables_dir).toPandas()
    assert len(got) == len(want)
    got = got.set_index(["scenario_id", "zone_name", "hour_of_day"])
    bad = []
    for row in want:
        g = got.loc[(row["scenario_id"], row["zone_name"], row["hour_of_day"])]
        for k, v in row.items():
            if k in ("scenario_id", "zone_name", "hour_of_day"):
                continue
            gv = g[k]
            if isinstance(v, float):
                # last place may differ on a rounding tie
                if abs(gv - v) > 1.01e-4 * max(1.0, abs(v)) if k != "neighbor_density_avg" else abs(gv - v) > 1.01e-4:
                    bad.append((row["scenario_id"], row["zone_name"], row["hour_of_day"], k, gv, v))
            elif gv != v:
                bad.append((row["scenario_id"], row["zone_name"], row["hour_of_day"], k, gv, v))
    assert not bad, bad[:10]
    exact = sum(1 for row in want for k, v in row.items() if isinstance(v, float)
                and got.loc[(row["scenario_id"], row["zone_name"], row["hour_of_day"])][k] != v)
    assert exact <= len(want) // 100


def test_zone_hour_matrix_is_zero_filled(spark, sf01):
    m = hourly_jobs.zone_hour_matrix(spark, sf01).toPandas()
    f = hourly_jobs.hourly_feature_job(spark, sf01).toPandas()
    assert len(m) == f.groupby(["scenario_id", "hour_of_day"]).ngroups
    for row in m.itertuples():
        sub = f[(f.scenario_id == row.scenario_id) & (f.hour_of_day == row.hour)]
        assert dict(row.counts) == dict(zip(sub.zone_name, sub["count"]))


def test_first_last_flows_laws(spark, sf01):
    flows = hourly_jobs.first_last_flows(spark, sf01).toPandas()
    per = flows.groupby(["scenario_id", "zone_name"])[["flow_in", "flow_out"]].sum()
    assert (per.flow_in == per.flow_out).all()
