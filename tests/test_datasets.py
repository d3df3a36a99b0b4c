"""Merging exported feature files, and the planning views of the hourly documents."""

from __future__ import annotations

import csv
import io
import math

import pandas as pd

from zoneflow.plans import dataset_jobs, hourly_jobs
from zoneflow.schemas import SNAPSHOT_FEATURES

ALIASES = {"count_t_1": "count_t-1", "density_t_1": "density_t-1", "flow_in_t_1": "flow_in_t-1"}


def _num(text, kind):
    try:
        v = float(text.strip())
    except (ValueError, AttributeError):
        return None
    if math.isnan(v) or math.isinf(v):
        return None
    if kind == "double":
        return v
    return int(v) if v == int(v) else None


def expected_merge(tables_dir: str) -> list[tuple]:
    exports = pd.read_parquet(f"{tables_dir}/feature_exports.parquet")
    out = []
    for f in exports.itertuples():
        reader = csv.reader(io.StringIO(f.csv_text.replace("\r\n", "\n")))
        header = next(reader)
        for rec in reader:
            if not rec:
                continue
            row = []
            for name, kind in SNAPSHOT_FEATURES:
                key = ALIASES.get(name, name) if ALIASES.get(name, name) in header else name
                text = rec[header.index(key)] if key in header and header.index(key) < len(rec) else None
                if name == "venue_type" and "venue_type" not in header:
                    text = f.file_name.split("/")[-1].split("_")[1].split(".")[0]
                if kind == "string":
                    row.append(text if text != "" else None)
                else:
                    row.append(None if text is None else _num(text, kind))
            row.append(f.file_name)
            out.append(tuple(row))
    return out


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def test_merge_aligns_columns_by_name(spark, odd_dir):
    got = [tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r)
           for r in dataset_jobs.master_dataset_merge(spark, odd_dir).collect()]
    want = expected_merge(odd_dir)
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_label_mix_sums_to_100_per_venue(spark, sf01):
    mix = dataset_jobs.master_label_mix(spark, sf01).toPandas()
    per = mix.groupby(mix.venue_type.fillna("<null>")).pct.sum()
    assert ((per - 100).abs() <= 0.2).all()


def test_profile_shares_end_at_one(spark, sf01):
    shares = hourly_jobs.profile_shares(spark, sf01).toPandas()
    last = shares.sort_values("position").groupby("scenario_id").cum_share.last()
    assert ((last - 1).abs() < 1e-12).all()


def test_profile_assignment_is_repeatable_and_in_range(spark, sf01):
    a = hourly_jobs.profile_assignment(spark, sf01).toPandas().sort_values(["scenario_id", "agent_id"])
    b = hourly_jobs.profile_assignment(spark, sf01).toPandas().sort_values(["scenario_id", "agent_id"])
    assert a.reset_index(drop=True).equals(b.reset_index(drop=True))
    assert ((a.u >= 0) & (a.u < 1)).all()
    import hashlib
    r = a.iloc[0]
    seeds = hourly_jobs.HourlyInputs(spark, sf01).valid.selectExpr(
        "scenario_id", "doc.scenario.seed AS seed").toPandas().set_index("scenario_id").seed
    digest = hashlib.md5(f"{seeds[r.scenario_id]}:{r.agent_id}".encode()).hexdigest()
    assert r.u == int(digest[:13], 16) / 16 ** 13


def test_open_exits_exclude_blocked(spark, sf01):
    ex = hourly_jobs.open_exits(spark, sf01).toPandas()
    cat = hourly_jobs.scenario_catalog_load(spark, sf01).toPandas()
    blocked = {r.scenario_id: set(r.blocked_exits) for r in cat.itertuples() if r.valid}
    assert all(r.exit_name not in blocked[r.scenario_id] for r in ex.itertuples())
