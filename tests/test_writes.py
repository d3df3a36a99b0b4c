"""Jobs with an output folder write their datasets and reports."""

from __future__ import annotations

import csv
import glob
import os
from collections import defaultdict

from zoneflow.plans import dataset_jobs, hourly_jobs, snapshot_jobs
from zoneflow.sources import tables


def test_snapshot_jobs_write(spark, sf001, tmp_path):
    out = str(tmp_path)
    clean = snapshot_jobs.ping_ingest(spark, sf001, out)
    assert clean.count() == snapshot_jobs.ping_ingest(spark, sf001).count()
    assert glob.glob(f"{out}/clean_pings/scenario_id=*/*.parquet")
    assert os.path.isdir(f"{out}/quarantine")
    zones = snapshot_jobs.zone_catalog_load(spark, sf001, out)
    assert spark.read.parquet(f"{out}/zone_catalog").count() == zones.count()
    assert spark.read.parquet(f"{out}/zone_edges").count() > 0
    feats = snapshot_jobs.labelled_feature_job(spark, sf001, out)
    n = feats.count()
    assert glob.glob(f"{out}/minute_snapshots/scenario_id=*")
    files = glob.glob(f"{out}/per_scenario/file=*_hourly/*.csv")
    rows, declared = 0, defaultdict(list)
    for z in tables.zones(spark, sf001).orderBy("zone_order").collect():
        declared[z.venue_id].append(z.zone_name)
    venues = {s.scenario_id: s.venue_id for s in tables.scenarios(spark, sf001).collect()}
    for f in files:
        with open(f, newline="") as handle:
            body = list(csv.reader(handle))
        assert body[0][0] == "zone_name"
        hour = body[0].index("hour_of_day")
        venue = venues[body[1][body[0].index("scenario_id")]]
        assert [(r[0], int(r[hour])) for r in body[1:]] == [(z, h) for z in declared[venue] for h in range(24)]
        rows += len(body) - 1
    assert rows == n
    for report in ("label_distribution", "label_breakdown", "grid_completeness"):
        assert glob.glob(f"{out}/reports/{report}/*.csv")


def test_hourly_job_writes(spark, sf001, tmp_path):
    out = str(tmp_path)
    feats = hourly_jobs.hourly_feature_job(spark, sf001, out)
    n = feats.count()
    files = glob.glob(f"{out}/per_scenario/file=*/*.csv")
    places = []
    for f in files:
        with open(f, newline="") as handle:
            places.append([(int(r["hour_of_day"]), r["zone_name"]) for r in csv.DictReader(handle)])
    assert sum(map(len, places)) == n and all(p == sorted(p) for p in places)
    assert glob.glob(f"{out}/reports/skipped_scenarios/*.csv")
    assert glob.glob(f"{out}/reports/dataset_summary/*.csv")
    merged = dataset_jobs.master_dataset_merge(spark, sf001, out)
    assert spark.read.parquet(f"{out}/master_dataset").count() == merged.count()
