"""Jobs on folders of CSV and YAML files.  All file contents are made up."""

from __future__ import annotations

import csv
import glob
import os

import pytest

from test_datasets import _key, expected_merge
from zoneflow.plans import dataset_jobs, snapshot_jobs
from zoneflow.schemas import SNAPSHOT_FEATURES
from zoneflow.sources import feature_exports, tables

# Text that quoting, line ends or blanks could change.
AWKWARD = 'zone_name,venue_type,count,scenario_name,label\n' \
          'C"D,mall,4,w,1\n"next, one",mall,n/a," two\r\nlines ",2\n\n"say ""x""",,1.5,back\\slash,\n"é ",mall,NaN,"a\nb",0\nshort\n'
WINDOWS = 'label,zone_name\r\n1,"A\r\nB"\r\n0,last\r\n'


def rows_of(df):
    return sorted((tuple(None if v != v else v for v in r) for r in df.collect()), key=_key)


def save(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_table_and_folder_merge_alike(spark, odd_dir, tmp_path):
    files = {r.file_name: r.csv_text for r in tables.feature_exports(spark, odd_dir).collect()}
    files |= {"a b+c%20/master_mall_1.csv": AWKWARD, "master_airport.csv": WINDOWS, "master_x_empty.csv": ""}
    for name, text in files.items():
        save(tmp_path, name, text)
    table = feature_exports.merge_feature_exports(spark.createDataFrame(list(files.items()), "file_name string, csv_text string"))
    merged = rows_of(table)
    assert rows_of(feature_exports.merge_feature_folder(spark, str(tmp_path))) == merged
    kept = [r for r in merged if r[-1] in ("a b+c%20/master_mall_1.csv", "master_airport.csv")]
    names = [n for n, _ in SNAPSHOT_FEATURES]
    found = {(r[0], r[1], r[2], r[names.index("scenario_name")], r[names.index("label")]) for r in kept}
    assert found == {('C"D', "mall", 4.0, "w", 1), ("next, one", "mall", None, " two\r\nlines ", 2), ('say "x"', None, 1.5, "back\\slash", None),
                     ("é ", "mall", None, "a\nb", 0), ("short", None, None, None, None),
                     ("A\r\nB", "airport", None, None, 1), ("last", "airport", None, None, 0)}


def test_training_table_refresh(spark, sf001, tmp_path):
    exports, out = str(tmp_path / "exports"), str(tmp_path / "out")
    for row in tables.feature_exports(spark, sf001).collect():
        save(exports, row.file_name, row.csv_text)
    merged = rows_of(dataset_jobs.training_table_refresh(spark, sf001, exports, out))
    fresh = [r[:-1] for r in merged if r[-1].count("/") == 0]
    expected = [tuple(None if v == "" else v for v in r) for r in rows_of(snapshot_jobs.labelled_feature_job(spark, sf001))]
    assert fresh == expected
    assert [r for r in merged if r[-1].count("/")] == sorted(expected_merge(sf001), key=_key)
    assert {r[-1] for r in merged if r[-1].count("/") == 0} == {f"master_{r[1]}.csv" for r in expected}
    with open(glob.glob(f"{out}/reports/merged_files/*.csv")[0], newline="") as report:
        assert sum(int(r["n_rows"]) for r in csv.DictReader(report)) == len(merged)


def test_no_files_no_dataset(spark, tmp_path):
    assert feature_exports.merge_feature_folder(spark, str(tmp_path)) is None
