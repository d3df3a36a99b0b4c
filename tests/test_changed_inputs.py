"""Tables that change within a session, and inputs at the edge of their formats."""

from __future__ import annotations

import math
import shutil

from pyspark.sql import functions as F
from zoneflow.plans import snapshot_jobs
from zoneflow.sources import feature_exports, pings, scenario_docs, tables


def test_a_zone_added_within_a_session_gets_members(spark, sf001, tmp_path):
    zones = tables.zones(spark, sf001)
    zones.write.parquet(f"{tmp_path}/zones.parquet")
    for name in ("scenarios", "pings"):
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = snapshot_jobs.zone_membership(spark, str(tmp_path))
    assert before.filter("zone_name = 'Annex'").isEmpty()
    added = zones.limit(1).withColumn("zone_name", F.lit("Annex"))
    added.write.mode("append").parquet(f"{tmp_path}/zones.parquet")
    twin = zones.first()["zone_name"]
    after = snapshot_jobs.zone_membership(spark, str(tmp_path)).join(
        added.join(tables.scenarios(spark, sf001), "venue_id").select("scenario_id"), "scenario_id", "left_semi")
    counts = {r.zone_name: r["count"] for r in after.groupBy("zone_name").count().collect()}
    assert counts["Annex"] == counts[twin] > 0


def test_exports_follow_the_csv_standard(spark):
    """The odd fields are made up for this test."""
    text = ('zone_name,count,density,label\n"He said ""hi"", ok",1.5,12d,2\r\n"back\\",2.5,1e-1,0\n'
            '"two\r\nlines",3.5,.5,1\n\n')
    files = spark.createDataFrame([("exports/master_mall_1.csv", text)], "file_name string, csv_text string")
    rows = feature_exports.merge_feature_exports(files).collect()
    assert [(r.zone_name, r["count"], r.density, r.label) for r in rows] == [
        ('He said "hi", ok', 1.5, None, 2), ("back\\", 2.5, 0.1, 0), ("two\r\nlines", 3.5, 0.5, 1)]
    wider = spark.createDataFrame([("exports/master_mall_2.csv", "a,b,c,d,e,f,label\n1,1,1,1,1,1,2")], files.schema)
    assert [r.label for r in feature_exports.merge_feature_exports(wider).collect()] == [2]


def test_a_document_that_cannot_be_read_is_reported(spark, sf001):
    good = spark.read.parquet(f"{sf001}/scenario_docs.parquet")
    valid = scenario_docs.parse_documents(good).filter("valid").select("doc_id").first()[0]
    odd = good.filter(F.col("doc_id") == valid).withColumn(
        "body", F.regexp_replace("body", r"(?m)^(\s+name:).*$", "$1 !!binary aGVsbG8="))
    rows = scenario_docs.parse_documents(good.unionByName(odd)).collect()
    assert len(rows) == good.count() + 1
    assert all(r.error for r in rows if not r.valid)


def test_scenario_ids_stay_text_when_written(spark, sf001, tmp_path):
    clean = pings.clean_pings(tables.pings(spark, sf001), tables.scenarios(spark, sf001)).limit(5)
    numbered = clean.withColumn("scenario_id", F.lit("007"))
    pings.write_clean_pings(numbered, str(tmp_path))
    written = spark.read.schema(numbered.schema).parquet(f"{tmp_path}/clean_pings")
    assert {r.scenario_id for r in written.collect()} == {"007"}
