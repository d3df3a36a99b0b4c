"""Model jobs over the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import learning
from zoneflow.plans import dataset_jobs, snapshot_jobs
from zoneflow.session import materialize


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported feature files merged with the labelled features computed from
    the pings: one training table in the 39-column layout plus its source.

    It is materialised once, so model training scans stored rows instead of
    re-planning the CSV parsing and the feature pipeline on every pass.
    """
    exported = dataset_jobs.master_dataset_merge(spark, tables_dir)
    computed = snapshot_jobs.labelled_feature_job(spark, tables_dir).withColumn("source_file", F.lit("pings"))
    return materialize(exported.unionByName(computed))


def congestion_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.congestion_classifier(training_table(spark, tables_dir))


def next_hour_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.next_hour_count_forecast(snapshot_jobs.labelled_feature_job(spark, tables_dir))
