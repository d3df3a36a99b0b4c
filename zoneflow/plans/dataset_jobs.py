"""Training-dataset jobs: merging exported feature files across venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import audit
from zoneflow.operators.drift import feature_drift
from zoneflow.plans.snapshot_jobs import labelled_feature_job
from zoneflow.session import materialize
from zoneflow.sources import feature_exports, tables
from zoneflow.sources.sinks import write_table


def master_dataset_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All exported feature files as one table aligned by column name; with
    ``out_dir`` the combined dataset is written (Parquet and headed CSV)."""
    merged = feature_exports.merge_feature_exports(tables.feature_exports(spark, tables_dir))
    return merged if out_dir is None else write_master_dataset(merged, out_dir)


def write_master_dataset(merged: DataFrame, out_dir: str) -> DataFrame:
    """Write the combined dataset (Parquet and headed CSV) with a report of the
    merged files and its size; returns what was written."""
    write_table(merged, f"{out_dir}/master_dataset")
    written = merged.sparkSession.read.parquet(f"{out_dir}/master_dataset").select(*merged.columns)
    write_table(written, f"{out_dir}/master_dataset_csv", fmt="csv")
    files = written.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    write_table(files.withColumn("n_columns", F.lit(len(merged.columns))).coalesce(1).sortWithinPartitions("source_file"),
                f"{out_dir}/reports/merged_files", fmt="csv")
    return written


def training_table_refresh(spark: SparkSession, tables_dir: str, exports_dir: str, out_dir: str) -> DataFrame | None:
    """One training table from fresh pings and earlier exports.

    The fresh labelled features are written to ``exports_dir`` as a CSV master
    per venue type, beside the files that earlier exports left there.  Then all
    CSV files of the folder are merged by column name.  Writes nothing to
    ``out_dir`` and returns null if the folder holds no CSV file.
    """
    feature_exports.write_master_files(materialize(labelled_feature_job(spark, tables_dir)), exports_dir)
    merged = feature_exports.merge_feature_folder(spark, exports_dir)
    return None if merged is None else write_master_dataset(merged, out_dir)


def master_label_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_exports.master_label_mix(master_dataset_merge(spark, tables_dir))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, how far exported features have shifted from fresh ones."""
    return feature_drift(master_dataset_merge(spark, tables_dir), materialize(labelled_feature_job(spark, tables_dir)))


def training_table_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per exported file and check, how many rows of the merged training table
    contradict themselves or each other; with ``out_dir`` the failing rows are
    written with the names of the checks they fail."""
    exports = tables.feature_exports(spark, tables_dir)
    audited = audit.audited_rows(materialize(feature_exports.merge_feature_exports(exports)))
    if out_dir is not None:
        write_table(audit.failing_rows(audited), f"{out_dir}/failing_rows")
    return audit.audit_report(audited, exports.select(F.col("file_name").alias("source_file")))
