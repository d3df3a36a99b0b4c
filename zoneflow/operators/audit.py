"""Rows of the merged training table that contradict themselves or each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.labelled import congestion_label

KEY = ["scenario_id", "zone_name", "hour_of_day"]
# Exported headcounts are rounded, so a lag may differ by this much.
LAG_TOLERANCE = 0.001


def audited_rows(merged: DataFrame) -> DataFrame:
    """``merged`` with a column ``checks``: per check, whether it applies to the
    row and whether the row fails it.

    Other rows are consulted through a table of one line per key, so a key that
    very many rows repeat is counted before it is shuffled.
    """
    complete = F.col("scenario_id").isNotNull() & F.col("zone_name").isNotNull() & F.col("hour_of_day").isNotNull()
    keys = merged.where(complete).groupBy(*KEY).agg(F.count(F.lit(1)).alias("same_key"), F.max("count").alias("_count"))
    before = F.lag(F.struct("hour_of_day", "same_key", "_count")).over(
        Window.partitionBy("scenario_id", "zone_name").orderBy("hour_of_day"))
    keys = keys.withColumn("before", before).drop("_count")
    earlier = F.col("before")
    previous = F.when(F.col("hour_of_day") == 0, F.lit(0.0)).when(
        (earlier["hour_of_day"] == F.col("hour_of_day") - 1) & (earlier["same_key"] == 1), earlier["_count"])

    def check(name: str, applies: Column, fails: Column) -> Column:
        applies = F.coalesce(applies, F.lit(False))
        return F.struct(F.lit(name).alias("check"), applies.alias("applies"),
                        (applies & F.coalesce(fails, F.lit(False))).alias("fails"))

    label = F.col("label") != congestion_label(F.col("occupancy_ratio"))
    imbalance = F.col("flow_imbalance") != F.col("flow_in") - F.col("flow_out")
    lag = F.abs(F.col("count_t_1") - previous) > LAG_TOLERANCE
    checks = F.array(
        check("missing_key", F.lit(True), ~complete),
        check("repeated_key", complete, F.col("same_key") > 1),
        check("label", F.col("label").isNotNull() & F.col("occupancy_ratio").isNotNull(), label),
        check("flow_imbalance", imbalance.isNotNull(), imbalance),
        check("count_lag", (F.col("same_key") == 1) & lag.isNotNull(), lag))
    return merged.join(keys, KEY, "left").select(*merged.columns, checks.alias("checks"))


def audit_report(audited: DataFrame, files: DataFrame) -> DataFrame:
    """Rows checked and failed per exported file (``source_file``) and check,
    files without rows included."""
    per_file = files.select("source_file").distinct().join(
        audited.select("source_file", F.inline("checks")).groupBy("source_file", "check").agg(
            F.count_if("applies").alias("checked"), F.count_if("fails").alias("failed")), "source_file", "left")
    names = F.array(*(F.lit(name) for name in ("missing_key", "repeated_key", "label", "flow_imbalance", "count_lag")))
    return (per_file.withColumn("check", F.explode(F.when(F.col("check").isNull(), names).otherwise(F.array("check"))))
            .select("source_file", "check", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("checked", "failed"))))


def failing_rows(audited: DataFrame) -> DataFrame:
    """Rows that fail any check, with the names of those checks."""
    failed = F.transform(F.filter("checks", lambda c: c["fails"]), lambda c: c["check"])
    return audited.withColumn("failed_checks", failed).drop("checks").where(F.size("failed_checks") > 0)
