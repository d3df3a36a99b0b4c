"""How far the values of two tables of the same layout lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.schemas import SNAPSHOT_FEATURES
from zoneflow.session import materialize


def value_counts(left: DataFrame, right: DataFrame, names: list[str], kind: str) -> DataFrame:
    """Columns column_name, value, n_left and n_right: how often each value,
    null included, occurs in each of the columns ``names``."""
    def counted(df: DataFrame, own: str, other: str) -> DataFrame:
        values = F.explode(F.array(*(F.struct(F.lit(n).alias("column_name"), F.col(n).cast(kind).alias("value"))
                                     for n in names))).alias("v")
        return df.select(values).select("v.*", F.lit(1).alias(own), F.lit(0).alias(other))

    return (counted(left, "n_left", "n_right").unionByName(counted(right, "n_right", "n_left"))
            .groupBy("column_name", "value").agg(F.sum("n_left").alias("n_left"), F.sum("n_right").alias("n_right")))


def largest_gaps(counts: DataFrame) -> DataFrame:
    """Per column, the greatest difference between the two sides' shares of
    values up to any number.

    The distinct values are sorted into ranges over all tasks.  Each range sums
    up on its own and starts from the totals of the ranges before it, so no
    column has to pass through one task.
    """
    ranges = materialize(counts.where("value IS NOT NULL").repartitionByRange("column_name", "value")
                         .withColumn("part", F.spark_partition_id()))
    # One row per column and range.
    sums = ranges.groupBy("column_name", "part").agg(F.sum("n_left").alias("l"), F.sum("n_right").alias("r"))
    earlier = Window.partitionBy("column_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column_name")
    starts = sums.select("column_name", "part", *(
        c for side in "lr" for c in (F.coalesce(F.sum(side).over(earlier), F.lit(0)).alias(f"before_{side}"),
                                     F.sum(side).over(whole).alias(f"all_{side}"))))
    upto = Window.partitionBy("column_name", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.select("column_name", "part", F.sum("n_left").over(upto).alias("l"), F.sum("n_right").over(upto).alias("r"))
    gap = F.abs(F.try_divide(F.col("before_l") + F.col("l"), F.col("all_l"))
                - F.try_divide(F.col("before_r") + F.col("r"), F.col("all_r")))
    return running.join(starts, ["column_name", "part"]).groupBy("column_name").agg(F.max(gap).alias("shift"))


def share_differences(counts: DataFrame) -> DataFrame:
    """Per column, half the summed differences between the two sides' shares of
    each value."""
    totals = counts.where("value IS NOT NULL").groupBy("column_name").agg(
        F.sum("n_left").alias("all_l"), F.sum("n_right").alias("all_r"))
    gap = F.abs(F.try_divide("n_left", "all_l") - F.try_divide("n_right", "all_r"))
    return (counts.where("value IS NOT NULL").join(F.broadcast(totals), "column_name")
            .groupBy("column_name").agg((F.sum(gap) / 2).alias("shift")))


def feature_drift(exported: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per column of the labelled layout: values and nulls on both
    sides, and their ``shift`` between 0 (equally distributed) and 1.  It is
    null if either side has no value."""
    parts = []
    for kind, measure in (("double", largest_gaps), ("string", share_differences)):
        names = [name for name, own in SNAPSHOT_FEATURES if (own == "string") == (kind == "string")]
        counts = materialize(value_counts(exported, fresh, names, kind))

        def total(side: str, null: bool):
            return F.sum(F.when(F.col("value").isNull() == null, F.col(side)).otherwise(0)).cast("long")

        sizes = counts.groupBy("column_name").agg(
            total("n_left", False).alias("exported_values"), total("n_left", True).alias("exported_nulls"),
            total("n_right", False).alias("fresh_values"), total("n_right", True).alias("fresh_nulls"))
        parts.append(sizes.join(F.broadcast(measure(counts)), "column_name", "left"))
    return parts[0].unionByName(parts[1])
