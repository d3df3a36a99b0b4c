"""Reports over the labelled feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.numeric import round_half_even
from zoneflow.operators.labelled import LABEL_NAMES


def label_name(label):
    out = F.lit(None).cast("string")
    for value, name in sorted(LABEL_NAMES.items(), reverse=True):
        out = F.when(label == value, F.lit(name)).otherwise(out)
    return out


def label_distribution(features: DataFrame) -> DataFrame:
    """Rows and share (1 place) per occurring label, over all feature rows.

    The window over the at most three aggregated rows is the only global step.
    """
    counts = features.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        F.col("label").cast("int").alias("label"), label_name(F.col("label")).alias("label_name"),
        F.col("rows"), round_half_even(F.lit(100.0) * F.col("rows") / total, 1).alias("pct"))


def label_breakdown(features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Zone-hours labelled Normal, Congested and Surge per scenario, zeros included."""
    per = features.groupBy("scenario_id").agg(
        F.count_if(F.col("label") == 0).alias("normal"),
        F.count_if(F.col("label") == 1).alias("congested"),
        F.count_if(F.col("label") == 2).alias("surge"))
    return scenarios.select("scenario_id").join(per, "scenario_id", "left").select(
        "scenario_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                         for c in ("normal", "congested", "surge")])


def grid_completeness(features: DataFrame, scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: actual rows, expected rows (24 x venue zones per scenario),
    distinct keys and whether all three agree.

    Both sides are tagged and unioned so one aggregate yields the row; no
    cross join of single-row frames is needed.
    """
    zone_counts = zones.groupBy("venue_id").agg(F.count(F.lit(1)).alias("n_zones"))
    expected = (scenarios.select("venue_id").join(zone_counts, "venue_id", "left")
                .select(F.lit(0).alias("is_row"), F.lit(None).cast("string").alias("k"),
                        (F.lit(24) * F.coalesce(F.col("n_zones"), F.lit(0))).cast("long").alias("e")))
    actual = features.select(
        F.lit(1).alias("is_row"),
        F.to_json(F.struct("scenario_id", "zone_name", "hour_of_day")).alias("k"),
        F.lit(0).cast("long").alias("e"))
    agg = actual.unionByName(expected).agg(
        F.sum("is_row").cast("long").alias("actual_rows"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("expected_rows"),
        F.count_distinct("k").cast("long").alias("distinct_keys"))
    return agg.select("actual_rows", "expected_rows", "distinct_keys",
                      ((F.col("actual_rows") == F.col("expected_rows"))
                       & (F.col("distinct_keys") == F.col("actual_rows"))).alias("complete"))
