"""How dirty the minute-position feed is, and how late it arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.time import epoch_micros
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.spatial import first_zone, venue_zone_arrays
from zoneflow.sources.pings import PING_COLUMNS, with_bad_reason

# A row counts as late when it reaches the feed more than this many seconds
# after its event time.
LATE_AFTER_S = 300
# Relative accuracy parameter of the approximate quantile sketch (1/accuracy
# bounds the rank error).
QUANTILE_ACCURACY = 10_000


def delay_seconds() -> Column:
    """arrived_at - ts in seconds (may be negative)."""
    return (epoch_micros(F.col("arrived_at")) - epoch_micros(F.col("ts"))) / F.lit(1e6)


def ping_quality_report(pings: DataFrame, scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    """Per scenario id present in the feed: rows, exact repeats, bad rows,
    extra same-minute pings, late rows, agents, outside and speedless clean pings.

    Counting is hierarchical (distinct row -> agent-minute -> agent ->
    scenario), so every distinct count is a plain count of a smaller table.
    The feed is clustered by (scenario, agent) once; the finer levels group
    by keys containing it and need no further exchange.  The agent-minute
    level also picks the clean ping with the keep-latest rule, which is then
    placed in its zone by a broadcast lookup, so the clean-ping counts need no
    second read of the feed.  Only per-agent partial sums travel to the
    per-scenario total.
    """
    flagged = with_bad_reason(pings, scenarios).repartition("scenario_id", "agent_id").withColumn(
        "late", delay_seconds() > F.lit(LATE_AFTER_S))
    rows = flagged.groupBy(*PING_COLUMNS).agg(
        F.count(F.lit(1)).alias("mult"),
        F.max(F.col("bad_reason").isNotNull().cast("int")).alias("bad"),
        F.max(F.coalesce(F.col("late"), F.lit(False)).cast("int")).alias("late"))
    rest = [c for c in PING_COLUMNS if c not in ("scenario_id", "agent_id", "minute")]
    order = F.struct(F.col("ts").alias("k_ts"), F.col("arrived_at").alias("k_arrived"),
                     (-F.col("x")).alias("k_x"), (-F.col("y")).alias("k_y"),
                     F.struct(*[F.col(c) for c in rest]).alias("row"))
    per_minute = rows.groupBy("scenario_id", "agent_id", "minute").agg(
        F.sum("mult").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("mult") * F.col("bad")).alias("bad_rows"),
        F.count_if(F.col("bad") == 0).alias("good_distinct"),
        F.sum(F.col("mult") * F.col("late")).alias("late_rows"),
        F.max(F.when(F.col("bad") == 0, order)).alias("best"))
    kept = per_minute.select(
        "*", *[F.col("best.row")[c].alias(c) for c in ("x", "y", "vx", "vy", "speed", "desired_speed")])
    venues = broadcast_if_small(scenarios.select("scenario_id", "venue_id"))
    arrays = broadcast_if_small(venue_zone_arrays(zones))
    located = kept.join(venues, "scenario_id", "left").join(arrays, "venue_id", "left")
    has_clean = F.col("best").isNotNull()
    minutes = located.select(
        "scenario_id", "agent_id", "rows", "distinct_rows", "bad_rows", "good_distinct", "late_rows",
        (has_clean & first_zone(F.col("zones"), F.col("x"), F.col("y")).isNull()).cast("int").alias("outside"),
        (has_clean & (F.col("vx").isNull() | F.col("vy").isNull()) & F.col("speed").isNull()
         & F.col("desired_speed").isNull()).cast("int").alias("speedless"))
    per_agent = minutes.groupBy("scenario_id", "agent_id").agg(
        F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows"),
        F.sum("bad_rows").alias("bad_rows"),
        (F.sum("good_distinct") - F.count_if(F.col("good_distinct") > 0)).alias("same_minute_extra"),
        F.sum("late_rows").alias("late_rows"),
        F.sum(F.coalesce(F.col("outside"), F.lit(0))).alias("outside_rows"),
        F.sum(F.coalesce(F.col("speedless"), F.lit(0))).alias("speedless_rows"))
    per_scenario = per_agent.groupBy("scenario_id").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("exact_repeats"),
        F.sum("bad_rows").alias("bad_rows"),
        F.sum("same_minute_extra").alias("same_minute_extra"),
        F.sum("late_rows").alias("late_rows"),
        F.count("agent_id").alias("agents"),
        F.sum("outside_rows").alias("outside_rows"),
        F.sum("speedless_rows").alias("speedless_rows"))
    return per_scenario.select(
        "scenario_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("rows", "exact_repeats", "bad_rows", "same_minute_extra", "late_rows", "agents",
                    "outside_rows", "speedless_rows")])


def arrival_delay_profile(pings: DataFrame) -> DataFrame:
    """Per scenario: exact row, late-row and maximum-delay figures, approximate
    median and 99th percentile of the delivery delay (repeats included)."""
    d = pings.withColumn("delay", delay_seconds())
    return d.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > F.lit(LATE_AFTER_S)).alias("late_rows"),
        F.max("delay").alias("max_delay_s"),
        F.percentile_approx("delay", [0.5, 0.99], QUANTILE_ACCURACY).alias("q"),
    ).select("scenario_id", F.col("rows").cast("long"), F.col("late_rows").cast("long"),
             F.col("max_delay_s").cast("double"),
             F.col("q")[0].cast("double").alias("p50_s"), F.col("q")[1].cast("double").alias("p99_s"))
