"""Minute-position feed: validation, quarantine and repeat collapsing.

A ping is bad when a required field is null, the minute is outside the day,
a coordinate is not finite or the scenario is unknown.  Good pings collapse
to one per (scenario_id, agent_id, minute): the latest ``ts`` wins, then the
latest ``arrived_at``, then the smallest x, then the smallest y.  Arrival
order never matters, so late rows are simply more input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.sizing import broadcast_if_small

PING_COLUMNS = ["scenario_id", "agent_id", "minute", "x", "y", "vx", "vy", "speed",
                "desired_speed", "ts", "arrived_at"]
PING_KEY = ["scenario_id", "agent_id", "minute"]
# Rows of one agent stay together from the collapse on: every later
# ping-level window or join is keyed by (scenario, [zone,] agent, ...), which
# this partitioning already satisfies, so ping-sized data is shuffled once.
AGENT_KEY = ["scenario_id", "agent_id"]
LAST_MINUTE = 1439


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def bad_reason(known: Column) -> Column:
    """First failed check of a ping row, NULL for a good row.

    ``known`` is true when the scenario exists in the scenario table.
    """
    missing = None
    for c in ["scenario_id", "agent_id", "minute", "x", "y", "ts"]:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    return (F.when(missing, F.lit("null required field"))
            .when((F.col("minute") < 0) | (F.col("minute") > LAST_MINUTE), F.lit("minute out of range"))
            .when(~(_finite(F.col("x")) & _finite(F.col("y"))), F.lit("non-finite coordinate"))
            .when(known.isNull(), F.lit("unknown scenario")))


def with_bad_reason(pings: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Pings plus a ``bad_reason`` column (NULL when the row is good)."""
    known = broadcast_if_small(scenarios.select("scenario_id", F.lit(True).alias("_known")))
    return (pings.join(known, "scenario_id", "left")
            .withColumn("bad_reason", bad_reason(F.col("_known")))
            .drop("_known"))


def collapse_repeats(good: DataFrame, clustered: bool = False) -> DataFrame:
    """One row per (scenario_id, agent_id, minute), chosen by the keep-latest rule.

    The rows are hash-partitioned by (scenario, agent) once; the choice is
    then made inside each partition, and the key columns come straight from
    the grouping, so the partitioning survives for the per-agent windows
    downstream.  The agent is in the key, so a scenario holding a third of
    all rows still spreads over many tasks.  ``clustered`` says the rows are
    already hash-partitioned by (scenario, agent), so no exchange is added.
    """
    rest = [c for c in PING_COLUMNS if c not in PING_KEY]
    order = F.struct(F.col("ts").alias("k_ts"), F.col("arrived_at").alias("k_arrived"),
                     (-F.col("x")).alias("k_x"), (-F.col("y")).alias("k_y"),
                     F.struct(*[F.col(c) for c in rest]).alias("row"))
    rows = good if clustered else good.repartition(*AGENT_KEY)
    kept = rows.groupBy(*PING_KEY).agg(F.max(order).alias("_best"))
    return kept.select(*[F.col(c) if c in PING_KEY else F.col("_best")["row"][c].alias(c) for c in PING_COLUMNS])


def clean_pings(pings: DataFrame, scenarios: DataFrame) -> DataFrame:
    """The clean ping table: good rows only, one per (scenario_id, agent_id, minute)."""
    flagged = with_bad_reason(pings, scenarios)
    return collapse_repeats(flagged.where(F.col("bad_reason").isNull()).select(*PING_COLUMNS))


def quarantined_pings(pings: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Bad rows with the reason they were set aside."""
    return with_bad_reason(pings, scenarios).where(F.col("bad_reason").isNotNull())


def write_clean_pings(clean: DataFrame, out_dir: str) -> None:
    """Write clean pings partitioned by scenario, replacing only those partitions.

    Requires ``spark.sql.sources.partitionOverwriteMode=dynamic`` (set by
    :func:`zoneflow.session.build_session`).
    """
    # Rebalance keeps each scenario's rows together (few files per partition)
    # while adaptive execution splits a scenario holding a third of all rows
    # into as many writer tasks as its size calls for.
    (clean.hint("rebalance", "scenario_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("scenario_id").parquet(f"{out_dir}/clean_pings"))


def write_quarantine(bad: DataFrame, out_dir: str) -> None:
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
