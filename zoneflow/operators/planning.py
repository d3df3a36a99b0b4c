"""Planned demand of the hourly-dialect scenarios against what was observed:
expected footfall, visitor-profile shares and cohorts, attractor ranking,
open exits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.operators.hourly import EMPTY_HOUR_AGENT, HOURS
from zoneflow.operators.population import GATE_ORDERS
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.sources.scenario_docs import hour_multipliers

# Hex digits of the MD5 digest that form a cohort draw, and their range.
DRAW_HEX_DIGITS = 13
DRAW_RANGE = float(16 ** DRAW_HEX_DIGITS)


def expected_footfall(valid: DataFrame) -> DataFrame:
    """Planned headcount per scenario and hour:
    max(0, floor((peak x hour multiplier) x event multiplier)), no cap."""
    d = F.col("doc")
    hours = valid.select("scenario_id", "doc", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))).alias("hour"))
    mult = F.coalesce(F.try_element_at(hour_multipliers(d), F.col("hour")), F.lit(0.0))
    ev = d["event"]
    active = ((ev["type"] != "none") & ev["start_hour"].isNotNull() & (ev["start_hour"] <= F.col("hour"))
              & F.coalesce(F.col("hour") < ev["end_hour"], F.lit(False)))
    m = F.when(active, ev["crowd_multiplier"]).otherwise(F.lit(1.0))
    expected = F.greatest(F.lit(0), F.floor((d["peak_footfall"] * mult) * m)).cast("long")
    return hours.select("scenario_id", F.col("hour").cast("int"), mult.alias("hour_multiplier"),
                        F.coalesce(active, F.lit(False)).alias("event_active"), expected.alias("expected"))


def profile_shares(valid: DataFrame) -> DataFrame:
    """Each profile's fraction, normalised share and running share in
    declaration order.  The running share sums the fractions before dividing
    once, so the last one is 1 up to one rounding."""
    p = valid.select("scenario_id", F.posexplode(F.col("doc")["agent_profiles"]).alias("position", "p"))
    w = Window.partitionBy("scenario_id")
    running = w.orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.col("p")["fraction"]).over(w)
    return p.select(
        "scenario_id", F.col("position").cast("int"), F.col("p")["type"].alias("type"),
        F.col("p")["fraction"].alias("fraction"),
        (F.col("p")["fraction"] / total).alias("share"),
        (F.sum(F.col("p")["fraction"]).over(running) / total).alias("cum_share"))


def observed_agents(trajectories: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct (scenario, agent) of the valid scenarios' samples, markers excluded."""
    keys = broadcast_if_small(valid.select("scenario_id"))
    return (trajectories.where(F.col("agent_id") != EMPTY_HOUR_AGENT)
            .join(keys, "scenario_id", "left_semi")
            .select("scenario_id", "agent_id").distinct())


def cohort_draw(seed, agent_id):
    """Repeatable uniform draw in [0, 1): the first 13 hex digits of
    md5('<seed>:<agent_id>') as an integer over 16^13."""
    digest = F.md5(F.concat(seed.cast("string"), F.lit(":"), agent_id.cast("string")))
    return F.conv(F.substring(digest, 1, DRAW_HEX_DIGITS), 16, 10).cast("long") / F.lit(DRAW_RANGE)


def profile_assignment(trajectories: DataFrame, valid: DataFrame) -> DataFrame:
    """Each observed agent's profile: the first whose running share >= u, else the last.

    The profile list of a scenario is a handful of rows, so it travels as one
    array per scenario (broadcast after a size check) and the choice is a
    map-side array search; only the agent de-duplication shuffles.
    """
    shares = profile_shares(valid)
    per_scenario = broadcast_if_small(shares.groupBy("scenario_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "cum_share", "type"))).alias("profiles"))
        .join(valid.select("scenario_id", F.col("doc")["scenario"]["seed"].alias("seed")), "scenario_id"))
    agents = observed_agents(trajectories, valid).join(per_scenario, "scenario_id")
    u = cohort_draw(F.col("seed"), F.col("agent_id"))
    chosen = F.coalesce(F.get(F.filter(F.col("profiles"), lambda p: p["cum_share"] >= F.col("u")), 0),
                        F.element_at(F.col("profiles"), -1))
    return (agents.withColumn("u", u)
            .select("scenario_id", "agent_id", "u", chosen["type"].alias("type")))


def attractor_ranking(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Non-gate zones of each scenario's venue ranked by their type's attractor weight."""
    z = broadcast_if_small(zones.where(~F.col("zone_order").isin(*GATE_ORDERS))
                           .select("venue_id", "zone_order", "zone_name", "zone_type"))
    s = valid.select("scenario_id", F.col("doc")["scenario"]["venue"].alias("venue_id"),
                     F.col("doc")["zone_attractors"].alias("weights"))
    weight = F.coalesce(F.try_element_at(F.col("weights"), F.col("zone_type")), F.lit(0.0))
    w = Window.partitionBy("scenario_id").orderBy(F.col("weight").desc(), F.col("zone_order"))
    return (s.join(z, "venue_id").withColumn("weight", weight)
            .select("scenario_id", F.row_number().over(w).cast("int").alias("rank"),
                    "zone_name", "zone_type", "weight"))


def footfall_gap(expected: DataFrame, trajectories: DataFrame, valid: DataFrame) -> DataFrame:
    """Planned against observed distinct agents per scenario and hour."""
    keys = broadcast_if_small(valid.select("scenario_id"))
    observed = (trajectories.where(F.col("agent_id") != EMPTY_HOUR_AGENT)
                .join(keys, "scenario_id", "left_semi")
                .groupBy("scenario_id", F.col("sim_hour").alias("hour"))
                .agg(F.count_distinct("agent_id").alias("observed")))
    return (expected.join(observed, ["scenario_id", "hour"], "left")
            .select("scenario_id", "hour", "expected",
                    F.coalesce(F.col("observed"), F.lit(0)).cast("long").alias("observed"))
            .withColumn("gap", F.col("observed") - F.col("expected")))


def profile_mix_check(trajectories: DataFrame, valid: DataFrame) -> DataFrame:
    """Observed share of each agent type against its planned profile share."""
    keys = broadcast_if_small(valid.select("scenario_id"))
    typed = (trajectories.where(F.col("agent_id") != EMPTY_HOUR_AGENT)
             .join(keys, "scenario_id", "left_semi")
             .select("scenario_id", "agent_id", "agent_type").distinct())
    per_type = typed.groupBy("scenario_id", "agent_type").agg(F.count(F.lit(1)).alias("agents"))
    totals = typed.groupBy("scenario_id").agg(F.count_distinct("agent_id").alias("total"))
    planned = (profile_shares(valid).groupBy("scenario_id", F.col("type").alias("agent_type"))
               .agg(F.sum("share").alias("planned_share")))
    both = per_type.join(planned, ["scenario_id", "agent_type"], "full_outer").join(totals, "scenario_id", "left")
    agents = F.coalesce(F.col("agents"), F.lit(0)).cast("long")
    return both.select(
        "scenario_id", "agent_type", agents.alias("agents"),
        F.when(F.coalesce(F.col("total"), F.lit(0)) > 0, agents / F.col("total")).otherwise(F.lit(0.0))
        .alias("observed_share"),
        F.coalesce(F.col("planned_share"), F.lit(0.0)).alias("planned_share"))


def open_exits(valid: DataFrame, exits: DataFrame) -> DataFrame:
    """Exits of each scenario's venue that the scenario does not block."""
    s = valid.select("scenario_id", F.col("doc")["scenario"]["venue"].alias("venue_id"),
                     F.coalesce(F.col("doc")["exits"]["blocked"], F.array().cast("array<string>")).alias("blocked"))
    e = broadcast_if_small(exits.select("venue_id", "exit_name"))
    return (s.join(e, "venue_id")
            .where(~F.array_contains(F.col("blocked"), F.col("exit_name")))
            .select("scenario_id", "venue_id", "exit_name"))
