"""Venue-level insights over minute snapshots and labelled features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.numeric import scaled_long
from zoneflow.functions.text import normalize_label
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.spatial import FIRST_TICK, LAST_TICK


def _ticks_between(lo, hi):
    """Number of ticks in [lo, hi] clipped to the tick range."""
    lo = F.greatest(lo, F.lit(FIRST_TICK))
    hi = F.least(hi, F.lit(LAST_TICK))
    return F.greatest(hi - lo + 1, F.lit(0)).cast("long")


def blocked_exit_impact(activity: DataFrame, scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    """For zones whose exits a scenario blocks: mean headcount and outflow
    before and after the block hour (means unrounded, over all ticks)."""
    blocked = (scenarios.where(F.col("exit_blocked_h").isNotNull())
               .select("scenario_id", "venue_id", F.col("exit_blocked_h").alias("blocked_from"),
                       F.explode(F.array_distinct("exit_blocked_z")).alias("zone_name")))
    known = broadcast_if_small(zones.select("venue_id", "zone_name"))
    targets = blocked.join(known, ["venue_id", "zone_name"], "left_semi")
    act = activity.join(targets.select("scenario_id", "zone_name", "blocked_from"),
                        ["scenario_id", "zone_name"])
    before = F.col("minute") < F.col("blocked_from") * 60
    sums = act.groupBy("scenario_id", "zone_name").agg(
        F.sum(F.when(before, F.col("count")).otherwise(0)).alias("count_before"),
        F.sum(F.when(~before, F.col("count")).otherwise(0)).alias("count_after"),
        F.sum(F.when(before, F.col("flow_out")).otherwise(0)).alias("out_before"),
        F.sum(F.when(~before, F.col("flow_out")).otherwise(0)).alias("out_after"))
    t = targets.join(sums, ["scenario_id", "zone_name"], "left")
    n_before = _ticks_between(F.lit(FIRST_TICK), F.col("blocked_from") * 60 - 1)
    n_after = _ticks_between(F.col("blocked_from") * 60, F.lit(LAST_TICK))
    return t.select(
        "scenario_id", "zone_name", F.col("blocked_from").cast("int"),
        F.when(n_before > 0, F.coalesce(F.col("count_before"), F.lit(0)) / n_before).alias("mean_count_before"),
        F.when(n_after > 0, F.coalesce(F.col("count_after"), F.lit(0)) / n_after).alias("mean_count_after"),
        F.coalesce(F.col("out_before"), F.lit(0)).cast("long").alias("flow_out_before"),
        F.coalesce(F.col("out_after"), F.lit(0)).cast("long").alias("flow_out_after"))


def event_uplift(features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Mean hourly headcount of each zone during event hours against the other hours."""
    ev = scenarios.where((F.col("event_type") != "none") & (F.col("ev_start") != -1)).select(
        "scenario_id", "ev_start", "ev_end")
    f = features.select("scenario_id", "zone_name", "hour_of_day", "count").join(ev, "scenario_id")
    in_event = (F.col("hour_of_day") >= F.col("ev_start")) & (F.col("hour_of_day") < F.col("ev_end"))
    # Hourly counts carry 2 places: summed as exact hundredths and divided
    # once, so the means do not depend on the order of summation.
    hundredths = scaled_long(F.col("count"), 2)
    n_event, n_other = F.count_if(in_event), F.count_if(~in_event)
    agg = f.groupBy("scenario_id", "zone_name").agg(
        n_event.cast("int").alias("event_hours"),
        (F.sum(F.when(in_event, hundredths)) / (n_event * F.lit(100.0))).alias("event_mean"),
        F.when(n_other > 0, F.sum(F.when(~in_event, hundredths)) / (n_other * F.lit(100.0))).alias("other_mean"))
    return agg.where(F.col("event_hours") > 0).select(
        "scenario_id", "zone_name", "event_hours", "event_mean", "other_mean",
        F.when(F.col("other_mean") != 0, F.col("event_mean") / F.col("other_mean")).alias("uplift"))


def top_pressure_hours(features: DataFrame, scenarios: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zone-hours with the highest pressure per venue.

    ``row_number() <= k`` is planned as a group limit applied before and
    after the shuffle, so a venue with many scenarios ships only k rows per
    task instead of all its feature rows.
    """
    f = features.select("scenario_id", "zone_name", "hour_of_day", "pressure_score").join(
        broadcast_if_small(scenarios.select("scenario_id", "venue_id")), "scenario_id")
    w = Window.partitionBy("venue_id").orderBy(F.col("pressure_score").desc(), "scenario_id", "zone_name",
                                               "hour_of_day")
    return (f.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("venue_id", F.col("rank").cast("int"), "scenario_id", "zone_name", "hour_of_day",
                    "pressure_score"))


def congestion_episodes(features: DataFrame) -> DataFrame:
    """Maximal runs of consecutive congested-or-surge hours per scenario and zone."""
    hot = features.where(F.col("label") >= 1).select("scenario_id", "zone_name", "hour_of_day", "label",
                                                     "occupancy_ratio")
    w = Window.partitionBy("scenario_id", "zone_name").orderBy("hour_of_day")
    grouped = hot.withColumn("grp", F.col("hour_of_day") - F.row_number().over(w))
    return grouped.groupBy("scenario_id", "zone_name", "grp").agg(
        F.min("hour_of_day").alias("start_hour"), F.max("hour_of_day").alias("end_hour"),
        F.max("label").alias("peak_label"), F.max("occupancy_ratio").alias("peak_occupancy"),
    ).select("scenario_id", "zone_name", F.col("start_hour").cast("int"), F.col("end_hour").cast("int"),
             (F.col("end_hour") - F.col("start_hour") + 1).cast("int").alias("hours"),
             F.col("peak_label").cast("int"), "peak_occupancy")


def scenario_visitors(clean: DataFrame) -> DataFrame:
    """Distinct agents per scenario, counted from a per-agent reduction."""
    return (clean.groupBy("scenario_id", "agent_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("scenario_id").agg(F.count(F.lit(1)).alias("visitors")))


def venue_daily_summary(population: DataFrame, clean: DataFrame, activity: DataFrame, frame: DataFrame,
                        features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One line per venue-day: peak population and its first tick, visitors,
    busiest zone (greatest summed minute count, ties to declaration order)
    and surge zone-hours."""
    peak = population.groupBy("scenario_id").agg(
        F.max(F.struct("population", (-F.col("minute")).alias("neg_minute"))).alias("p"))
    zone_sums = activity.groupBy("scenario_id", "zone_name").agg(F.sum("count").alias("total"))
    busiest = (frame.select("scenario_id", "zone_name", "zone_order")
               .join(zone_sums, ["scenario_id", "zone_name"], "left")
               .groupBy("scenario_id").agg(F.max(F.struct(
                   F.coalesce(F.col("total"), F.lit(0)).alias("total"),
                   (-F.col("zone_order")).alias("neg_order"), F.col("zone_name"))).alias("b")))
    surge = features.groupBy("scenario_id").agg(F.count_if(F.col("label") == 2).alias("surge_hours"))
    peak_pop = F.coalesce(F.col("p")["population"], F.lit(0)).cast("long")
    return (scenarios.select("scenario_id", "venue_id", "sim_date")
            .join(peak, "scenario_id", "left")
            .join(scenario_visitors(clean), "scenario_id", "left")
            .join(busiest, "scenario_id", "left")
            .join(surge, "scenario_id", "left")
            .select("scenario_id", "venue_id", "sim_date", peak_pop.alias("peak_population"),
                    F.when(peak_pop > 0, -F.col("p")["neg_minute"]).cast("int").alias("peak_minute"),
                    F.coalesce(F.col("visitors"), F.lit(0)).cast("long").alias("visitors"),
                    F.col("b")["zone_name"].alias("busiest_zone"),
                    F.coalesce(F.col("surge_hours"), F.lit(0)).cast("long").alias("surge_hours")))


def weather_footfall(summary: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Visitors and peak population by normalised weather and venue type."""
    s = scenarios.select("scenario_id", normalize_label(F.col("weather")).alias("weather"), "venue_type").join(
        summary.select("scenario_id", "visitors", "peak_population"), "scenario_id", "left")
    return s.groupBy("weather", "venue_type").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.avg(F.coalesce(F.col("visitors"), F.lit(0))).alias("mean_visitors"),
        F.avg(F.coalesce(F.col("peak_population"), F.lit(0))).alias("mean_peak_population"))


def zone_hour_anomalies(features: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Each zone-hour's headcount against the same zone and hour on the venue's
    other days.

    A day is taken out of the sums over all days of its venue, so no day is
    compared with itself and no pair of days is formed.  Headcounts have two
    places; their sums are exact integers of hundredths, so equal days have a
    spread of exactly 0.
    """
    same = Window.partitionBy("venue_id", "zone_name", "hour")
    days = (features.join(broadcast_if_small(scenarios.select("scenario_id", "venue_id")), "scenario_id")
            .select("scenario_id", "venue_id", "zone_name", F.col("hour_of_day").alias("hour"), "count",
                    scaled_long(F.col("count"), 2).cast("decimal(18,0)").alias("c")))
    n = F.col("other_days").cast("decimal(9,0)")
    others = days.select(
        "scenario_id", "zone_name", "hour", "count", (F.count(F.lit(1)).over(same) - 1).alias("other_days"),
        (F.sum("c").over(same) - F.col("c")).cast("decimal(18,0)").alias("total"),
        (F.sum((F.col("c") * F.col("c")).cast("decimal(28,0)")).over(same) - F.col("c") * F.col("c"))
        .cast("decimal(28,0)").alias("squares"))
    scatter = (n * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    spread = F.when(F.col("other_days") > 1, F.sqrt(scatter / (F.col("other_days") * (F.col("other_days") - 1))) / 100)
    return (others.withColumn("usual_count", F.try_divide(F.col("total").cast("double"), F.col("other_days") * 100))
            .withColumn("spread", spread)
            .select("scenario_id", "zone_name", "hour", "count", "other_days", "usual_count", "spread",
                    F.try_divide(F.col("count") - F.col("usual_count"), F.col("spread")).alias("deviation")))
