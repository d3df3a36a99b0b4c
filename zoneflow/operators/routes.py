"""Shared walks through a venue, and the way out of it at its fullest minute."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.movement import gates_of_zones, open_gate_hops
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.spatial import FIRST_TICK, LAST_TICK, with_venue
from zoneflow.session import materialize


def evacuation_bottlenecks(tagged: DataFrame, frame: DataFrame, zones: DataFrame, distances: DataFrame) -> DataFrame:
    """People who would pass through each zone if the venue had to be emptied at
    its fullest minute (the earliest, on a tie; the first tick without people).

    Everyone inside a zone walks to the listed neighbour nearest to an open gate
    and stops at the first one.  Headcounts per zone and minute are all that
    leaves the pings.  The walk itself is summed within one row per scenario,
    which holds no more than the zones of its venue: farthest zones first, each
    zone adds its people to those who arrived from zones behind it.
    """
    zone = F.when(F.col("inside"), F.col("zone_name")).alias("zone")
    counts = (tagged.where(F.col("minute").between(FIRST_TICK, LAST_TICK))
              .groupBy("scenario_id", "minute", zone).agg(F.count(F.lit(1)).alias("people")))
    ticks = counts.groupBy("scenario_id", "minute").agg(
        F.sum("people").alias("population"), F.collect_list(F.struct("zone", "people")).alias("here"))
    fullest = ticks.groupBy("scenario_id").agg(
        F.max(F.struct("population", (-F.col("minute")).alias("earliest"), "here")).alias("top"))
    here = F.get(F.filter("top.here", lambda h: h["zone"] == F.col("zone_name")), 0)
    placed = (frame.select("scenario_id", "venue_id", "zone_name", "zone_order", "capacity", "exit_blocked_h", "exit_blocked_z")
              .join(fullest, "scenario_id", "left")
              .join(broadcast_if_small(zones.select("venue_id", "zone_name", "neighbors")), ["venue_id", "zone_name"])
              .join(gates_of_zones(distances), ["venue_id", "zone_name"], "left")
              .withColumn("minute", F.coalesce(-F.col("top.earliest"), F.lit(FIRST_TICK)).cast("int"))
              .withColumn("hops", open_gate_hops(F.floor(F.col("minute") / 60)).cast("int"))
              .withColumn("people", F.coalesce(here["people"], F.lit(0)).cast("long")))
    venue = placed.groupBy("scenario_id", "minute").agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("hops")).alias("nearness"), "zone_order", "zone_name", "capacity", "people", "hops", "neighbors"))).alias("zones"))

    def next_zone(z):
        near = F.filter("zones", lambda n: n["hops"].isNotNull() & F.array_contains(z["neighbors"], n["zone_name"]))
        return F.array_min(F.transform(near, lambda n: F.struct(n["hops"].alias("hops"), n["zone_order"].alias("order"))))["order"]

    def walk(done, z):
        arrived = F.aggregate(F.filter(done, lambda d: d["next"] == z["zone_order"]), F.lit(0).cast("long"),
                              lambda total, d: total + d["passing"])
        passing = F.when(z["hops"].isNotNull(), z["people"] + arrived).otherwise(F.lit(0)).cast("long")
        return F.concat(done, F.array(F.struct(
            z["zone_name"].alias("zone_name"), z["people"].alias("people"), z["hops"].alias("hops"), passing.alias("passing"),
            z["capacity"].alias("capacity"), F.when(z["hops"] > 0, z["next"]).alias("next"))))

    onward = F.transform("zones", lambda z: F.struct(
        *(z[c].alias(c) for c in ("zone_order", "zone_name", "capacity", "people", "hops")), next_zone(z).alias("next")))
    start = F.array().cast("array<struct<zone_name string, people bigint, hops int, passing bigint, capacity int, next int>>")
    return (venue.select("scenario_id", "minute", onward.alias("onward"))
            .select("scenario_id", "minute", F.inline(F.aggregate("onward", start, walk)))
            .select("scenario_id", "zone_name", "minute", "people", "hops", "passing",
                    F.try_divide(F.col("passing").cast("double"), F.col("capacity")).alias("load")))


def frequent_paths(journeys: DataFrame, scenarios: DataFrame, share: Decimal = Decimal("0.05")) -> DataFrame:
    """Unbroken stretches of routes, two zones or longer, that at least ``share``
    of a venue's visitors walked.

    Equal routes are counted together first.  A stretch can only be frequent if
    both of its shorter ends are, so each pass looks at stretches one zone longer
    and only where the last pass found both; it ends when none is left.  A
    venue's frequent paths of one length are at most the mean route length
    divided by ``share``.
    """
    routes = materialize(with_venue(journeys.where(F.size("route") > 0), scenarios)
                         .groupBy("venue_id", "route").agg(F.count(F.lit(1)).alias("people")))
    totals = broadcast_if_small(routes.groupBy("venue_id").agg(F.sum("people").alias("total")))
    open_routes = routes.where(F.size("route") > 1).withColumn("starts", F.sequence(F.lit(1), F.size("route") - 1))
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        length = len(levels) + 2
        stretches = F.array_distinct(F.transform("starts", lambda s: F.slice("route", s, length)))
        levels.append(materialize(
            open_routes.select("venue_id", "people", F.explode(stretches).alias("path"))
            .groupBy("venue_id", "path").agg(F.sum("people").alias("visitors")).join(totals, "venue_id")
            .where(F.col("visitors") >= F.lit(share) * F.col("total"))))
        frequent = broadcast_if_small(levels[-1].select("venue_id", "path"))
        found = (open_routes.select("venue_id", "route", "people", F.explode("starts").alias("start"))
                 .withColumn("path", F.slice("route", F.col("start"), length)).join(frequent, ["venue_id", "path"], "left_semi")
                 .groupBy("venue_id", "route", "people").agg(F.collect_set("start").alias("starts")))
        both = F.array_intersect("starts", F.transform("starts", lambda s: s - 1))
        open_routes = materialize(found.withColumn("starts", both).where(F.size("starts") > 0))
    return reduce(DataFrame.unionByName, levels).select(
        "venue_id", "path", F.size("path").alias("zones"), "visitors", (F.col("visitors") / F.col("total")).alias("share"))
