"""Movement between zones: tick-to-tick transitions and hops to the gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.operators.population import GATE_ORDERS
from zoneflow.operators.sizing import broadcast_if_small
from zoneflow.operators.spatial import with_venue
from zoneflow.sources.zones import zone_edges


def zone_transitions(members: DataFrame, scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    """Origin-destination counts of moves between zones from one tick to the next.

    A move at tick m pairs a zone the agent left at m (member at m-1, not at m)
    with a zone it entered at m (member at m, not at m-1); a tick without any
    membership breaks the chain.  The zones of each agent-tick are gathered
    into one set and compared with the previous tick's set by a lag over
    (scenario, agent): both steps run inside the partitioning the clean pings
    already have, so only the final counts are shuffled.  The pairs of one
    agent-tick are bounded by the few zones that contain one point.
    """
    per_tick = members.groupBy("scenario_id", "agent_id", "minute").agg(
        F.collect_set("zone_name").alias("zones"))
    w = Window.partitionBy("scenario_id", "agent_id").orderBy("minute")
    seq = per_tick.select("scenario_id", "minute", "zones",
                          F.lag("minute").over(w).alias("prev_m"), F.lag("zones").over(w).alias("prev_zones"))
    steps = seq.where((F.col("prev_m") == F.col("minute") - 1) & (F.col("minute") >= 2))
    moves = (steps.select("scenario_id", "minute", "zones",
                          F.explode(F.array_except("prev_zones", "zones")).alias("from_zone"), "prev_zones")
             .select("scenario_id", "minute", "from_zone",
                     F.explode(F.array_except("zones", "prev_zones")).alias("to_zone"))
             .groupBy("scenario_id", F.floor(F.col("minute") / 60).cast("int").alias("hour"),
                      "from_zone", "to_zone")
             .agg(F.count(F.lit(1)).alias("moves")))
    edges = broadcast_if_small(zone_edges(zones).select(
        "venue_id", F.col("zone_name").alias("from_zone"), F.col("neighbor").alias("to_zone"),
        F.lit(True).alias("adjacent")))
    return (with_venue(moves, scenarios)
            .join(edges, ["venue_id", "from_zone", "to_zone"], "left")
            .select("scenario_id", "hour", "from_zone", "to_zone", "moves",
                    F.coalesce(F.col("adjacent"), F.lit(False)).alias("adjacent")))


def gate_distances(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """Fewest directed hops from each zone to each gate that it can reach:
    venue_id, zone_name, hops, gate_order, gate.

    Breadth-first search backwards from the gates over the known directed
    edges: each round joins the newest frontier to the edges pointing into
    it.  Rounds are bounded by the number of zones of the largest venue; the
    per-round state is tiny (one row per zone and gate), and its lineage is
    cut with a reliable checkpoint every few rounds.
    """
    edges = broadcast_if_small(zone_edges(zones).select(
        "venue_id", F.col("zone_name").alias("src"), F.col("neighbor").alias("zone_name")))
    key = ["venue_id", "zone_name", "gate_order"]
    reached = zones.where(F.col("zone_order").isin(*GATE_ORDERS)).select(
        "venue_id", "zone_name", F.lit(0).alias("hops"), F.col("zone_order").alias("gate_order"),
        F.col("zone_name").alias("gate"))
    frontier = reached
    rounds = zones.groupBy("venue_id").count().agg(F.max("count")).first()[0] or 0
    checkpointing = bool(spark.sparkContext.getCheckpointDir())
    for step in range(1, rounds + 1):
        found = (frontier.join(edges, ["venue_id", "zone_name"])
                 .select("venue_id", F.col("src").alias("zone_name"), F.lit(step).alias("hops"), "gate_order", "gate")
                 .distinct().join(reached.select(*key), key, "left_anti"))
        if checkpointing and step % 4 == 0:
            found = found.checkpoint()
        if found.isEmpty():
            break
        reached = reached.unionByName(found)
        if checkpointing and step % 4 == 0:
            reached = reached.checkpoint()
        frontier = found
    return reached


def gate_reachability(spark: SparkSession, zones: DataFrame) -> DataFrame:
    """Fewest directed hops from each zone to an entry gate, and which gate."""
    nearest = gate_distances(spark, zones).groupBy("venue_id", "zone_name").agg(
        F.min(F.struct("hops", "gate_order", "gate")).alias("g"))
    return (zones.select("venue_id", "zone_name").join(nearest, ["venue_id", "zone_name"], "left")
            .select("venue_id", "zone_name", F.col("g.hops").cast("int").alias("hops"),
                    F.col("g.gate").alias("nearest_gate")))


def gates_of_zones(distances: DataFrame) -> DataFrame:
    """Per zone, the few gates that it can reach and the hops to each."""
    return broadcast_if_small(distances.groupBy("venue_id", "zone_name").agg(
        F.collect_list(F.struct("hops", "gate")).alias("gates")))


def open_gate_hops(hour: Column) -> Column:
    """Fewest hops to a gate that the scenario leaves open at ``hour``, null if
    there is none; reads ``gates``, ``exit_blocked_h`` and ``exit_blocked_z``."""
    closing = F.coalesce(F.col("exit_blocked_h") <= hour, F.lit(False))
    none = F.array().cast("array<string>")
    closed = F.when(closing, F.coalesce("exit_blocked_z", none)).otherwise(none)
    return F.array_min(F.transform(F.filter("gates", lambda g: ~F.array_contains(closed, g["gate"])), lambda g: g["hops"]))


def egress_time_estimate(activity: DataFrame, frame: DataFrame, distances: DataFrame,
                         seconds_per_hop: int = 60) -> DataFrame:
    """Walking time from each zone to the nearest open gate, weighted by headcount.

    Gates close at whole hours, so headcounts are first summed per hour; every
    zone then looks up, among its few gates, the nearest one that is open.
    Paths may lead through closed gates.  People who can reach no open gate
    count as stranded.
    """
    hour = F.floor(F.col("minute") / 60).cast("int").alias("hour")
    people = activity.where("count > 0").groupBy("scenario_id", "zone_name", hour).agg(F.sum("count").alias("people"))
    seconds = F.col("seconds")
    timed = (frame.select("scenario_id", "venue_id", "zone_name", "exit_blocked_h", "exit_blocked_z")
             .join(people, ["scenario_id", "zone_name"], "left").join(gates_of_zones(distances), ["venue_id", "zone_name"], "left")
             .withColumn("seconds", (open_gate_hops(F.col("hour")) * seconds_per_hop).cast("int")))
    moving = F.sum(F.when(seconds.isNotNull(), F.col("people")))
    return timed.groupBy("scenario_id", "zone_name").agg(
        F.coalesce(F.sum("people"), F.lit(0)).cast("long").alias("person_minutes"),
        F.coalesce(F.sum(F.when(seconds.isNull(), F.col("people"))), F.lit(0)).cast("long").alias("stranded_minutes"),
        F.try_divide(F.sum(F.col("people") * seconds), moving).cast("double").alias("mean_egress_s"),
        F.max(F.when(F.col("people") > 0, seconds)).alias("max_egress_s"))


def neighbor_spillover(transitions: DataFrame, activity: DataFrame, frame: DataFrame, zones: DataFrame) -> DataFrame:
    """Entries into each zone and hour from each neighbour that it lists, zeros
    included, beside all entries of the zone in that hour."""
    listed = broadcast_if_small(zone_edges(zones).where("neighbor != zone_name")
                                .select("venue_id", "zone_name", "neighbor").distinct())
    grid = (frame.select("scenario_id", "venue_id", "zone_name").join(listed, ["venue_id", "zone_name"])
            .select("scenario_id", "zone_name", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "neighbor"))
    moves = transitions.select("scenario_id", F.col("to_zone").alias("zone_name"), "hour",
                               F.col("from_zone").alias("neighbor"), F.col("moves").alias("entries"))
    flows = activity.groupBy("scenario_id", "zone_name", F.floor(F.col("minute") / 60).cast("int").alias("hour")).agg(
        F.sum("flow_in").alias("flow_in"))
    return (grid.join(moves, ["scenario_id", "zone_name", "hour", "neighbor"], "left")
            .join(flows, ["scenario_id", "zone_name", "hour"], "left")
            .select("scenario_id", "zone_name", "hour", "neighbor",
                    F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
                    F.coalesce("flow_in", F.lit(0)).cast("long").alias("flow_in"))
            .withColumn("share", F.try_divide(F.col("entries").cast("double"), F.col("flow_in"))))


def visitor_journeys(tagged: DataFrame) -> DataFrame:
    """One row per visitor: when they came and left and the zones on their way.

    Only a change of zone adds to the route, so a visitor's rows shrink to the
    few steps of the route before they are gathered; the clean pings are already
    placed by visitor.  Minutes outside every zone leave no trace in it.
    """
    earlier = Window.partitionBy("scenario_id", "agent_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    zone = F.when(F.col("inside"), F.col("zone_name"))
    steps = tagged.select("scenario_id", "agent_id", "minute", zone.alias("zone"),
                          F.last(zone, ignorenulls=True).over(earlier).alias("before"))
    step = F.when(F.col("zone").isNotNull() & ~F.col("zone").eqNullSafe(F.col("before")), F.struct("minute", "zone"))
    route = F.col("route")
    return steps.groupBy("scenario_id", "agent_id").agg(
        F.min("minute").alias("first_minute"), F.max("minute").alias("last_minute"),
        F.array_sort(F.collect_list(step))["zone"].alias("route")).select(
        "scenario_id", "agent_id", "first_minute", "last_minute", F.get(route, 0).alias("entry_zone"),
        F.get(route, F.size(route) - 1).alias("exit_zone"), F.size(F.array_distinct(route)).alias("zones_visited"), "route")
