"""Spatial joins of positions to zones.

Zones form a fixed, small catalogue, so they are broadcast (after a size
check) and the position side is never shuffled for the spatial step.  Each
position is compared only with the zones of its own venue, first by a strict
bounding-box test, then by the polygon test for non-rectangular zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geometry import edge_columns, edge_tests, strictly_contains_edges, zone_contains
from zoneflow.operators.sizing import broadcast_if_small, table_fact
from zoneflow.sources.zones import zone_geometry

FIRST_TICK = 1
LAST_TICK = 1439
OUTSIDE = "Outside"

_SHAPE = ["min_x", "min_y", "max_x", "max_y", "is_rect", "polygon"]


def scenario_venues(scenarios: DataFrame) -> DataFrame:
    """(scenario_id, venue_id), broadcast when small enough."""
    return table_fact(scenarios, "venues", lambda s: broadcast_if_small(s.select("scenario_id", "venue_id")))


def with_venue(positions: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Attach ``venue_id`` to rows keyed by ``scenario_id`` (inner join)."""
    return positions.join(scenario_venues(scenarios), "scenario_id")


def zone_membership(clean: DataFrame, scenarios: DataFrame, zones: DataFrame,
                    keep: list[str] | None = None, with_walls: bool = False) -> DataFrame:
    """Every (scenario, zone, tick, agent) where the agent's ping lies strictly inside the zone.

    Overlapping zones give one row per zone; points on edges or in gaps give
    none.  Only ticks 1-1439 count.  ``keep`` lists extra ping columns to carry.
    ``with_walls`` also counts points on a zone's edges and vertices as inside,
    and marks them in a column ``on_wall``.
    """
    keep = keep or []
    # Clean pings always have coordinates; stating it keeps null checks out of
    # the compiled containment test.
    pts = (clean.where(F.col("minute").between(FIRST_TICK, LAST_TICK))
           .select("scenario_id", "agent_id", "minute",
                   F.coalesce(F.col("x"), F.lit(float("nan"))).alias("x"),
                   F.coalesce(F.col("y"), F.lit(float("nan"))).alias("y"), *keep))
    k = max_vertices(zones)
    zg = zone_edge_table(zones, k)
    x, y = F.col("x"), F.col("y")
    in_box = ((x > F.col("z_min_x")) & (x < F.col("z_max_x"))
              & (y > F.col("z_min_y")) & (y < F.col("z_max_y")))
    exact = F.col("z_is_rect") | strictly_contains_edges(F.col, k, x, y)
    if with_walls:
        odd, on_wall = edge_tests(F.col, k, x, y)
        in_box = (x.between(F.col("z_min_x"), F.col("z_max_x")) & y.between(F.col("z_min_y"), F.col("z_max_y")))
        exact = odd | on_wall
    joined = with_venue(pts, scenarios).join(zg, (F.col("venue_id") == F.col("z_venue_id")) & in_box & exact)
    return joined.select("scenario_id", "zone_name", "zone_order", "minute",
                         F.floor(F.col("minute") / 60).cast("int").alias("hour"),
                         "agent_id", *keep, *([on_wall.alias("on_wall")] if with_walls else []))


def zone_edge_table(zones: DataFrame, k: int) -> DataFrame:
    """Zone bounds, rectangle flag and ``k`` unrolled edges, broadcast when
    small enough; built once for each ``zones``."""
    def build(z: DataFrame) -> DataFrame:
        return broadcast_if_small(zone_geometry(z).select(
            F.col("venue_id").alias("z_venue_id"), "zone_name", "zone_order",
            *[F.col(c).alias(f"z_{c}") for c in _SHAPE if c != "polygon"], *edge_columns(F.col("polygon"), k)))
    return table_fact(zones, f"zone_edges_{k}", build)


def max_vertices(zones: DataFrame) -> int:
    """Largest vertex count in the zone catalogue (one number from a small table)."""
    return table_fact(zones, "max_vertices",
                      lambda z: int(z.agg(F.max(F.size("polygon"))).first()[0] or 3))


def venue_zone_arrays(zones: DataFrame) -> DataFrame:
    """One row per venue: its zones as an array sorted by declaration order."""
    zg = zone_geometry(zones)
    return zg.groupBy("venue_id").agg(
        F.array_sort(F.collect_list(F.struct("zone_order", "zone_name", *_SHAPE))).alias("zones"))


def first_zone(zones_array, x, y):
    """The first zone (by declaration order) strictly containing the point, or NULL."""
    hits = F.filter(zones_array, lambda z: zone_contains(lambda f: z[f], x, y))
    return F.get(hits, 0)


def tag_first_zone(positions: DataFrame, scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_name`` / ``zone_order`` / ``inside`` for each position row.

    A map-side lookup: the per-venue zone arrays are broadcast and each row
    keeps exactly one output row, so nothing is shuffled.
    """
    arrays = broadcast_if_small(venue_zone_arrays(zones))
    tagged = (with_venue(positions, scenarios).join(arrays, "venue_id", "left")
              .withColumn("_hit", first_zone(F.col("zones"), F.col("x"), F.col("y"))))
    return (tagged
            .withColumn("zone_order", F.col("_hit")["zone_order"])
            .withColumn("inside", F.col("_hit").isNotNull())
            .withColumn("zone_name", F.coalesce(F.col("_hit")["zone_name"], F.lit(OUTSIDE)))
            .drop("_hit", "zones"))


def ping_zone_tagging(clean: DataFrame, scenarios: DataFrame, zones: DataFrame) -> DataFrame:
    """Each clean ping with its single first containing zone, or Outside."""
    return tag_first_zone(clean, scenarios, zones).select(
        "scenario_id", "agent_id", "minute", "zone_name", "zone_order", "inside")
