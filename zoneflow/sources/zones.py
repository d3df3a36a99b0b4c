"""Zone catalogue: derived geometry, directed adjacency, declaration order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions import geometry as geo
from zoneflow.functions.numeric import round_half_even
from zoneflow.operators.sizing import table_fact

CATALOG_COLUMNS = ["venue_id", "zone_order", "zone_name", "zone_type", "area_sqm",
                   "min_x", "min_y", "max_x", "max_y", "capacity", "num_exits",
                   "n_neighbors", "unknown_neighbors"]


def zone_geometry(zones: DataFrame) -> DataFrame:
    """Zones with area (2 places), bounds and a rectangle flag for fast containment.

    Built once for each ``zones``: the expressions are large, and a job
    needs them several times.
    """
    return table_fact(zones, "zone_geometry", _zone_geometry)


def _zone_geometry(zones: DataFrame) -> DataFrame:
    poly = F.col("polygon")
    return zones.select(
        "*",
        round_half_even(geo.shoelace_area(poly), 2).alias("area_sqm"),
        geo.min_x(poly).alias("min_x"), geo.min_y(poly).alias("min_y"),
        geo.max_x(poly).alias("max_x"), geo.max_y(poly).alias("max_y"),
        geo.is_axis_rectangle(poly).alias("is_rect"),
    )


def zone_edges(zones: DataFrame) -> DataFrame:
    """Directed edges (venue_id, zone_name, neighbor) to known zones of the same venue.

    A listing in one direction says nothing about the other, and names that
    match no zone of the venue are dropped.  Never symmetrised.
    """
    listed = (zones.select("venue_id", "zone_name", F.explode("neighbors").alias("neighbor"))
              .distinct())
    names = zones.select("venue_id", F.col("zone_name").alias("neighbor"))
    return (listed.join(names, ["venue_id", "neighbor"], "left_semi")
            .where(F.col("neighbor") != F.col("zone_name"))
            .select("venue_id", "zone_name", "neighbor"))


def zone_catalog(zones: DataFrame) -> DataFrame:
    """One row per zone with area, bounds and counts of known and unknown neighbours."""
    names = zones.select("venue_id", F.col("zone_name").alias("neighbor"), F.lit(True).alias("known"))
    listed = (zones.select("venue_id", "zone_name", F.explode("neighbors").alias("neighbor"))
              .distinct()
              .join(names, ["venue_id", "neighbor"], "left"))
    counts = listed.groupBy("venue_id", "zone_name").agg(
        F.count_if(F.col("known") & (F.col("neighbor") != F.col("zone_name"))).cast("int").alias("n_neighbors"),
        F.count_if(F.col("known").isNull()).cast("int").alias("unknown_neighbors"),
    )
    return (zone_geometry(zones)
            .join(counts, ["venue_id", "zone_name"], "left")
            .select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in ("n_neighbors", "unknown_neighbors")
                      else F.col(c) for c in CATALOG_COLUMNS]))


def write_zone_catalog(zones: DataFrame, out_dir: str) -> None:
    """Persist the catalogue and its known directed edge list as Parquet."""
    zone_catalog(zones).write.mode("overwrite").parquet(f"{out_dir}/zone_catalog")
    zone_edges(zones).write.mode("overwrite").parquet(f"{out_dir}/zone_edges")
