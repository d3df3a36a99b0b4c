"""Choosing scenarios, combining result tables and ordering them for output."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.sizing import broadcast_if_small


def choose_files(files: dict[str, str], positions: Sequence[int]) -> dict[str, str]:
    """The files at the given zero-based positions; an empty choice keeps all."""
    names = list(files)
    if wrong := [k for k in positions if not 0 <= k < len(names)]:
        raise ValueError(f"no scenario file at position {wrong[0]}; there are {len(names)}")
    return {names[k]: files[names[k]] for k in sorted(set(positions))} if positions else files


def union_scenarios(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of like-shaped result tables, matched by column name; repeats stay."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def canonical_order(df: DataFrame, dialect: str, zones: DataFrame | None = None,
                    scenarios: DataFrame | None = None, lead: str = "scenario_id") -> DataFrame:
    """Rows ordered within each scenario as the dialect writes them.

    Hourly dialect: by hour, then zone name.  Snapshot dialect: by the zone's
    declaration order in the scenario's venue, then hour (``zones`` and
    ``scenarios`` supply the order).  Sorting is within partitions only, for
    sinks that write each scenario from one partition; no global sort.
    ``lead`` sorts first.  A writer that partitions its output by another column
    than the scenario needs that column here, or it sorts the rows again.
    """
    if dialect == "hourly":
        return df.sortWithinPartitions(lead, "hour_of_day", "zone_name")
    if dialect == "snapshot":
        if zones is None or scenarios is None:
            raise ValueError("the snapshot order needs the zone catalogue and the scenarios")
        order = broadcast_if_small(
            scenarios.select("scenario_id", "venue_id")
            .join(zones.select("venue_id", "zone_name", F.col("zone_order").alias("_order")), "venue_id")
            .drop("venue_id"))
        return (df.join(order, ["scenario_id", "zone_name"], "left")
                .sortWithinPartitions(lead, "_order", "hour_of_day")
                .select(*df.columns))
    raise ValueError(f"unknown dialect {dialect!r}")
