"""Snapshot-dialect jobs: clean pings -> membership -> minute snapshots ->
labelled zone-hour features, plus the spatial tagging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.operators import labelled, reports, snapshot, spatial
from zoneflow.operators.selection import canonical_order
from zoneflow.sources import pings as ping_source
from zoneflow.sources import tables
from zoneflow.sources import zones as zone_source
from zoneflow.session import materialize
from zoneflow.sources.sinks import write_per_scenario_csv, write_table


def clean_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ping_source.clean_pings(tables.pings(spark, tables_dir), tables.scenarios(spark, tables_dir))


def ping_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the raw feed, quarantine bad rows, collapse repeats.

    With ``out_dir``: clean pings are written partitioned by scenario (only
    rewritten partitions are replaced), bad rows to ``quarantine`` with their
    reason, and the written table is returned.
    """
    raw = tables.pings(spark, tables_dir)
    scen = tables.scenarios(spark, tables_dir)
    clean = ping_source.clean_pings(raw, scen)
    if out_dir is None:
        return clean
    ping_source.write_quarantine(ping_source.quarantined_pings(raw, scen), out_dir)
    ping_source.write_clean_pings(clean, out_dir)
    written = spark.read.schema(clean.schema).parquet(f"{out_dir}/clean_pings")
    return written.select(*ping_source.PING_COLUMNS)


def zone_catalog_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Zone catalogue with area, bounds and neighbour counts; with ``out_dir``
    the catalogue and the directed edge list are written."""
    zones = tables.zones(spark, tables_dir)
    if out_dir is not None:
        zone_source.write_zone_catalog(zones, out_dir)
    return zone_source.zone_catalog(zones)


def zone_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.zone_membership(clean_pings(spark, tables_dir), tables.scenarios(spark, tables_dir),
                                   tables.zones(spark, tables_dir))


def ping_zone_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spatial.ping_zone_tagging(clean_pings(spark, tables_dir), tables.scenarios(spark, tables_dir),
                                     tables.zones(spark, tables_dir))


class SnapshotInputs:
    """The inputs of the snapshot pipeline, read once and shared by its stages."""

    def __init__(self, spark: SparkSession, tables_dir: str, raw_pings: DataFrame | None = None):
        self.scenarios = tables.scenarios(spark, tables_dir)
        self.zones = tables.zones(spark, tables_dir)
        self.zone_dwell = tables.zone_dwell(spark, tables_dir)
        raw = raw_pings if raw_pings is not None else tables.pings(spark, tables_dir)
        self.clean = ping_source.clean_pings(raw, self.scenarios)

    def members(self) -> DataFrame:
        return snapshot.membership_with_speed(self.clean, self.scenarios, self.zones)

    def activity(self) -> DataFrame:
        return snapshot.minute_activity(self.members())

    def frame(self) -> DataFrame:
        return snapshot.scenario_zone_frame(self.scenarios, self.zones, self.zone_dwell)


def write_minute_snapshots(minutes: DataFrame, out_dir: str) -> None:
    """Write the minute table partitioned by scenario; each scenario's rows
    stay together (its table is bounded by zones x 1,439 rows) and adaptive
    execution sizes the writer tasks."""
    write_table(minutes.hint("rebalance", "scenario_id"), f"{out_dir}/minute_snapshots", partition_by="scenario_id")


def minute_snapshot_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dense per-minute snapshot table; with ``out_dir`` written partitioned by scenario."""
    inp = SnapshotInputs(spark, tables_dir)
    minutes = snapshot.minute_snapshots(inp.activity(), inp.frame())
    if out_dir is None:
        return minutes
    write_minute_snapshots(minutes, out_dir)
    return spark.read.schema(minutes.schema).parquet(f"{out_dir}/minute_snapshots").select(*minutes.columns)


def labelled_features_from(inp: SnapshotInputs) -> DataFrame:
    return labelled.labelled_features(inp.activity(), inp.frame(), inp.zones)


def labelled_feature_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled 39-column zone-hour features of every scenario.

    With ``out_dir``: the minute table is built and written first, then one
    headed CSV per scenario (``<scenario_id>_hourly``), the combined table
    and three reports (label distribution, per-scenario label counts, grid
    completeness).
    """
    inp = SnapshotInputs(spark, tables_dir)
    if out_dir is None:
        return labelled_features_from(inp)
    # Both outputs derive from the sparse minute activity: compute it once.
    activity = materialize(inp.activity())
    frame = inp.frame()
    write_minute_snapshots(snapshot.minute_snapshots(activity, frame), out_dir)
    feats = labelled.labelled_features(activity, frame, inp.zones)
    write_table(feats, f"{out_dir}/labelled_features")
    written = spark.read.parquet(f"{out_dir}/labelled_features").select(*feats.columns)
    write_per_scenario_csv(written, f"{out_dir}/per_scenario",
                           F.concat(F.col("scenario_id"), F.lit("_hourly")),
                           order=lambda d: canonical_order(d, "snapshot", inp.zones, inp.scenarios, lead="file"))

    write_table(reports.label_distribution(written), f"{out_dir}/reports/label_distribution", fmt="csv")
    write_table(reports.label_breakdown(written, inp.scenarios), f"{out_dir}/reports/label_breakdown", fmt="csv")
    write_table(reports.grid_completeness(written, inp.scenarios, inp.zones),
                f"{out_dir}/reports/grid_completeness", fmt="csv")
    return written
