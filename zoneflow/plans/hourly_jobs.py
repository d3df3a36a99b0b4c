"""Hourly-dialect jobs: scenario documents + hourly samples -> zone-hour
features, and the planning views built on the same documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.text import slug
from zoneflow.operators import calibration, hourly, planning
from zoneflow.operators.selection import canonical_order, choose_files
from zoneflow.session import materialize
from zoneflow.sources import scenario_docs, tables
from zoneflow.sources.folders import files_below, whole_texts, write_texts
from zoneflow.sources.sinks import write_per_scenario_csv, write_table


class HourlyInputs:
    """Parsed documents, valid scenarios and the zone catalogue, read once."""

    def __init__(self, spark: SparkSession, tables_dir: str, documents: DataFrame | None = None):
        self.parsed = scenario_docs.parse_documents(
            tables.scenario_docs(spark, tables_dir) if documents is None else documents)
        self.valid = scenario_docs.valid_scenarios(self.parsed)
        self.scen = hourly.hourly_scenarios(self.valid)
        self.zones = tables.zones(spark, tables_dir)
        self.exits = tables.exits(spark, tables_dir)
        self.trajectories = tables.trajectories(spark, tables_dir)

    def samples(self) -> DataFrame:
        return hourly.clean_samples(self.trajectories, self.scen, self.zones)

    def features(self, across_hours: bool = False) -> DataFrame:
        return hourly.hourly_features(self.samples(), self.scen, self.zones, across_hours)


def scenario_catalog_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per scenario document; invalid ones carry their error.

    With ``out_dir`` the catalogue is written and the invalid documents are
    reported separately, so a bad document never stops the run.
    """
    inp = HourlyInputs(spark, tables_dir)
    catalog = scenario_docs.scenario_catalog(inp.parsed)
    if out_dir is None:
        return catalog
    write_table(catalog, f"{out_dir}/scenario_catalog")
    written = spark.read.parquet(f"{out_dir}/scenario_catalog").select(*catalog.columns)
    write_table(written.where(~F.col("valid")).select("doc_id", "scenario_id", "error"),
                f"{out_dir}/reports/invalid_scenarios", fmt="csv")
    return written


def hourly_feature_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hourly-dialect feature table of every valid scenario.

    With ``out_dir``: skipped scenarios and their reasons, one headed CSV per
    scenario (folder named ``<scenario_id>_<slug of name>``), the combined
    dataset and its size report are written.
    """
    inp = HourlyInputs(spark, tables_dir)
    feats = inp.features()
    return feats if out_dir is None else write_hourly_features(inp, feats, out_dir)


def write_hourly_features(inp: HourlyInputs, feats: DataFrame, out_dir: str) -> DataFrame:
    """Write the features and their reports; returns what was written."""
    write_table(inp.parsed.where(~F.col("valid")).select("scenario_id", "error"),
                f"{out_dir}/reports/skipped_scenarios", fmt="csv")
    write_table(feats, f"{out_dir}/hourly_features")
    written = feats.sparkSession.read.parquet(f"{out_dir}/hourly_features").select(*feats.columns)
    write_per_scenario_csv(written, f"{out_dir}/per_scenario",
                           F.concat(F.col("scenario_id"), F.lit("_"), slug(F.col("scenario_name"))),
                           order=lambda d: canonical_order(d, "hourly", lead="file"))
    write_table(written, f"{out_dir}/combined_csv", fmt="csv")
    write_table(hourly.dataset_summary(written), f"{out_dir}/reports/dataset_summary", fmt="csv")
    return written


def scenario_folder_run(spark: SparkSession, tables_dir: str, scenarios_dir: str, out_dir: str,
                        chosen: Sequence[int] = ()) -> DataFrame:
    """Features of the scenarios described by the YAML files below ``scenarios_dir``.

    ``chosen`` picks files by zero-based position in the order of their paths;
    none means all.  Files that are not chosen are not read, and invalid ones
    are reported while the others go on.  Entries and exits are those across
    hours: a person enters a zone once a day and leaves it once.  Writes what
    ``hourly_feature_job`` does.
    """
    files = choose_files(files_below(spark, scenarios_dir, "*.yaml"), chosen)
    documents = whole_texts(spark, files).withColumn("doc_id", F.xxhash64("path"))
    inp = HourlyInputs(spark, tables_dir, materialize(documents))
    return write_hourly_features(inp, inp.features(across_hours=True), out_dir)


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.dataset_summary(HourlyInputs(spark, tables_dir).features())


def feature_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.feature_preview(HourlyInputs(spark, tables_dir).features())


def zone_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly.zone_hour_matrix(HourlyInputs(spark, tables_dir).features())


def first_last_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = HourlyInputs(spark, tables_dir)
    return hourly.first_last_flows(inp.samples(), inp.scen, inp.zones)


def open_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = HourlyInputs(spark, tables_dir)
    return planning.open_exits(inp.valid, inp.exits)


def expected_footfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.expected_footfall(HourlyInputs(spark, tables_dir).valid)


def profile_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return planning.profile_shares(HourlyInputs(spark, tables_dir).valid)


def profile_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = HourlyInputs(spark, tables_dir)
    return planning.profile_assignment(inp.trajectories, inp.valid)


def attractor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = HourlyInputs(spark, tables_dir)
    return planning.attractor_ranking(inp.valid, inp.zones)


def footfall_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = HourlyInputs(spark, tables_dir)
    return planning.footfall_gap(planning.expected_footfall(inp.valid), inp.trajectories, inp.valid)


def profile_mix_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = HourlyInputs(spark, tables_dir)
    return planning.profile_mix_check(inp.trajectories, inp.valid)


def scenario_calibration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each scenario document's parameters before and after recalibration from
    its observed crowd.  With ``out_dir`` the new documents are written to its
    folder ``scenarios`` as ``<scenario_id>.yaml``, and read back as a check."""
    found = calibration.calibrated_documents(tables.scenario_docs(spark, tables_dir), tables.trajectories(spark, tables_dir))
    if out_dir is not None:
        found, folder = materialize(found), f"{out_dir}/scenarios"
        names = F.concat("scenario_id", F.lit(".yaml"))
        write_texts(found.select(names.alias("name"), "body"), folder)
        written = whole_texts(spark, files_below(spark, folder, "*.yaml")).withColumn("doc_id", F.xxhash64("path"))
        loaded = scenario_docs.valid_scenarios(scenario_docs.parse_documents(written))
        lost = found.join(loaded, "scenario_id", "left_anti").select("scenario_id").first()
        if lost:
            raise ValueError(f"recalibrated scenario {lost.scenario_id} does not load")
    return found.select("doc_id", F.inline("changes"))
