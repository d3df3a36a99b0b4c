"""Hourly-feed scenario documents: YAML text -> one typed row per document.

Each document is parsed on the executors (``mapInPandas``), checked against
the document schema (every required section and key present, no unknown
key; the ``congestion`` section and its keys are optional) and re-emitted as
JSON, which Spark then types with ``from_json``.  A bad document yields a row
with ``valid = false`` and an error message instead of failing the run.
"""

from __future__ import annotations

import datetime
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The parsing functions run on the executors; ship them by value so workers
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys of each section of a scenario document.  Map sections (zone
# attractors, hour multipliers) take any keys.
SCENARIO_KEYS = ("name", "venue", "venue_type", "simulation_date", "duration_hours", "dt", "seed")
PROFILE_KEYS = ("type", "fraction", "desired_speed_mean", "desired_speed_std", "radius_mean",
                "radius_std", "time_gap", "dwell_time_mean_min", "dwell_time_std_min")
EVENT_KEYS = ("type", "scale", "start_hour", "end_hour", "zone", "crowd_multiplier")
EXITS_KEYS = ("open_count", "blocked")
EXTERNAL_KEYS = ("weather", "temperature_c")
CONGESTION_KEYS = ("density_change_rate_clip", "flow_imbalance_enabled", "overcapacity_spillback")
REQUIRED_SECTIONS = ("scenario", "agent_profiles", "peak_footfall", "zone_attractors",
                     "time_of_day_multipliers", "event", "exits", "external")
OPTIONAL_SECTIONS = ("congestion",)

# Density-change clip when the optional congestion section does not set one.
DEFAULT_CLIP = 100.0

DOC_SCHEMA = T.StructType([
    T.StructField("scenario", T.StructType([
        T.StructField("name", T.StringType()), T.StructField("venue", T.StringType()),
        T.StructField("venue_type", T.StringType()), T.StructField("simulation_date", T.StringType()),
        T.StructField("duration_hours", T.IntegerType()), T.StructField("dt", T.DoubleType()),
        T.StructField("seed", T.LongType())])),
    T.StructField("agent_profiles", T.ArrayType(T.StructType(
        [T.StructField("type", T.StringType())]
        + [T.StructField(k, T.DoubleType()) for k in PROFILE_KEYS[1:]]))),
    T.StructField("peak_footfall", T.IntegerType()),
    T.StructField("zone_attractors", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("time_of_day_multipliers", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("event", T.StructType([
        T.StructField("type", T.StringType()), T.StructField("scale", T.StringType()),
        T.StructField("start_hour", T.IntegerType()), T.StructField("end_hour", T.IntegerType()),
        T.StructField("zone", T.StringType()), T.StructField("crowd_multiplier", T.DoubleType())])),
    T.StructField("exits", T.StructType([
        T.StructField("open_count", T.IntegerType()),
        T.StructField("blocked", T.ArrayType(T.StringType()))])),
    T.StructField("external", T.StructType([
        T.StructField("weather", T.StringType()), T.StructField("temperature_c", T.DoubleType())])),
    T.StructField("congestion", T.StructType([
        T.StructField("density_change_rate_clip", T.DoubleType()),
        T.StructField("flow_imbalance_enabled", T.BooleanType()),
        T.StructField("overcapacity_spillback", T.BooleanType())])),
])

_PARSED = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("valid", T.BooleanType()), T.StructField("error", T.StringType()),
    T.StructField("doc_json", T.StringType()),
])


def _check_keys(section: str, value, keys, optional: bool = False) -> None:
    if not isinstance(value, dict):
        raise ValueError(f"section '{section}' is not a mapping")
    unknown = sorted(str(k) for k in value if k not in keys)
    if unknown:
        raise ValueError(f"unknown key(s) in '{section}': {', '.join(unknown)}")
    if not optional:
        missing = [k for k in keys if k not in value]
        if missing:
            raise ValueError(f"missing key(s) in '{section}': {', '.join(missing)}")


def validate_document(text: str) -> dict:
    """Parse and check one document; returns the document or raises ValueError."""
    import yaml

    try:
        doc = yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise ValueError(f"YAML does not parse: {str(exc).splitlines()[0]}") from None
    if not isinstance(doc, dict):
        raise ValueError("document is not a mapping")
    unknown = sorted(str(k) for k in doc if k not in REQUIRED_SECTIONS + OPTIONAL_SECTIONS)
    if unknown:
        raise ValueError(f"unknown section(s): {', '.join(unknown)}")
    missing = [s for s in REQUIRED_SECTIONS if s not in doc]
    if missing:
        raise ValueError(f"missing section(s): {', '.join(missing)}")
    _check_keys("scenario", doc["scenario"], SCENARIO_KEYS)
    if not isinstance(doc["agent_profiles"], list) or not doc["agent_profiles"]:
        raise ValueError("section 'agent_profiles' is not a non-empty list")
    for i, profile in enumerate(doc["agent_profiles"]):
        _check_keys(f"agent_profiles[{i}]", profile, PROFILE_KEYS)
    for section in ("zone_attractors", "time_of_day_multipliers"):
        if not isinstance(doc[section], dict):
            raise ValueError(f"section '{section}' is not a mapping")
    _check_keys("event", doc["event"], EVENT_KEYS)
    _check_keys("exits", doc["exits"], EXITS_KEYS)
    _check_keys("external", doc["external"], EXTERNAL_KEYS)
    if "congestion" in doc:
        _check_keys("congestion", doc["congestion"] or {}, CONGESTION_KEYS, optional=True)
    return doc


def _to_json(doc: dict) -> str:
    def plain(v):
        if isinstance(v, dict):
            return {str(k): plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        if isinstance(v, (datetime.date, datetime.datetime)):
            return v.isoformat()[:10]
        return v
    return json.dumps(plain(doc))


def _parse_batches(batches):
    for pdf in batches:
        valid, error, docs = [], [], []
        for body in pdf["body"]:
            try:
                doc = _to_json(validate_document(body))
                valid.append(True), error.append(None), docs.append(doc)
            except Exception as exc:  # whatever a document holds, the others go on
                valid.append(False), error.append(str(exc) or type(exc).__name__), docs.append(None)
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "path": pdf["path"], "valid": valid,
                            "error": error, "doc_json": docs})


def scenario_id_of(path: Column) -> Column:
    """``configs/<id>.yaml`` -> ``<id>``: base name without the extension."""
    return F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.yaml$", "")


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, scenario_id, valid, error and ``doc``,
    the typed document (NULL when invalid)."""
    parsed = docs.select("doc_id", "path", "body").mapInPandas(_parse_batches, _PARSED)
    return parsed.select(
        "doc_id", scenario_id_of(F.col("path")).alias("scenario_id"), "valid", "error",
        F.from_json("doc_json", DOC_SCHEMA).alias("doc"))


def hour_multipliers(doc: Column) -> Column:
    """time_of_day_multipliers as map<int, double> (YAML keys are text)."""
    return F.transform_keys(doc["time_of_day_multipliers"], lambda k, v: k.cast("int"))


CATALOG_COLUMNS = ["doc_id", "scenario_id", "valid", "error", "name", "venue", "venue_type",
                   "simulation_date", "peak_footfall", "event_type", "event_start", "event_end",
                   "crowd_multiplier", "blocked_exits", "open_count", "weather", "temperature_c",
                   "clip", "n_profiles", "share_total"]


def scenario_catalog(parsed: DataFrame) -> DataFrame:
    """The typed catalogue row of every document (parsed columns NULL when invalid)."""
    d = F.col("doc")

    def when_valid(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    clip = F.coalesce(d["congestion"]["density_change_rate_clip"], F.lit(DEFAULT_CLIP))
    return parsed.select(
        "doc_id", "scenario_id", "valid", "error",
        when_valid(d["scenario"]["name"]).alias("name"),
        when_valid(d["scenario"]["venue"]).alias("venue"),
        when_valid(d["scenario"]["venue_type"]).alias("venue_type"),
        when_valid(F.to_date(d["scenario"]["simulation_date"])).alias("simulation_date"),
        when_valid(d["peak_footfall"]).alias("peak_footfall"),
        when_valid(d["event"]["type"]).alias("event_type"),
        when_valid(d["event"]["start_hour"]).alias("event_start"),
        when_valid(d["event"]["end_hour"]).alias("event_end"),
        when_valid(d["event"]["crowd_multiplier"]).alias("crowd_multiplier"),
        when_valid(d["exits"]["blocked"]).alias("blocked_exits"),
        when_valid(d["exits"]["open_count"]).alias("open_count"),
        when_valid(d["external"]["weather"]).alias("weather"),
        when_valid(d["external"]["temperature_c"]).alias("temperature_c"),
        when_valid(clip).alias("clip"),
        when_valid(F.size(d["agent_profiles"])).alias("n_profiles"),
        when_valid(F.aggregate(d["agent_profiles"], F.lit(0.0), lambda acc, p: acc + p["fraction"]))
        .alias("share_total"),
    )


def valid_scenarios(parsed: DataFrame) -> DataFrame:
    """Valid documents only, one row per scenario, with the typed document."""
    return parsed.where(F.col("valid")).select("doc_id", "scenario_id", "doc")
