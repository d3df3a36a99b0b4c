"""Scenario documents recalibrated from the crowds observed under them."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.hourly import EMPTY_HOUR_AGENT, HOURS
from zoneflow.sources.scenario_docs import scenario_id_of, validate_document

# Documents are rewritten on the executors; ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALIBRATED = ("doc_id bigint, scenario_id string, body string, "
              "changes array<struct<parameter string, old_value double, new_value double>>")


def recalibrated(doc: dict, visitors: dict[int, int], agents: dict[str, int]) -> tuple[dict, list[tuple]]:
    """``doc`` with the measured peak, hourly curve and visitor mix, and the
    changes (parameter, old value, new value).

    The new curve holds the effect of an event already, so its multiplier
    becomes 1.  Profiles of one type share its part evenly; if none of the
    declared types was seen, fractions stay.
    """
    peak = max(visitors.values())
    old_curve = {int(hour): value for hour, value in doc["time_of_day_multipliers"].items()}
    curve = {hour: visitors.get(hour, 0) / peak for hour in range(HOURS)}
    types = Counter(profile["type"] for profile in doc["agent_profiles"])
    seen = sum(agents.get(kind, 0) for kind in types)
    profiles = [profile | ({"fraction": agents.get(profile["type"], 0) / seen / types[profile["type"]]} if seen else {})
                for profile in doc["agent_profiles"]]
    changes = [("peak_footfall", doc["peak_footfall"], peak),
               ("event.crowd_multiplier", doc["event"]["crowd_multiplier"], 1.0),
               *((f"time_of_day_multipliers.{hour}", old_curve.get(hour), value) for hour, value in curve.items()),
               *((f"agent_profiles.{k}.fraction", old["fraction"], new["fraction"])
                 for k, (old, new) in enumerate(zip(doc["agent_profiles"], profiles)))]
    new = doc | {"peak_footfall": peak, "time_of_day_multipliers": curve, "agent_profiles": profiles,
                 "event": doc["event"] | {"crowd_multiplier": 1.0}}
    return new, [(name, *(None if v is None else float(v) for v in values)) for name, *values in changes]


def calibrated_documents(documents: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Valid documents with observed people, rewritten, and what changed in each.

    Samples are counted per scenario and hour, and per scenario and type; only
    those few numbers meet the documents.
    """
    people = trajectories.where(F.col("agent_id") != EMPTY_HOUR_AGENT)
    hours = (people.groupBy("scenario_id", "sim_hour").agg(F.count_distinct("agent_id").alias("n"))
             .groupBy("scenario_id").agg(F.collect_list(F.struct("sim_hour", "n")).alias("hours")))
    types = (people.groupBy("scenario_id", "agent_type").agg(F.count_distinct("agent_id").alias("n"))
             .groupBy("scenario_id").agg(F.collect_list(F.struct("agent_type", "n")).alias("types")))

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import yaml

        for batch in batches:
            rows = []
            for row in batch.itertuples():
                try:
                    doc = validate_document(row.body)
                except Exception:  # the scenario catalogue reports invalid documents
                    continue
                new, changes = recalibrated(doc, {h["sim_hour"]: h["n"] for h in row.hours}, {t["agent_type"]: t["n"] for t in row.types})
                rows.append((row.doc_id, row.scenario_id, yaml.safe_dump(new, sort_keys=False, allow_unicode=True), changes))
            yield pd.DataFrame(rows, columns=["doc_id", "scenario_id", "body", "changes"])

    return (documents.select("doc_id", scenario_id_of(F.col("path")).alias("scenario_id"), "body")
            .join(hours, "scenario_id").join(types, "scenario_id")
            .select("doc_id", "scenario_id", "body", "hours", "types").mapInPandas(rewrite, CALIBRATED))
