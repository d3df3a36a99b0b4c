"""Exported per-venue feature files -> one training table aligned by column name.

Exports come as a table of whole CSV texts or as a folder of CSV files.  Either
way each record is first mapped to the 39-column snapshot layout by looking its
columns up in the file's own header, never by position, and then typed.
"""

from __future__ import annotations

import csv
import io
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.functions.numeric import round_half_even
from zoneflow.functions.text import venue_of_file
from zoneflow.operators.selection import union_scenarios
from zoneflow.schemas import SNAPSHOT_FEATURES
from zoneflow.sources.folders import bare_path, files_below, first_lines, source_path

# Header spellings of the lag columns in exported files.
HEADER_ALIASES = {"count_t_1": "count_t-1", "density_t_1": "density_t-1", "flow_in_t_1": "flow_in_t-1"}
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
LAYOUT = [name for name, _ in SNAPSHOT_FEATURES]
RECORDS_AT_ONCE = 5_000
# Quotes are doubled inside quoted fields; text is written and read as it is.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "emptyValue": "", "nullValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def positions(header: list[str]) -> list[int | None]:
    """Where a file with this header keeps each column of the layout."""
    names = [next((n for n in (HEADER_ALIASES.get(name), name) if n in header), None) for name in LAYOUT]
    return [None if name is None else header.index(name) for name in names]


def text_records(exports: DataFrame) -> DataFrame:
    """Records of a table of CSV texts: the layout's columns as text,
    ``source_file``, and ``names_venue`` (whether the header has a venue type).
    A quote opens a quoted field only at the field's start."""

    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2 ** 31 - 1)
        for batch in batches:
            for name, text in zip(batch["file_name"].to_pylist(), batch["csv_text"]):
                rows = filter(None, csv.reader(io.StringIO(text.as_py() or "", newline="")))
                header = next(rows, [])
                at, venue = positions(header), "venue_type" in header
                while part := [row for _, row in zip(range(RECORDS_AT_ONCE), rows)]:
                    columns = [[row[k] if k is not None and k < len(row) else None for row in part] for k in at]
                    columns = [pa.array(c, pa.string()) for c in [*columns, [name] * len(part)]]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array([venue] * len(part))],
                                                     [*LAYOUT, "source_file", "names_venue"])

    schema = ", ".join(f"`{name}` string" for name in [*LAYOUT, "source_file"])
    return exports.select("file_name", "csv_text").mapInArrow(records, f"{schema}, names_venue boolean")


def folder_records(spark: SparkSession, folder: str) -> DataFrame | None:
    """Records of all CSV files below ``folder``, as ``text_records`` gives them;
    null if there is no such file.

    Files with the same header are read together.  A folder named like a file,
    holding its parts, counts as one file.
    """
    paths = {bare_path(path): (name, path) for name, path in files_below(spark, folder, "*.csv").items()}
    if not paths:
        return None
    layouts = defaultdict(list)
    for file, line in first_lines(spark, [path for _, path in paths.values()]).items():
        layouts[line].append(paths[file][1])
    root = len(bare_path(folder).rstrip("/")) + 2
    name = F.regexp_replace(F.substr(source_path(), F.lit(root)), r"(\.csv)/part-[^/]*$", "$1")
    frames = []
    for line, files in layouts.items():
        header = next(csv.reader([line.removeprefix("\ufeff").removesuffix("\r")]), [])
        rows = spark.read.options(**CSV_FORMAT, multiLine="true").schema(
            ", ".join(f"c{k} string" for k in range(max(len(header), 1)))).csv(files)
        last = f"c{len(header) - 1}"
        if line.endswith("\r"):
            rows = rows.withColumn(last, F.regexp_replace(last, "\r$", ""))
        frames.append(rows.select(
            *(F.lit(None).cast("string").alias(column) if k is None else F.col(f"c{k}").alias(column)
              for column, k in zip(LAYOUT, positions(header))),
            name.alias("source_file"), F.lit("venue_type" in header).alias("names_venue")))
    return union_scenarios(frames) if frames else None


def parse_number(text: Column, kind: str) -> Column:
    """A numeric field as ``kind``; empty, NaN, n/a and other junk become NULL.

    Integer columns accept integral values only (``3`` or ``3.0``).
    """
    text = F.trim(text)
    d = F.when(text.rlike(NUMBER), text.try_cast("double"))
    d = F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None)).otherwise(d)
    if kind == "double":
        return d
    return F.when(d == F.floor(d), d).cast("long").cast(kind)


def typed_features(records: DataFrame) -> DataFrame:
    """Records in the types of the layout, plus ``source_file``.  Empty text is
    null; a file that does not name venue types is all of its name's venue."""
    def value(name: str, kind: str) -> Column:
        if kind != "string":
            return parse_number(F.col(name), kind).cast(kind)
        text = F.nullif(F.col(name), F.lit(""))
        if name == "venue_type":
            return F.when(F.col("names_venue"), text).otherwise(venue_of_file(F.col("source_file")))
        return text

    return records.select(*(value(name, kind).alias(name) for name, kind in SNAPSHOT_FEATURES), "source_file")


def merge_feature_exports(exports: DataFrame) -> DataFrame:
    """One row per data line of every file, in the snapshot layout plus ``source_file``."""
    return typed_features(text_records(exports))


def merge_feature_folder(spark: SparkSession, folder: str) -> DataFrame | None:
    """The same for all CSV files below ``folder``; null if there are none."""
    records = folder_records(spark, folder)
    return None if records is None else typed_features(records)


def write_master_files(features: DataFrame, folder: str) -> None:
    """Write ``features`` as one headed CSV master per venue type, each a folder
    of parts named ``master_<venue type>.csv``.  There are only a few types."""
    headed = features.select(*(F.col(name).alias(HEADER_ALIASES.get(name, name)) for name in LAYOUT))
    for row in features.select("venue_type").distinct().collect():
        (headed.where(F.col("venue_type").eqNullSafe(F.lit(row.venue_type)))
         .write.mode("overwrite").options(**CSV_FORMAT, quoteAll="true").csv(f"{folder}/master_{row.venue_type or 'none'}.csv"))


def master_label_mix(merged: DataFrame) -> DataFrame:
    """Rows and share (1 place) of each label within each venue type."""
    counts = merged.groupBy("venue_type", "label").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("venue_type"))
    return counts.select("venue_type", F.col("label").cast("int"), "rows",
                         round_half_even(F.lit(100.0) * F.col("rows") / total, 1).alias("pct"))
