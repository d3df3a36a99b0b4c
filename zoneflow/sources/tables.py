"""Scans of the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``tables_dir`` with its declared schema.

    Declaring the schema keeps types stable across files and lets Catalyst
    push filters and column pruning into the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone catalogue, one row per (venue_id, zone_order)."""
    return read_table(spark, tables_dir, "zones")


def exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exit catalogue, one row per (venue_id, exit_name)."""
    return read_table(spark, tables_dir, "exits")


def scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scenarios")


def zone_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned dwell, one row per (scenario_id, zone_name)."""
    return read_table(spark, tables_dir, "zone_dwell")


def pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pings")


def trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trajectories")


def scenario_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scenario_docs")


def rate_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_terms")


def feature_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_exports")
