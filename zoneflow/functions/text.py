"""String column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(name: Column) -> Column:
    """Lower case; spaces and slashes become underscores; nothing else changes."""
    return F.translate(F.lower(name), " /", "__")


def venue_of_file(file_name: Column) -> Column:
    """Second underscore-separated token of the base name, up to its first dot.

    ``exports/master_airport_00012.csv`` gives ``airport``.
    """
    base = F.element_at(F.split(file_name, "/"), -1)
    token = F.element_at(F.split(base, "_"), 2)
    return F.split(token, r"\.").getItem(0)


def normalize_label(c: Column, missing: str = "unknown") -> Column:
    """Trim surrounding white space and lower-case; null or empty -> ``missing``."""
    t = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return F.when(t.isNull() | (t == ""), F.lit(missing)).otherwise(t)
