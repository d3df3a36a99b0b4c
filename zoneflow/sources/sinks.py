"""Dataset writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df``; CSV output carries a header row.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite).
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition_by)
    writer.save(path)


def write_per_scenario_csv(df: DataFrame, path: str, file_stem: Column, order=None) -> None:
    """One headed CSV per scenario, in a folder named ``file=<stem>``.

    Rows of one scenario are few (zones x 24), so each scenario goes to a
    single task and yields one file; the stem column is not repeated inside.
    ``order`` (a function of the DataFrame) sorts rows within each file, by
    ``file`` first.
    """
    out = df.withColumn("file", F.coalesce(file_stem, F.lit("unnamed"))).repartition("file")
    if order is not None:
        out = order(out)
    (out
     .write.mode("overwrite").option("header", "true")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("file").csv(path))
