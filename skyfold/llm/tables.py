"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyfold.session import new_work_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` to shared storage and go on from there.

    Later steps then survive lost executors without computing it again, and
    Spark knows its true size, so it broadcasts the table only where it is small.
    """
    folder = f"{new_work_dir(table.sparkSession, purpose)}/table"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
