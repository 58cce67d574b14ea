"""What every job starts from: the tables of one folder and the metric specs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators.records import accepted_readings, decode_subscribed, decoded_records
from skyfold.sources.tables import SensorTables
from skyfold.spec import MetricSpec, load_specs


@dataclass
class JobContext:
    spark: SparkSession
    tables: SensorTables
    specs: list[MetricSpec]

    @classmethod
    def open(cls, spark: SparkSession, root: str, computed_only: bool = False) -> "JobContext":
        tables = SensorTables(spark, root)
        return cls(spark, tables, load_specs(tables.metric_specs(), computed_only=computed_only))

    def decoded(self, columns: list[str] | None = None) -> DataFrame:
        """Distinct subscribed records with status and reading."""
        return decoded_records(self.tables.topic_records(), self.specs, columns)

    def decoded_with_copies(self, keep_members: bool = False) -> DataFrame:
        """Subscribed records with status and reading, landed copies kept."""
        return decode_subscribed(self.tables.topic_records(), self.specs, keep_members=keep_members)

    def accepted(self, columns: list[str] | None = None) -> DataFrame:
        """Distinct accepted readings (status ok or defaulted)."""
        return accepted_readings(self.tables.topic_records(), self.specs, columns)
