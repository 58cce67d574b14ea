"""Landed records: subscription, strict decoding and removal of copies.

At-least-once landing repeats whole rows, so a record is identified by
(topic, log_partition, log_offset).  Decoding is a narrow, per-row step, so it
runs before copies are removed: the shuffle that removes copies then moves a
few narrow columns instead of payloads that can be kilobytes long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.decode import ACCEPTED, decode
from skyfold.sources.tables import RECORD_KEY
from skyfold.spec import MetricSpec, lookup, topic_filter

# Columns the decoded view carries by default.
DECODED_COLUMNS = ["topic", "log_partition", "log_offset", "msg_key", "created_at",
                   "appended_at", "metric", "status", "reading"]


def subscribed(records: DataFrame, specs: list[MetricSpec]) -> DataFrame:
    """Records whose topic equals an input topic exactly, tagged with their metric."""
    kept = records.where(topic_filter(specs))
    return kept.withColumn("metric", lookup(specs, "topic", "input_topic", "metric"))


def decode_subscribed(records: DataFrame, specs: list[MetricSpec], keep_members: bool = False) -> DataFrame:
    """Subscribed records with ``metric``, ``status`` and ``reading``; copies kept."""
    tagged = subscribed(records, specs)
    field = lookup(specs, "topic", "input_topic", "field_name")
    return decode(tagged, field, keep_members=keep_members)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record key.

    Landed copies are equal in every column, and so is everything derived from
    them row by row, so removing equal rows removes copies.  That is a hash
    aggregate on all columns, with map-side partial removal; removing by key
    alone would plan ``first()`` per column, which sorts.  Streams keep a
    seen-key state instead (``dropDuplicates``), so their state holds keys only.
    """
    if df.isStreaming:
        return df.dropDuplicates(RECORD_KEY)
    return df.distinct()


def decoded_records(records: DataFrame, specs: list[MetricSpec],
                    columns: list[str] | None = None) -> DataFrame:
    """Distinct subscribed records with their decoding status and reading."""
    cols = columns or DECODED_COLUMNS
    keyed = cols + [k for k in RECORD_KEY if k not in cols]
    return distinct_records(decode_subscribed(records, specs).select(*keyed)).select(*cols)


def accepted_readings(records: DataFrame, specs: list[MetricSpec],
                      columns: list[str] | None = None) -> DataFrame:
    """Distinct records whose status is ok or defaulted."""
    cols = columns or DECODED_COLUMNS
    keyed = cols + [k for k in RECORD_KEY if k not in cols]
    decoded = decode_subscribed(records, specs).where(F.col("status").isin(*ACCEPTED)).select(*keyed)
    return distinct_records(decoded).select(*cols)
