"""Encoding of result messages.

A result is a JSON object with two members: the metric's field holding the
latest reading, and ``walking_average`` holding the mean, for example
``{"temperature": 8.49, "walking_average": 12.72}``.  The field name varies by
metric, so the object is built as a map; nulls are written as JSON null and
numbers are written so they parse back to the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def result_json(field: Column, reading: Column, average: Column) -> Column:
    """JSON text of a result message."""
    return F.to_json(F.create_map(field, reading, F.lit("walking_average"), average))


def result_message(field: Column, reading: Column, average: Column) -> Column:
    """UTF-8 JSON bytes of a result message."""
    return F.encode(result_json(field, reading, average), "UTF-8")
