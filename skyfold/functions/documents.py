"""Result payloads read as schemaless documents.

A result payload must be exactly one JSON object (nothing after it).  Its
members are kept as they are; the two numeric members a sink cares about, the
metric's field and ``walking_average``, are read as doubles, where a string
holding a decimal number also counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.decode import STRICT_JSON_OPTIONS, _DECIMAL_TEXT

TOMBSTONE = "tombstone"
MALFORMED = "malformed"
OK = "ok"

# The document is wrapped as the first element of a two-element array whose
# second element is a sentinel: the parse only ends at the sentinel when the
# payload is exactly one JSON value with nothing after it.  A payload that closes
# the array itself, or brings a second value, gives a different number of
# elements when it is wrapped alone.
_SENTINEL = "0"


def document_columns(df: DataFrame, field: Column, payload_col: str = "payload") -> DataFrame:
    """Add ``status``, ``doc`` (JSON text), ``members``, ``reading`` and ``walking_average``."""
    text = F.col(payload_col).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit("," + _SENTINEL + "]"))
    parsed = df.select("*", F.inline(F.array(F.struct(
        F.from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS).alias("_parts"),
        F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS).alias("_alone"),
        F.from_json(text, "map<string,string>", STRICT_JSON_OPTIONS).alias("_members")))))
    parts = F.col("_parts")
    members = F.col("_members")
    whole = ((F.size(parts) == 2) & (F.size("_alone") == 1) & (F.try_element_at(parts, F.lit(2)) == F.lit(_SENTINEL))
             & members.isNotNull())
    status = (F.when(F.col(payload_col).isNull(), F.lit(TOMBSTONE))
              .when(whole, F.lit(OK)).otherwise(F.lit(MALFORMED)))
    ok = status == F.lit(OK)
    return (parsed.withColumn("status", status)
            .withColumn("doc", F.when(ok, text))
            .withColumn("members", F.when(ok, F.array_sort(F.array_distinct(F.map_keys(members)))))
            .withColumn("reading", F.when(ok, numeric_member(members, field)))
            .withColumn("walking_average", F.when(ok, numeric_member(members, F.lit("walking_average"))))
            .drop("_parts", "_alone", "_members"))


def numeric_member(members: Column, name: Column) -> Column:
    """The last member called ``name`` as a double; null if absent, null or not numeric."""
    values = F.map_values(F.map_filter(members, lambda k, v: k == name))
    value = F.try_element_at(values, F.lit(-1))
    number = F.regexp_extract(value, _DECIMAL_TEXT, 1).try_cast("double")
    finite = F.abs(number) < F.lit(float("inf"))
    return F.when(value.rlike(_DECIMAL_TEXT) & finite, number)
