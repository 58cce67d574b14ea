"""Strict decoding of sensor payloads into a status and a reading.

A payload is meant to be UTF-8 JSON holding one member named after the
metric, such as ``{"temperature": 21.5}``.  Each payload gets exactly one
status, the first of these rules that applies:

===============  =============================================================
tombstone        the payload is null or JSON ``null``
malformed        after an optional byte order mark and white space, the bytes
                 do not begin with one complete strict JSON object (no NaN,
                 single quotes, leading zeros or trailing commas); text after
                 that object is ignored
unknown_field    a member name, after unescaping, differs from the field
defaulted        an empty object, which counts as a reading of 0.0
null_value       the value is null or ``""``
non_finite       NaN, Infinity or beyond the double range, number or string
bad_type         neither a number nor a string holding a decimal number
ok               otherwise; the reading is the nearest double
===============  =============================================================

With repeated member names the last one wins.  Everything runs in the JVM:
the object is parsed once by ``from_json`` into a string map (Jackson renders
number tokens as their nearest double), and the rules are plain expressions
over that map, so whole-stage code generation covers the decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOMBSTONE = "tombstone"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
DEFAULTED = "defaulted"
NULL_VALUE = "null_value"
NON_FINITE = "non_finite"
BAD_TYPE = "bad_type"
OK = "ok"

STATUSES = (TOMBSTONE, MALFORMED, UNKNOWN_FIELD, DEFAULTED, NULL_VALUE, NON_FINITE, BAD_TYPE, OK)
ACCEPTED = (OK, DEFAULTED)
REJECTED = (MALFORMED, UNKNOWN_FIELD, NULL_VALUE, NON_FINITE, BAD_TYPE)

# UTF-8 byte order mark, skipped before parsing.
_BOM = bytearray(b"\xef\xbb\xbf")
# JSON insignificant white space.
_WS = "[ \\t\\n\\r]*"
# A decimal number, optionally signed, with an optional exponent.
_DECIMAL = "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?"
_DECIMAL_TEXT = f"^{_WS}({_DECIMAL}){_WS}$"
# NaN or Infinity as a string, or an out-of-range number token, which the
# parser renders as a quoted infinity.
_NON_FINITE_TEXT = f'^{_WS}"?[-+]?(NaN|Infinity)"?{_WS}$'
_JSON_NULL_TEXT = f"^{_WS}null{_WS}$"

# Strict JSON: the parser defaults, spelled out so a cluster default cannot loosen them.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    # Numbers and strings of any length are valid JSON.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

MEMBERS_TYPE = "map<string,string>"


def payload_text(payload: Column) -> Column:
    """The payload as text, without a leading UTF-8 byte order mark."""
    no_bom = F.when(F.substring(payload, 1, 3) == F.lit(_BOM), F.substring(payload, 4, 1 << 30))
    return no_bom.otherwise(payload).cast("string")


def parse_members(text: Column) -> Column:
    """The leading JSON object as a member-name to value-text map, or null."""
    return F.from_json(text, MEMBERS_TYPE, STRICT_JSON_OPTIONS)


def is_json_null(payload: Column, text: Column, members: Column) -> Column:
    """A null payload, or one that is JSON ``null`` (white space around it allowed)."""
    return payload.isNull() | (members.isNull() & (F.btrim(text, F.lit(" \t\n\r")) == F.lit("null")))


def last_value(members: Column) -> Column:
    """Text of the last member's value (repeated names: the last one wins)."""
    return F.try_element_at(F.map_values(members), F.lit(-1))


def number_text(value: Column) -> Column:
    """The decimal number a value holds, without surrounding spaces, or ``""``."""
    return F.regexp_extract(value, _DECIMAL_TEXT, 1)


def status_of(payload: Column, text: Column, members: Column, field: Column,
              value: Column, number: Column) -> Column:
    """Decoding status from the payload, its text, its members, the last value and its number text."""
    is_decimal = number != F.lit("")
    infinite = F.abs(number.try_cast("double")) == F.lit(float("inf"))
    return (
        F.when(is_json_null(payload, text, members), F.lit(TOMBSTONE))
        .when(members.isNull(), F.lit(MALFORMED))
        .when(F.exists(F.map_keys(members), lambda k: k != field), F.lit(UNKNOWN_FIELD))
        .when(F.size(members) == 0, F.lit(DEFAULTED))
        .when(value.isNull() | (value == F.lit("")), F.lit(NULL_VALUE))
        .when(is_decimal, F.when(infinite, F.lit(NON_FINITE)).otherwise(F.lit(OK)))
        .when(value.rlike(_NON_FINITE_TEXT), F.lit(NON_FINITE))
        .otherwise(F.lit(BAD_TYPE))
    )


def reading_of(status: Column, number: Column) -> Column:
    """The reading: nearest double for ok, 0.0 for defaulted, else null."""
    return (F.when(status == F.lit(OK), number.try_cast("double"))
            .when(status == F.lit(DEFAULTED), F.lit(0.0))
            .otherwise(F.lit(None).cast("double")))


def decode(df: DataFrame, field: Column, payload_col: str = "payload",
           keep_members: bool = False) -> DataFrame:
    """Add ``status`` and ``reading`` columns to a frame of payloads.

    ``field`` is the member name each row must carry (a literal, or a lookup
    on the row's topic).  The JSON parse sits behind a one-row generator so the
    optimizer cannot copy it into every expression or pushed-down filter that
    uses the result: each payload is parsed exactly once.
    """
    payload = F.col(payload_col)
    text = payload_text(payload)
    parsed = df.select("*", F.inline(F.array(F.struct(
        text.alias("_payload_text"), parse_members(text).alias("_members")))))
    members = F.col("_members")
    # The number text is used by several rules; as its own column it is extracted once.
    valued = (parsed.withColumn("_value", last_value(members))
              .withColumn("_number", number_text(F.col("_value"))))
    status = status_of(payload, F.col("_payload_text"), members, field, F.col("_value"), F.col("_number"))
    out = valued.withColumn("status", status)
    out = out.withColumn("reading", reading_of(F.col("status"), F.col("_number")))
    drop = ["_payload_text", "_value", "_number"] + ([] if keep_members else ["_members"])
    return out.drop(*drop)
