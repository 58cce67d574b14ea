"""Plain-Python statement of the decoding rules, used to check the Spark decoder.

It uses the standard ``json`` module in strict mode, one payload at a time, so
it shares no code or parser with the library.
"""

from __future__ import annotations

import json
import re

_WS = " \t\n\r"
_DECIMAL = re.compile(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?")
_NON_FINITE = re.compile(r"[-+]?(NaN|Infinity)")


class _Object(list):
    """Member pairs of a JSON object, in order, repeats included."""


class _Number(str):
    """Number token text."""


def _reject_constant(_):
    raise ValueError("non-numeric number")


_DECODER = json.JSONDecoder(object_pairs_hook=_Object, parse_constant=_reject_constant,
                            parse_float=_Number, parse_int=_Number, strict=True)


def brute_decode(payload: bytes | None, field: str) -> tuple[str, float | None]:
    if payload is None:
        return "tombstone", None
    data = bytes(payload)
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    text = data.decode("utf-8", errors="replace")
    if text.strip(_WS) == "null":
        return "tombstone", None
    body = text.lstrip(_WS)
    try:
        obj, _ = _DECODER.raw_decode(body)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, _Object):
        return "malformed", None
    if any(k != field for k, _ in obj):
        return "unknown_field", None
    if not obj:
        return "defaulted", 0.0
    value = obj[-1][1]
    if value is None or value == "":
        return "null_value", None
    if isinstance(value, _Number):
        number = float(value)
        return ("non_finite", None) if number in (float("inf"), float("-inf")) else ("ok", number)
    if isinstance(value, str):
        stripped = value.strip(_WS)
        if _NON_FINITE.fullmatch(stripped):
            return "non_finite", None
        if _DECIMAL.fullmatch(stripped):
            number = float(stripped)
            if number in (float("inf"), float("-inf")):
                return "non_finite", None
            return "ok", number
    return "bad_type", None


def member_names(payload: bytes | None) -> list[str] | None:
    """Member names of the leading object, or None when there is none."""
    if payload is None:
        return None
    data = bytes(payload)
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    try:
        obj, _ = _DECODER.raw_decode(data.decode("utf-8", errors="replace").lstrip(_WS))
    except (ValueError, RecursionError):
        return None
    return [k for k, _ in obj] if isinstance(obj, _Object) else None
