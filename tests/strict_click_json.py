"""A plain-Python statement of the strict click rules, used as a test oracle."""

from __future__ import annotations

import decimal
import json
import re

FIELDS = ("timestamp", "event", "user_id", "site_id", "url", "on_site_seconds", "viewed_percent")
INT_FIELDS = {"on_site_seconds", "viewed_percent"}
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
_INT_TEXT = re.compile(r"\s*[+-]?\d+\s*\Z")


class Reject(Exception):
    pass


class _Object(list):
    """A decoded JSON object: its (name, value) pairs in order."""


class _Number(str):
    """A JSON number kept as written."""


def _reject_constant(name):
    raise ValueError(name)


def decode(value: bytes | None):
    """Return ("click", tuple) / ("skip", None) / ("reject", None)."""
    try:
        return _decode(value)
    except Reject:
        return "reject", None


def _decode(value):
    if value is None or len(value) == 0:
        raise Reject
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        raise Reject
    if text.strip() == "":
        raise Reject
    if text.strip() == "null":
        return "skip", None
    decoder = json.JSONDecoder(object_pairs_hook=_Object, parse_constant=_reject_constant,
                               parse_int=_Number, parse_float=_Number)
    try:
        obj, _ = decoder.raw_decode(text.lstrip())
    except ValueError:
        raise Reject
    if not isinstance(obj, _Object):
        raise Reject
    fields = {}
    for name, item in obj:
        if name not in FIELDS:
            raise Reject
        fields[name] = item
    row = []
    for name in FIELDS:
        item = fields.get(name)
        if isinstance(item, (bool, list)):
            raise Reject
        if item is None:
            row.append(None)
        elif name in INT_FIELDS:
            if isinstance(item, _Number):
                number = int(decimal.Decimal(item))
            elif isinstance(item, str) and _INT_TEXT.match(item):
                number = int(item)
            else:
                raise Reject
            if not INT_MIN <= number <= INT_MAX:
                raise Reject
            row.append(number)
        else:
            row.append(item if isinstance(item, str) else str(item))
    return "click", tuple(row)
