"""Plain-Python restatements of the parsing rules, for brute-force comparison."""

from __future__ import annotations

import json
import re

MAX_EPOCH_S = 253402300799
_DECODER = json.JSONDecoder()
_WS = " \t\n\r\f\x0b"


def strip_framing(text: str) -> str:
    body = re.sub(r"^[ \t\n\r\f\x0b]*(\[[ \t\n\r\f\x0b]*)?", "", text)
    return re.sub(r"([ \t\n\r\f\x0b]*[,\]])?[ \t\n\r\f\x0b]*$", "", body)


def _int(v, lo, hi):
    if isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi:
        return v
    return None


def parse(text):
    """(ip, unix_time, type, category_id, is_object) as the parser promises."""
    if text is None:
        return (None, None, None, None, False)
    body = strip_framing(text)
    try:
        obj, _ = _DECODER.raw_decode(body)
    except ValueError:
        return (None, None, None, None, False)
    if not isinstance(obj, dict) or not body.startswith("{"):
        return (None, None, None, None, False)
    ip = obj.get("ip") if isinstance(obj.get("ip"), str) else None
    typ = obj.get("type") if isinstance(obj.get("type"), str) else None
    return (ip, _int(obj.get("unix_time"), -(2**63), 2**63 - 1), typ,
            _int(obj.get("category_id"), -(2**31), 2**31 - 1), True)


def decode(value):
    if value is None:
        return None
    try:
        return bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None


def usable(t):
    return t is not None and 0 <= t <= MAX_EPOCH_S
