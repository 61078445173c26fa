"""Decoded Avro records as JSON text that people read."""

from __future__ import annotations

import base64
import json
import math
from datetime import datetime, timedelta, timezone

from tidewater.functions import avro
from tidewater.functions.decimals import bytes_to_text

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def micros_text(micros: int) -> str | int:
    """Microseconds since the epoch as ISO-8601 UTC text; times beyond the year 9999 stay numbers."""
    try:
        return (EPOCH + timedelta(microseconds=micros)).isoformat()
    except OverflowError:
        return micros


def _plain(s: dict, v):
    if v is None:
        return None
    s = avro.value_schema(s)
    t = s["type"]
    if t == "record":
        if {f["name"] for f in s["fields"]} == {"scale", "value"}:
            return bytes_to_text(v["value"], v["scale"])
        return {f["name"]: _plain(f["type"], v[f["name"]]) for f in s["fields"]}
    if t == "array":
        return [_plain(s["items"], x) for x in v]
    if avro.is_decimal(s):
        return bytes_to_text(v, s.get("scale", 0))
    if t == "bytes":
        return {"__bytes__": base64.b64encode(v).decode()}
    if t == "double" and not math.isfinite(v):
        return str(v)
    return v


def json_text(schema: dict, value, micro_times: bool = False) -> str:
    """A decoded value as compact JSON with all its fields, decimals as text and other bytes in base64.

    With ``micro_times`` the whole-number fields of the record whose names end
    in ``_DTTM`` become ISO-8601 text.
    """
    plain = _plain(schema, value)
    if micro_times:
        plain = {k: micros_text(v) if k.endswith("_DTTM") and isinstance(v, int) else v for k, v in plain.items()}
    return json.dumps(plain, ensure_ascii=False, separators=(",", ":"))
