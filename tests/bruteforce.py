"""Plain-Python versions of the parsing rules, used to check the Spark plans.

They follow the documented rules one record at a time with the standard
library and are only meant for small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal, InvalidOperation

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")


def real_date(text):
    if not isinstance(text, str) or not ISO_DATE.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def number_text(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, str) and NUMBER.match(value):
        return value
    return None


def whole(text):
    if text is None:
        return None
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


def one_document(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


def parse_payload(fetch_id, requested, body):
    """Returns (bars, rejects) for one payload by the documented rules."""
    if body is None:
        return [], [(fetch_id, requested, None, "fetch_failed")]
    ok, doc = one_document(body.strip())
    if ok and isinstance(doc, str):
        ok, doc = one_document(doc)
    if not ok:
        return [], [(fetch_id, requested, None, "malformed_json")]
    series = doc.get("Time Series (Daily)") if isinstance(doc, dict) else None
    if not isinstance(series, dict) or not series:
        return [], [(fetch_id, requested, None, "no_series")]
    meta = doc.get("Meta Data")
    symbol = meta.get("2. Symbol") if isinstance(meta, dict) else None
    if not isinstance(symbol, str):
        return [], [(fetch_id, requested, None, "no_symbol")]
    if symbol.lower() != requested.lower():
        return [], [(fetch_id, requested, None, "symbol_mismatch")]
    bars, rejects = [], []
    for key, entry in series.items():
        day = real_date(key)
        values = [number_text(entry.get(f)) if isinstance(entry, dict) else None for f in FIELDS]
        prices = [float(v) if v is not None else None for v in values[:4]]
        volume = whole(values[4])
        if day is None or any(p is None for p in prices) or volume is None:
            rejects.append((fetch_id, requested, key, "bad_value"))
        else:
            bars.append((fetch_id, symbol, day, *prices, volume))
    return bars, rejects


def clean_field(text):
    text = text.strip(" \t\r\n\x0b\f")
    if len(text) >= 2 and text.startswith('"') and text.endswith('"'):
        text = text[1:-1]
    return text


def parse_landing_line(path, line):
    """Returns ('skip', None), ('bar', tuple) or ('reject', reason) for one line."""
    stripped = line.strip(" \t\r\n\x0b\f")
    if stripped == "" or stripped.startswith("#"):
        return "skip", None
    fields = [clean_field(f) for f in line.split(",")]
    if fields[0] in ("Symbol", "Date"):
        return "skip", None
    in_store = path.startswith("landing/store/")
    if in_store:
        m = re.match(r"^landing/store/Symbol=([^/]*)/", path)
        symbol = m.group(1) if m else ""
        width, rest = 6, fields
    else:
        symbol = fields[0] if fields else ""
        width, rest = 7, fields[1:]
    if len(fields) != width:
        return "reject", "field_count"
    if any(f == "" or f.lower() in ("null", "n/a") for f in fields + [symbol]):
        return "reject", "missing_value"
    day = real_date(rest[0])
    if day is None:
        return "reject", "bad_date"
    prices = [float(x) if NUMBER.match(x) else None for x in rest[1:5]]
    volume = whole(rest[5]) if NUMBER.match(rest[5]) else None
    if any(p is None for p in prices) or volume is None:
        return "reject", "bad_number"
    return "bar", (symbol, day, *prices, volume)


def merge_lines(body):
    merged = {}
    for pos, line in enumerate(body.split("\n")):
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if isinstance(obj, dict):
            for k, v in obj.items():
                merged[k] = v
    return merged


def form_encode(text):
    out = []
    for byte in text.encode("utf-8"):
        ch = chr(byte)
        if ch.isascii() and (ch.isalnum() or ch in ".-_*"):
            out.append(ch)
        elif ch == " ":
            out.append("+")
        else:
            out.append(f"%{byte:02X}")
    return "".join(out)
