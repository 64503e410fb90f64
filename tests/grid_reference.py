"""Brute-force reference readers for grid documents, used only by the tests.

Plain Python, one document at a time: the ``json`` module for JSON and a
character-level scanner for Zinc.  They state the same rules as the Spark
readers in a different way, so agreement between the two is evidence of both.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

UNIT_CHARS = re.compile(r"[A-Za-z%_/$\u0080-\U0010ffff][A-Za-z0-9%_/$\u0080-\U0010ffff]*")


def _instant(text: str) -> dt.datetime | None:
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        return None
    return value.astimezone(dt.timezone.utc)


def _time_text(text: str) -> str:
    m = re.fullmatch(r"(\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?", text)
    hh, mm, ss, frac = m.group(1).zfill(2), m.group(2), m.group(3) or "00", (m.group(4) or "")[:6].ljust(6, "0")
    base = f"{hh}:{mm}:{ss}"
    return base if frac == "000000" else f"{base}.{frac}"


def _dec(text) -> Decimal:
    return Decimal(str(text)).quantize(Decimal("1e-12"), rounding=ROUND_HALF_UP)


def tag(kind, **kw) -> dict:
    out = {"kind": kind, "b": None, "n": None, "unit": None, "s": None, "dis": None, "d": None, "ts": None,
           "tz": None, "lat": None, "lng": None, "raw": None}
    out.update(kw)
    return out


# JSON ------------------------------------------------------------------------

def json_value(v):
    if isinstance(v, bool):
        return tag("bool", b=v)
    if isinstance(v, str):
        return tag("str", s=v)
    if isinstance(v, (int, float)):
        return tag("number", n=float(v))
    if isinstance(v, list):
        return tag("list", raw="list")
    k = v.get("_kind")
    if k == "marker" or k == "na" or k == "remove":
        return tag(k)
    if k == "number":
        val = v["val"]
        n = {"INF": math.inf, "-INF": -math.inf, "NaN": math.nan}.get(val) if isinstance(val, str) else float(val)
        return tag("number", n=n, unit=v.get("unit"))
    if k in ("uri", "symbol"):
        return tag(k, s=v["val"])
    if k == "ref":
        return tag("ref", s=v["val"], dis=v.get("dis"))
    if k == "xstr":
        return tag("xstr", s=v["val"], dis=v["type"])
    if k == "date":
        return tag("date", d=dt.date.fromisoformat(v["val"]))
    if k == "time":
        return tag("time", s=_time_text(v["val"]))
    if k == "dateTime":
        return tag("dateTime", ts=_instant(v["val"]), tz=v.get("tz"))
    if k == "coord":
        return tag("coord", lat=_dec(v["lat"]), lng=_dec(v["lng"]))
    if k == "grid":
        return tag("grid", raw="grid")
    return tag("dict", raw="dict")


def read_json_doc(body: str):
    """(cells [(row, tag, TAG)], meta {tag: TAG}) or None when rejected."""
    try:
        j = json.loads(body)
    except ValueError:
        return None
    if not isinstance(j, dict):
        return None
    if "_kind" in j:
        if j["_kind"] != "grid" or not isinstance(j.get("rows"), list):
            return None
        rows, meta = j["rows"], j.get("meta") or {}
    else:
        rows, meta = [j], {}
    cells = [(i, k, json_value(v)) for i, r in enumerate(rows) for k, v in r.items() if v is not None]
    return cells, {k: json_value(v) for k, v in meta.items() if v is not None}


# Zinc ------------------------------------------------------------------------

def _unescape(s: str) -> str:
    out, i, units = [], 0, []
    while i < len(s):
        c = s[i]
        if c == "\\" and i + 1 < len(s):
            e = s[i + 1]
            if e == "u" and re.fullmatch(r"[0-9a-fA-F]{4}", s[i + 2:i + 6] or ""):
                units.append(int(s[i + 2:i + 6], 16))
                i += 6
                continue
            if units:
                out.append(b"".join(u.to_bytes(2, "big") for u in units).decode("utf-16-be", "replace"))
                units = []
            out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(e, e))
            i += 2
            continue
        if units:
            out.append(b"".join(u.to_bytes(2, "big") for u in units).decode("utf-16-be", "replace"))
            units = []
        out.append(c)
        i += 1
    if units:
        out.append(b"".join(u.to_bytes(2, "big") for u in units).decode("utf-16-be", "replace"))
    return "".join(out)


def zinc_literal(t: str):
    """TAG of a Zinc literal, or ("error") tag when no rule applies."""
    simple = {"M": tag("marker"), "NA": tag("na"), "R": tag("remove"), "T": tag("bool", b=True),
              "F": tag("bool", b=False), "NaN": tag("number", n=math.nan), "INF": tag("number", n=math.inf),
              "-INF": tag("number", n=-math.inf)}
    if t in simple:
        return simple[t]
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        return tag("str", s=_unescape(t[1:-1]))
    if len(t) >= 2 and t[0] == "`" and t[-1] == "`":
        return tag("uri", s=t[1:-1].replace("\\`", "`"))
    if t.startswith("@"):
        head, _, rest = t.partition(" ")
        return tag("ref", s=head[1:], dis=_unescape(rest[1:-1]) if rest else None)
    if t.startswith("^"):
        return tag("symbol", s=t[1:])
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\S+( \S+)?", t):
        head, _, city = t.partition(" ")
        ts = _instant(head)
        return tag("dateTime", ts=ts, tz=city or None) if ts else tag("error", raw=t)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t):
        return tag("date", d=dt.date.fromisoformat(t))
    if re.fullmatch(r"\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?", t):
        return tag("time", s=_time_text(t))
    if t.startswith("C(") and t.endswith(")"):
        lat, lng = t[2:-1].split(",")
        return tag("coord", lat=_dec(lat.strip()), lng=_dec(lng.strip()))
    if t.startswith("["):
        return tag("list", raw=t)
    if t.startswith("{"):
        return tag("dict", raw=t)
    m = re.fullmatch(r"(-?\d[\d_]*(?:\.\d[\d_]*)?(?:[eE][+-]?\d+)?)(.*)", t)
    if m and (m.group(2) == "" or UNIT_CHARS.fullmatch(m.group(2))):
        return tag("number", n=float(m.group(1).replace("_", "")), unit=m.group(2) or None)
    m = re.fullmatch(r"([A-Z]\w*)\(\"(.*)\"\)", t)
    if m:
        return tag("xstr", dis=m.group(1), s=_unescape(m.group(2)))
    return tag("error", raw=t)


def split_top(line: str, sep: str):
    """Split on ``sep`` outside quotes, backticks and brackets; None on an unterminated literal."""
    parts, cur, depth, i = [], [], 0, 0
    while i < len(line):
        c = line[i]
        if c in "\"`":
            j = i + 1
            while j < len(line) and line[j] != c:
                j += 2 if line[j] == "\\" else 1
            if j >= len(line):
                return None
            cur.append(line[i:j + 1])
            i = j + 1
            continue
        if c in "[{(":
            depth += 1
        elif c in "]})":
            depth -= 1
        if c == sep and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    parts.append("".join(cur))
    return parts


def _meta(text: str) -> dict | None:
    items = split_top(text, " ")
    if items is None:
        return None
    out, pending = {}, None
    for item in items:
        if item == "":
            continue
        if pending is not None and re.fullmatch(r"[A-Za-z][\w+/-]*", item) and not re.match(r"[a-z_]\w*(:|$)", item):
            name, value = pending
            out[name] = zinc_literal(value + " " + item)
            pending = None
            continue
        if pending is not None and item.startswith('"') and out.get(pending[0], {}).get("kind") == "ref":
            out[pending[0]] = zinc_literal(pending[1] + " " + item)
            pending = None
            continue
        name, colon, value = item.partition(":")
        if not colon:
            out[name] = tag("marker")
            pending = None
        else:
            out[name] = zinc_literal(value)
            pending = (name, value)
    return out


def read_zinc_doc(body: str):
    """(cells [(row, col, TAG)], meta {tag: TAG}) or None when rejected."""
    lines = body.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    while lines and lines[0].strip() == "":
        lines.pop(0)
    while lines and lines[-1].strip() == "":
        lines.pop()
    if not lines or not re.fullmatch(r'ver:"3\.0"( .*)?', lines[0]) or len(lines) < 2:
        return None
    meta = _meta(lines[0])
    header = split_top(lines[1], ",")
    if meta is None or header is None:
        return None
    names = [h.split(" ", 1)[0] for h in header]
    cells = []
    for r, line in enumerate(lines[2:]):
        parts = split_top(line, ",")
        if parts is None or len(parts) > len(names):
            return None
        for i, text in enumerate(parts):
            if text in ("", "N"):
                continue
            v = zinc_literal(text)
            if v["kind"] == "error":
                return None
            cells.append((r, names[i], v))
    if any(v["kind"] == "error" for v in meta.values()):
        return None
    return cells, meta
