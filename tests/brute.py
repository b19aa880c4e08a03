"""Direct, row-by-row Python evaluations of what some analyses return.

They are deliberately simple and slow: a second, independent statement of
the expected result for small tables.
"""

from __future__ import annotations

import json
import re

DECLARED = ("RecordNumber", "Zipcode", "ZipCodeType", "City", "State", "LocationType", "Lat", "Long",
            "Xaxis", "Yaxis", "Zaxis", "WorldRegion", "Country", "LocationText", "Location",
            "Decommisioned")

_WS = " \t\r\n"


def _skip_ws(s: str, i: int) -> int:
    while i < len(s) and s[i] in _WS:
        i += 1
    return i


def parse_object_raw(line: str):
    """Parse one JSON object; return [(key, value, raw_text)] or None if the line is not one object."""
    dec = json.JSONDecoder()
    i = _skip_ws(line, 0)
    if i >= len(line) or line[i] != "{":
        return None
    i += 1
    out = []
    i = _skip_ws(line, i)
    if i < len(line) and line[i] == "}":
        return out if _skip_ws(line, i + 1) == len(line) else None
    try:
        while True:
            i = _skip_ws(line, i)
            key, i = dec.raw_decode(line, i)
            if not isinstance(key, str):
                return None
            i = _skip_ws(line, i)
            if i >= len(line) or line[i] != ":":
                return None
            i = _skip_ws(line, i + 1)
            value, end = dec.raw_decode(line, i)
            out.append((key, value, line[i:end]))
            i = _skip_ws(line, end)
            if i < len(line) and line[i] == ",":
                i += 1
                continue
            if i < len(line) and line[i] == "}":
                return out if _skip_ws(line, i + 1) == len(line) else None
            return None
    except (json.JSONDecodeError, ValueError):
        return None


def decode_line(line: str):
    """(fields dict, corrupt, malformed, mistyped, undeclared) for a non-blank line."""
    pairs = parse_object_raw(line)
    if pairs is None:
        return {k: None for k in DECLARED}, True, True, False, False
    fields = {k: None for k in DECLARED}
    mistyped = False
    undeclared = any(k not in DECLARED for k, _, _ in pairs)
    for key, value, raw in pairs:
        if key not in DECLARED:
            continue
        if key == "RecordNumber":
            ok = isinstance(value, int) and not isinstance(value, bool) and -2**31 <= value < 2**31
            if value is None:
                fields[key] = None
            elif ok:
                fields[key] = value
            else:
                fields[key] = None
                mistyped = True
        elif value is None:
            fields[key] = None
        elif isinstance(value, str):
            fields[key] = value
        else:
            fields[key] = raw
    return fields, mistyped, False, mistyped, undeclared


def is_blank(line: str) -> bool:
    return all(c in _WS for c in line)


def fill(pattern: str, name: str, template: str) -> str:
    m = re.fullmatch(pattern, name)
    return re.sub(r"\$(\d+)", lambda g: m.group(int(g.group(1))) or "", template)


def normalize(name: str) -> str:
    return re.sub(r"[^a-zA-Z0-9:]+", "_", name).lower()


def relabel(sample: dict, rules: list[dict]):
    """The winning rule and the labelled series of one sample, or None."""
    for r in sorted(rules, key=lambda r: r["rule_order"]):
        if sample["attribute"] == r["attribute"] and re.fullmatch(r["name_pattern"], sample["name"]):
            labels = {lab["label"]: fill(r["name_pattern"], sample["name"], lab["template"])
                      for lab in (r["labels"] or [])}
            return r, normalize(fill(r["name_pattern"], sample["name"], r["name_template"])), labels
    return None
