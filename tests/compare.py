"""Row-set comparison between Spark results and expected results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def norm_value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", f)
    if v is None:
        return ("null",)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm_value(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return ("l", tuple(norm_value(x) for x in v))
    return ("s", str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def _sort_key(row):
    return tuple((x[0], round(x[1], 6)) if x[0] == "n" else x for x in row)


def same_rows(left: Iterable[Sequence], right: Iterable[Sequence], rel: float = 1e-9,
              abs_: float = 1e-6) -> tuple[bool, str]:
    """Compare two bags of rows, order ignored, doubles within tolerance."""
    a = sorted((tuple(norm_value(v) for v in r) for r in left), key=_sort_key)
    b = sorted((tuple(norm_value(v) for v in r) for r in right), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n  {x}\n  {y}"
    return True, ""
