"""Order-insensitive comparison of Spark results with DuckDB results.

Rows are compared as multisets.  Doubles compare with a small tolerance,
strings holding a JSON object or array compare as JSON, and nested values
(structs, arrays, maps) compare element by element in their own order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

from pyspark.sql import Row


def _json_or_text(s: str):
    t = s.lstrip()
    if t[:1] in "{[":
        try:
            return ("json", json.dumps(json.loads(s), sort_keys=True))
        except ValueError:
            pass
    return s


def norm(v):
    """A comparable, hashable form of one value from either engine."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, str):
        return _json_or_text(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _coarse(v):
    """Sort key: floats rounded so that near-equal rows sort together."""
    if isinstance(v, float):
        return ("f", round(v, 3) if math.isfinite(v) else str(v))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    if v is None:
        return ("n",)
    return (type(v).__name__, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(got, want, limit: int = 5) -> list[str]:
    """Differences between two row lists as readable lines; empty when equal."""
    g = sorted((norm(r) for r in got), key=_coarse)
    w = sorted((norm(r) for r in want), key=_coarse)
    out = []
    if len(g) != len(w):
        out.append(f"row count {len(g)} != {len(w)}")
    gi = wi = 0
    while gi < len(g) and wi < len(w) and len(out) < limit:
        if _close(g[gi], w[wi]):
            gi += 1
            wi += 1
            continue
        if _coarse(g[gi]) <= _coarse(w[wi]):
            out.append(f"only in spark: {g[gi]}")
            gi += 1
        else:
            out.append(f"only in sql:   {w[wi]}")
            wi += 1
    for r in g[gi:gi + max(0, limit - len(out))]:
        out.append(f"only in spark: {r}")
    for r in w[wi:wi + max(0, limit - len(out))]:
        out.append(f"only in sql:   {r}")
    return out
