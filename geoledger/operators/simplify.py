"""Douglas-Peucker ring simplification, vectorised with NumPy inside Arrow batches.

The recursion of Douglas-Peucker has no natural expression in Spark SQL, so
this is the one geometry step that runs in Python workers.  It is a
``mapInPandas`` step over the flattened coordinate arrays of each geometry (see
:func:`geoledger.functions.geometry.flat_coordinates`); Spark partitions and
batches the rows, and every row is independent.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd

from geoledger.session import ship_with_tasks


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    ll = dx * dx + dy * dy
    if ll == 0:
        return np.hypot(px - ax, py - ay)
    t = np.clip(((px - ax) * dx + (py - ay) * dy) / ll, 0.0, 1.0)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def simplify_ring(xs: np.ndarray, ys: np.ndarray, tolerance: float) -> np.ndarray:
    """Indices of the vertices Douglas-Peucker keeps: both ends, then recursively the farthest
    vertex from the chord while its distance exceeds ``tolerance``."""
    n = len(xs)
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[n - 1] = True
    stack = [(0, n - 1)]
    while stack:
        i, j = stack.pop()
        if j <= i + 1:
            continue
        d = _seg_dist(xs[i + 1:j], ys[i + 1:j], xs[i], ys[i], xs[j], ys[j])
        k = int(np.argmax(d))
        if d[k] > tolerance:
            m = i + 1 + k
            keep[m] = True
            stack.append((i, m))
            stack.append((m, j))
    return np.flatnonzero(keep)


def _fmt(v: float) -> str:
    return repr(float(v))


def simplified_wkt(xs, ys, ring_len, ring_part, multi: bool, tolerance: float):
    """WKT of the simplified geometry, or None when no polygon survives."""
    x0, y0 = float(xs[0]), float(ys[0])
    lx, ly = np.asarray(xs, dtype=float) - x0, np.asarray(ys, dtype=float) - y0
    parts: dict[int, list[str]] = {}
    dropped_shell: set[int] = set()
    start = 0
    for length, part in zip(ring_len, ring_part):
        part = int(part)
        rx, ry = lx[start:start + length], ly[start:start + length]
        is_shell = part not in parts and part not in dropped_shell
        start += length
        if part in dropped_shell:
            continue
        idx = simplify_ring(rx, ry, tolerance)
        if len(idx) < 4:
            if is_shell:
                dropped_shell.add(part)
            continue
        text = "(" + ",".join(f"{_fmt(rx[i] + x0)} {_fmt(ry[i] + y0)}" for i in idx) + ")"
        parts.setdefault(part, []).append(text)
    polys = ["(" + ",".join(rings) + ")" for _, rings in sorted(parts.items())]
    if not polys:
        return None
    if multi:
        return "MULTIPOLYGON(" + ",".join(polys) + ")"
    return "POLYGON" + polys[0]


def simplify_frame(df, key: str, tolerance: float):
    """Simplify every row of ``df`` (``key``, ``coords`` struct, ``kind``) into ``key, wkt``.

    Runs as ``mapInPandas``: each Arrow batch of a partition is simplified in
    one Python call, with no per-row round trip to the JVM.
    """
    ship_with_tasks(sys.modules[__name__])
    tol = float(tolerance)
    key_type = df.schema[key].dataType.simpleString()

    def run(batches):
        for b in batches:
            c = b["coords"]
            out = []
            for coords, kk in zip(c, b["kind"]):
                if coords is None or coords["xs"] is None or len(coords["xs"]) == 0:
                    out.append(None)
                    continue
                out.append(simplified_wkt(coords["xs"], coords["ys"], coords["ring_len"],
                                          coords["ring_part"], kk == "MULTIPOLYGON", tol))
            yield pd.DataFrame({key: b[key], "wkt": pd.Series(out, dtype=object)})

    return df.select(key, "coords", "kind").mapInPandas(run, f"{key} {key_type}, wkt string")
