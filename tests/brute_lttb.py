"""A plain, one-series-at-a-time LTTB used to check the distributed implementation."""

from __future__ import annotations

import math


def lttb_points(points: list[tuple[float, float]], threshold: int, compat: bool = False) -> list[tuple[float, float]]:
    pts = sorted(points)
    n = len(pts)
    if threshold <= 2:
        raise ValueError("threshold")
    if n <= threshold:
        if compat:
            raise ValueError("short series")
        return pts
    o = 0 if compat else 1
    w = (n - 2) / (threshold - 2)
    def at(p: int) -> tuple[float, float]:
        return pts[p - 1]

    out = [at(1)]
    ax, ay = at(1)
    for i in range(threshold - 2):
        c_lo = math.floor((i + 1) * w) + 1 + o
        c_hi = min(math.floor((i + 2) * w) + o, n - 1 + o)
        sx = sy = 0.0
        for p in range(c_lo, c_hi + 1):
            sx += at(p)[0]
            sy += at(p)[1]
        cnt = c_hi - c_lo + 1
        cx, cy = sx / cnt, sy / cnt
        best, best_area = None, -1.0
        for p in range(math.floor(i * w) + 1 + o, math.floor((i + 1) * w) + o + 1):
            px, py = at(p)
            area = abs((ax - cx) * (py - ay) - (ax - px) * (cy - ay))
            if area > best_area:
                best, best_area = (px, py), area
        out.append(best)
        ax, ay = best
    out.append(at(n))
    return out
