"""Slow, exact, independent intersection test used to check the Spark join.

Works on Python Fractions built from the decimal text of each coordinate and
uses a parametric segment test and a winding-number containment test, so it
shares no formula with the library's orientation and even-odd tests.
"""

from __future__ import annotations

from fractions import Fraction


def _q(v: float) -> Fraction:
    return Fraction(repr(round(v, 6)))


def _segs(parts):
    out = []
    for part in parts:
        pts = [(_q(p["x"]), _q(p["y"])) for p in part]
        if len(pts) == 1:
            out.append((pts[0], pts[0]))
        for a, b in zip(pts, pts[1:]):
            out.append((a, b))
    return out


def _on_segment(p, a, b) -> bool:
    (px, py), (ax, ay), (bx, by) = p, a, b
    if (bx - ax) * (py - ay) != (by - ay) * (px - ax):
        return False
    return min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def _seg_meet(s, t) -> bool:
    (a, b), (c, d) = s, t
    if a == b:
        return _on_segment(a, c, d)
    if c == d:
        return _on_segment(c, a, b)
    rx, ry = b[0] - a[0], b[1] - a[1]
    sx, sy = d[0] - c[0], d[1] - c[1]
    den = rx * sy - ry * sx
    qpx, qpy = c[0] - a[0], c[1] - a[1]
    if den == 0:
        return any(_on_segment(p, *u) for p, u in ((c, s), (d, s), (a, t), (b, t)))
    tt = (qpx * sy - qpy * sx) / den
    uu = (qpx * ry - qpy * rx) / den
    return 0 <= tt <= 1 and 0 <= uu <= 1


def _winding(p, rings_segs) -> int:
    # Sum of winding numbers over all rings; with CCW outer rings and CW holes
    # this is nonzero exactly inside the polygon.
    px, py = p
    w = 0
    for a, b in rings_segs:
        if a[1] <= py:
            if b[1] > py and (b[0] - a[0]) * (py - a[1]) - (px - a[0]) * (b[1] - a[1]) > 0:
                w += 1
        elif b[1] <= py and (b[0] - a[0]) * (py - a[1]) - (px - a[0]) * (b[1] - a[1]) < 0:
            w -= 1
    return w


def _verts(parts):
    return [(_q(p["x"]), _q(p["y"])) for part in parts for p in part]


def intersects(a: dict | None, b: dict | None) -> bool:
    if a is None or b is None or a["srid"] is None or a["srid"] != b["srid"]:
        return False
    pa, pb = a["parts"] or [], b["parts"] or []
    if not _verts(pa) or not _verts(pb):
        return False
    sa, sb = _segs(pa), _segs(pb)
    if any(_seg_meet(s, t) for s in sa for t in sb):
        return True
    if a["kind"] == "polygon" and any(_winding(v, sa) != 0 for v in _verts(pb)):
        return True
    if b["kind"] == "polygon" and any(_winding(v, sb) != 0 for v in _verts(pa)):
        return True
    return False
