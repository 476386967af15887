"""A slow, single-process model of the refresh rules, written directly from
their statements in plain Python, to check the Spark jobs on small tables.

Pairs come from a brute-force loop over every buffer and feature with the
exact-fraction test of ``brute_geometry``; nothing here shares code with the
library.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq

import brute_geometry as bg

AS_OF = datetime(2026, 7, 1)
CUTOFF = datetime(2021, 7, 1)


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def rt(v):
    return None if v is None else v.rstrip(" ")


def relabel(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        r = dict(r)
        if r["shape"] is not None:
            r["shape"] = dict(r["shape"], srid=2913)
        out.append(r)
    return out


def _box(s):
    if s is None or not s["parts"] or not any(s["parts"]):
        return None
    xs = [p["x"] for part in s["parts"] for p in part]
    ys = [p["y"] for part in s["parts"] for p in part]
    return min(xs), min(ys), max(xs), max(ys)


def pairs(zones: list[dict], features: list[dict]) -> list[tuple[dict, dict]]:
    """Every (zone, feature) whose shapes intersect, duplicates kept."""
    fb = [(f, _box(f["shape"])) for f in features]
    out = []
    for z in zones:
        zb = _box(z["shape"])
        if zb is None:
            continue
        for f, b in fb:
            if b is None or b[0] > zb[2] or b[2] < zb[0] or b[1] > zb[3] or b[3] < zb[1]:
                continue
            if bg.intersects(z["shape"], f["shape"]):
                out.append((z, f))
    return out


def pooled(zones: list[dict], per_id: dict, col: str, default=None) -> dict[int, object]:
    """objectid -> value: the id's pooled value, or the old value for NULL ids."""
    out = {}
    for z in zones:
        pid = z["project_id"]
        out[z["objectid"]] = z[col] if pid is None else per_id.get(pid, default)
    return out


def count_stage(zones, features, col):
    per = defaultdict(int)
    for z, _ in pairs(zones, features):
        if z["project_id"] is not None:
            per[z["project_id"]] += 1
    return pooled(zones, per, col, 0)


def sani_inspection_summary(zones, inspections):
    san = relabel([r for r in inspections if rt(r["network"]) == "Sanitary"])
    ps = pairs(zones, san)
    met = defaultdict(int)
    for z, _ in ps:
        met[z["objectid"]] += 1
    acc = {}
    for z in zones:
        pid = z["project_id"]
        if pid is None:
            continue
        a = acc.setdefault(pid, {"max": None, "stale": 0, "ii": 0, "defect": 0})
        if met[z["objectid"]] == 0:
            a["stale"] += 1
    for z, f in ps:
        pid = z["project_id"]
        if pid is None:
            continue
        a = acc[pid]
        if f["rating"] is not None and (a["max"] is None or f["rating"] > a["max"]):
            a["max"] = f["rating"]
        d = f["inspection_date"]
        if d is None or d < CUTOFF:
            a["stale"] += 1
        a["ii"] += f["infiltration_count"] or 0
        a["defect"] += f["structural_count"] or 0
    out = {}
    for z in zones:
        pid = z["project_id"]
        if pid is None:
            out[z["objectid"]] = (z["sani_max_rating"], z["sani_stale_count"], z["sani_ii_count"], z["sani_defect_count"])
        else:
            a = acc[pid]
            out[z["objectid"]] = (a["max"] or "0000", a["stale"], a["ii"], a["defect"])
    return out


def work_request_counts(zones, requests, named_only=False):
    recent = relabel([r for r in requests if r["request_date"] is not None and r["request_date"] > CUTOFF])
    groups = defaultdict(lambda: defaultdict(int))
    for z, f in pairs(zones, recent):
        if z["project_id"] is not None:
            groups[z["project_id"]][rt(f["line_of_business"])] += 1
    out = {}
    for z in zones:
        g = groups.get(z["project_id"], {}) if z["project_id"] is not None else {}

        def pick(name):
            if name in g:
                return g[name]
            if not named_only and None in g:
                return g[None]
            return 0

        out[z["objectid"]] = (pick("Sanitary"), pick("Storm"))
    return out


def primary_attributes(zones, lines):
    """The default ranking: most summary rows, longest single summary row."""
    import math

    def length(s):
        if s is None:
            return None
        total = 0.0
        for part in s["parts"] or []:
            for a, b in zip(part, part[1:]):
                total += math.hypot(b["x"] - a["x"], b["y"] - a["y"])
        return total

    groups = defaultdict(lambda: [0, 0.0])
    for z, f in pairs(zones, lines):
        if z["project_id"] is None:
            continue
        k = (z["project_id"], rt(f["maintainer"]), rt(f["material"]))
        groups[k][0] += 1
        groups[k][1] += length(f["shape"])
    ids = {z["project_id"] for z in zones if z["project_id"] is not None}
    have = {k[0] for k in groups}
    for pid in ids - have:
        groups[(pid, None, None)] = [0, 0.0]

    def label(v, default):
        return default if v is None or v == "" else v

    best_m, best_t = {}, {}
    per_label = defaultdict(int)
    for (pid, m, t), (n, ln) in groups.items():
        per_label[(pid, label(m, "Unknown"))] += 1
    for (pid, lab), n in per_label.items():
        cur = best_m.get(pid)
        if cur is None or (-n, lab) < (-cur[0], cur[1]):
            best_m[pid] = (n, lab)
    for (pid, m, t), (n, ln) in groups.items():
        lab = label(t, "UNK")
        key = (-round(ln, 3), lab)
        cur = best_t.get(pid)
        if cur is None or key < cur:
            best_t[pid] = key
    out = {}
    for z in zones:
        pid = z["project_id"]
        if pid is None:
            out[z["objectid"]] = (z["sani_primary_maintainer"], z["sani_primary_material"])
        else:
            out[z["objectid"]] = (best_m[pid][1], best_t[pid][1])
    return out


def has_flag(zones, features, qualifies, old_col):
    q = [f for f in features if qualifies(f)]
    if not q:
        return {z["objectid"]: z[old_col] for z in zones}
    hit = {z["objectid"] for z, _ in pairs(zones, q)}
    return {z["objectid"]: ("Yes" if z["objectid"] in hit else "No") for z in zones}


def sync_county(zones, county):
    chosen = {}
    for r in county:
        pid = r["project_id"]
        key = (
            -(r["modified_at"].timestamp()) if r["modified_at"] is not None else float("inf"),
            r["project_name"] is not None,
            r["project_name"] or "",
        )
        if pid not in chosen or key < chosen[pid][0]:
            chosen[pid] = (key, r)
    out = {}
    for z in zones:
        row = chosen.get(z["project_id"]) if z["project_id"] is not None else None
        if row is not None and rt(z["project_type"]) == "County Road":
            r = row[1]
            out[z["objectid"]] = (r["project_name"], r["design_start"], r["construction_start"])
        else:
            out[z["objectid"]] = (z["project_name"], z["design_start"], z["construction_start"])
    return out
