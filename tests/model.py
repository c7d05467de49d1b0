"""Brute-force model of the library's semantics in plain Python, for comparing results.

It reads the Parquet tables with pyarrow and recomputes each result row by row
with ``json.loads``; it shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

RESERVED = {"key", "value", "topic", "partition", "offset", "timestamp", "id", "route", "position"}


def load(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in r.items():
            if hasattr(v, "tzinfo") and v.tzinfo is not None:
                r[k] = v.replace(tzinfo=None)
    return rows


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(value):
    if value is None:
        return None
    try:
        o = json.loads(value)
    except ValueError:
        return None
    return o if isinstance(o, dict) else None


def event_time(o):
    u = o.get("unixTime")
    if isinstance(u, bool):
        return None
    if isinstance(u, int):
        return u
    if isinstance(u, str) and re.fullmatch(r"\s*[+-]?\d+\s*", u):
        return int(u)
    return None


def payloads(o):
    if isinstance(o.get("columns"), dict):
        return [(0, o["columns"])]
    if isinstance(o.get("snapshot"), list):
        return [(i, e) for i, e in enumerate(o["snapshot"]) if isinstance(e, dict)]
    return []


class Messages:
    def __init__(self, folder: str):
        self.raw = load(folder, "messages")
        self.routes = {r["route"] for r in load(folder, "routes")}
        self.by_source = {}
        for r in load(folder, "routes"):
            m = re.search(r"from\s+(\w+)", r["sql"], re.I)
            self.by_source[m.group(1)] = r["route"]
        self.distinct = {}
        for r in self.raw:
            self.distinct.setdefault((r["topic"], r["partition"], r["offset"]), r)
        self.parsed = {k: parse(r["value"]) for k, r in self.distinct.items()}
        self.routed = {
            k: o for k, o in self.parsed.items()
            if o is not None and isinstance(o.get("name"), str) and o["name"] in self.routes
        }

    def reporting(self, route=None):
        for k, o in self.routed.items():
            if route is not None and o["name"] != route:
                continue
            h, t = o.get("hostIdentifier"), event_time(o)
            if isinstance(h, str) and t is not None:
                yield k, o, h, t

    def latest(self, source):
        route = self.by_source[source]
        best = {}
        for k, o, h, t in self.reporting(route):
            ts = self.distinct[k]["timestamp"]
            order = (t, ts, k[1], k[2])
            if h not in best or order > best[h][0]:
                best[h] = (order, o)
        return {h: (v[0][0], v[1]) for h, v in best.items()}

    def runs(self, source):
        route = self.by_source[source]
        runs = defaultdict(set)
        seen = set()
        for k, o, h, t in self.reporting(route):
            seen.add((h, t))
            for pos, p in payloads(o):
                runs[(h, t)].add((k, pos, json.dumps(p, sort_keys=True)))
        out = defaultdict(list)
        for h, t in seen:
            out[(h, t)] = [json.loads(p) for _, _, p in runs.get((h, t), set())]
        return out

    def long_form(self, fill=None):
        rows = []
        for k, o in self.routed.items():
            for pos, p in payloads(o):
                for f, v in p.items():
                    if v is None:
                        continue
                    tv = text(v)
                    if fill is not None and tv == "" and isinstance(v, str):
                        tv = fill
                    rows.append((o["name"], *k, pos, f, tv))
        return rows


def kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, dict):
        return "struct"
    if isinstance(v, list):
        return "array"
    return "string"


def merged(kinds: set) -> str:
    if len(kinds) == 1:
        return next(iter(kinds))
    if kinds == {"bigint", "double"}:
        return "double"
    return "string"


# --- trips -------------------------------------------------------------------------------


class Trips:
    COLS = ["uuid", "partitionpath", "ts", "rider", "driver", "fare",
            "begin_lat", "begin_lon", "end_lat", "end_lon"]

    def __init__(self, folder: str):
        self.changes = load(folder, "trip_changes")
        commits = load(folder, "trip_commits")
        self.completed = sorted(c["commit_time"] for c in commits if c["state"] == "completed")
        done = set(self.completed)
        uniq = {}
        for r in self.changes:
            uniq.setdefault(r["change_id"], r)
        self.valid = [r for r in uniq.values()
                      if r["uuid"] is not None and r["op"] in ("upsert", "delete")
                      and r["commit_time"] in done]
        self.states = {c["commit_time"]: c["state"] for c in commits}

    @staticmethod
    def rec(r):
        return (r["partitionpath"], r["uuid"])

    def winners(self, upto=None):
        best = {}
        for r in self.valid:
            if upto is not None and r["commit_time"] > upto:
                continue
            o = (r["commit_time"], r["ts"], r["change_id"])
            k = self.rec(r)
            if k not in best or o > best[k][0]:
                best[k] = (o, r)
        return {k: v[1] for k, v in best.items()}

    def snapshot(self, upto=None):
        return {k: r for k, r in self.winners(upto).items() if r["op"] == "upsert"}

    def snapshot_rows(self, upto=None):
        return [(r["commit_time"], *[r[c] for c in self.COLS]) for r in self.snapshot(upto).values()]

    def versions(self):
        per = defaultdict(dict)
        for r in self.valid:
            k = self.rec(r)
            cur = per[k].get(r["commit_time"])
            if cur is None or (r["ts"], r["change_id"]) > (cur["ts"], cur["change_id"]):
                per[k][r["commit_time"]] = r
        return {k: [v[c] for c in sorted(v)] for k, v in per.items()}


def norm(rows, ndigits=6):
    def fix(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, ndigits)
        return v

    out = [tuple(fix(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
