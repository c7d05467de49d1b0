"""Corrections of the trips table and audits of hosts against brute-force versions."""

import re
from collections import defaultdict
from functools import cmp_to_key

import pytest
from pyspark.sql import functions as F

from fleetlake.config import read_table, run_folder
from fleetlake.functions.versions import version_key
from fleetlake.operators.changes import valid_changes
from fleetlake.plans import host_audit, trip_corrections
from fleetlake.plans.trips import upsert_all
from fleetlake.streaming import first_seen
from tests.model import Messages, Trips, norm, payloads, text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return norm([tuple(r) for r in df.collect()])


def test_fare_restatement(spark, folder):
    t = Trips(folder)
    then, now = t.snapshot(trip_corrections.STATEMENT_AT), t.snapshot()
    total = defaultdict(lambda: [0, 0.0, 0, 0.0])
    for key, r in then.items():
        for at, row in ((0, r), (2, now.get(key))):
            if row:
                total[row["driver"]][at] += 1
                total[row["driver"]][at + 1] += row["fare"] or 0.0
    assert rows(trip_corrections.driver_fare_restatement(spark, folder)) == norm([(d, *v) for d, v in total.items()])


def test_undone_commits(spark, folder):
    t = Trips(folder)
    undone = [t.completed[-p] for p in (4, 8) if p <= len(t.completed)]
    winners = t.winners()
    t.valid = [r for r in t.valid if r["commit_time"] not in undone]
    restored, want = t.winners(), []
    for key, r in winners.items():
        other = restored.get(key)
        live = other is not None and other["op"] == "upsert"
        if r["commit_time"] in undone and (live or r["op"] == "upsert"):
            want.append((r["uuid"], r["partitionpath"], "restore" if live else "remove",
                         other["change_id"] if live else None, other["commit_time"] if live else None))
    assert want
    assert rows(trip_corrections.undo_faulty_commits(spark, folder)) == norm(want)

    changes, commits = read_table(spark, folder, "trip_changes"), read_table(spark, folder, "trip_commits")
    run = run_folder(spark, "test-undo")
    table = upsert_all(changes, commits, f"{run}/trips")
    before = {c: rows(table.snapshot(c).select(*Trips.COLS)) for c in (undone[0], t.completed[-1])}
    trip_corrections.undo_commits(table, valid_changes(changes, commits), undone, f"{run}/corrections")
    assert rows(table.snapshot().select(*Trips.COLS)) == norm([r[1:] for r in t.snapshot_rows()])
    assert {c: rows(table.snapshot(c).select(*Trips.COLS)) for c in before} == before


def test_config_changes(spark, folder):
    m, found, want = Messages(folder), defaultdict(dict), []
    for source in ("system_info", "os_version"):
        for k, o, host, at in m.reporting(m.by_source[source]):
            for pos, p in payloads(o):
                order = (m.distinct[k]["timestamp"], k[1], k[2], pos)
                reports = found[o["name"], host, text(p.get("uuid"))]
                if at not in reports or order > reports[at][0]:
                    reports[at] = (order, {f: text(v) for f, v in p.items()})
    for machine, reports in found.items():
        times = sorted(reports)
        for a, b in zip(times, times[1:]):
            old, new = reports[a][1], reports[b][1]
            want += [(*machine, b, f, old.get(f), new.get(f)) for f in {*old, *new} if old.get(f) != new.get(f)]
    assert want
    assert rows(host_audit.machine_config_changes(spark, folder)) == norm(want)


def debian_order(a: str, b: str) -> int:
    """Debian's comparison of two versions, character by character."""
    def weight(c):
        return -1 if c == "~" else ord(c) if c.isalpha() else ord(c) + 256

    def compare(x, y):
        while x or y:
            (p, x), (q, y) = (re.fullmatch(r"([^0-9]*)(.*)", s).groups() for s in (x, y))
            for i in range(max(len(p), len(q))):
                d = (weight(p[i]) if i < len(p) else 0) - (weight(q[i]) if i < len(q) else 0)
                if d:
                    return d
            (p, x), (q, y) = (re.fullmatch(r"([0-9]*)(.*)", s).groups() for s in (x, y))
            if int(p or 0) != int(q or 0):
                return int(p or 0) - int(q or 0)
        return 0

    def parts(v):
        epoch, _, rest = v.rpartition(":")
        upstream, dash, revision = rest.rpartition("-")
        return (int(epoch or 0), upstream, revision) if dash else (int(epoch or 0), rest, "")

    (e, u, r), (f, v, s) = parts(a), parts(b)
    return e - f or compare(u, v) or compare(r, s)


def test_version_keys(spark):
    versions = ["1.0", "1.00", "1.0-0", "1.0-", "1.0-1", "1.0-1~rc1", "1.0~rc1", "1.0~~", "1.0~", "1.0a", "1.0a0", "1.0+b1", "1.0.1",
                "1.0-rc1-2", "1.0-ubuntu1", "1:0.1", "01:0.1", "0:1.0", "10.0", "9.0", "9", "9.", "9.a", "9.~", "12345678901234567890", "1.0-z", "1.0Z"]
    df = spark.createDataFrame([(v,) for v in versions], "v string").select("v", version_key(F.col("v")).alias("k"))
    key = dict(map(tuple, df.collect()))
    sign = lambda n: (n > 0) - (n < 0)
    wrong = [(a, b) for a in versions for b in versions if sign(debian_order(a, b)) != (key[a] > key[b]) - (key[a] < key[b])]
    assert not wrong
    none = spark.createDataFrame([(v,) for v in ("", "a1", "1 0", "1:", "1:2:3", "1_0", "1.0\n", None)], "v string")
    assert {r[0] for r in none.select(version_key(F.col("v"))).collect()} == {None}


def package_reports(m):
    for _, o, host, at in m.reporting(m.by_source["deb_packages"]):
        yield host, at, [tuple(text(p.get(f)) for f in ("name", "arch", "version")) for _, p in payloads(o)]


def test_outdated_packages(spark, folder):
    m = Messages(folder)
    newest_run, first, current = {}, {}, set()
    for host, at, found in package_reports(m):
        newest_run[host] = max(at, newest_run.get(host, at))
        for p in found:
            first[p] = min(at, first.get(p, at))
    for host, at, found in package_reports(m):
        if at == newest_run[host]:
            current |= {(host, *p) for p in found if re.fullmatch(r"([0-9]+:)?[0-9][A-Za-z0-9.+~-]*", p[2] or "")}
    newest = {}
    rank = cmp_to_key(debian_order)
    for _, name, arch, v in current:
        best = newest.get((name, arch))
        if best is None or (rank(v), v) > (rank(best), best):
            newest[name, arch] = v
    want = [(h, n, a, v, newest[n, a], first[n, a, newest[n, a]]) for h, n, a, v in current if debian_order(v, newest[n, a]) < 0]
    assert rows(host_audit.outdated_packages(spark, folder)) == norm(want)


def test_first_sightings(spark, folder):
    first = {}
    for host, at, found in package_reports(Messages(folder)):
        for p in found:
            first[p] = min((at, host), first.get(p, (at, host)))
    assert rows(first_seen.stream_package_first_seen(spark, folder)) == norm([(*p, *s) for p, s in first.items()])
