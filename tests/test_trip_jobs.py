"""Trip jobs against the brute-force model, on the sf0.01 tables and the odd tables."""

from collections import defaultdict

import pytest

from fleetlake.plans import trips
from tests.model import Trips, norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, Trips(folder)


def rows(df):
    return norm([tuple(r) for r in df.collect()])


def test_snapshot_reads(spark, case):
    folder, t = case
    assert rows(trips.snapshot_read(spark, folder)) == norm(t.snapshot_rows())
    assert rows(trips.time_travel_read(spark, folder)) == norm(t.snapshot_rows("20240308000000"))
    inc = [r for r in t.snapshot_rows() if r[0] > "20240311000000"]
    assert rows(trips.incremental_read(spark, folder)) == norm(inc)


def test_fare_queries(spark, case):
    folder, t = case
    snap = t.snapshot()
    want = [(r["uuid"], r["partitionpath"], r["fare"], r["begin_lon"], r["begin_lat"], r["ts"])
            for r in snap.values() if r["fare"] is not None and r["fare"] > 20.0]
    assert rows(trips.trip_snapshot_fare_query(spark, folder)) == norm(want)
    commits = sorted({r["commit_time"] for r in snap.values()})
    b = commits[-2] if len(commits) >= 2 else "00000000000000"
    inc = [(r["commit_time"], r["uuid"], r["partitionpath"], r["fare"], r["begin_lon"], r["begin_lat"], r["ts"])
           for r in snap.values() if r["commit_time"] > b and r["fare"] is not None and r["fare"] > 20.0]
    assert rows(trips.trip_incremental_fare_query(spark, folder)) == norm(inc)
    assert rows(trips.previous_commit(spark, folder)) == [(b,)]
    assert rows(trips.commit_history(spark, folder)) == norm(list(enumerate(commits[:50], 1)))


def test_audits(spark, case):
    folder, t = case
    vers = t.versions()
    tags, history, stale = [], [], []
    deltas = defaultdict(int)
    for k, vs in vers.items():
        prev = None
        for i, v in enumerate(vs, 1):
            live = prev is not None and prev["op"] == "upsert"
            if v["op"] == "upsert":
                kind = "update" if live else "insert"
            else:
                kind = "delete" if live else "noop"
            tags.append((v["commit_time"], v["uuid"], v["partitionpath"], kind))
            history.append((v["uuid"], v["partitionpath"], v["commit_time"], i, v["op"], v["ts"], v["fare"]))
            if v["op"] == "upsert" and prev is not None and prev["op"] == "upsert" and v["ts"] < prev["ts"]:
                stale.append((v["uuid"], v["partitionpath"], v["commit_time"], v["ts"], prev["ts"]))
            deltas[v["commit_time"]] += int(v["op"] == "upsert") - int(live)
            prev = v
    assert rows(trips.tag_changes(spark, folder)) == norm(tags)
    assert rows(trips.record_version_history(spark, folder)) == norm(history)
    assert rows(trips.stale_update_report(spark, folder)) == norm(stale)
    running, live_rows = 0, []
    for c in t.completed:
        running += deltas.get(c, 0)
        live_rows.append((c, running))
    assert rows(trips.live_record_history(spark, folder)) == norm(live_rows)
    assert all(n == len(t.snapshot(c)) for c, n in live_rows[-3:])


def test_diff_and_deletes(spark, case):
    folder, t = case
    a, b = t.winners("20240308000000"), t.winners("20240314000000")
    la = {k: r for k, r in a.items() if r["op"] == "upsert"}
    lb = {k: r for k, r in b.items() if r["op"] == "upsert"}
    want = []
    for k in set(la) | set(lb):
        if k not in la:
            want.append((k[1], k[0], "added"))
        elif k not in lb:
            want.append((k[1], k[0], "removed"))
        elif la[k]["change_id"] != lb[k]["change_id"]:
            want.append((k[1], k[0], "changed"))
    assert rows(trips.snapshot_diff(spark, folder)) == norm(want)
    dels = [(r["uuid"], r["partitionpath"], r["commit_time"]) for r in t.winners().values() if r["op"] == "delete"]
    assert rows(trips.delete_by_key(spark, folder)) == norm(dels)


def test_uncommitted(spark, case):
    folder, t = case
    done = set(t.completed)
    seen = {}
    for r in t.changes:
        if r["commit_time"] not in done:
            seen.setdefault(r["change_id"], (r["change_id"], r["commit_time"], t.states.get(r["commit_time"]), r["uuid"]))
    assert rows(trips.uncommitted_changes(spark, folder)) == norm(list(seen.values()))


def test_stored_tables_equal_snapshot(spark, case):
    folder, t = case
    want = norm(t.snapshot_rows())
    assert rows(trips.trip_table_build_mor(spark, folder)) == want
    assert rows(trips.compact(spark, folder)) == want
    assert rows(trips.snapshot_export_external(spark, folder)) == want
    assert rows(trips.partitioned_write(spark, folder)) == want
    assert rows(trips.sized_write(spark, folder)) == want


def test_maintenance_keeps_reads(spark, case):
    folder, t = case
    want = [(c, len(t.snapshot(c))) for c in t.completed[-4:]]
    assert rows(trips.table_maintenance_job(spark, folder)) == norm(want)
    h = t.completed[-4]
    kept = [r for r in t.valid if r["commit_time"] > h]
    per = {}
    for r in t.valid:
        if r["commit_time"] <= h:
            k = t.rec(r)
            o = (r["commit_time"], r["ts"], r["change_id"])
            if k not in per or o > per[k][0]:
                per[k] = (o, r)
    kept += [v[1] for v in per.values() if v[1]["op"] == "upsert"]
    want_k = [(r["change_id"], r["commit_time"], r["op"], r["uuid"], r["partitionpath"]) for r in kept]
    assert rows(trips.retain_commits(spark, folder)) == norm(want_k)


def test_key_requests(spark, case):
    folder, t = case
    import pyarrow.parquet as pq
    req = pq.read_table(f"{folder}/key_requests.parquet").to_pylist()
    snap = t.snapshot()
    norm_u = lambda u: u.strip().lower()
    looks = [(q["request_id"], r["uuid"], r["partitionpath"], r["ts"], r["fare"], r["commit_time"])
             for q in req if q["kind"] == "lookup" for r in snap.values() if r["uuid"] == norm_u(q["uuid"])]
    assert rows(trips.lookup_requested_keys(spark, folder)) == norm(looks)
    keys = {norm_u(q["uuid"]) for q in req}
    want = [x for x in t.snapshot_rows() if x[1] in keys]
    assert rows(trips.key_lookup(spark, folder)) == norm(want)
    erased = {norm_u(q["uuid"]) for q in req if q["kind"] == "erase"}
    hist = [(r["change_id"], r["commit_time"], r["op"], r["uuid"], r["partitionpath"])
            for r in t.valid if r["uuid"] not in erased]
    assert rows(trips.erase_requested_keys(spark, folder)) == norm(hist)


def test_repair_moved_records(spark, case):
    folder, t = case
    by_key = defaultdict(list)
    for r in t.snapshot().values():
        by_key[r["uuid"]].append(r)
    want = []
    for found in by_key.values():
        found.sort(key=lambda r: (r["commit_time"], r["ts"], r["change_id"]))
        want += [(r["uuid"], r["partitionpath"], r["commit_time"], found[-1]["partitionpath"]) for r in found[:-1]]
    assert rows(trips.repair_moved_records(spark, folder)) == norm(want)
