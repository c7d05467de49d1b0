"""Stream and storage jobs against the brute-force model, on the sf0.01 tables."""

from collections import defaultdict

import pytest

from fleetlake.plans import messages, trips
from fleetlake.streaming import jobs
from tests.model import Messages, Trips, norm, payloads, text


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def m(folder):
    return Messages(folder)


@pytest.fixture(scope="module")
def t(folder):
    return Trips(folder)


def rows(df):
    return norm([tuple(r) for r in df.collect()])


def test_ingest_tables_read_back_in_long_form(spark, folder, m):
    want = norm(m.long_form())
    assert rows(jobs.route_ingest_stream(spark, folder)) == want
    assert rows(jobs.shared_table_ingest_stream(spark, folder)) == want
    assert rows(jobs.route_backfill_batch(spark, folder)) == want


def test_stream_records(spark, folder, m):
    assert jobs.stream_source(spark, folder).count() == len(m.raw)
    got = rows(jobs.stream_dedupe(spark, folder).select("topic", "partition", "offset"))
    assert got == norm(list(m.distinct))
    assert rows(jobs.batch_count(spark, folder)) == [(len(m.raw), len(m.distinct))]


def test_stream_route_counts(spark, folder, m):
    per = defaultdict(lambda: [0, 0])
    for o in m.routed.values():
        per[o["name"]][0] += 1
        per[o["name"]][1] += len(payloads(o))
    assert rows(jobs.stream_route_counts(spark, folder)) == norm([(r, *v) for r, v in per.items()])


def test_stream_host_latest_state(spark, folder, m):
    best = {}
    for k, o, h, ev in m.reporting():
        order = (ev, m.distinct[k]["timestamp"], k[1], k[2])
        key = (o["name"], h)
        if key not in best or order > best[key][0]:
            best[key] = (order, (o["name"], h, ev, *k))
    assert rows(jobs.stream_host_latest_state(spark, folder)) == norm([v[1] for v in best.values()])


def test_sinks_count_payload_rows(spark, folder, m):
    per = defaultdict(set)
    fields = defaultdict(set)
    msgs = defaultdict(set)
    for k, o in m.routed.items():
        for pos, p in payloads(o):
            per[o["name"]].add((*k, pos))
            msgs[o["name"]].add(k)
            fields[o["name"]] |= {f for f, v in p.items() if v is not None}
    assert rows(jobs.fanout_sink(spark, folder)) == norm([(r, r, len(v)) for r, v in per.items()])
    assert rows(jobs.shared_sink(spark, folder)) == norm([(r, len(v), len(fields[r])) for r, v in per.items()])


def test_envelope_text_jobs(spark, folder, m):
    first = [(o["name"], *k, 0, f, text(v)) for k, o in m.routed.items()
             for pos, p in payloads(o)[:1] if pos == 0 for f, v in p.items() if v is not None]
    assert rows(messages.first_payload(spark, folder)) == norm(first)
    look = [(*k, text(o.get("name")), text(o.get("hostIdentifier")), text(o.get("unixTime")))
            for k, o in m.parsed.items() if o is not None]
    assert rows(messages.json_to_map(spark, folder)) == norm(look)


def test_trip_audits_and_copies(spark, folder, t):
    snap = t.snapshot()
    tot = defaultdict(lambda: [0, None])
    for r in snap.values():
        a = tot[r["partitionpath"]]
        a[0] += 1
        if r["fare"] is not None:
            a[1] = (a[1] or 0.0) + r["fare"]
    assert rows(trips.incremental_partition_totals(spark, folder)) == norm([(p, *a) for p, a in tot.items()])
    uniq = {}
    for r in t.changes:
        uniq.setdefault(r["change_id"], r)
    first = min(r["commit_time"] for r in uniq.values())
    best = {}
    for r in uniq.values():
        if r["commit_time"] == first and r["uuid"] is not None:
            k = t.rec(r)
            if k not in best or (r["ts"], r["change_id"]) > (best[k]["ts"], best[k]["change_id"]):
                best[k] = r
    want = [(r["commit_time"], *[r[c] for c in Trips.COLS]) for r in best.values() if r["op"] != "delete"]
    assert rows(trips.table_overwrite(spark, folder)) == norm(want)
    assert rows(trips.trip_table_build_cow(spark, folder)) == norm(t.snapshot_rows())
