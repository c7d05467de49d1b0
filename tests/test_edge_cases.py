"""Hand-written inputs for the corner cases of routing, payloads and keyed tables.

All messages and trips below are made up for the tests.
"""

import datetime
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import changes as ch
from fleetlake.operators.keyed_table import HorizonError, KeyedTable
from fleetlake.operators.routing import routed_messages
from fleetlake.plans import messages as mp

T0 = datetime.datetime(2024, 3, 5, 12, 0, 0)


def topic(spark, values, offset0=3_000_000_000):
    rows = [(f"h{i % 2}", v, "t", i % 3, offset0 + i, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    )


def env(name, payload=None, snapshot=None, host="h1", t=1709640000):
    o = {"name": name, "hostIdentifier": host, "unixTime": t}
    if payload is not None:
        o["columns"] = payload
    if snapshot is not None:
        o["snapshot"] = snapshot
    return json.dumps(o, separators=(",", ":"))


@pytest.fixture
def routes(spark):
    return spark.createDataFrame([("q1",), ("q2",)], "route string")


def test_exact_route_match(spark, routes):
    msgs = topic(spark, [env("q1", {"a": "1"}), env("q10", {"a": "2"}), env("Q1", {"a": "3"}),
                         env("q2", {"note": "mentions q1"}), "hello world", None, ""])
    got = {(r["offset"], r["route"]) for r in mp.routed(msgs, routes).collect()}
    assert got == {(3_000_000_000, "q1"), (3_000_000_003, "q2")}


def test_both_envelopes_nested_and_braces(spark, routes):
    msgs = topic(spark, [
        env("q1", {"x": {"deep": [1, 2]}, "s": "a}b{c", "q": 'say "hi"', "e": "", "n": 5}),
        env("q2", snapshot=[{"a": "1"}, {"a": "2", "b": "z"}, {"a": "3"}]),
        env("q2", snapshot=[]),
    ])
    lf = {(r["offset"], r["position"], r["field"]): r["value"]
          for r in mp.payload_long_form(msgs, routes).collect()}
    base = 3_000_000_000
    assert lf[(base, 0, "x")] == '{"deep":[1,2]}'
    assert lf[(base, 0, "s")] == "a}b{c"
    assert lf[(base, 0, "q")] == 'say "hi"'
    assert lf[(base, 0, "e")] == "" and lf[(base, 0, "n")] == "5"
    assert {(o, p) for o, p, f in lf if o == base + 1} == {(base + 1, 0), (base + 1, 1), (base + 1, 2)}
    assert not any(o == base + 2 for o, _, _ in lf)
    filled = {r["field"]: r["value"] for r in mp.payload_long_form(msgs, routes, fill="temp").collect()
              if r["offset"] == base}
    assert filled["e"] == "temp" and filled["q"] == 'say "hi"'


def test_offsets_stay_64_bit_and_same_timestamp_kept(spark, routes):
    msgs = topic(spark, [env("q1", {"a": "1"}), env("q1", {"a": "1"})])
    ids = sorted(r["offset"] for r in mp.payload_ids(msgs, routes).collect())
    assert ids == [3_000_000_000, 3_000_000_001]


def test_reserved_names_do_not_replace_transport(spark, routes):
    msgs = topic(spark, [env("q1", {"timestamp": "payload-time", "Value": "v", "id": "7"})])
    row = mp.colliding_fields(msgs, routes).collect()[0]
    assert row["timestamp"] == T0 and row["payload_timestamp"] == "payload-time"


def test_quarantine_reasons(spark, routes):
    msgs = topic(spark, [None, "  ", "hello world", '{"name":"q1","columns":{"a":', '{"name":5}',
                         env("nope", {"a": "1"}), env("q1"), env("q2", snapshot=[]), env("q1", {"a": "1"})])
    got = [r["reason"] for r in mp.rejection_reason(msgs, routes).orderBy("offset").collect()]
    assert got == ["null_value", "empty", "not_json", "not_json", "no_name", "unknown_route",
                   "no_payload", "no_payload", None]


def trips_df(spark, rows):
    return spark.createDataFrame(rows, "commit_time string, op string, change_id bigint, uuid string, "
                                       "partitionpath string, ts bigint, rider string, driver string, "
                                       "fare double, begin_lat double, begin_lon double, end_lat double, "
                                       "end_lon double")


def trip(c, op, cid, u, p, ts, fare=10.0):
    return (c, op, cid, u, p, ts, "r", "d", fare, 1.0, 2.0, 3.0, 4.0)


HISTORY = [
    trip("20240101000000", "upsert", 1, "a", "x", 5, 30.0),
    trip("20240101000000", "upsert", 2, "b", "x", 5),
    trip("20240101000000", "upsert", 3, "c", "y", 5),
    trip("20240102000000", "upsert", 4, "a", "x", 1, 10.0),
    trip("20240102000000", "upsert", 5, "a", "z", 9),
    trip("20240102000000", "delete", 6, "c", "y", 9),
    trip("20240103000000", "upsert", 7, "c", "y", 9),
    trip("20240104000000", "delete", 8, "b", "x", 9),
    trip("20240105000000", "upsert", 9, "d", "y", 9),
]


def build(spark, mode, root):
    t = KeyedTable(spark, root, ch.TRIPS, mode)
    df = trips_df(spark, HISTORY)
    for c in sorted({h[0] for h in HISTORY}):
        t.upsert(ch.precombine(df.where(F.col("commit_time") == c)).drop("commit_time"), c)
    return t


def snap(df):
    return sorted((r["partitionpath"], r["uuid"], r["_commit_time"], r["fare"]) for r in df.collect())


def test_cow_equals_mor_at_every_instant(spark):
    cow = build(spark, "cow", tempfile.mkdtemp(dir="/tmp"))
    mor = build(spark, "mor", tempfile.mkdtemp(dir="/tmp"))
    logic = trips_df(spark, HISTORY)
    for c in cow.commits():
        want = snap(ch.as_of(logic, c))
        assert snap(cow.snapshot(c)) == want == snap(mor.snapshot(c))
    final = snap(cow.snapshot())
    # Updated from 30 to 10: the old version never reappears; a moved key is a second record;
    # the re-inserted key returns; the deleted partition stays empty.
    assert ("x", "a", "20240102000000", 10.0) in final and ("z", "a", "20240102000000", 10.0) in final
    assert ("y", "c", "20240103000000", 10.0) in final
    assert not any(p == "x" and u == "b" for p, u, _, _ in final)
    assert [r for r in cow.snapshot().where("fare > 20").collect()] == []


def test_retention_horizon_and_compaction(spark):
    t = build(spark, "mor", tempfile.mkdtemp(dir="/tmp"))
    before = {c: snap(t.snapshot(c)) for c in t.commits()}
    t.compact()
    h = t.retain(4)
    assert h == t.commits()[-4]
    for c in t.commits()[-4:]:
        assert snap(t.snapshot(c)) == before[c]
    with pytest.raises(HorizonError):
        t.snapshot(t.commits()[0])
    # A row untouched since the first commit survives retention.
    assert ("x", "a", "20240102000000", 10.0) in snap(t.snapshot())


def test_null_key_rejected_and_replay_skipped(spark):
    t = KeyedTable(spark, tempfile.mkdtemp(dir="/tmp"), ch.TRIPS, "mor")
    good = trips_df(spark, [trip("x", "upsert", 1, "a", "x", 1)]).drop("commit_time")
    assert t.upsert(good, "20240101000000", batch_id=0)
    assert not t.upsert(good, "20240102000000", batch_id=0)
    bad = trips_df(spark, [trip("x", "upsert", 2, None, "x", 1)]).drop("commit_time")
    with pytest.raises(ValueError):
        t.upsert(bad, "20240103000000", batch_id=1)
    assert t.commits() == ["20240101000000"]


def test_routed_messages_keep_their_own_metadata(spark, routes):
    msgs = topic(spark, [env("q1", {"a": "1"}, host="h-a"), env("q1", {"a": "2"}, host="h-b")])
    got = {r["offset"]: r["host"] for r in routed_messages(msgs, routes).collect()}
    assert got == {3_000_000_000: "h-a", 3_000_000_001: "h-b"}
