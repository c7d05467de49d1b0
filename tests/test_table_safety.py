"""Stored tables keep every row, and the ingest keeps every field, whatever happens around them.

All messages and changes here are made up for the tests.
"""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.changes import TRIPS
from fleetlake.operators.keyed_table import KeyedTable
from fleetlake.operators.routing import routed_messages
from fleetlake.plans import messages as mp

COLUMNS = "op string, change_id long, " + ", ".join(
    f"{c} {'long' if c == 'ts' else 'double' if c in ('fare', 'begin_lat', 'begin_lon', 'end_lat', 'end_lon') else 'string'}"
    for c in TRIPS.columns
)


def changes(spark, *rows):
    """Rows of (op, change_id, uuid, partitionpath, ts)."""
    return spark.createDataFrame([(op, i, u, p, ts, *[None] * 7) for op, i, u, p, ts in rows], COLUMNS)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def three_commits(spark, root, mode):
    t = KeyedTable(spark, root, mode=mode)
    for i in range(3):
        t.upsert(changes(spark, ("upsert", i, f"k{i}", None if i == 1 else "p", 10)), f"2024010100000{i}")
    return t


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_repeated_compaction_and_retention_keep_all_rows(spark, root, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        t = three_commits(spark, root, "mor")
        before = sorted(map(tuple, t.snapshot().select("uuid", "_commit_time").collect()))
        t.compact()
        t.compact()
        t.retain(1)
        t.retain(1)
        assert sorted(map(tuple, t.snapshot().select("uuid", "_commit_time").collect())) == before
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("mode", ["cow", "mor"])
def test_an_empty_commit_changes_nothing(spark, root, mode):
    t = three_commits(spark, root, mode)
    t.upsert(changes(spark), "20240101000009")
    assert t.snapshot().count() == 3


def test_a_rejected_load_leaves_nothing_behind(spark, root):
    t = KeyedTable(spark, root, mode="mor")
    batch = lambda *rows: changes(spark, *rows).withColumn("commit_time", F.lit("20240101000000"))
    with pytest.raises(ValueError):
        t.append_commits(batch(("upsert", 1, "a", "p", 1), ("upsert", 2, None, "p", 1)), ["20240101000000"])
    t.append_commits(batch(("upsert", 3, "b", "p", 1)), ["20240101000000"])
    assert [r.uuid for r in t.snapshot().collect()] == ["b"]


def topic(spark, *values):
    rows = [("k", v if isinstance(v, str) else json.dumps(v), "T", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long")
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(1_700_000_000)))


def test_only_json_objects_are_messages(spark):
    routes = spark.createDataFrame([("r",)], "route string")
    values = [
        {"name": "r", "snapshot": {"a": 1}}, {"name": "r", "snapshot": "text"}, {"name": "r", "snapshot": [{"a": 1}]},
        "{'name': 'r', 'columns': {}}", '{"name": "r", "columns": {"a": NaN}}', {"name": "x"},
    ]
    df = topic(spark, *values)
    reasons = {r.offset: r.reason for r in mp.rejection_reason(df, routes).collect()}
    assert reasons == {0: "no_payload", 1: "no_payload", 2: None, 3: "not_json", 4: "not_json", 5: "unknown_route"}
    assert {r.offset for r in routed_messages(df, routes).collect()} == {0, 1, 2}


def test_integers_have_no_point_or_exponent(spark):
    df = topic(spark, '{"a": 2.0, "b": 1e3, "c": 99999999999999999999, "d": 7}')
    assert {r.field: r.type for r in mp.json_record_schema(df).collect()} == {"a": "double", "b": "double", "c": "bigint", "d": "bigint"}
