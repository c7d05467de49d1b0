"""Ingest work that must not grow with the number of files, or gather many rows in one task."""

import json
import re

from pyspark.sql import functions as F

from fleetlake.functions.json import payload_kinds, with_envelope, PAYLOAD_VARIANT_MAP, payload_rows
from fleetlake.operators.changes import TableSpec
from fleetlake.operators.keyed_table import KeyedTable
from fleetlake.operators.routing import payload_table, routed_messages
from fleetlake.sources.topic import TRANSPORT_SCHEMA, distinct_records

PLAIN = TableSpec(key=("id",), partition_by=(), order_by="ts", tie_breaker="ts")


def _message(offset: int, payload: str = '[{"a":"1"}]') -> tuple:
    # Made up for the test, like all messages here.
    value = f'{{"snapshot":{payload},"name":"r","hostIdentifier":"h","unixTime":{offset}}}'
    return ("k", value, "t", 0, offset, None)


def _messages(spark, rows):
    return spark.createDataFrame(rows, TRANSPORT_SCHEMA).withColumn("timestamp", F.timestamp_seconds("offset"))


def _topic_in_files(spark, folder: str, files: int) -> str:
    _messages(spark, [_message(i) for i in range(files * 20)]).repartition(files).write.parquet(f"{folder}/messages.parquet")
    spark.createDataFrame([("r",)], "route string").write.parquet(f"{folder}/routes.parquet")
    return folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reads_of_one_commit_need_no_shuffle(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5), (2, 6)], "id int, ts int").withColumn("op", F.lit("upsert"))
    for mode in ("cow", "mor"):
        table = KeyedTable(spark, f"{tmp_path}/{mode}", PLAIN, mode, unique_batches=True)
        table.upsert(rows, "20240101000000")
        assert "Exchange hashpartitioning" not in _plan(table.snapshot())
        assert sorted(r["id"] for r in table.snapshot().collect()) == [1, 2]
    table.upsert(rows.where("id = 1").withColumn("ts", F.lit(9)), "20240101000001")
    assert sorted((r["id"], r["ts"]) for r in table.snapshot().collect()) == [(1, 9), (2, 6)]


def test_payloads_are_parsed_once_and_as_written(spark):
    odd = ['[{"a":"1"},"x",{"a":1.50}]', '[{"a":"1","a":"2"},null,{"b":{"c": 1}}]', '[{"a":1.5,"b":-0}]', "[]"]
    messages = _messages(spark, [_message(i, p) for i, p in enumerate(odd)])
    rows = payload_table(routed_messages(messages, spark.createDataFrame([("r",)], "route string")))
    assert "Filter ((size(" not in rows._jdf.queryExecution().optimizedPlan().toString()
    found = sorted((r["offset"], r["position"], json.dumps(r["fields"])) for r in rows.collect())
    assert found == [
        (0, 0, '{"a": "1"}'), (0, 2, '{"a": "1.50"}'),
        (1, 0, '{"a": "2"}'), (1, 2, '{"b": "{\\"c\\": 1}"}'),
        (2, 0, '{"a": "1.5", "b": "-0"}'),
    ]


def test_kinds_without_counts(spark):
    env = with_envelope(_messages(spark, [_message(0, '[{"a":1},{"a":2},{"b":"x"}]')]))
    kinds = payload_kinds(payload_rows(F.col("env"), PAYLOAD_VARIANT_MAP), counted_rows=False)
    assert sorted(map(tuple, env.select(F.inline(kinds)).collect())) == [("a", "BIGINT"), ("b", "STRING")]


def test_copies_are_removed_in_many_parts(spark):
    messages = _messages(spark, [_message(i % 50) for i in range(100)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    try:
        once = distinct_records(messages)
        parts = [int(n) for n in re.findall(r"hashpartitioning\(topic#\d+, partition#\d+, offset#\d+L?, (\d+)\)", _plan(once))]
        assert parts and min(parts) >= 16 * spark.sparkContext.defaultParallelism
        assert once.count() == 50
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
