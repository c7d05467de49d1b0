"""Messages with odd JSON: nothing is rewritten, lost or able to stop a job. All values are made up for the test."""

import datetime

import pytest
from pyspark.sql import functions as F
from fleetlake.functions.json import payload_rows, with_envelope
from fleetlake.plans import messages as jobs

ROW = '{"x": 1e3,"y":1.50, "z": {"k": [1, 2.0]}, "w":"a\\u00e9\\"}", "n": null, "A": "", "A": "q"}'
VALUES = [
    '{"name": "r", "unixTime": 1.50, "columns": ' + ROW + " } ",
    '{"name":"r","columns":{"A":"1","A":"2","timestamp":"5","payload_timestamp":"6"}}',
    '{"name":"r","snapshot":[{"a":-0}, 5, {"b":"x}"} ]}',
    '{"name":"r","columns":{"a":1}} junk',
    '{"name":"r","columns":{"a":1}}]',
    '{"name":5,"columns":{"a":1}}',
    '{"name":"r","columns":"{}"}',
]
FIELDS = {
    (0, 0): {"x": "1e3", "y": "1.50", "z": '{"k": [1, 2.0]}', "w": 'aé"}', "A": "q"},
    (1, 0): {"A": "2", "timestamp": "5", "payload_timestamp": "6"},
    (2, 0): {"a": "-0"},
    (2, 2): {"b": "x}"},
}


@pytest.fixture(scope="module")
def topic(spark):
    at = datetime.datetime(2024, 3, 5)
    rows = [("k", v, "t", 0, i, at) for i, v in enumerate(VALUES)]
    messages = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    return messages, spark.createDataFrame([("r", "select * from system_info")], "route string, sql string")


def test_values_are_returned_as_written(topic):
    messages, routes = topic
    found = {}
    for r in jobs.payload_long_form(messages, routes).collect():
        found.setdefault((r.offset, r.position), {})[r.field] = r.value
    assert found == FIELDS
    envelopes = {r.offset: r for r in jobs.envelope_summary(messages).collect()}
    assert sorted(envelopes) == [0, 1, 2, 5, 6] and envelopes[0].columns == ROW and envelopes[2].snapshot_size == 3
    assert {r.offset: r.unix_time for r in jobs.envelope_lookup(messages).collect()}[0] == "1.50"


def test_both_ways_of_parsing_agree(topic):
    """White space after the first brace takes a message out of plain form without changing its values."""
    value = '{"name":"r","columns":{"a":"x\\\\y \\"q\\"","b":12,"c":{"d":["e",true]},"f":null,"":"g"}}'
    df = topic[0].limit(1).select(F.explode(F.array(F.lit(value), F.lit("{ " + value[1:]))).alias("value"))
    plain, exact = with_envelope(df).orderBy(F.length("value")).select("env", payload_rows(F.col("env")).alias("rows")).collect()
    assert plain.env.plain and not exact.env.plain and plain.rows == exact.rows and plain.rows[0].fields["a"] == 'x\\y "q"'


def test_text_after_a_message_is_quarantined(topic):
    reasons = {r.offset: r.reason for r in jobs.rejection_reason(*topic).collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: "not_json", 4: "not_json", 5: "no_name", 6: "no_payload"}


def test_a_route_is_parsed_into_its_own_typed_columns(topic):
    messages, routes = topic
    rows = {(r.offset, r.position): r.payload for r in jobs.parsed_payloads(messages, routes).collect()}
    assert rows[(0, 0)].x == 1000.0 and rows[(0, 0)].y == 1.5 and rows[(0, 0)].z == '{"k": [1, 2.0]}' and rows[(2, 0)].a == 0
    assert jobs.system_info_fields(messages, routes).columns == [*jobs.PAYLOAD_ID, *jobs.SYSTEM_FIELDS]
    types = {r.field: r.type for r in jobs.payload_schema(messages, routes).collect()}
    assert types == {"x": "double", "y": "double", "z": "struct", "w": "string", "A": "string", "timestamp": "string", "payload_timestamp": "string", "a": "bigint", "b": "string"}
