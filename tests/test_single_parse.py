"""Reports and ingests that parse the topic once, and hand on messages rather than their payload rows."""

from pyspark.sql import functions as F
from fleetlake.functions.json import only_fields, payload_rows, with_envelope
from fleetlake.plans import hosts, messages as jobs
from fleetlake.sources.topic import TRANSPORT_SCHEMA

# Made up for the test: a host with an empty newest run, one whose newest run has a package without fields, one plain.
RUNS = [("a", 1, '[{"name":"x","version":"1"}]'), ("a", 2, "[]"), ("b", 1, '[{"name":"x"},{"name":"y"}]'), ("b", 2, '[{},{"name":"y"}]'), ("b", 2, "[]"), ("c", 1, '[{"name":"x"}]')]


def _topic(spark, folder: str):
    value = '{{"snapshot":{2},"name":"r","hostIdentifier":"{0}","unixTime":{1}}}'
    rows = [("k", value.format(*run), "t", 0, i, None) for i, run in enumerate(RUNS)]
    messages = spark.createDataFrame(rows, TRANSPORT_SCHEMA).withColumn("timestamp", F.timestamp_seconds("offset"))
    messages.union(messages).write.parquet(f"{folder}/messages.parquet")
    spark.createDataFrame([("r", "select * from deb_packages")], "route string, sql string").write.parquet(f"{folder}/routes.parquet")
    return spark.read.parquet(f"{folder}/messages.parquet"), spark.read.parquet(f"{folder}/routes.parquet")


def _plan(df, kind: str = "executedPlan") -> str:
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_newest_packages_take_one_pass(spark, tmp_path):
    latest = hosts.latest_packages(*_topic(spark, str(tmp_path)))
    assert sorted((r.host, r.event_time, r.name or "") for r in latest.collect()) == [("b", 2, ""), ("b", 2, "y"), ("c", 1, "x")]
    assert "ReusedExchange" in _plan(latest)


def test_package_history_reads_stored_reports(spark, tmp_path):
    _topic(spark, str(tmp_path))
    for job in (hosts.package_changes_job, hosts.package_install_periods):
        assert "from_json" not in _plan(job(spark, str(tmp_path)), "optimizedPlan")


def test_repeats_go_before_payload_rows_are_made(spark, tmp_path):
    topic = _topic(spark, str(tmp_path))
    for rows in (jobs.exploded_payloads, jobs.payload_ids, jobs.with_metadata, jobs.colliding_fields):
        plan = _plan(rows(*topic), "optimizedPlan")
        assert plan.index("Generate inline") < plan.index("Aggregate")
        assert rows(*topic).count() == 6


def test_unread_payload_fields_are_not_kept(spark, tmp_path):
    topic = _topic(spark, str(tmp_path))
    for rows in (jobs.payload_ids, jobs.with_metadata, jobs.colliding_fields, jobs.non_empty_routes, hosts.latest_packages, hosts.package_reports):
        assert "ArrayType(MapType" not in _plan(rows(*topic), "optimizedPlan")
    assert "ArrayType(MapType" in _plan(jobs.exploded_payloads(*topic), "optimizedPlan")


def test_chosen_fields_equal_those_of_the_whole_payload(spark):
    # Made up for the test: repeated names, numbers as written, nested values, elements that are no objects, broken text.
    payloads = [
        '"snapshot":[{"name":"x","version":"1","name":"y"},{}]', '"snapshot":[{"name":"x","name":null}, {"version":1.50}]', '"snapshot":[{"version":1.50,"name":{"a": [1]}}]',
        '"snapshot":[1,{"name":"x"},null,"{\\"name\\":1}","{a",[{}]]', '"columns":{"name":"\\u00e4","version":7}', '"columns":{"version":{"a":1}}', '"columns":{}', '"columns":[{}]',
        '"columns":null,"snapshot":[{"name":"z"}]', '"snapshot":"[{}]"', '"snapshot":[]', '"snapshot":[{"name":"x"}', '"action":"none"',
    ]
    values = spark.createDataFrame([(i, f'{{{p},"name":"r"}}') for i, p in enumerate(payloads)], "i int, value string")
    env = F.col("env")
    whole = F.transform(payload_rows(env), lambda p: F.struct(p["position"], *[F.try_element_at(p["fields"], F.lit(n)) for n in ("name", "version")]))
    chosen = F.transform(payload_rows(env, only_fields("name", "version")), lambda p: F.struct(p["position"], p["fields"]["name"], p["fields"]["version"]))
    positions = F.transform(payload_rows(env, only_fields()), lambda p: p["position"])
    rows = with_envelope(values).select("i", whole.alias("whole"), chosen.alias("chosen"), positions.alias("positions")).collect()
    assert len(rows) == len(payloads) and sum(len(r.whole or []) for r in rows) > 10
    for r in rows:
        plain = lambda found: None if found is None else [tuple(p) for p in found]
        assert plain(r.chosen) == plain(r.whole), payloads[r.i]
        assert r.positions == (None if r.whole is None else [p[0] for p in r.whole]), payloads[r.i]
