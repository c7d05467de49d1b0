"""Message-level jobs: decoding, envelope parsing, routing and payload flattening.

These are the building blocks of the ingest, exposed as jobs over a folder of
tables so that each step can be inspected on its own. Repeated deliveries of a
record (same topic, partition and offset) are exact copies and are reduced to
one row by a narrow ``dropDuplicates`` on the identity, after the wide ``value``
text has been parsed away.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.config import read_table
from fleetlake.functions.json import (
    PAYLOAD_MAP,
    PAYLOAD_VARIANT_MAP,
    is_object,
    kind_bit,
    merged_type,
    only_fields,
    payload_kinds,
    payload_rows as payload_array,
    schema_kind,
    snapshot_elements,
    with_envelope,
)
from fleetlake.operators.routing import (
    PAYLOAD_ID,
    RECORD_ID,
    long_form,
    payload_table,
    routed_messages,
)
from fleetlake.operators.routes import routes_reading
from fleetlake.sources.topic import decode_message, distinct_records, read_topic


def decoded(messages: DataFrame) -> DataFrame:
    """Typed transport records; every input row is kept."""
    return decode_message(messages)


def envelopes(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects, with their parsed envelope ``env``; repeats are kept."""
    return with_envelope(messages.select(*RECORD_ID, "value")).where("env is not null").drop("value")


def envelope_summary(messages: DataFrame) -> DataFrame:
    """Name, host, payload object text and snapshot size of each distinct message."""
    return envelopes(messages).select(
        *RECORD_ID,
        F.col("env.name").alias("name"),
        F.col("env.hostIdentifier").alias("hostIdentifier"),
        F.col("env.columns").alias("columns"),
        F.size(snapshot_elements(F.col("env"))).alias("snapshot_size"),
    ).withColumn(
        "snapshot_size", F.when(F.col("snapshot_size") >= 0, F.col("snapshot_size")).cast("int")
    ).dropDuplicates(RECORD_ID)


def envelope_fields(messages: DataFrame) -> DataFrame:
    """The scalar envelope fields of each distinct message lifted to columns, as text."""
    names = ["name", "hostIdentifier", "calendarTime", "unixTime", "epoch", "counter", "action"]
    return envelopes(messages).select(
        *RECORD_ID, *[F.col(f"env.{n}").alias(n) for n in names]
    ).dropDuplicates(RECORD_ID)


def envelope_lookup(messages: DataFrame) -> DataFrame:
    """Name, host and event time of each distinct message, looked up by key."""
    return envelopes(messages).select(
        *RECORD_ID, F.col("env.name").alias("name"), F.col("env.hostIdentifier").alias("host"), F.col("env.unixTime").alias("unix_time")
    ).dropDuplicates(RECORD_ID)


def routed(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct routed messages with their route."""
    return routed_messages(messages, routes).select(*RECORD_ID, "route").dropDuplicates(RECORD_ID)


def payload_rows(messages: DataFrame, routes: DataFrame, *extra: str) -> DataFrame:
    """Routed payload rows: route, identity, position, fields and ``extra``; repeats are kept."""
    return payload_table(routed_messages(messages, routes), *extra)


def payload_long_form(messages: DataFrame, routes: DataFrame, fill: str | None = None) -> DataFrame:
    """One row per routed payload row and non-null field, the value as text.

    With ``fill``, a value that is the empty string is replaced by ``fill``; no
    other value changes. Repeats go as whole messages, before there is a row per value.
    """
    rows = long_form(payload_table(routed_messages(distinct_records(messages), routes)))
    if fill is not None:
        rows = rows.withColumn(
            "value", F.when(F.col("value") == F.lit(""), F.lit(fill)).otherwise(F.col("value"))
        )
    return rows.select("route", *PAYLOAD_ID, "field", "value")


def first_payload_long_form(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """The long form of each routed message's first payload row only."""
    first = F.filter(F.slice("payloads", 1, 1), lambda p: p["position"] == 0).alias("payloads")
    rows = routed_messages(messages, routes).select("route", *RECORD_ID, first).dropDuplicates(RECORD_ID)
    return long_form(payload_table(rows))


def distinct_payload_rows(messages: DataFrame, routes: DataFrame, *extra: str, value_type=only_fields(), taken: Callable[[Column], list[Column]] = lambda fields: []) -> DataFrame:
    """Each routed payload row once: route, identity, ``extra`` and what ``taken`` makes of its fields, parsed as ``value_type``.

    Repeats go as whole messages, before there is a row per payload row.
    """
    row = lambda p: F.struct(p["position"].alias("position"), *taken(p["fields"]))
    rows = routed_messages(messages, routes, value_type).select("route", *RECORD_ID, *extra, F.transform("payloads", row).alias("payloads"))
    return payload_table(rows.dropDuplicates(RECORD_ID), *extra)


def exploded_payloads(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per routed payload row with its count of non-null fields."""
    count = lambda fields: [F.size(F.map_filter(fields, lambda k, v: v.isNotNull())).cast("int").alias("fields")]
    return distinct_payload_rows(messages, routes, value_type=PAYLOAD_MAP, taken=count).select("route", *PAYLOAD_ID, "fields")


def payload_ids(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """The stable identity (topic, partition, offset, position) of every routed payload row."""
    return distinct_payload_rows(messages, routes).select(*PAYLOAD_ID)


def with_metadata(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Every routed payload row beside the key, timestamp and host of its own message."""
    return distinct_payload_rows(messages, routes, "key", "timestamp", "host").select(*PAYLOAD_ID, "key", "timestamp", "host")


def colliding_fields(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Payload rows with the broker timestamp kept beside the payload's own ``timestamp``."""
    own = lambda fields: [fields["timestamp"].alias("payload_timestamp")]
    return distinct_payload_rows(messages, routes, "timestamp", value_type=only_fields("timestamp"), taken=own).select(*PAYLOAD_ID, "timestamp", "payload_timestamp")


def route_payload_counts(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per subscribed route: distinct routed messages and their payload rows (zeros kept)."""
    r = routed_messages(messages, routes, only_fields()).select(
        *RECORD_ID, "route", F.size("payloads").alias("n")
    ).dropDuplicates(RECORD_ID)
    counts = r.groupBy("route").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").alias("payload_rows")
    )
    return (
        routes.select("route").distinct()
        .join(counts, "route", "left")
        .select(
            "route",
            F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
            F.coalesce("payload_rows", F.lit(0)).cast("bigint").alias("payload_rows"),
        )
    )


def non_empty_routes(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per subscribed route: its payload row count and whether anything is written for it."""
    return route_payload_counts(messages, routes).select(
        "route", "payload_rows", (F.col("payload_rows") > 0).alias("written")
    )


def first_rows(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` smallest distinct record identities, ascending, with key and timestamp."""
    cols = [*RECORD_ID, "key", "timestamp"]
    order = [F.asc(c) for c in RECORD_ID]
    top = messages.select(*cols).dropDuplicates(RECORD_ID).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def _merged_types(kinds: DataFrame, *group: str) -> DataFrame:
    """One type per group and field from the kinds found in each message."""
    found = kinds.select(*group, F.inline("kinds"))
    return found.groupBy(*group, "field").agg(F.bit_or(kind_bit(schema_kind(F.col("schema")))).alias("bits")).select(
        *group, "field", merged_type(F.col("bits")).alias("type")
    )


def json_record_schema(messages: DataFrame) -> DataFrame:
    """Top-level field names and merged JSON types over all values that are objects.

    Values that are not JSON objects are corrupt records and contribute nothing.
    """
    record = F.array(F.struct(F.from_json("value", PAYLOAD_VARIANT_MAP).alias("fields")))
    return _merged_types(messages.where(is_object(F.col("value"))).select(payload_kinds(record, counted_rows=False).alias("kinds")))


def payload_schema(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route and payload field: the merged JSON type of all its non-null values."""
    return _merged_types(routed_messages(messages, routes, PAYLOAD_VARIANT_MAP).select("route", payload_kinds(F.col("payloads"), counted_rows=False).alias("kinds")), "route")


#: Spark types of discovered field types; objects and arrays stay JSON text.
COLUMN_TYPES = {"bigint": "bigint", "double": "double", "boolean": "boolean"}


def parsed_payloads(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Payload rows of ``routes`` as typed columns, with the schema discovered over all their messages.

    Returns the identity, ``fields`` (all values as text) and ``payload``, a struct
    of one typed field for each name that occurs. Only names and types reach the
    driver. Integers of more than 64 bits are null in ``payload``.
    """
    schema = payload_schema(messages, routes).groupBy("field").agg(F.collect_set("type").alias("types")).orderBy("field").collect()
    value = lambda name: F.try_element_at("fields", F.lit(name))
    typed = [value(r["field"]).try_cast(COLUMN_TYPES.get(r["types"][0], "string") if len(r["types"]) == 1 else "string").alias(r["field"]) for r in schema]
    rows = payload_rows(distinct_records(messages), routes)
    return rows.select("route", *PAYLOAD_ID, "fields", (F.struct(*typed) if typed else F.lit(None).cast("struct<>")).alias("payload"))


#: Payload fields of system_info that reports read.
SYSTEM_FIELDS = ["hostname", "uuid", "cpu_brand", "cpu_logical_cores", "cpu_sockets", "computer_name"]


def system_info_fields(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """system_info payload rows with six named fields as text, null where absent or never sent.

    Numbers stay as written.
    """
    rows = parsed_payloads(messages, routes_reading(routes, "system_info"))
    known = rows.schema["payload"].dataType.names
    return rows.select(*PAYLOAD_ID, *[(F.try_element_at("fields", F.lit(n)) if n in known else F.lit(None).cast("string")).alias(n) for n in SYSTEM_FIELDS])


def rejection_reason(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Messages with the first reason they cannot be ingested, or null if they can; repeats are kept.

    Reasons, in order: null_value, empty, not_json, no_name (no string ``name``),
    unknown_route, no_payload (no columns object, no snapshot array, or no rows).
    """
    env = F.col("env")
    known = routes.select(F.col("route").alias("_route")).distinct()
    df = with_envelope(messages.select(*RECORD_ID, "key", "value"))
    df = df.join(known, env["name"] == F.col("_route"), "left")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("value").rlike(r"^\s*$"), F.lit("empty"))
        .when(env.isNull(), F.lit("not_json"))
        .when(~env["named"], F.lit("no_name"))
        .when(F.col("_route").isNull(), F.lit("unknown_route"))
        .when(F.size(payload_array(env)) == 0, F.lit("no_payload"))
    )
    return df.select(*RECORD_ID, "key", "value", reason.alias("reason"))


def quarantine(messages: DataFrame, routes: DataFrame, path: str) -> DataFrame:
    """Write messages that cannot be ingested, with raw key, value and reason, to ``path``."""
    bad = rejection_reason(messages, routes).where(F.col("reason").isNotNull()).dropDuplicates(RECORD_ID)
    bad.write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.parquet(path)


# --- jobs over a folder of tables -----------------------------------------------------


def _m(spark: SparkSession, tables: str) -> DataFrame:
    return read_topic(spark, tables)


def _mr(spark: SparkSession, tables: str):
    return _m(spark, tables), read_table(spark, tables, "routes")


def decode_message_job(spark: SparkSession, tables: str) -> DataFrame:
    return decoded(_m(spark, tables))


def parse_envelope_job(spark: SparkSession, tables: str) -> DataFrame:
    return envelope_summary(_m(spark, tables))


def flatten_struct(spark: SparkSession, tables: str) -> DataFrame:
    return envelope_fields(_m(spark, tables))


def json_to_map(spark: SparkSession, tables: str) -> DataFrame:
    return envelope_lookup(_m(spark, tables))


def json_source(spark: SparkSession, tables: str) -> DataFrame:
    return json_record_schema(_m(spark, tables))


def preview_rows(spark: SparkSession, tables: str) -> DataFrame:
    return first_rows(_m(spark, tables), 20)


def route_filter(spark: SparkSession, tables: str) -> DataFrame:
    return routed(*_mr(spark, tables))


def first_payload(spark: SparkSession, tables: str) -> DataFrame:
    return first_payload_long_form(*_mr(spark, tables))


def explode_payloads(spark: SparkSession, tables: str) -> DataFrame:
    return exploded_payloads(*_mr(spark, tables))


def fill_empty(spark: SparkSession, tables: str) -> DataFrame:
    return payload_long_form(*_mr(spark, tables), fill="temp")


def row_id(spark: SparkSession, tables: str) -> DataFrame:
    return payload_ids(*_mr(spark, tables))


def attach_metadata(spark: SparkSession, tables: str) -> DataFrame:
    return with_metadata(*_mr(spark, tables))


def drop_colliding(spark: SparkSession, tables: str) -> DataFrame:
    return colliding_fields(*_mr(spark, tables))


def route_counts(spark: SparkSession, tables: str) -> DataFrame:
    return route_payload_counts(*_mr(spark, tables))


def skip_empty(spark: SparkSession, tables: str) -> DataFrame:
    return non_empty_routes(*_mr(spark, tables))


def infer_payload_schema(spark: SparkSession, tables: str) -> DataFrame:
    return payload_schema(*_mr(spark, tables))


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine table of messages the ingest sets aside, read back."""
    from fleetlake.config import run_folder

    q = quarantine(*_mr(spark, tables), run_folder(spark, "quarantine"))
    return q.select(*RECORD_ID, "reason")


def parse_payload(spark: SparkSession, tables: str) -> DataFrame:
    return system_info_fields(*_mr(spark, tables))
