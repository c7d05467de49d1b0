"""Column expressions for JSON envelopes and payloads.

Everything here is a built-in Spark expression (``from_json``, regular
expressions, higher-order functions), without Python workers.

``from_json`` is fast, but rewrites what it returns as text: ``1.50`` becomes
``1.5``, and white space inside objects is lost. Messages in plain form, where
that can't happen, take this way. All others are cut up by regular expressions
that return every value exactly as written. Both give the same result for plain
messages. Of fields that repeat a name, the last one counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType, VariantType

#: Scalar fields of the fixed envelope of both message formats, kept as text.
ENVELOPE_FIELDS = ("name", "hostIdentifier", "calendarTime", "unixTime", "epoch", "counter", "numerics", "action")

#: The payload: ``columns`` holds one object, ``snapshot`` an array of them. Kept as JSON text.
PAYLOAD_FIELDS = {"columns": "{", "snapshot": "["}

#: A payload object as field name -> value text.
PAYLOAD_MAP = MapType(StringType(), StringType())

#: A payload object as field name -> VARIANT value, for telling JSON kinds apart.
PAYLOAD_VARIANT_MAP = MapType(StringType(), VariantType())


def only_fields(*names: str) -> StructType:
    """A payload object as a struct of these fields as text, for jobs that read no others."""
    return StructType([StructField(n, StringType()) for n in names])


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Levels of nesting that the exact scanner follows; fields nested deeper are left out.
MAX_DEPTH = 64

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _nested(depth: int) -> str:
    """Pattern of a whole object or array with balanced brackets."""
    pattern = ""
    for _ in range(depth):
        pattern = rf'[{{\[](?:[^{{}}\[\]"]++|{_STRING}{"|" if pattern else ""}{pattern})*+[}}\]]'
    return pattern


_VALUE = rf'(?:{_STRING}|{_nested(MAX_DEPTH)}|[^{{}}\[\]",: \t\n\r]++)'
#: One field of an object after the previous one: its quoted name and its value.
_FIELD = rf"\G{_SPACE}[{{,]{_SPACE}({_STRING}){_SPACE}:{_SPACE}({_VALUE})"
#: One element of an array after the previous one.
_ELEMENT = rf"\G{_SPACE}[\[,]{_SPACE}({_VALUE})"

#: Text without white space, fractions, exponents and rare escapes outside or inside of strings,
#: where the name is a string, ``columns`` an object and ``snapshot`` an array.
_PLAIN = (
    r'^(?:[{}\[\]:,]++|(?!"name":[^"]|"columns":[^{]|"snapshot":[^\[])"(?:[^"\\]++|\\[^u/])*+"'
    r"|(?:0|-?[1-9][0-9]*+)(?![0-9.eE])|true|false|null)*+$"
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def value_text(raw: Column) -> Column:
    """A raw JSON value as text: strings unescaped, JSON null as null, all else as written."""
    quoted = F.when(raw.contains("\\"), F.from_json(F.concat(F.lit("["), raw, F.lit("]")), ArrayType(StringType()), _STRICT)[0])
    return F.when(raw.startswith('"'), quoted.otherwise(F.substring(raw, F.lit(2), F.length(raw) - 2))).when(raw != "null", raw)


def _without_repeats(entries: Column) -> Column:
    """Map entries without the earlier ones of those that repeat a key."""
    later = lambda i: F.slice(entries, i + 2, F.size(entries))
    return F.filter(entries, lambda e, i: ~F.exists(later(i), lambda x: x["key"] == e["key"]))


def last_entries(fields: Column) -> Column:
    """A map parsed from JSON without the earlier ones of fields that repeat a name."""

    def once(parsed: Column) -> Column:
        repeats = F.size(F.array_distinct(F.map_keys(parsed))) < F.size(parsed)
        return F.when(repeats, F.map_from_entries(let(F.map_entries(parsed), _without_repeats))).otherwise(parsed)

    return let(fields, once)


def object_fields(text: Column) -> Column:
    """The fields of one JSON object as a map of raw values, each exactly as written."""
    names = F.transform(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(1)), value_text)
    entries = F.arrays_zip(names.alias("key"), F.regexp_extract_all(text, F.lit(_FIELD), F.lit(2)).alias("value"))
    return F.map_from_entries(let(entries, _without_repeats))


def _parsed(value: Column) -> Column:
    """``value`` as the first element of an array of envelopes; text after the object gives null or another size."""
    schema = StructType([StructField(n, StringType()) for n in (*ENVELOPE_FIELDS, *PAYLOAD_FIELDS)])
    return F.from_json(F.concat(F.lit("["), value, F.lit(",{}]")), ArrayType(schema), _STRICT)


def parse_envelope(value: Column) -> Column:
    """The envelope of a message, or null unless ``value`` is one JSON object and nothing else.

    Besides the fields as text it has ``plain`` (whether payload text may be
    parsed by ``from_json``) and ``named`` (whether ``name`` is a string).
    """

    def scanned(fields: Column) -> Column:
        raw = lambda n: F.try_element_at(fields, F.lit(n))
        return F.struct(
            *[value_text(raw(n)).alias(n) for n in ENVELOPE_FIELDS], *[F.when(raw(n).startswith(c), raw(n)).alias(n) for n, c in PAYLOAD_FIELDS.items()],
            F.lit(False).alias("plain"), F.coalesce(raw("name").startswith('"'), F.lit(False)).alias("named"),
        )

    def envelope(parsed: Column) -> Column:
        first = parsed[0]
        # A payload that stands in the message just as parsed needs no closer look; the pattern reads only what is around it.
        short = value
        for name, c in PAYLOAD_FIELDS.items():
            short = F.when(first[name].startswith(c), F.replace(short, first[name], F.lit("{}" if c == "{" else "[]"))).otherwise(short)
        plain = F.struct(
            *[first[n].alias(n) for n in (*ENVELOPE_FIELDS, *PAYLOAD_FIELDS)], F.lit(True).alias("plain"), first["name"].isNotNull().alias("named")
        )
        exact = let(object_fields(value), scanned)
        return F.when((F.size(parsed) == 2) & first.isNotNull(), F.when(short.rlike(_PLAIN), plain).otherwise(exact))

    return let(_parsed(value), envelope)


def is_object(value: Column) -> Column:
    """Whether ``value`` is one JSON object and nothing else, as :func:`parse_envelope` sees it."""
    parsed = _parsed(value)
    return F.coalesce((F.size(parsed) == 2) & parsed[0].isNotNull(), F.lit(False))


def with_envelope(df, value: str = "value", name: str = "env"):
    """``df`` plus its parsed envelope as column ``name``, computed exactly once per row.

    The parse sits in a one-row generator: Catalyst does not push filters on
    generated columns below a generator, so predicates on envelope fields do not
    re-run ``from_json`` once per predicate.
    """
    return df.select("*", F.inline(F.array(F.struct(parse_envelope(F.col(value)).alias(name)))))


def as_payload_map(env: Column, text: Column, value_type=PAYLOAD_MAP) -> Column:
    """Parse one payload object of ``env`` into a map; null unless ``text`` is an object."""
    parsed = last_entries(F.from_json(text, value_type, _STRICT))
    if value_type != PAYLOAD_MAP:
        return parsed
    exact = F.when(text.startswith("{"), F.transform_values(object_fields(text), lambda _, raw: value_text(raw)))
    return F.when(env["plain"], parsed).otherwise(exact)


def snapshot_elements(env: Column) -> Column:
    """The elements of ``snapshot`` as JSON text; null unless it is an array."""
    parsed = F.from_json(env["snapshot"], ArrayType(StringType()), _STRICT)
    return F.when(env["plain"], parsed).otherwise(F.regexp_extract_all(env["snapshot"], F.lit(_ELEMENT), F.lit(1)))


def payload_rows(env: Column, value_type=PAYLOAD_MAP) -> Column:
    """Array of ``struct(position, fields)`` for the payload rows of one envelope.

    The ``columns`` object is the single row at position 0; otherwise each
    ``snapshot`` element is a row at its 0-based index. Elements that are not
    objects are left out; a message without payload gives an empty array.

    A plain payload of objects alone is parsed at once, any other element by element.
    With :func:`only_fields` as ``value_type``, no map of all fields is built for a plain payload.
    """
    chosen = isinstance(value_type, StructType)

    def fields_of(text: Column) -> Column:
        if not chosen:
            return as_payload_map(env, text, value_type)
        taken = lambda fields: F.struct(*[F.try_element_at(fields, F.lit(n)).alias(n) for n in value_type.names])
        return let(as_payload_map(env, text), lambda fields: F.when(fields.isNotNull(), taken(fields)))

    row = lambda text, i: F.struct(i.cast("int").alias("position"), fields_of(text).alias("fields"))
    texts = F.when(env["columns"].isNotNull(), F.array(env["columns"])).otherwise(snapshot_elements(env))
    rows = F.transform(F.coalesce(texts, F.array().cast(ArrayType(StringType()))), row)
    each = F.filter(rows, lambda r: r["fields"].isNotNull())
    payload = F.when(env["columns"].isNotNull(), F.concat(F.lit("["), env["columns"], F.lit("]"))).otherwise(env["snapshot"])
    at_once = F.from_json(F.when(env["plain"], payload), ArrayType(value_type), _STRICT)
    parsed = lambda fields, i: F.struct(i.cast("int").alias("position"), (fields if chosen else last_entries(fields)).alias("fields"))
    return let(at_once, lambda objects: F.when(F.forall(objects, lambda o: o.isNotNull()), F.transform(objects, parsed)).otherwise(each))


def event_seconds(unix_time_text: Column) -> Column:
    """Event time in integer epoch seconds from a JSON number or numeric string."""
    return unix_time_text.try_cast("bigint")


# --- JSON kinds -----------------------------------------------------------------------

#: Bit flags of the JSON kinds that schema inference distinguishes.
KIND_BITS = {"bigint": 1, "double": 2, "boolean": 4, "struct": 8, "array": 16, "string": 32}


def payload_kinds(payloads: Column, counted_rows: bool = True) -> Column:
    """Fields of a message's payload rows with the kinds of their values: array of ``field``, ``schema`` and ``rows``.

    ``payloads`` comes from :func:`payload_rows` with :data:`PAYLOAD_VARIANT_MAP`.
    Values are counted within the message, so that no row per value is needed.
    JSON nulls are left out. :func:`schema_kind` tells the kind from ``schema``.
    Without ``counted_rows`` there is no ``rows``, which takes a pass over all values for each field.
    """
    width = 13  # as long as DECIMAL(38,0); what follows does not matter
    marked = lambda e: F.concat(F.rpad(F.schema_of_variant(e["value"]), width, " "), e["key"])
    values = F.flatten(F.transform(payloads, lambda p: F.transform(F.map_entries(p["fields"]), marked)))

    def counted(all_: Column) -> Column:
        count = lambda v: F.size(F.filter(all_, lambda x: x == v)).alias("rows")
        schema = lambda v: F.rtrim(F.substring(v, 1, width)).alias("schema")
        rows = lambda v: [count(v)] if counted_rows else []
        return F.transform(F.array_distinct(all_), lambda v: F.struct(F.substring(v, F.lit(width + 1), F.length(v)).alias("field"), schema(v), *rows(v)))

    known = F.filter(values, lambda v: v.isNotNull() & ~v.startswith("VOID "))
    return let(known, counted)


def schema_kind(schema: Column) -> Column:
    """JSON kind of a value's VARIANT schema: bigint, double, boolean, struct, array or string.

    Numbers written without point or exponent are ``bigint``, others (``2.0``, ``1e3``) ``double``.
    """
    return (
        F.when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | beyond_bigint(schema), F.lit("bigint"))
        .when(schema.startswith("DECIMAL") | schema.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("struct"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )


def beyond_bigint(schema: Column) -> Column:
    """Whether the value is an integer of more than 64 bits; with fewer digits and no scale, a point was written."""
    return schema.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def kind_bit(kind: Column) -> Column:
    """The flag of one kind, for ``bit_or`` aggregation."""
    expr = F.lit(0)
    for name, bit in KIND_BITS.items():
        expr = F.when(kind == F.lit(name), F.lit(bit)).otherwise(expr)
    return expr


def merged_type(bits: Column) -> Column:
    """Type of a set of kinds given as OR-ed flags.

    One kind keeps its name; integers mixed with other numbers give ``double``;
    any other mix gives ``string``.
    """
    b = KIND_BITS
    return (
        F.when(bits == b["bigint"], F.lit("bigint"))
        .when(bits.isin(b["double"], b["double"] | b["bigint"]), F.lit("double"))
        .when(bits == b["boolean"], F.lit("boolean"))
        .when(bits == b["struct"], F.lit("struct"))
        .when(bits == b["array"], F.lit("array"))
        .otherwise(F.lit("string"))
    )


def report_kind(schema: Column) -> Column:
    """Kind in report vocabulary: string, number, boolean, object or array."""
    k = schema_kind(schema)
    return F.when(k.isin("bigint", "double"), F.lit("number")).when(k == "struct", F.lit("object")).otherwise(k)
