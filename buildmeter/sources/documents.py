"""Parsing landed build-server documents with explicit schemas.

Documents arrive as JSON text in a ``payload`` column.  ``from_json`` with a
narrow schema extracts only the fields the collector reads; unknown fields are
skipped by the parser, so even megabyte-sized listings stay cheap.

Whether a payload is "one JSON object" is decided by the same parse: the payload
is put into a wrapper object as its first value, and only if it is a complete
value does the parser reach the wrapper's last field.  A wrongly typed field of an
object is null and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buildmeter.schemas import ACTION_DDL, ACTION_TEXTS_DDL, DETAIL_PAYLOAD_DDL, LISTING_PAYLOAD_DDL


# The JSON types the collector can read in the fields of a build document.
READABLE_TYPES = {
    "result": ("string", "null"),
    "duration": ("number",),
    "timestamp": ("number",),
    "builtOn": ("string", "null", "absent"),
    "actions": ("array",),
}


def _parse(payload: Column, ddl: str) -> Column:
    wrapped = F.concat(F.lit('{"d":'), payload, F.lit(',"end":1}'))
    return F.from_json(wrapped, ddl, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def _parsed_once(j: Column) -> Column:
    """The parse result behind a generator, which keeps every row (the array
    has exactly one element) but stops the optimizer from inlining the parse
    into each filter or field that reads it, so every payload is parsed once."""
    return F.explode(F.array(j))


def _is_object(parsed: Column) -> Column:
    return F.coalesce(parsed["end"] == 1, F.lit(False)) & parsed["d"].isNotNull()


def _typed(value: Column, kind: str) -> Column:
    """The value of a variant if it has the JSON type ``kind``, else null."""
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", kind))


def parse_listings(docs: DataFrame) -> DataFrame:
    """Listing documents with ``is_object``, ``full`` (the payload has an
    ``allBuilds`` array) and ``numbers``, the build numbers it names
    (``allBuilds`` when present, else ``builds``; entries without an integer
    number dropped)."""
    j = _parse(F.col("payload"), LISTING_PAYLOAD_DDL)
    parsed = docs.select("listing_id", "job", "fetched_at", _parsed_once(j).alias("_j"))
    ok = _is_object(F.col("_j"))
    entries = F.when(ok, F.coalesce(F.col("_j.d.allBuilds"), F.col("_j.d.builds")))
    return parsed.select(
        "listing_id",
        "job",
        "fetched_at",
        ok.alias("is_object"),
        (ok & F.col("_j.d.allBuilds").isNotNull()).alias("full"),
        (ok & F.col("_j.d.allBuilds").isNull() & F.col("_j.d.builds").isNotNull()).alias("recent"),
        F.filter(F.transform(entries, lambda e: _typed(F.try_variant_get(e, "$.number", "variant"), "BIGINT")), lambda n: n.isNotNull()).alias(
            "numbers"
        ),
    )


def listing_numbers(docs: DataFrame) -> DataFrame:
    """One row per build number a listing names:
    ``listing_id, job, fetched_at, full, recent, number``."""
    parsed = parse_listings(docs).where(F.col("is_object"))
    return parsed.select(
        "listing_id", "job", "fetched_at", "full", "recent", F.explode("numbers").alias("number")
    )


def parse_details(docs: DataFrame) -> DataFrame:
    """Typed fields of build-detail documents, one row per landed row.

    Columns: ``detail_id, job, number, fetched_at, payload_chars, parsed,
    result, duration_ms, start_ms, built_on, building, actions``,
    ``params``, the name/value list of the second action's parameters, and
    ``all_params``, those of all actions in document order.
    Fields are null when the document does not parse.
    """
    j = _parse(F.col("payload"), DETAIL_PAYLOAD_DDL)
    parsed = docs.select(
        "detail_id",
        "job",
        "number",
        "fetched_at",
        "payload",
        F.length("payload").alias("payload_chars"),
        F.col("payload").isNull().alias("_null_payload"),
        _parsed_once(j).alias("_j"),
    ).withColumn("parsed", _is_object(F.col("_j")))
    ok = F.col("parsed")

    def field(name: str) -> Column:
        return F.when(ok, F.col("_j.d")[name])

    # A list of actions that holds anything but objects is null in the first parse and read again as texts.
    actions = field("actions")
    mixed = ok & actions.isNull() & F.contains("payload", F.lit('"actions"'))
    texts = F.when(mixed, _parse(F.col("payload"), ACTION_TEXTS_DDL)["d"]["actions"])
    second = F.from_json(F.try_element_at(texts, F.lit(2)), ACTION_DDL)["parameters"]
    lists = F.when(mixed, F.transform(texts, lambda t: F.from_json(t, ACTION_DDL)["parameters"])).otherwise(actions["parameters"])
    return parsed.select(
        "detail_id",
        "job",
        "number",
        "fetched_at",
        "payload_chars",
        "_null_payload",
        "parsed",
        _typed(field("result"), "STRING").alias("result"),
        field("duration").alias("duration_ms"),
        field("timestamp").alias("start_ms"),
        _typed(field("builtOn"), "STRING").alias("built_on"),
        field("building").alias("building"),
        F.when(actions.isNotNull(), F.size(actions)).when(texts.isNotNull(), F.size(texts)).alias("actions"),
        F.when(actions.isNotNull(), F.try_element_at(actions, F.lit(2))["parameters"]).when(mixed, second).alias("params"),
        F.flatten(F.filter(lists, lambda p: p.isNotNull())).alias("all_params"),
    )


def schema_drift(docs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per build server, document field and JSON type: how many documents have it,
    since when, and whether the collector can read it (``expected``).

    Counts each ``detail_id`` once, if its payload is one JSON object and its job is
    among ``jobs``.  A missing field has the type ``absent``."""
    ddl = f"d struct<{', '.join(f'{name}:variant' for name in READABLE_TYPES)}>, end int"
    parsed = docs.select("detail_id", "job", "fetched_at", _parsed_once(_parse(F.col("payload"), ddl)).alias("_j"))
    fields = F.array(
        *[
            F.struct(F.lit(name).alias("field"), _json_type(F.col("_j.d")[name]).alias("json_type"))
            for name in READABLE_TYPES
        ]
    )
    typed = parsed.where(_is_object(F.col("_j"))).select("detail_id", "job", "fetched_at", fields.alias("fields")).dropDuplicates(["detail_id"])
    expected = F.lit(False)
    for name, types in READABLE_TYPES.items():
        expected = expected | ((F.col("field") == name) & F.col("json_type").isin(*types))
    return (
        typed.join(jobs.select("job", "server_url"), "job")
        .select("server_url", "fetched_at", F.inline("fields"))
        .groupBy("server_url", "field", "json_type")
        .agg(F.count("*").alias("documents"), F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"))
        .withColumn("expected", expected)
    )


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
    named = F.when(value.isNull(), F.lit("absent"))
    for variant, name in names.items():
        named = named.when(kind == variant, F.lit(name))
    return named.otherwise(F.lit("number"))
