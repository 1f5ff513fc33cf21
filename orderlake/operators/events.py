"""Decode, validate and route topic messages.

Each message's value is read once as a VARIANT (``try_parse_json``), so the JSON type of every
field is known exactly: ``"3"`` is text, ``3`` a whole number and ``3.0`` a fraction. All of this
is a narrow projection evaluated in the JVM, with no shuffle and no Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import ISO_LOCAL_PART
from ..session import materialize
from ..schemas import (BOOL, EVENT_SPECS, IGNORED, INT, INT_DIGITS, MONEY, MONEY_TYPE, PERCENT, PERCENT_TYPE,
                       TEXT, TIMESTAMP, TOPIC_TARGETS, TOPICS, EventSpec)

# Rejection reasons, in the order they are tested; a message gets the first that applies.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NULL_KEY = "null_key"
BAD_TYPE = "bad_type"
TOO_LONG = "too_long"
OVERFLOW = "overflow"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = (MALFORMED, MISSING_FIELD, NULL_KEY, BAD_TYPE, TOO_LONG, OVERFLOW, BAD_TIMESTAMP)

_WIDE_DECIMAL = "decimal(38,18)"

ENVELOPE_KEYS = ["topic", "partition", "offset"]


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


_UTF8 = "coalesce(is_valid_utf8(cast(value AS string)), false)"
# A parser may stop after the first value. What follows it breaks one of two wrappers: an array
# around the text, or an object with the text as its only value.
_ALONE = "try_parse_json(concat('{\"v\":', cast(value AS string), '}')) IS NOT NULL"
_KEYS = f"CASE WHEN {_UTF8} AND {_ALONE} THEN json_object_keys(cast(value AS string)) END"
_INTS = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"
_LOCAL = _sql_text(ISO_LOCAL_PART)


def decode(envelope: DataFrame) -> DataFrame:
    """Add ``_doc`` (the payload as VARIANT), ``_keys`` (top-level keys) and ``parsed``.

    ``parsed`` is true when the value is valid UTF-8 holding exactly one JSON object.
    """
    keyed = envelope.selectExpr("*", f"{_KEYS} AS _keys")
    return (keyed.selectExpr("*", "CASE WHEN _keys IS NOT NULL THEN try_variant_get("
                             "try_parse_json(concat('[', cast(value AS string), ']')), '$[0]', 'variant') END AS _doc")
            .selectExpr("*", "_doc IS NOT NULL AS parsed"))


def _json_type(name: str) -> Column:
    """JSON type of a top-level field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN',
    'VOID' for an explicit null, null when the key is absent."""
    return F.schema_of_variant(_raw(name, "variant"))


def _raw(name: str, target: str) -> Column:
    return F.try_variant_get("_doc", f"$.{name}", target)


def _number(t: str) -> str:
    return f"({t} IN {_INTS} OR startswith({t}, 'DECIMAL') OR {t} IN ('DOUBLE', 'FLOAT'))"


def _mended_int(t: str, v: str) -> str:
    """SQL for a whole number that may have been sent as text or with a fraction (rounded half away from zero)."""
    text = f"try_variant_get({v}, '$', 'string')"
    return (f"CASE WHEN {t} IN {_INTS} THEN try_variant_get({v}, '$', 'int') "
            f"WHEN {t} = 'STRING' AND {text} RLIKE '^ *[+-]?[0-9]+ *\\\\z' THEN try_cast(trim({text}) AS int) "
            f"WHEN {_number(t)} THEN try_cast(round(try_variant_get({v}, '$', '{_WIDE_DECIMAL}'), 0) AS int) END")


def _typed_raw(f, mend_numbers: bool = False) -> str:
    """SQL for the field's value in its loaded type, read only when its JSON type allows it."""
    t, v = f"_t_{f.name}", f"_f.{f.name}"
    if f.kind in (TEXT, TIMESTAMP):
        return f"CASE WHEN {t} = 'STRING' THEN try_variant_get({v}, '$', 'string') END"
    if f.kind == INT and mend_numbers:
        return _mended_int(t, v)
    if f.kind == INT:
        return f"CASE WHEN {t} IN {_INTS} THEN try_variant_get({v}, '$', 'int') END"
    if f.kind == BOOL:
        return f"CASE WHEN {t} = 'BOOLEAN' THEN try_variant_get({v}, '$', 'boolean') END"
    numeric_text = f"({t} = 'STRING' AND try_cast(try_variant_get({v}, '$', 'string') AS double) IS NOT NULL)"
    value = f"try_variant_get({v}, '$', '{_WIDE_DECIMAL}')"
    # Text of a number too large to read stands for one that no column holds.
    too_large = f"abs(try_cast(try_variant_get({v}, '$', 'string') AS double)) BETWEEN 1e15 AND 1e300"
    return (f"CASE WHEN {_number(t)} THEN {value} WHEN {numeric_text} THEN "
            f"coalesce({value}, CASE WHEN {too_large} THEN cast(1e15 AS {_WIDE_DECIMAL}) END) END")


def _read_value(f) -> str | None:
    """SQL for what both the tests and the loaded value need of a field: rounded money, or a zoneless time (null if it is none)."""
    if f.kind in (MONEY, PERCENT):
        return f"round(_v_{f.name}, 2)"
    if f.kind == TIMESTAMP:
        return f"try_cast(regexp_extract(_v_{f.name}, {_LOCAL}, 1) AS timestamp_ntz)"
    return None


def _field_tests(f) -> dict[str, str]:
    """SQL failure flags of a field, over ``_t_<field>`` (JSON type), ``_v_<field>`` (value) and ``_r_<field>`` (value as read)."""
    t, v, r = f"_t_{f.name}", f"_v_{f.name}", f"_r_{f.name}"
    present = f"({t} IS NOT NULL AND {t} != 'VOID')"
    tests = {}
    if f.kind in (TEXT, TIMESTAMP):
        tests[BAD_TYPE] = f"{present} AND {t} != 'STRING'"
    elif f.kind == INT:
        tests[BAD_TYPE] = f"{present} AND {v} IS NULL"
    elif f.kind == BOOL:
        tests[BAD_TYPE] = f"{present} AND {t} != 'BOOLEAN'"
    else:
        # A number, or text holding a number; a number too large to read is an overflow.
        limit = 10 ** INT_DIGITS[f.kind]
        tests[BAD_TYPE] = f"{present} AND NOT {_number(t)} AND {v} IS NULL"
        tests[OVERFLOW] = f"{present} AND (({_number(t)} AND {v} IS NULL) OR abs({r}) >= {limit})"
    if f.kind == TEXT and f.max_len:
        tests[TOO_LONG] = f"char_length({v}) > {f.max_len}"
    if f.kind == TIMESTAMP:
        tests[BAD_TIMESTAMP] = f"{v} IS NOT NULL AND {r} IS NULL"
    return tests


def _loaded_value(f) -> str:
    if f.kind == MONEY:
        return f"try_cast(_r_{f.name} AS {MONEY_TYPE.simpleString()})"
    if f.kind == PERCENT:
        return f"try_cast(_r_{f.name} AS {PERCENT_TYPE.simpleString()})"
    return f"_r_{f.name}" if f.kind == TIMESTAMP else f"_v_{f.name}"


def _any(conds: list[str]) -> str:
    if not conds:
        return "false"
    return " OR ".join(f"coalesce({c}, false)" for c in conds)


def _missing_sql(spec: EventSpec) -> str:
    required = ", ".join(_sql_text(k) for k in spec.required)
    return f"CASE WHEN parsed THEN sort_array(array_except(array({required}), _keys)) END"


def _absent_sql(spec: EventSpec) -> str:
    """Required keys whose value is absent (not even a JSON null), in ascending order.

    Uses the per-field JSON types: an absent key has no type, an explicit null has type VOID.
    """
    items = ", ".join(f"CASE WHEN _t_{k} IS NULL THEN {_sql_text(k)} END" for k in spec.required)
    return f"array_compact(array({items}))"


def missing_keys(spec: EventSpec) -> Column:
    """Ascending array of required keys absent from the payload; null when not parsed."""
    return F.expr(_missing_sql(spec))


def conform(envelope: DataFrame, spec: EventSpec, mend_numbers: bool = False) -> DataFrame:
    """Validate one topic's messages against the warehouse schema.

    Returns the envelope columns plus ``valid``, ``reason`` (the first failing test, null when
    valid) and every loaded field typed as the warehouse stores it: text as sent, whole numbers
    as int, money rounded half-up to cents, timestamps zoneless with any zone suffix dropped. With
    ``mend_numbers``, whole numbers sent as text or with a fraction are accepted too.

    The work is staged (JSON types, then typed values, then rounding and times, then tests, then the reason) so that each
    value is extracted once and every generated projection stays small enough to compile. The
    expressions are written as SQL text, which keeps building the plan cheap.
    """
    fields = [f for f in spec.fields if f.kind != IGNORED]
    base = list(envelope.columns)
    struct = "struct<" + ",".join(f"{f.name}:variant" for f in fields) + ">"
    # One parse per message: the payload becomes a VARIANT, and an object-to-struct cast gives each
    # field (null when the payload is not a JSON object).
    doc = f"CASE WHEN {_UTF8} AND {_ALONE} THEN try_parse_json(concat('[', cast(value AS string), ']')) END"
    decoded = (envelope.selectExpr(*base, f"try_variant_get({doc}, '$[0]', '{struct}') AS _f")
               .selectExpr(*base, "_f", "_f IS NOT NULL AS parsed"))
    typed = decoded.selectExpr(*base, "parsed", "_f",
                               *[f"schema_of_variant(_f.{f.name}) AS _t_{f.name}" for f in fields])
    valued = typed.selectExpr(*base, "parsed", f"CASE WHEN parsed THEN {_absent_sql(spec)} END AS _missing",
                              *[f"_t_{f.name}" for f in fields],
                              *[f"{_typed_raw(f, mend_numbers)} AS _v_{f.name}" for f in fields])
    groups: dict[str, list[str]] = {}
    for f in fields:
        for reason, test in _field_tests(f).items():
            groups.setdefault(reason, []).append(test)
    read = valued.selectExpr("*", *[f"{_read_value(f)} AS _r_{f.name}" for f in fields if _read_value(f)])
    flagged = read.selectExpr(
        *base, "parsed", "_missing",
        f"coalesce(_t_{spec.uuid_field} = 'VOID', false) AS _null_key",
        *[f"{_any(groups.get(r, []))} AS _{r}" for r in (BAD_TYPE, TOO_LONG, OVERFLOW, BAD_TIMESTAMP)],
        *[f"{_loaded_value(f)} AS {f.name}" for f in fields])
    reason = ("CASE WHEN NOT parsed THEN 'malformed' WHEN size(_missing) > 0 THEN 'missing_field' "
              "WHEN _null_key THEN 'null_key' WHEN _bad_type THEN 'bad_type' WHEN _too_long THEN 'too_long' "
              "WHEN _overflow THEN 'overflow' WHEN _bad_timestamp THEN 'bad_timestamp' END")
    return flagged.selectExpr(*base, f"{reason} AS reason", *[f.name for f in fields], f"({reason}) IS NULL AS valid")


CONFORMED_TOPICS = [t for t in TOPICS if EVENT_SPECS[t].conformed]


def stage(envelope: DataFrame, topics=None, mend_numbers: bool = False) -> DataFrame:
    """Validate customer, product and order messages once and materialise the result.

    One row per message: envelope columns, ``valid``, ``reason`` and the typed fields of every
    conformed topic (null where a field does not belong to the message's topic). The frame is
    written once to the session's shared checkpoint folder, so the loads, rejects and audits that
    read it neither repeat the validation nor inline its expressions into their own plans.
    """
    topics = topics or CONFORMED_TOPICS
    frames = [conform(envelope.filter(F.col("topic") == t), EVENT_SPECS[t], mend_numbers) for t in topics]
    staged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return materialize(staged, "staged-events")


def conform_topics(envelope: DataFrame) -> DataFrame:
    """``topic, partition, offset, valid, reason`` for every customer, product and order message.

    Nothing is written: the result is the only reader of the validation.
    """
    frames = [conform(envelope.filter(F.col("topic") == t), EVENT_SPECS[t]) for t in CONFORMED_TOPICS]
    return reduce(DataFrame.unionByName, [f.select(*ENVELOPE_KEYS, "valid", "reason") for f in frames])


def valid_events(staged: DataFrame, spec: EventSpec) -> DataFrame:
    """Typed rows of the staged messages of ``spec.topic`` that pass validation."""
    fields = [f.name for f in spec.fields if f.kind != IGNORED]
    return (staged.where((F.col("topic") == spec.topic) & F.col("valid"))
            .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", *fields))


def rejected_events(staged: DataFrame) -> DataFrame:
    """Envelope and reason of the staged messages that fail validation."""
    return staged.where(~F.col("valid")).select("topic", "partition", "offset", "key", "value", "reason")


def decode_summary(envelope: DataFrame) -> DataFrame:
    """Per message: parsed, its own UUID (when a JSON string), top-level field count and the
    sorted required keys it lacks (empty when none, null when not parsed)."""
    frames = []
    for topic, spec in EVENT_SPECS.items():
        d = decode(envelope.filter(F.col("topic") == topic))
        uuid_type = _json_type(spec.uuid_field)
        frames.append(d.select(
            *ENVELOPE_KEYS, "parsed",
            F.when(uuid_type == "STRING", _raw(spec.uuid_field, "string")).alias("entity_uuid"),
            F.when(F.col("parsed"), F.size("_keys")).cast("int").alias("field_count"),
            missing_keys(spec).alias("missing")))
    return reduce(DataFrame.unionByName, frames)


def route_counts(envelope: DataFrame) -> DataFrame:
    """Messages per topic and the loader each topic feeds; deliveries are consumed and discarded."""
    targets = F.create_map(*[x for kv in TOPIC_TARGETS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return (envelope.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("target", F.coalesce(targets[F.col("topic")], F.lit("discarded"))))
