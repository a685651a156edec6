"""JSON serialization and deserialization of records, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    element_at,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    schema_of_variant,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from txnflow.functions.dates import format_iso, from_epoch_seconds, parse_timestamp
from txnflow.functions.documents import parse_json
from txnflow.functions.expressions import let, pushdown_barrier
from txnflow.functions.numbers import finite
from txnflow.functions.text import decode_utf8, encode_utf8
from txnflow.record import EXPORT_FIELDS, FIELDS, Field, names, wire_schema

POSITION_COLUMNS = ["msg_partition", "msg_offset"]
# Publication order across partitions.
PUBLISH_ORDER_COLUMNS = ["msg_timestamp", *POSITION_COLUMNS]

# Types that need stricter validation than Spark's JSON parser applies.
_STRICT_CONVERTERS = {"double": finite, "timestamp": parse_timestamp}

# Matches the parser's output when it coerces a number with a fraction or exponent to a string.
# The value has been round-tripped through a double, so it may have lost precision.
_COERCED_NUMBER_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?|"(NaN|-?Infinity)")$'


def encode_record_json(records: DataFrame, fields: Sequence[Field] = FIELDS) -> Column:
    """Serialize each record as a JSON object with ordered fields, explicit nulls and ISO dates."""
    types = dict(records.dtypes)
    columns = [
        format_iso(col(name)).alias(name) if types[name] == "timestamp" else name
        for name in names(fields)
    ]
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def encode_message_value(
    records: DataFrame, fields: Sequence[Field] = FIELDS
) -> Column:
    """Serialize each record as a UTF-8 JSON message."""
    return encode_utf8(encode_record_json(records, fields))


def encode(records: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Add a `msg_value` column with the result of `encode_message_value`."""
    return records.withColumn("msg_value", encode_message_value(records, fields))


def content_hash() -> Column:
    """Return a SHA-256 of a decoded record that is equal for resends and differs for corrections.

    Profile fields are excluded because they are fetched again for every send.
    """
    # Adding zero normalizes -0.0 to 0.0, which would otherwise serialize differently.
    templates = {"double": "{0} + 0D AS {0}", "timestamp": "unix_micros({0}) AS {0}"}
    exprs = (
        templates.get(field.type, "{0}").format(field.name) for field in EXPORT_FIELDS
    )
    return unhex(sha2(to_json(struct(*map(expr, exprs))), 256))


def message_text() -> Column:
    """Decode the message value as a UTF-8 string."""
    return decode_utf8(col("msg_value"))


def decode_wire_records(
    messages: DataFrame, fields: Sequence[Field] = FIELDS
) -> DataFrame:
    """Parse well-formed messages with the wire schema, leaving dates as strings."""
    return messages.select(
        inline(array(from_json(message_text(), wire_schema(fields))))
    )


def decode(messages: DataFrame, fields: Sequence[Field] = FIELDS) -> DataFrame:
    """Add the typed `fields` of each message and a `fault` column. No message is dropped.

    A value that is invalid for its field nulls only that field, with fault 'bad_field'. Anything
    other than one complete JSON object nulls all fields, with fault 'not_object'. Missing, null
    and unknown keys are allowed. Only `fields` are parsed and validated, so pass only those needed.
    """
    raw, typed, record = _build_decode_columns(tuple(fields))
    return (
        messages.withColumn("_sent", pushdown_barrier(raw))
        .withColumn("_typed", pushdown_barrier(typed))
        .select(*messages.columns, inline(array(record)))
    )


@cache
def _build_decode_columns(fields: tuple[Field, ...]) -> tuple[Column, Column, Column]:
    """Build the raw `_sent` struct, the `_typed` struct derived from it, and the final record.

    Nearly all messages parse directly into their types. Only the rest fall back to lenient parsing.
    """
    text, raw = message_text(), col("_sent")
    typed = raw.withField("fault", lit(None).cast("string"))
    checks = ["_sent IS NOT NULL"]
    for field in fields:
        if field.type in _STRICT_CONVERTERS:
            typed = typed.withField(
                field.name, _STRICT_CONVERTERS[field.type](raw[field.name])
            )
            checks.append(
                f"(_typed.{field.name} IS NOT NULL OR _sent.{field.name} IS NULL)"
            )
        elif field.type == "string":
            checks.append(f"({_is_coerced_number(f'_sent.{field.name}')}) IS NOT TRUE")

    nulls = ", ".join(f"CAST(NULL AS {field.type}) AS {field.name}" for field in fields)
    record = coalesce(
        expr(f"if({' AND '.join(checks)}, _typed, NULL)"),
        _parse_record_leniently(text, fields),
        expr(f"struct({nulls}, 'not_object' AS fault)"),
    )
    return parse_json(text, f"struct<{wire_schema(fields)}>"), typed, record


def _cast_variant(value: Column, field: Field) -> Column:
    """Cast a variant to the type of `field`, or to null if it is mistyped or out of range."""
    dtype = schema_of_variant(value)
    if field.type == "double":
        return when(~dtype.isin("STRING", "BOOLEAN"), finite(value.try_cast("double")))
    if field.type == "int":
        return when(dtype == "BIGINT", value.try_cast("int"))
    if field.type == "timestamp":
        from_text = when(dtype == "STRING", parse_timestamp(value.cast("string")))
        return from_text.when(
            dtype == "BIGINT", from_epoch_seconds(value.try_cast("bigint"))
        )
    return value.cast("string")


def _parse_record_leniently(text: Column, fields: Sequence[Field]) -> Column:
    """Parse into variants, which preserve each value's JSON type, and keep every valid value."""
    typed_fields = [field for field in fields if field.type != "string"]
    string_fields = [field for field in fields if field not in typed_fields]
    schema = ", ".join(
        f"{f.name} {'variant' if f in typed_fields else 'string'}" for f in fields
    )

    def build_record(parsed: Column) -> Column:
        raw = parsed[0]
        verbatim = element_at(parsed, -1)
        values, has_bad_field = {}, lit(False)
        for name in names(string_fields):
            original_number = when(
                raw[name].rlike(_COERCED_NUMBER_PATTERN), verbatim[name]
            )
            values[name] = coalesce(original_number, raw[name])
        for field in typed_fields:
            variant = raw[field.name]
            values[field.name] = _cast_variant(variant, field)
            has_bad_field |= values[field.name].isNull() & (
                schema_of_variant(variant) != "VOID"
            )
        record = (values[name].alias(name) for name in names(fields))
        fault = when(has_bad_field, "bad_field").alias("fault")
        return when(raw.isNotNull(), struct(*record, fault))

    # Quote numbers in string fields to preserve their digits. Reparse only if the text changed.
    keys = "|".join(names(string_fields))
    quoted = regexp_replace(
        text, rf'("(?:{keys})"\s*:\s*)([-+\dNI][^\s,}}\]"]*)', '$1"$2"'
    )
    payloads = array_distinct(array(text, quoted))
    return let(
        transform(payloads, lambda x: parse_json(x, f"struct<{schema}>")), build_record
    )


def _is_coerced_number(value: str) -> str:
    """Return a SQL predicate that matches numbers the parser coerced to strings.

    Numbers sort before ':', so the comparison short-circuits the regex for most strings.
    """
    return f"{value} < ':' AND {value} RLIKE r'{_COERCED_NUMBER_PATTERN}'"
