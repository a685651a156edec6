"""Recover fields that a producer sent in the wrong format, when the value is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    lower,
    map_entries,
    regexp_replace,
    size,
    struct,
    transform,
    translate,
    when,
)

from txnflow.functions.dates import parse_timestamp
from txnflow.functions.documents import parse_json
from txnflow.functions.expressions import let, pushdown_barrier
from txnflow.functions.numbers import parse_double, parse_int
from txnflow.operators.codec import message_text
from txnflow.record import FIELDS, Field, names

KEY_SEPARATORS = " _-"
ZERO_FRACTION_PATTERN = r"\.0+\z"

_PARSERS = {
    "string": lambda text: text,
    "double": parse_double,
    "int": lambda text: parse_int(regexp_replace(text, ZERO_FRACTION_PATTERN, "")),
    "timestamp": parse_timestamp,
}


def repair(records: DataFrame) -> DataFrame:
    """Fill null fields of decoded messages from the raw JSON, and list them in `repaired_fields`.

    Tolerates keys that differ in case or separators, quoted numbers, integers written as `39.0`,
    and objects wrapped in a single-element array. A field stays null if matching keys have
    conflicting values, and decoded values are never overwritten. `fault` is cleared for records
    that end up complete. Also works on streaming DataFrames, as a relay step.
    """
    is_incomplete = expr(" OR ".join(f"{name} IS NULL" for name in names()))
    raw_fields = coalesce(
        parse_json(message_text(), "map<string, string>"),
        _single_element_or_null(
            parse_json(message_text(), "array<map<string, string>>")
        ),
    )
    recovered = let(
        map_entries(raw_fields),
        lambda entries: struct(*(_meant(entries, f) for f in FIELDS)),
    )
    repaired_name_exprs = (
        f"if({n} IS NULL AND _meant.{n} IS NOT NULL, '{n}', NULL)" for n in names()
    )
    return (
        records.withColumn("_meant", pushdown_barrier(when(is_incomplete, recovered)))
        .withColumn("repaired_fields", concat_ws(",", *map(expr, repaired_name_exprs)))
        .withColumns({name: coalesce(name, f"_meant.{name}") for name in names()})
        .withColumn("fault", when(is_incomplete, col("fault")))
        .drop("_meant")
    )


def _meant(entries: Column, field: Field) -> Column:
    def parse_candidate(entry: Column) -> Column:
        normalized_key = lower(translate(entry["key"], KEY_SEPARATORS, ""))
        return when(normalized_key == field.name, _PARSERS[field.type](entry["value"]))

    candidates = array_distinct(array_compact(transform(entries, parse_candidate)))
    return when(col(field.name).isNull(), _single_element_or_null(candidates)).alias(
        field.name
    )


def _single_element_or_null(items: Column) -> Column:
    return let(items, lambda arr: when(size(arr) == 1, arr[0]))
