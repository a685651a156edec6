"""Strict parsing of JSON documents."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from txnflow.functions.expressions import let

_JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}

# The sentinels are random so that input cannot spoof the wrapper it is parsed in.
_SENTINEL = f"k{secrets.token_hex(8)}"
_SENTINEL_NUMBER = secrets.randbits(31)


def parse_json(text: Column, data_type: str) -> Column:
    """Parse exactly one complete JSON value matching `data_type`, or return null.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text
    is wrapped in an array and followed by a sentinel. The sentinel is the second element only if
    the text is a single complete value.
    """
    element_type = DataType.fromDDL(data_type)
    needs_sentinel_field = isinstance(element_type, StructType) and not _text_fields(
        element_type
    )
    if needs_sentinel_field:
        element_type.add(_SENTINEL, "string")
    sentinel, is_sentinel = _build_sentinel(element_type)
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f",{json.dumps(sentinel)}]}}")
    )
    schema = StructType().add(_SENTINEL, ArrayType(element_type)).add("fault", "string")

    def extract_value(wrapper: Column) -> Column:
        items = wrapper[_SENTINEL]
        is_valid = wrapper["fault"].isNull() & is_sentinel(get(items, 1))
        return when(
            is_valid,
            items[0].dropFields(_SENTINEL) if needs_sentinel_field else items[0],
        )

    return let(from_json(wrapped, schema, _JSON_OPTIONS), extract_value)


def _build_sentinel(data_type: DataType) -> tuple[object, Callable[[Column], Column]]:
    """Return a sentinel value of `data_type` and a predicate that matches it."""
    if isinstance(data_type, ArrayType):
        element, is_sentinel = _build_sentinel(data_type.elementType)
        return [element], lambda value: is_sentinel(get(value, 0))
    if isinstance(data_type, StructType | MapType):
        key = (
            _SENTINEL if isinstance(data_type, MapType) else _text_fields(data_type)[0]
        )
        member, is_sentinel = _build_sentinel(
            getattr(data_type, "valueType", StringType())
        )
        return {key: member}, lambda value: is_sentinel(value[key])
    if isinstance(data_type, NumericType):
        return _SENTINEL_NUMBER, lambda value: value == _SENTINEL_NUMBER
    return _SENTINEL, lambda value: value.cast("string") == _SENTINEL


def _text_fields(struct: StructType) -> list[str]:
    return [
        field.name
        for field in struct
        if field.dataType.typeName() in ("string", "variant")
    ]


def json_type(variant_schema: Column) -> Column:
    """Map a `schema_of_variant` result to string, number, boolean, null, object or array."""
    return (
        when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(variant_schema.startswith("OBJECT"), "object")
        .when(variant_schema.startswith("ARRAY"), "array")
        .when(variant_schema.isNotNull(), "number")
    )
