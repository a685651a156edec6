"""Validate raw string rows and convert them to typed records, recording every rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, struct

from txnflow.functions.expressions import pushdown_barrier
from txnflow.functions.numbers import parse_double, parse_int
from txnflow.operators.profiles import PROFILE_COLUMNS, ProfileSource
from txnflow.record import EXPORT_FIELDS

NUMERIC_FIELDS = [field for field in EXPORT_FIELDS if field.is_number]
_PARSERS = {"double": parse_double, "int": parse_int}


def normalize_columns(export_rows: DataFrame) -> DataFrame:
    """Rename the columns of the `export_rows` table to the record's field names."""
    return export_rows.withColumnsRenamed(
        {f.export_column: f.name for f in EXPORT_FIELDS}
    )


def with_parsed_numbers(df: DataFrame) -> DataFrame:
    """Add `numbers`, a struct of the parsed numeric fields, with null for invalid values."""
    numbers = (
        _PARSERS[field.type](col(field.name)).alias(field.name)
        for field in NUMERIC_FIELDS
    )
    return df.withColumn("numbers", pushdown_barrier(struct(*numbers)))


def has_valid_numbers() -> Column:
    """Check that every field in `numbers` was parsed successfully."""
    return expr(
        " AND ".join(f"numbers.{field.name} IS NOT NULL" for field in NUMERIC_FIELDS)
    )


def is_publishable() -> Column:
    """Check that an enriched row has valid numbers and a profile. String fields are not checked."""
    return has_valid_numbers() & (col("outcome") == "ok")


def to_typed_rows(df: DataFrame) -> DataFrame:
    """Convert the numeric fields to their types, dropping rows with any invalid number."""
    return _flatten_parsed_numbers(with_parsed_numbers(df).where(has_valid_numbers()))


def enrich_and_validate(df: DataFrame, profile_source: ProfileSource) -> DataFrame:
    """Add a profile and `numbers` to raw rows, as input for `accepted` and `get_rejected_rows`."""
    return with_parsed_numbers(profile_source.attach(df))


def accepted(enriched_df: DataFrame) -> DataFrame:
    """Return the publishable rows, with typed numbers and the profile fields."""
    return _flatten_parsed_numbers(enriched_df.where(is_publishable())).drop("outcome")


def get_rejected_rows(enriched_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values and a `faults` array.

    Each fault has a `field_name`, `reason` and `raw_value`. For a numeric field, the reason is
    'missing', 'empty' or 'invalid'. For a profile, it is the lookup's outcome.
    """
    fault_exprs = [
        f"""IF(numbers.{name} IS NULL, named_struct(
            'field_name', '{name}',
            'reason', CASE WHEN {name} IS NULL THEN 'missing'
                           WHEN {name} RLIKE r'\\S' THEN 'invalid' ELSE 'empty' END,
            'raw_value', {name}), NULL)"""
        for name in (field.name for field in NUMERIC_FIELDS)
    ]
    fault_exprs.append(
        """IF(outcome <> 'ok', named_struct(
            'field_name', 'profile', 'reason', outcome, 'raw_value', CAST(NULL AS string)), NULL)"""
    )
    return (
        enriched_df.where(~is_publishable())
        .withColumn("faults", array_compact(array(*map(expr, fault_exprs))))
        .drop("numbers", "outcome", *PROFILE_COLUMNS)
    )


def _flatten_parsed_numbers(df: DataFrame) -> DataFrame:
    typed_columns = {
        field.name: col(f"numbers.{field.name}") for field in NUMERIC_FIELDS
    }
    return df.withColumns(typed_columns).drop("numbers")
