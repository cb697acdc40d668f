"""Validate a table's columns and conform them to its declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farelake.errors import SourceError
from farelake.functions import utc_time


def as_text(field: StructField) -> Column:
    """Serialize an array, struct or map column to JSON, and cast any other type to string."""
    if isinstance(field.dataType, (ArrayType, StructType, MapType)):
        return F.to_json(field.name)
    return F.col(field.name).cast("string")


def _lossless_conversion(field: StructField, target_type: DataType) -> Column | None:
    """Convert a compatible timestamp, integer or decimal column to `target_type`, or return None if incompatible."""
    source_type = field.dataType
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return utc_time(field.name)
    both_integral = isinstance(source_type, IntegralType) and isinstance(
        target_type, IntegralType
    )
    both_decimal = isinstance(source_type, DecimalType) and isinstance(
        target_type, DecimalType
    )
    if both_integral or (both_decimal and source_type.scale <= target_type.scale):
        return F.col(field.name).cast(target_type)
    return None


def conform(
    df: DataFrame,
    table: str,
    schema: StructType,
    flattened: Sequence[str] = (),
    exact_types: bool = True,
) -> DataFrame:
    """Select the columns of `schema` by name, serializing the `flattened` ones to strings.

    Raises `SourceError` on a missing column or type mismatch. If `exact_types` is False, timezone-aware
    timestamps and numeric types of a different width are converted instead.
    """
    actual_fields = {field.name: field for field in df.schema}
    conversions, errors = {}, []
    for expected in schema:
        name, field = expected.name, actual_fields.get(expected.name)
        if field is None:
            errors.append(f"column {name} is missing")
        elif field.dataType == expected.dataType:
            continue
        elif name in flattened:
            conversions[name] = as_text(field)
        elif (
            not exact_types
            and (converted := _lossless_conversion(field, expected.dataType))
            is not None
        ):
            conversions[name] = converted
        else:
            errors.append(
                f"column {name} is {field.dataType.simpleString()}, not {expected.dataType.simpleString()}"
            )
    if errors:
        raise SourceError(f"table {table}: {'; '.join(errors)}")
    if not conversions and list(actual_fields) == schema.names:
        return df
    return df.select(
        *(
            conversions[name].alias(name) if name in conversions else name
            for name in schema.names
        )
    )
