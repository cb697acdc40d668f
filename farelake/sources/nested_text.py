"""Convert database list and point literals to the JSON strings stored in the raw tables.

A list is `{a,NULL,"b c"}`: elements are double-quoted and backslash-escaped where needed, and only an unquoted NULL
is null. A point is `(lat,lng)`, with null fields left empty. Values that are already JSON pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.errors import SourceError
from farelake.schemas import TEXT, Entity

ENTRY_PATTERN = r'"(?:[^"\\]|\\(?s:.))*+"|[^{},"\\]++'
LIST_PATTERN = rf"\A\{{(?:(?:{ENTRY_PATTERN})(?:,(?:{ENTRY_PATTERN}))*+)?\}}\z"
POINT_PATTERN = r"\A\(([^,()]*),([^,()]*)\)\z"


def with_json_text(df: DataFrame, entity: Entity) -> DataFrame:
    """Convert the entity's string-typed list and point columns to JSON.

    Raises `SourceError` eagerly, naming the column, if a value cannot be parsed. Validation takes an extra pass,
    which is cheap because only snapshot tables have these columns.
    """
    converters = dict.fromkeys(entity.lists, list_as_json) | dict.fromkeys(
        entity.points, point_as_json
    )
    string_cols = [
        field.name
        for field in df.schema
        if field.name in converters and field.dataType == TEXT
    ]
    if not string_cols:
        return df
    converted = {name: converters[name](F.col(name)) for name in string_cols}

    def build_parse_error(name: str) -> Column:
        message = F.format_string(
            f"table {entity.name}: column {name} of %s cannot be read", entity.key
        )
        return F.when(F.col(name).isNotNull() & converted[name].isNull(), message)

    if (
        error_row := df.select(
            F.coalesce(*map(build_parse_error, string_cols)).alias("complaint")
        )
        .dropna()
        .first()
    ):
        raise SourceError(error_row.complaint)
    # Validate again at load time, because the source is re-read and may have changed by then.
    validated = {
        name: F.coalesce(converted[name], F.raise_error(build_parse_error(name)))
        for name in string_cols
    }
    return df.withColumns(
        {
            name: F.when(F.col(name).isNotNull(), value)
            for name, value in validated.items()
        }
    )


def list_as_json(text: Column) -> Column:
    """Convert a list literal to a JSON array of strings, or null if `text` is not a valid list."""

    def parse_entry(entry: Column) -> Column:
        unescaped = F.regexp_replace(
            entry.substr(F.lit(2), F.length(entry) - 2), r"(?s)\\(.)", "$1"
        )
        return F.when(entry.startswith('"'), unescaped).when(
            F.upper(entry) != "NULL", entry
        )

    entries = F.transform(
        F.regexp_extract_all(text, F.lit(ENTRY_PATTERN), 0), parse_entry
    )
    return F.when(text.rlike(LIST_PATTERN), F.to_json(entries)).when(
        F.json_array_length(text).isNotNull(), text
    )


def point_as_json(text: Column) -> Column:
    """Convert a point literal to a JSON object with `lat` and `lng`, or null if `text` is not a valid point."""
    lat, lng = (F.regexp_extract(text, POINT_PATTERN, group) for group in (1, 2))
    is_valid = [
        (coord == "") | coord.try_cast("double").isNotNull() for coord in (lat, lng)
    ]
    point = F.to_json(
        F.struct(
            lat.try_cast("double").alias("lat"), lng.try_cast("double").alias("lng")
        )
    )
    return F.when(text.rlike(POINT_PATTERN) & is_valid[0] & is_valid[1], point).when(
        F.json_object_keys(text).isNotNull(), text
    )
