"""Schema inference and harmonization for JSON records with unknown keys and value types.

Input records have a `members` column produced by `raw_json.parse_members`. A key with conflicting
JSON types becomes a string in every record. Nulls and missing keys are untyped: they cause no
conflict and stay null.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    explode,
    map_filter,
    sort_array,
    transform_values,
)
from pyspark.sql.types import DataType

from skytally.functions import raw_json
from skytally.schemas import BOOLEAN, DOUBLE, LONG, TEXT

_SCALAR_TYPES = {"boolean": BOOLEAN, "float": DOUBLE, "integer": LONG}


@dataclass(frozen=True)
class Field:
    """A discovered JSON key and the column that holds it."""

    key: str
    column: str
    data_type: DataType
    conflicting: bool


def type_profile(records: DataFrame) -> DataFrame:
    """Return each `field`'s `value_types`, `value_count`, and whether its types are `conflicting`.

    `overflows` is true if any integer value in the field does not fit in 64 bits.
    """
    token = col("token")
    value_type = col("value_type")
    is_overflow = (value_type == "integer") & raw_json.decode(token, LONG).isNull()
    type_counts = (
        records.select(explode("members").alias("field", "token"))
        .withColumn("value_type", raw_json.type_of(token))
        .groupBy("field", "value_type")
        .agg(count(token).alias("values"), count_if(is_overflow).alias("too_large"))
    )
    return type_counts.groupBy("field").agg(
        array_join(sort_array(collect_list(value_type)), ",").alias("value_types"),
        F.sum("values").alias("value_count"),
        (count(value_type) > 1).alias("conflicting"),
        (F.sum("too_large") > 0).alias("overflows"),
    )


def discover_fields(records: DataFrame, max_columns: int | None = None) -> list[Field]:
    """Infer one field per JSON key, sorted by key. Arrays and objects are kept as JSON strings.

    Set `max_columns` to guard against records that use keys as data; exceeding it raises
    `ValueError`.
    """
    profile = type_profile(records).orderBy("field")
    profile = (
        profile.collect() if max_columns is None else profile.take(max_columns + 1)
    )
    if max_columns is not None and len(profile) > max_columns:
        raise ValueError(f"The records have more than {max_columns} different keys.")
    columns = _column_names(
        [row.field for row in profile], records.drop("members").columns
    )
    return [
        Field(
            key=row.field,
            column=column,
            data_type=(
                TEXT if row.overflows else _SCALAR_TYPES.get(row.value_types, TEXT)
            ),
            conflicting=row.conflicting,
        )
        for row, column in zip(profile, columns)
    ]


def harmonize(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Replace the `members` column with a typed column for each of `fields`.

    Fields of the same type share a decoder, so the query plan grows by only one lookup per column.
    """
    passthrough_columns = records.drop("members").columns
    types = {f"_{field.data_type.simpleString()}": field.data_type for field in fields}

    def decode_members(data_type: DataType) -> Column:
        keys = [field.key for field in fields if field.data_type == data_type]
        members_of_type = map_filter("members", lambda key, _: key.isin(keys))
        return transform_values(
            members_of_type, lambda _, token: raw_json.decode(token, data_type)
        )

    decoded = records.withColumns(
        {name: decode_members(dtype) for name, dtype in types.items()}
    )
    maps_by_type = {dtype: col(name) for name, dtype in types.items()}
    return decoded.select(
        *passthrough_columns,
        *(maps_by_type[f.data_type][f.key].alias(f.column) for f in fields),
    )


def _column_names(keys: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Convert keys to unique column names, which, unlike JSON keys, are case-insensitive."""
    used_names = {"", *(name.lower() for name in reserved)}
    names = []
    for name in keys:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names
