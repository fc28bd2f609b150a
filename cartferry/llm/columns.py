"""Helpers for adding result columns to a DataFrame without column name collisions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def row_identity(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids, and sorts by id with nulls last."""
    return F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(F.coalesce(F.col(text_column).cast("string"), F.lit(""))).alias(
            "text_hash"
        ),
    )


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_working_{suffix}") not in existing_names
    )


def pack_rows(df: DataFrame, **working: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add the ``working`` columns, so their names cannot collide."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working.items()),
    )


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows` and add the result columns."""
    name = unused_column_name(df.select("row.*"))
    result_struct = F.struct(
        *(column.alias(field) for field, column in results.items())
    ).alias(name)
    return flatten_struct(df.select("row.*", result_struct), name)


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Promote a struct's fields to top-level columns, overwriting existing columns with the same names."""
    fields = df.schema[struct_column].dataType.names
    return df.withColumns(
        {field: F.col(struct_column)[field] for field in fields}
    ).drop(struct_column)
