"""Table schemas with database-style constraints, schema evolution, and conforming DataFrames to a schema.

A schema (or layout) is a ``StructType``. Length limits, required flags, defaults, unique keys and comments are
stored in field metadata, because Parquet preserves metadata but does not natively store or enforce constraints.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cartferry.functions.columns import ColumnOrName
from cartferry.functions.times import null_if_time_overflows, time_text

BIGINT = LongType()
INT = IntegerType()
TINYINT = ByteType()
BOOLEAN = BooleanType()
TEXT = StringType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(38, 2)
DATE = DateType()
TIME = TimestampNTZType()


def column(
    name: str,
    data_type: DataType,
    *,
    max_length: int | None = None,
    value_range: tuple[int, int] | None = None,
    required: bool = False,
    unique: bool = False,
    default: str | int | bool | None = None,
    comment: str | None = None,
    working: bool = False,
) -> StructField:
    """Build a field with constraint metadata. ``max_length`` counts code points, and ``value_range`` is inclusive.

    A ``working`` column is internal to a job and is not part of the table's logical schema.
    """
    properties = {
        "max_length": max_length,
        "value_range": value_range and list(value_range),
        "required": required or None,
        "unique": unique or None,
        "default": default,
        "comment": comment,
        "working": working or None,
    }
    metadata = {key: value for key, value in properties.items() if value is not None}
    return StructField(name, data_type, metadata=metadata)


def layout(**types: DataType) -> StructType:
    """Build a schema without constraints, with columns in argument order."""
    return StructType([column(name, data_type) for name, data_type in types.items()])


def require_columns(
    table_name: str, actual_cols: Iterable[str], required_cols: Iterable[str]
) -> None:
    """Raise a ``ValueError`` listing any missing columns. Matching is case-insensitive, as in Spark."""
    available = {name.lower() for name in actual_cols}
    missing = [name for name in required_cols if name.lower() not in available]
    if missing:
        raise ValueError(f"{table_name} lacks the column(s) {', '.join(missing)}")


@dataclass(frozen=True)
class ChangeColumn:
    """Replace the type and constraints of an existing column, preserving its position."""

    field: StructField

    def apply(self, schema: StructType) -> StructType:
        require_columns("the layout to change", schema.names, [self.field.name])
        return StructType(
            [
                self.field if existing.name == self.field.name else existing
                for existing in schema
            ]
        )


@dataclass(frozen=True)
class AddColumn:
    """Add a column after another one, or at the end. An existing column is replaced in its current position."""

    field: StructField
    after: str | None = None

    def apply(self, schema: StructType) -> StructType:
        if self.field.name in schema.names:
            return ChangeColumn(self.field).apply(schema)
        position = len(schema)
        if self.after:
            require_columns("the layout to change", schema.names, [self.after])
            position = schema.names.index(self.after) + 1
        return StructType(
            [*schema.fields[:position], self.field, *schema.fields[position:]]
        )


@dataclass(frozen=True)
class DropColumn:
    """Drop a column if it exists."""

    name: str

    def apply(self, schema: StructType) -> StructType:
        return StructType([field for field in schema if field.name != self.name])


SchemaChange = AddColumn | ChangeColumn | DropColumn


def add_columns(fields: list[StructField], after: str) -> list[AddColumn]:
    """Build the schema changes that insert ``fields`` consecutively after the given column."""
    predecessors = [after, *(field.name for field in fields)]
    return [
        AddColumn(field, predecessor)
        for field, predecessor in zip(fields, predecessors)
    ]


def evolve_schema(schema: StructType, changes: Iterable[SchemaChange]) -> StructType:
    """Apply schema changes in order. The operation is idempotent."""
    for change in changes:
        schema = change.apply(schema)
    return schema


def map_columns(df: DataFrame, /, **mapping: ColumnOrName) -> DataFrame:
    """Project ``df`` to the named columns, each given as a source column name or an expression."""
    return df.select(*mapping.values()).toDF(*mapping)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, matching columns by name and dropping extra columns.

    Missing columns are filled with their default, or null. Defaults never replace existing nulls. Values
    that cannot be cast become null, and strings are never truncated; to detect such values, validate
    the rows with :mod:`cartferry.operators.constraints` first.
    """
    source_fields = {field.name: field for field in df.schema}
    return df.select(
        *(_conform_column(field, source_fields.get(field.name)) for field in schema)
    )


def default_value(field: StructField) -> Column:
    """Return the field's default as a typed literal, or null if it has none."""
    return F.lit(field.metadata.get("default")).cast(field.dataType.simpleString())


def _conform_column(
    field: StructField, source_field: StructField | None
) -> ColumnOrName:
    target_type = field.dataType.simpleString()
    if source_field is None:
        value = default_value(field)
    elif source_field.dataType == TIME:
        value = (
            time_text(field.name)
            if field.dataType == TEXT
            else null_if_time_overflows(field.name).cast(target_type)
        )
    elif (source_field.dataType, source_field.metadata) != (
        field.dataType,
        field.metadata,
    ):
        value = F.col(field.name).try_cast(target_type)
    else:
        return field.name
    return value.alias(field.name, metadata=field.metadata)
