"""Schema evolution for stored tables, preserving existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartferry.migration.loading import PRIOR_TABLES, create_missing_tables, report_name
from cartferry.operators.constraints import violations
from cartferry.operators.frames import create_literal_df, with_label_columns, union_all
from cartferry.operators.layout import conform_to_schema, default_value, evolve_schema
from cartferry.plans.targets import LOADED_TABLES, SHOP_ORDER, TargetTable
from cartferry.sources.legacy import Source
from cartferry.sources.warehouse import Warehouse


def evolve_tables(target: Warehouse, tables: Sequence[TargetTable]) -> None:
    """Apply schema changes to stored tables in a single commit, skipping tables that are already up to date.

    A table is rewritten only if its stored values change. Values that violate a new constraint are kept and
    reported in ``<table>_violations``.
    """
    with target.commit() as commit:
        for table in tables:
            stored_table = target.table(table.name)
            new_schema = evolve_schema(stored_table.schema, table.changes)
            if stored_table.schema == new_schema:
                continue
            if not stored_table.paths:
                commit.create_empty(table.name, new_schema)
                continue
            df = target.read(table.name)
            if _preserves_all_values(stored_table.schema, new_schema):
                commit.widen(table.name, new_schema)
            else:
                commit.replace(table.name, conform_to_schema(df, new_schema))
            commit.replace(report_name(table), _find_violations(df, table, new_schema))


def _preserves_all_values(old_schema: StructType, new_schema: StructType) -> bool:
    """Return whether every existing column is retained with the same type and no added column has a default."""
    new_types = {field.name: field.dataType for field in new_schema}
    needs_backfill = any(
        "default" in field.metadata
        for field in new_schema
        if field.name not in old_schema.names
    )
    return not needs_backfill and all(
        new_types.get(field.name) == field.dataType for field in old_schema
    )


def _find_violations(
    df: DataFrame, table: TargetTable, schema: StructType
) -> DataFrame:
    """Validate the existing, uncast values and the defaults of added columns against ``schema``."""
    added_columns = {
        field.name: default_value(field)
        for field in schema
        if field.name not in df.columns
    }
    extended_df = df.withColumns(added_columns | {"source_id": F.col(table.key)})
    return with_label_columns(violations(extended_df, schema), target_table=table.name)


def evolve_order_schema(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Evolve the schema of the stored ``shop_order`` table and return its rows.

    Adds five timestamp columns, drops one, and casts the place, carrier and type codes to strings. Timestamps are
    not shifted and nulls are not replaced.
    """
    warehouse = Warehouse(spark, target)
    create_missing_tables(source, warehouse, [SHOP_ORDER])
    evolve_tables(warehouse, [SHOP_ORDER])
    return warehouse.read(SHOP_ORDER.name)


def evolve_all_target_schemas(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Evolve the schemas of all nine loaded tables in a single commit and return a column-level schema diff.

    ``change`` is ``added``, ``dropped``, ``retyped``, ``rules_changed`` or ``unchanged``; a rerun reports every
    column as unchanged. ``values_before`` and ``values_after`` are the column's stored non-null counts, so they
    differ exactly where values were lost or backfilled.
    """
    warehouse = Warehouse(spark, target)
    create_missing_tables(source, warehouse, LOADED_TABLES, filled=PRIOR_TABLES)
    old_snapshot = Warehouse(spark, warehouse.location)
    evolve_tables(warehouse, LOADED_TABLES)
    diff_rows = [
        (table.name, *column_diff)
        for table in LOADED_TABLES
        for column_diff in _diff_schemas(
            old_snapshot.table(table.name).schema, warehouse.table(table.name).schema
        )
    ]
    report_columns = (
        "target_table",
        "column_name",
        "change",
        "declared_before",
        "declared_after",
    )
    report_df = create_literal_df(spark, **dict(zip(report_columns, zip(*diff_rows))))
    for snapshot, count_column in (
        (old_snapshot, "values_before"),
        (warehouse, "values_after"),
    ):
        counts_df = _value_counts(snapshot).withColumnRenamed(
            "value_count", count_column
        )
        report_df = report_df.join(
            counts_df, ["target_table", "column_name"], "left"
        ).fillna(0, count_column)
    return report_df


def _value_counts(target: Warehouse) -> DataFrame:
    def count_non_nulls(table: TargetTable) -> DataFrame:
        df = target.read(table.name)
        counts_df = df.agg(*(F.count(name).alias(name) for name in df.columns))
        return with_label_columns(
            counts_df.unpivot([], None, "column_name", "value_count"),
            target_table=table.name,
        )

    populated_tables = [
        table for table in LOADED_TABLES if target.table(table.name).paths
    ]
    return union_all(map(count_non_nulls, populated_tables or LOADED_TABLES[:1]))


def _diff_schemas(
    old_schema: StructType, new_schema: StructType
) -> list[tuple[str, str, str, str]]:
    old_fields, new_fields = (
        {field.name: field for field in schema} for schema in (old_schema, new_schema)
    )
    field_pairs = {
        name: (old_fields.get(name), new_fields.get(name))
        for name in new_fields | old_fields
    }
    return [
        (name, _classify_change(*pair), *map(_format_field, pair))
        for name, pair in field_pairs.items()
    ]


def _classify_change(old: StructField | None, new: StructField | None) -> str:
    if old is None:
        return "added"
    if new is None:
        return "dropped"
    if old.dataType != new.dataType:
        return "retyped"
    return "unchanged" if old.metadata == new.metadata else "rules_changed"


def _format_field(field: StructField | None) -> str:
    """A column in words, such as ``string(255) required``."""
    if field is None:
        return "absent"
    metadata = field.metadata
    parts = [
        field.dataType.simpleString()
        + (f"({metadata['max_length']})" if "max_length" in metadata else "")
    ]
    parts += [flag for flag in ("required", "unique") if metadata.get(flag)]
    parts += [
        f"{key} {metadata[key]}"
        for key in ("value_range", "default")
        if key in metadata
    ]
    return " ".join(parts)
