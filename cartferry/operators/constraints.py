"""Validate rows against a schema's constraints and report the violations.

Validation runs before type conversion, while invalid values can still be detected. The checks take rows with
a ``source_id`` column and report ``column_name``, ``source_id``, ``rule`` and ``found``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from cartferry.functions.columns import any_of, count_true
from cartferry.functions.text import match_key
from cartferry.functions.times import LAST_STORABLE_TIME, timestamp_ntz_literal
from cartferry.operators.frames import explode_matching_cases, union_all
from cartferry.operators.layout import BIGINT, TEXT, TIME, TINYINT, layout
from cartferry.operators.skew import skew_join
from cartferry.runtime import materialize_unless_small

REQUIRED_RULES = ("required",)
DOMAIN_RULES = ("length", "range", "time")
VALUE_RULES = (*REQUIRED_RULES, *DOMAIN_RULES)
ALL_RULES = (*VALUE_RULES, "unique")

TINYINT_RANGE = (-128, 127)

VIOLATION_SCHEMA = layout(column_name=TEXT, source_id=BIGINT, rule=TEXT, found=BIGINT)


class ValueConstraint(NamedTuple):
    """A constraint on a single column, defined by row-level expressions."""

    column_name: str
    kind: str
    broken: Column
    found: Column | None = None
    nearest_fit: Column | None = None


def build_value_constraints(
    df: DataFrame, schema: StructType, rule_types: Collection[str] = VALUE_RULES
) -> list[ValueConstraint]:
    """Build the row-level constraints for the schema columns present in ``df``."""
    input_types = {field.name: field.dataType for field in df.schema}
    fields = [field for field in schema if field.name in input_types]
    return [
        rule
        for field in fields
        for rule in _build_field_constraints(field, input_types[field.name], rule_types)
    ]


def _build_field_constraints(
    field: StructField, input_type: DataType, rule_types: Collection[str]
) -> Iterator[ValueConstraint]:
    name, metadata = field.name, field.metadata
    if "required" in rule_types and metadata.get("required"):
        empty_value = F.lit("" if field.dataType == TEXT else "0").try_cast(
            field.dataType
        )
        yield ValueConstraint(name, "required", F.isnull(name), nearest_fit=empty_value)
    if "length" in rule_types and (max_length := metadata.get("max_length")):
        length = F.char_length(name)
        # Check the cheap byte length first to avoid counting code points for short values.
        is_too_long = (F.octet_length(name) > max_length) & (length > max_length)
        yield ValueConstraint(
            name, "length", is_too_long, length, F.left(name, F.lit(max_length))
        )
    is_narrowing_cast = field.dataType == TINYINT and input_type != TINYINT
    if "range" in rule_types and (
        bounds := metadata.get("value_range", is_narrowing_cast and TINYINT_RANGE)
    ):
        value, (low, high) = F.col(name), map(F.lit, bounds)
        yield ValueConstraint(
            name,
            "range",
            ~value.between(low, high),
            value,
            F.least(F.greatest(value, low), high),
        )
    if "time" in rule_types and field.dataType == input_type == TIME:
        yield ValueConstraint(
            name, "time", F.col(name) > timestamp_ntz_literal(LAST_STORABLE_TIME)
        )


def violates_any_rule(
    df: DataFrame, schema: StructType, rule_types: Collection[str]
) -> Column:
    """Return a predicate that matches rows violating at least one constraint of the given types."""
    return any_of(
        rule.broken for rule in build_value_constraints(df, schema, rule_types)
    )


def violations(
    df: DataFrame, schema: StructType, rule_types: Collection[str] = ALL_RULES
) -> DataFrame:
    """Return one row per constraint violation. All rows that share a duplicated unique key are reported."""
    reports = []
    if rules := build_value_constraints(df, schema, rule_types):
        cases = [
            (
                rule.broken,
                _build_violation_struct(rule.column_name, rule.kind, rule.found),
            )
            for rule in rules
        ]
        reports.append(explode_matching_cases(df, ["source_id"], cases))
    for field in schema:
        if (
            "unique" in rule_types
            and field.metadata.get("unique")
            and field.name in df.columns
        ):
            flagged_df = with_first_duplicate_id(
                df.select("source_id", field.name), field.name
            )
            duplicate_case = (
                F.isnotnull("first_holder"),
                _build_violation_struct(field.name, "unique"),
            )
            reports.append(
                explode_matching_cases(flagged_df, ["source_id"], [duplicate_case])
            )
    return union_all(reports or [df.select("source_id").limit(0)]).to(VIOLATION_SCHEMA)


def _build_violation_struct(
    column_name: str, rule_type: str, observed_value: Column | None = None
) -> Column:
    fields = {"column_name": column_name, "rule": rule_type, "found": observed_value}
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def with_first_duplicate_id(
    df: DataFrame, column_name: str, id_column: str = "source_id"
) -> DataFrame:
    """Add ``first_holder``: the minimum id among rows with the same value, or null if the value is unique.

    Strings are compared by match key, and nulls never count as duplicates. Only duplicated values are joined
    back, and there are usually few enough to broadcast.
    """
    is_text = df.schema[column_name].dataType == TEXT
    keyed_df = df.withColumn(
        "_key", match_key(column_name) if is_text else F.col(column_name)
    )
    duplicate_keys_df = (
        keyed_df.filter(F.isnotnull(column_name))
        .groupBy("_key")
        .agg(F.min(id_column).alias("first_holder"), F.count("*").alias("_holders"))
        .filter(F.col("_holders") > 1)
        .drop("_holders")
    )
    return skew_join(
        keyed_df,
        materialize_unless_small(duplicate_keys_df),
        "_key",
        spread_by=id_column,
    ).drop("_key")


def coerce_to_constraints(df: DataFrame, schema: StructType) -> DataFrame:
    """Coerce each invalid value to the nearest valid one, and count the changes in the ``warnings`` column."""
    rules = build_value_constraints(df, schema)
    coerced_columns = {}
    for rule in rules:
        fallback = coerced_columns.get(rule.column_name, F.col(rule.column_name))
        coerced_columns[rule.column_name] = F.when(
            rule.broken, rule.nearest_fit
        ).otherwise(fallback)
    return df.withColumns(
        coerced_columns | {"warnings": count_true(rule.broken for rule in rules)}
    )
