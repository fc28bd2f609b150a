"""Shared DataFrame helpers for unions, literal DataFrames and exploding conditions into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartferry.functions.columns import ColumnOrName, any_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a small DataFrame embedded in the query plan. Using a Python list would require Python workers."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer can recognize as empty."""
    return spark.range(0).select().limit(0).to(schema)


def with_label_columns(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return df.select(*(F.lit(value).alias(name) for name, value in labels.items()), "*")


def explode_matching_cases(
    df: DataFrame,
    passthrough_cols: Sequence[ColumnOrName],
    cases: Sequence[tuple[Column, Column]],
) -> DataFrame:
    """Emit the struct's fields for every ``(condition, struct)`` case that a row matches, in a single scan.

    Rows that match no case, usually the vast majority, are filtered out before any array is built.
    """
    matched_df = df.filter(any_of(condition for condition, _ in cases))
    matches = F.array(*(F.when(condition, fields) for condition, fields in cases))
    return matched_df.select(*passthrough_cols, F.inline(F.array_compact(matches)))


def explode_violations(
    df: DataFrame,
    passthrough_cols: Sequence[ColumnOrName],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per input row and matching condition, with the condition's label in column ``fault``."""
    cases = [
        (condition, F.struct(F.lit(label).alias("fault")))
        for label, condition in conditions.items()
    ]
    return explode_matching_cases(df, passthrough_cols, cases)
