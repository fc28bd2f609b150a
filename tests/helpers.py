"""Test helpers for creating small DataFrames and inspecting results and query plans."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartferry.sources.legacy import SCHEMAS
from cartferry.sources.warehouse import Warehouse


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def read_stored_rows(
    spark: SparkSession, target: str, table: str, *columns: str
) -> list[tuple]:
    return collect_sorted_rows(Warehouse(spark, target).read(table), *columns)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def create_duckdb_connection(shop_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with each shop table registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{shop_dir}/{name}.parquet").create_view(name)
    return connection
