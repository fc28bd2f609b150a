"""Profile the legacy columns to guide the choice of column lengths, keys and comparison rules."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cartferry.functions.columns import is_one_of
from cartferry.functions.numbers import total
from cartferry.functions.text import match_key, without_accents
from cartferry.operators.frames import create_literal_df, with_label_columns, union_all
from cartferry.operators.layout import BIGINT, TEXT, map_columns
from cartferry.plans.codes import OrderState, Sex
from cartferry.plans.scope import is_migrated
from cartferry.plans.targets import UNSIGNED_INT_RANGE
from cartferry.runtime import map_concurrently
from cartferry.sources.legacy import (
    AREAS,
    COMMENTS,
    COUPONS,
    ORDERS,
    USERS,
    Source,
    read_shop,
    read_tables,
)

# The code columns that are migrated without a lookup, and the codes that the new shop defines for them.
VALID_CODES = {
    USERS: ("gender", list(Sex)),
    ORDERS: ("state", list(OrderState)),
    COUPONS: ("is_used", [0, 1]),
    AREAS: ("active", [0, 1]),
    COMMENTS: ("disabled", [0, 1]),
}

INT_RANGE = (-(2**31), 2**31 - 1)


def profile_source_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every column of the seven legacy tables: rows, nulls, exact distinct values, blanks, length."""
    return profile_tables(spark, read_shop(spark, source), primary_key="id")


def profile_tables(
    spark: SparkSession, tables: dict[str, DataFrame], primary_key: str | None = None
) -> DataFrame:
    """Return one profile row per column, even for empty tables. ``blank_count`` and ``max_length`` are text-only.

    Columns of the same type are read in one scan and unpivoted into narrow (position, value) cells. Equal
    cells are pre-aggregated before the shuffle, which is keyed by value, so neither a large column nor a frequent
    value causes skew. The values of a ``primary_key`` are known to be unique, so they are not shuffled.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]
    cells_by_type = defaultdict(lambda: defaultdict(list))
    for position, (table, field) in enumerate(columns):
        value_type = (
            "bigint"
            if isinstance(field.dataType, IntegralType)
            else field.dataType.simpleString()
        )
        value = F.lit(0) if field.name == primary_key else F.col(field.name)
        cells_by_type[value_type][table].append(
            (F.lit(position), value.cast(value_type))
        )

    def profile_columns_of_type(value_type: str) -> DataFrame:
        stacked = (
            tables[table].select(
                F.stack(F.lit(len(pairs)), *chain(*pairs)).alias("position", "value")
            )
            for table, pairs in cells_by_type[value_type].items()
        )
        return _profile_cells(union_all(stacked))

    profiles = union_all(
        map_concurrently(spark, profile_columns_of_type, cells_by_type)
    )
    column_metadata = create_literal_df(
        spark,
        position=range(len(columns)),
        source_table=[table for table, _ in columns],
        column_name=[field.name for _, field in columns],
        is_text=[field.dataType == TEXT for _, field in columns],
    )
    is_primary_key = F.col("column_name") == F.lit(primary_key)
    return map_columns(
        column_metadata.join(profiles, "position", "left"),
        source_table="source_table",
        column_name="column_name",
        row_count=F.zeroifnull("row_count"),
        null_count=F.zeroifnull("null_count"),
        distinct_count=F.zeroifnull(
            F.when(is_primary_key, F.col("row_count")).otherwise(
                F.col("distinct_count")
            )
        ),
        blank_count=F.when(F.col("is_text"), F.zeroifnull("blank_count")),
        max_length="max_length",
    )


def _profile_cells(cells: DataFrame) -> DataFrame:
    count = F.col("count")
    text = (
        F.col("value")
        if cells.schema["value"].dataType == TEXT
        else F.lit(None).cast("string")
    )
    return (
        cells.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(F.rtrim(text) == "", count)).alias("blank_count"),
            F.max(F.char_length(text)).alias("max_length"),
        )
    )


def code_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the codes that are migrated without validation, and flag those that the new shop does not define."""

    def count_codes(table: str, df: DataFrame) -> DataFrame:
        col_name, valid_codes = VALID_CODES[table]
        return map_columns(
            df.groupBy(col_name).agg(
                F.count("*").alias("row_count"), F.min("id").alias("first_id")
            ),
            source_table=F.lit(table),
            column_name=F.lit(col_name),
            code=F.coalesce(F.col(col_name).cast("string"), F.lit("null")),
            row_count="row_count",
            first_id="first_id",
            defined=is_one_of(col_name, valid_codes),
        )

    return union_all(
        count_codes(table, df)
        for table, df in read_shop(spark, source, *VALID_CODES).items()
    )


def id_width_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the migrated values in each id column that would overflow a signed or an unsigned 32-bit column.

    The loads keep all 64 bits, but shop databases are often installed with narrower id columns, and those have
    to be widened first.
    """

    def build_metrics(col_name: str) -> Column:
        return F.struct(
            F.lit(col_name).alias("column_name"),
            F.min(col_name).alias("lowest"),
            F.max(col_name).alias("highest"),
            F.count_if(~F.col(col_name).between(*INT_RANGE)).alias("beyond_int"),
            F.count_if(~F.col(col_name).between(*UNSIGNED_INT_RANGE)).alias(
                "beyond_unsigned_int"
            ),
        )

    def profile_id_columns(table: str, df: DataFrame) -> DataFrame:
        metrics = F.array(
            *(
                build_metrics(field.name)
                for field in df.schema
                if field.dataType == BIGINT
            )
        )
        return with_label_columns(
            df.filter(is_migrated(table)).agg(F.inline(metrics)), source_table=table
        )

    return union_all(
        profile_id_columns(table, df) for table, df in read_shop(spark, source).items()
    )


def text_matching_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the campaigns and duplicate logins under each text matching rule.

    ``exact`` compares code points, ``case`` ignores case and trailing spaces as the migration does, and
    ``accent`` also ignores Latin accents. A mixed key is a group with more than one exact spelling.
    """
    coupons, users = read_tables(spark, source, COUPONS, USERS)
    placeholder_rows = create_literal_df(
        spark, column_name=["coupon_string", "email", "username"]
    )
    unpivoted_dfs = [
        coupons.unpivot([], ["coupon_string"], "column_name", "exact"),
        users.unpivot([], ["email", "username"], "column_name", "exact"),
    ]
    groups = (
        union_all([*unpivoted_dfs, placeholder_rows])
        .groupBy("column_name", "exact")
        .agg(F.count("exact").alias("size"))
        .withColumn("case", match_key("exact"))
        .withColumn("accent", without_accents("case"))
        .unpivot(
            ["column_name", "size"], ["exact", "case", "accent"], "matching", "key"
        )
        .groupBy("column_name", "matching", "key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("spellings"))
    )
    size = F.col("size")
    return groups.groupBy("column_name", "matching").agg(
        F.count("key").alias("distinct_keys"),
        F.count_if(size > 1).alias("shared_keys"),
        total(F.when(size > 1, size)).alias("shared_rows"),
        F.count_if(F.col("spellings") > 1).alias("mixed_keys"),
    )
