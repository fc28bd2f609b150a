"""Planning statistics from fixed-size sketches, which scan every row but shuffle very little data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.functions.text import match_key
from cartferry.operators.frames import create_literal_df, with_label_columns, union_all
from cartferry.operators.key_ranges import compute_range_boundaries, range_index
from cartferry.operators.layout import BIGINT, INT, TEXT, layout, map_columns
from cartferry.plans.scope import RANGED_TABLES, is_migrated
from cartferry.runtime import limit_scan_partitions, map_concurrently
from cartferry.sources.legacy import (
    COUPONS,
    NOTIFIES,
    ORDER_ITEMS,
    ORDERS,
    USERS,
    Source,
    read_shop,
    read_tables,
)

KEY_COLUMNS = {
    USERS: ["email", "username"],
    ORDERS: ["salt", "user_id"],
    ORDER_ITEMS: ["order_id", "product_id"],
    COUPONS: ["coupon_string", "coupon_number"],
    NOTIFIES: ["trade_no", "notify_id"],
}
# 2**16 HyperLogLog registers give a standard error of 0.4%.
REGISTER_BITS = 16

SKEW_PRONE_COLUMNS = {
    COUPONS: ["coupon_string"],
    ORDER_ITEMS: ["product_id"],
    ORDERS: ["user_id", "shipping_city"],
    NOTIFIES: ["buyer_id"],
}
# This many counters keep the count error below 0.1% of the rows, so the HOT_KEY_MIN_SHARE threshold reports
# every value with a 1% share and none below 0.5%. At most MAX_HOT_KEYS values can reach the threshold.
SKETCH_COUNTERS = 3000
HOT_KEY_MIN_SHARE = 0.0075
MAX_HOT_KEYS = 200

AMOUNT_COLUMNS = {
    "order_total": (ORDERS, "total_price"),
    "payment": (NOTIFIES, "total_fee"),
}
PERCENTILES = [1, 25, 50, 75, 95, 99]
# A quantile's rank error is at most the row count divided by this value.
RANK_ACCURACY = 10_000

_RANGES_SCHEMA = layout(
    source_table=TEXT, range_no=INT, range_start=BIGINT, range_end=BIGINT
)


def approx_key_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of ten key columns, to size the target and detect heavily duplicated keys."""

    def estimate_cardinality(value: Column, key: Column) -> Column:
        # Hash the key first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(key)), REGISTER_BITS
        )
        return F.least(F.hll_sketch_estimate(sketch), F.count(value)).alias(
            "distinct_estimate"
        )

    return _summarize_columns(spark, source, KEY_COLUMNS, estimate_cardinality)


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find the campaigns, products, buyers and cities that account for about 1% or more of their table's rows."""

    def estimate_top_k(value: Column, key: Column) -> Column:
        top_k = F.call_function(
            "approx_top_k", key, F.lit(MAX_HOT_KEYS), F.lit(SKETCH_COUNTERS)
        )
        return top_k.cast(
            "array<struct<key_value: string, estimated_rows: bigint>>"
        ).alias("frequent")

    return (
        _summarize_columns(spark, source, SKEW_PRONE_COLUMNS, estimate_top_k)
        .select("source_table", "column_name", "value_count", F.inline("frequent"))
        .filter(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") >= HOT_KEY_MIN_SHARE * F.col("value_count"))
        )
        .select(
            "source_table", "column_name", "key_value", "value_count", "estimated_rows"
        )
    )


def _summarize_columns(
    spark: SparkSession,
    source: Source,
    columns: Mapping[str, Sequence[str]],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return one row per column, scanning each table once. ``agg_fn`` takes the raw value and its normalized key."""

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        summaries = []
        for name in columns[table]:
            key = match_key(name) if df.schema[name].dataType == TEXT else F.col(name)
            common_fields = (
                F.lit(name).alias("column_name"),
                F.count(name).alias("value_count"),
            )
            summaries.append(F.struct(*common_fields, agg_fn(F.col(name), key)))
        return with_label_columns(
            limit_scan_partitions(df).agg(F.inline(F.array(*summaries))),
            source_table=table,
        )

    return union_all(
        summarize_table(table, df)
        for table, df in read_shop(spark, source, *columns).items()
    )


def approx_balanced_key_ranges(
    spark: SparkSession, source: Source, ranges: int = 32
) -> DataFrame:
    """Partition the positive ids of the four largest tables into ranges with similar row counts, for parallel reads.

    The ids are sparse, so equal-width ranges would be mostly empty. The boundaries come from a sketch, and a
    second scan computes the exact row count of each range.
    """
    tables = read_shop(spark, source, *RANGED_TABLES)
    id_dfs = {
        table: df.select("id").filter(F.col("id") > 0) for table, df in tables.items()
    }

    def compute_ranges(table: str) -> DataFrame:
        upper_bounds = compute_range_boundaries(id_dfs[table], "id", ranges)
        ranges_df = create_literal_df(
            spark,
            source_table=[table] * len(upper_bounds),
            range_no=range(1, len(upper_bounds) + 1),
            range_start=[0, *upper_bounds][:-1],
            range_end=upper_bounds,
        )
        counts_df = (
            id_dfs[table]
            .groupBy(range_index(F.col("id"), upper_bounds or [0]).alias("range_no"))
            .count()
        )
        joined_df = ranges_df.to(_RANGES_SCHEMA).join(counts_df, "range_no", "left")
        return joined_df.select(
            *_RANGES_SCHEMA.names, F.zeroifnull("count").alias("row_count")
        )

    return union_all(map_concurrently(spark, compute_ranges, id_dfs))


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compare amount quantiles of loaded and dropped orders and payments, to check whether filtering biases the data."""
    tables = read_shop(spark, source, ORDERS, NOTIFIES)
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def compute_quantiles(measure: str) -> DataFrame:
        table, amount_column = AMOUNT_COLUMNS[measure]
        quantiles = F.percentile_approx(amount_column, probabilities, RANK_ACCURACY)
        quantiles_df = (
            limit_scan_partitions(tables[table])
            .filter(F.isnotnull(amount_column))
            .groupBy(is_migrated(table).alias("is_loaded"))
            .agg(
                F.count("*").alias("value_count"),
                F.posexplode(quantiles).alias("position", "amount"),
            )
        )
        return map_columns(
            quantiles_df,
            measure=F.lit(measure),
            population=F.when(F.col("is_loaded"), "loaded").otherwise("dropped"),
            percentile=F.get(F.lit(PERCENTILES), "position"),
            value_count="value_count",
            amount="amount",
        )

    return union_all(map(compute_quantiles, AMOUNT_COLUMNS))


def approx_orphan_screen(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned order lines, whose order will not be migrated, with no false positives.

    Lines are counted per order and anti-joined to a bitmap of the migrated ids. With up to 64 ids per row, the bitmap
    can be broadcast at volumes where the raw ids cannot. Unlike a Bloom filter, it never misses an orphan.
    """
    order_items_df, orders_df = read_tables(spark, source, ORDER_ITEMS, ORDERS)
    lines_df = order_items_df.filter(is_migrated(ORDER_ITEMS) & F.isnotnull("order_id"))
    migrated_ids_df = map_columns(orders_df.filter(is_migrated(ORDERS)), order_id="id")
    agg_exprs = (F.count("*").alias("line_count"), F.min("id").alias("first_line_id"))

    word_index = F.shiftright("order_id", 6)
    bit_index = F.col("order_id").bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap_df = migrated_ids_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    is_in_bitmap = (word_index == F.col("word")) & (F.bit_get("bits", bit_index) == 1)
    return (
        lines_df.groupBy("order_id")
        .agg(*agg_exprs)
        .join(bitmap_df, is_in_bitmap, "anti")
    )
