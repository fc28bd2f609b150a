"""Propagation of id changes to the foreign keys that reference them.

An id map has the columns ``old_id``, which is unique, and ``new_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.operators.frames import union_all
from cartferry.operators.skew import skew_join, prefilter_by_keys


def remap_foreign_key(
    df: DataFrame, foreign_key: str, id_map_df: DataFrame, keep_unmapped: bool
) -> DataFrame:
    """Remap ``foreign_key`` without dropping rows. Unmapped ids become null unless ``keep_unmapped`` is set."""
    lookup_df = id_map_df.select(F.col("old_id").alias(foreign_key), "new_id")
    remapped_id = (
        F.coalesce("new_id", foreign_key) if keep_unmapped else F.col("new_id")
    )
    return (
        skew_join(df, lookup_df, foreign_key)
        .withColumn(foreign_key, remapped_id)
        .select(*df.columns)
    )


def with_reference_counts(
    id_map_df: DataFrame, foreign_key: str, **tables: DataFrame
) -> DataFrame:
    """Add one column per table, counting the rows whose ``foreign_key`` references the old id.

    References are aggregated before the join, so even a hot key contributes only one row.
    """
    references_df = union_all(
        df.select(F.col(foreign_key).alias("old_id"), F.lit(table_index).alias("table"))
        for table_index, df in enumerate(tables.values())
    )
    count_aggs = (
        F.count_if(F.col("table") == table_index).alias(name)
        for table_index, name in enumerate(tables)
    )
    counts_df = (
        prefilter_by_keys(references_df, id_map_df.select("old_id"))
        .groupBy("old_id")
        .agg(*count_aggs)
    )
    return id_map_df.join(counts_df, "old_id", "left").fillna(0, list(tables))
