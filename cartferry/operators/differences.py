"""Row-level diffs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartferry.functions.columns import first_matching_label

CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the given columns, for comparing rows without shuffling them."""
    # xxhash64 skips nulls, so hash the null flags too to detect a value that moved to an adjacent column.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def compare_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key in either DataFrame, with ``kind`` and the sorted array ``changed_columns``.

    Compares the columns of ``old_df``; ``key`` must be unique in each input. ``kind`` is one of
    :data:`CHANGE_TYPES`, and the array is null unless the row changed. Comparisons are exact and null-safe.
    """
    value_columns = sorted(set(old_df.columns) - {key})
    before, after = F.col("before"), F.col("after")
    joined_df = old_df.select(key, F.struct(*value_columns).alias("before")).join(
        new_df.select(key, F.struct(*value_columns).alias("after")), key, "full"
    )
    is_changed = before != after
    change_type = first_matching_label(
        dict(
            zip(
                CHANGE_TYPES, (before.isNull(), after.isNull(), is_changed, F.lit(True))
            )
        )
    )
    changed_columns = F.array(
        *(F.when(~before[name].eqNullSafe(after[name]), name) for name in value_columns)
    )
    return joined_df.select(
        key,
        change_type.alias("kind"),
        F.when(is_changed, F.array_compact(changed_columns)).alias("changed_columns"),
    )
