"""The DataFrame equivalent of ``UPDATE ... WHERE key IN (subquery)``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.functions.columns import count_true
from cartferry.operators.frames import union_all
from cartferry.runtime import materialize_unless_small


class KeyedUpdate(NamedTuple):
    """Assigns ``{column: literal or expression}`` to rows whose key is in the single-column DataFrame ``keys``."""

    keys: DataFrame
    assignments: Mapping[str, Any]


def update_where_in(
    df: DataFrame, key: str, updates: Sequence[KeyedUpdate]
) -> DataFrame:
    """Apply updates in order to rows with a unique key, and count them in the working column ``updates_applied``.

    Later updates see and override earlier ones. The key sets may be empty, contain duplicates or be as large
    as the table. They are merged first, so any number of updates requires only one join.
    """
    updates_by_flag = {f"_in_{i}": update for i, update in enumerate(updates)}
    keys_df = union_all(
        update.keys.toDF(key).withColumn(flag, F.lit(True))
        for flag, update in updates_by_flag.items()
    )
    flags_df = materialize_unless_small(
        keys_df.groupBy(key).agg(*(F.max(flag).alias(flag) for flag in updates_by_flag))
    )
    updated_df = df.join(flags_df, key, "left")
    for flag, update in updates_by_flag.items():
        updated_cols = {
            name: F.when(
                F.col(flag), F.lit(value).cast(df.schema[name].dataType)
            ).otherwise(F.col(name))
            for name, value in update.assignments.items()
        }
        updated_df = updated_df.withColumns(updated_cols)
    result_df = updated_df.withColumn(
        "updates_applied", count_true(map(F.col, updates_by_flag))
    ).drop(*updates_by_flag)
    return result_df.withMetadata("updates_applied", {"working": True})
