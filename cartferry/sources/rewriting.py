"""Copy-on-write table updates that rewrite as few data files as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartferry.operators.key_ranges import filter_to_key_range
from cartferry.sources.warehouse import Commit, Warehouse


def append_clustered(commit: Commit, name: str, df: DataFrame, *keys: str) -> None:
    """Append rows clustered by key, so later merges can skip files outside their key range.

    Range partitioning limits each task to a few table partitions, which avoids writing a small file to every
    partition. A large partition is still split across many tasks.
    """
    sort_cols = [
        column for column in (commit.table(name).partition_by, *keys) if column
    ]
    commit.append(
        name, df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    )


def merge_rows(
    commit: Commit, name: str, removed_keys: DataFrame, added: DataFrame
) -> DataFrame:
    """Delete the rows matching ``removed_keys`` from a table, insert ``added``, and return the deleted rows.

    Only files containing deleted rows are rewritten, and finding them scans only the key columns. Their paths are
    collected to the driver, as Spark does with the file listing for any scan. Both DataFrames are read several
    times, so they should be materialized.
    """
    keys, files = removed_keys.columns, []
    if (existing_df := commit.read(name)).inputFiles():
        key_paths = filter_to_key_range(
            existing_df.select(*keys, "_metadata.file_path"), removed_keys
        )
        files = [
            path
            for (path,) in key_paths.join(removed_keys, keys, "semi")
            .drop(*keys)
            .distinct()
            .collect()
        ]
    rewrite_df = commit.take_files(name, files)
    append_clustered(
        commit,
        name,
        rewrite_df.join(removed_keys, keys, "anti").unionByName(added),
        *keys,
    )
    return rewrite_df.join(removed_keys, keys, "semi")


def compact_table(target: Warehouse, name: str) -> None:
    """Compact the small files written by a stream, preserving the table's rows and progress metadata."""
    df = target.read(name)
    with target.commit() as commit:
        commit.truncate(name)
        append_clustered(commit, name, df, *df.columns[:2])
