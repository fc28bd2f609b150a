"""Read Parquet folders as streaming sources, and replay stored tables through them."""

from __future__ import annotations

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartferry.functions.numbers import hash_bucket
from cartferry.runtime import map_concurrently
from cartferry.sources.warehouse import FEEDS_FOLDER, Warehouse

REPLAY_SLICES = 3

# By default Spark ignores files more than a week older than the newest file it has seen.
_NO_AGE_LIMIT = "36500d"


def read_feed(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under ``location`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=_NO_AGE_LIMIT
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


class TableReplay:
    """Stages a table's not-yet-replayed rows in slices and delivers them to a stream on demand.

    The first column is the row key, and ``ledger_table`` tracks the keys already staged. Rows are assigned to
    slices by a hash of the key, so most arrive out of order.
    """

    def __init__(
        self, df: DataFrame, target: Warehouse, ledger_table: str, is_first_run: bool
    ):
        self._target, self._ledger = target, ledger_table
        key = df.columns[0]
        root = target.root
        load_id = uuid4().hex
        with target.commit() as commit:
            if is_first_run:
                commit.create_empty(ledger_table, df.select(key).schema)
                commit.record(
                    ledger_table,
                    feed=f"{FEEDS_FOLDER}/{ledger_table}-{uuid4().hex}",
                    loads=[],
                )
            progress = commit.table(ledger_table).progress
            self._feed = progress["feed"]
            self._loads = [*progress["loads"], load_id]
            staging_path = root.path(f"{self._feed}/held/{load_id}")
            new_rows = df.join(commit.read(ledger_table), key, "anti")
            new_rows.withColumn("slice", hash_bucket(key, REPLAY_SLICES)).write.parquet(
                staging_path, partitionBy="slice"
            )
            commit.append(
                ledger_table,
                target.spark.read.schema(df.schema).parquet(staging_path).select(key),
            )
            commit.record(ledger_table, loads=self._loads, open_folder=self._feed)
        root.make(f"{self._feed}/arrived")
        files_per_slice = math.ceil(
            root.count(f"{self._feed}/held/*/*/part-*") / REPLAY_SLICES
        )
        self.stream = read_feed(
            target.spark, root.path(f"{self._feed}/arrived"), df.schema, files_per_slice
        )

    def deliver(self, num_slices: int) -> None:
        """Move the first ``num_slices`` slices to the stream's input folder, including those of interrupted runs."""
        for load_id in self._loads:
            for slice_index in range(num_slices):
                if self._target.root.exists(
                    staging_path := f"{self._feed}/held/{load_id}/slice={slice_index}"
                ):
                    self._target.root.move(
                        staging_path, f"{self._feed}/arrived/{load_id}-{slice_index}"
                    )

    def close(self) -> None:
        """Mark the replay as complete, so that the copied rows can be cleaned up."""
        with self._target.commit() as commit:
            commit.record(self._ledger, loads=[], open_folder=None)


def replay(
    start_query: Callable[..., StreamingQuery],
    target: Warehouse,
    main_table: str,
    *tables: DataFrame,
    stop_once: bool = False,
    ignores_repeats: bool = False,
) -> None:
    """Replay tables through ``start_query(*streams, target)`` in several micro-batches and wait for completion.

    Later runs on the same target replay only new rows. With ``stop_once`` the query terminates after the first
    slice, and a new one resumes from the checkpoint. A table populated by another job is rejected, unless
    ``ignores_repeats`` declares that the stream is idempotent.

    The replayed rows are copied to ``<target>/_feeds``, including any credentials. Once the replay completes,
    ``Warehouse.unused_folders`` lists that copy for removal.
    """
    is_first_run = "checkpoint" not in target.progress(main_table)
    ledger_tables = [f"{main_table}_replayed_{index}" for index in range(len(tables))]
    if (
        is_first_run
        and not ignores_repeats
        and main_table in target
        and not target.read(main_table).isEmpty()
    ):
        raise ValueError(
            f"{main_table} already holds rows from another job; replay into a new target"
        )
    if not is_first_run and ledger_tables[0] not in target:
        raise ValueError(f"{main_table} follows a live feed; replay into a new target")
    feeds = map_concurrently(
        target.spark,
        lambda pair: TableReplay(pair[0], target, pair[1], is_first_run),
        zip(tables, ledger_tables),
    )
    for num_slices in (1, REPLAY_SLICES) if stop_once else (REPLAY_SLICES,):
        for feed in feeds:
            feed.deliver(num_slices)
        start_query(*(feed.stream for feed in feeds), target).awaitTermination()
    for feed in feeds:
        feed.close()
