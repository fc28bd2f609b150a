"""Apply streaming micro-batches to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartferry.runtime import scratch_scope
from cartferry.sources.warehouse import Commit, Warehouse
from cartferry.streaming.buckets import BUCKET_COLUMN


def apply_batches(
    stream: DataFrame,
    target: Warehouse,
    table_schemas: Mapping[str, StructType],
    process_batch: Callable[[Commit, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
    begin: Callable[[Commit], None] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, in a commit that also records the batch id.

    Spark retries a batch if it stops between that commit and its own checkpoint; the recorded id makes the
    retry idempotent. Progress is stored on the first table in ``table_schemas``, which is created if missing;
    replacing that table restarts the stream from the beginning. When a new stream is initialized, the other
    tables are reset to empty and ``begin`` is called.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs until it is stopped. Without one it
    terminates after processing all available data.
    """
    main_table = next(iter(table_schemas))
    checkpoint = _initialize_stream(target, table_schemas, begin)

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= target.progress(main_table)["last_batch"]:
            # Force evaluation: a stateful aggregation saves its state only when the batch is computed.
            batch.write.save(format="noop", mode="append")
            return
        with target.turn, scratch_scope(target.spark), target.commit() as commit:
            process_batch(commit, batch)
            commit.record(main_table, last_batch=batch_id)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer_with_trigger = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.foreachBatch(process_batch_once).start()


def _initialize_stream(
    target: Warehouse,
    table_schemas: Mapping[str, StructType],
    begin: Callable[[Commit], None] | None,
) -> str:
    """Initialize the stream if it is new and return its checkpoint location."""
    main_table = next(iter(table_schemas))
    if "checkpoint" not in target.progress(main_table):
        with target.commit() as commit:
            for name, schema in table_schemas.items():
                if name != main_table or name not in target:
                    commit.create_empty(
                        name,
                        schema,
                        BUCKET_COLUMN if BUCKET_COLUMN in schema.names else None,
                    )
            if begin:
                begin(commit)
            commit.record(
                main_table,
                checkpoint=f"_checkpoints/{main_table}-{uuid4().hex}",
                last_batch=-1,
            )
    progress = target.progress(main_table)
    if progress["last_batch"] >= 0 and not target.root.exists(progress["checkpoint"]):
        raise RuntimeError(
            f"the checkpoint of {main_table} is gone, so new batches would pass for applied ones"
        )
    return target.root.path(progress["checkpoint"])
