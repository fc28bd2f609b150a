"""Spark runtime utilities: shared scratch storage, lineage truncation, size estimation and concurrent actions."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartferry.files import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

T = TypeVar("T")
R = TypeVar("R")

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartferry-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path on shared storage, valid until the :func:`scratch_scope` or application exits."""
    if scope_dir := _current_scratch_folder.get():
        return f"{scope_dir}/{uuid4().hex}"
    return Folder(spark, shared_folder(spark)).subfolder_until_exit("cartferry-scratch")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so a long-running application does not exhaust storage.

    DataFrames built within the block must not be used after it.
    """
    with Folder(spark, shared_folder(spark)).temporary_subfolder(
        "cartferry-scratch"
    ) as scope_dir:
        token = _current_scratch_folder.set(scope_dir)
        try:
            yield
        finally:
            _current_scratch_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so it is computed only once.

    The result survives executor loss, has its lineage truncated, and has accurate size statistics that Spark
    can use to choose a join strategy.
    """
    return _materialize_to_parquet(rows, new_scratch_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and delete its intermediate scratch data."""
    path = new_scratch_folder(spark)
    with scratch_scope(spark):
        return _materialize_to_parquet(build(), path)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for scans and greatly overestimates joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** _SIZE_UNITS.index(unit)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless its estimated size is already within the broadcast threshold.

    Intended for the output of a selective filter or aggregation, whose size Spark overestimates. Once its actual
    size is known it can often be broadcast, which avoids shuffling the large side of a join.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def limit_scan_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to at most the shuffle parallelism, for aggregates that merge one sketch per task."""
    return rows.coalesce(get_shuffle_parallelism(rows.sparkSession))


class ActionPool(ThreadPoolExecutor):
    """Runs Spark actions concurrently, inheriting the submitting thread's job group and scratch scope."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(self, action: Callable[..., R], /, *args, **kwargs) -> Future[R]:
        wrapped_action = inheritable_thread_target(self._spark)(action)
        return super().submit(copy_context().run, wrapped_action, *args, **kwargs)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to independent items concurrently, so straggler tasks do not leave the cluster idle."""
    items = list(items)
    if len(items) == 1:
        return [action(items[0])]
    with ActionPool(spark) as pool:
        futures = [pool.submit(action, item) for item in items]
    return [future.result() for future in futures]
