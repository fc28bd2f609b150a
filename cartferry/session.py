"""SparkSession factory with recommended tuning settings. None of the settings affect job results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition's runtime size is within this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming campaign state never expires, so keep it on disk in RocksDB instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every micro-batch runs the same plans, so size the codegen cache to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of each column makes wide mappings several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cartferry", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, resources and checkpoint directory are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )
