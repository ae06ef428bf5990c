"""Default Spark configuration for the jobs. Values set explicitly on a session take precedence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These can only be set when the session starts.
START_SETTINGS = {
    "spark.ui.enabled": "false",
    # Lets Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression dominates planning time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model training reuses the same few hundred generated classes for every fold and trial.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# These affect query plans but never results.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Customer rows compress so well that a 1 MB partition takes seconds to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM does not JIT-compile methods over 8,000 bytes, which a 20-column rule exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Keep the last value of a duplicate JSON key. Applied only by streams and jobs that parse JSON.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
STREAM_SETTINGS = {
    # Streaming state never expires, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the spark-submit setting is used."""
    builder = SparkSession.builder.appName("holdfast").config(map=START_SETTINGS)
    builder = builder.config(map=dict(settings or {}))
    return apply_runtime_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``RUNTIME_SETTINGS`` not already set on the session. Called on each table read."""
    defaults = dict(RUNTIME_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    return apply_default_settings(spark, defaults)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply any ``settings`` not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
