"""SparkSession configuration tuned for these jobs.

These settings only affect performance; the library returns the same results in any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loading ICU's case mappings adds several seconds to the first lower() call in every JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs have many short stages, which overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No session adds its own JARs, and generated code compiles faster with a shared class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every adaptive plan update is rendered as text for the event log.
    "spark.sql.ui.explainMode": "simple",
}

# Streaming queries retain one state row per key indefinitely, so store their state on disk.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("courseloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()
