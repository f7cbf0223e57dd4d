"""SparkSession factory with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tokenisation greatly expands text data, so even small shuffles need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The feature jobs generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming state for the per-product, per-day counts would not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every expression slows down building wide query plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark renders the whole plan as text on every adaptive query execution (AQE) update.
    "spark.sql.ui.explainMode": "simple",
    # Jobs are single-user, so their sessions can share generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession. Leave ``master`` unset when using spark-submit."""
    builder = SparkSession.builder.appName("reviewmill").config(
        map={**SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
