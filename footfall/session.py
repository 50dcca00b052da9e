"""SparkSession setup for the CLI.

None of these settings affect results, so the library also works with an externally created session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Defaults applied only when the deployment does not set them.
TUNING_CONFIG = {
    # Keep streaming state off-heap and upload only each micro-batch's changes.
    f"{STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark's default INT96 encoding has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A streaming table has a few dozen directories, too few to justify a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "footfall", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit options take precedence over `TUNING_CONFIG`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
