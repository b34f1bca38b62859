"""SparkSession setup for the CLI. Library functions use the session passed in by the caller."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs write a checkpoint per iteration; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single batch or iteration exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Small text shuffles feed compute-heavy stages, so keep their parallelism high.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(app_name: str) -> SparkSession:
    """Return the active session or create one. Cluster configuration overrides the defaults."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # Settings from spark-submit and spark-defaults.conf are visible only once the JVM is up.
    SparkContext._ensure_initialized()
    conf = SparkConf()
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
