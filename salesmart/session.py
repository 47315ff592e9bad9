"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Adaptive query execution (AQE) splits skewed partitions in joins and writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Avoid sorting by using a shuffled hash join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles several hundred generated classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A single class loader lets streams and their micro-batches share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Scheduled jobs run unattended, so there is no need to open a port for the Spark UI.
    "spark.ui.enabled": "false",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and executors are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("salesmart")
    return builder.config(map={**SPARK_CONF, **(conf_overrides or {})}).getOrCreate()
