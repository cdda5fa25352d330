"""Spark session configuration for voucherflow jobs."""

from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution (AQE) to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A cycle compiles several hundred generated classes, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Spark regenerates the plan description for its listeners on every AQE plan update.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column operation makes plans ten times slower to
    # build, which is noticeable in short micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("voucherflow")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_OPTIONS | (options or {})).getOrCreate()
