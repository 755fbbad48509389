"""Spark session defaults tuned for these jobs. Job correctness does not depend on them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96, this type has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a small cached micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cache generated code across micro-batches and streams to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("gallerypulse").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
