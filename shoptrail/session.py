"""Optional configuration for a Spark application dedicated to these jobs."""

from pyspark.sql import SparkSession

_SESSION_CONF = {
    "spark.ui.enabled": False,
    # Capturing each column's Python call site costs JVM round trips, and hits have many columns.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": True,
    # Large enough to keep the generated code of several streams cached across micro-batches.
    "spark.sql.codegen.cache.maxEntries": 2000,
}


def session_builder(name: str) -> SparkSession.Builder:
    """Return a configured builder, leaving cluster, storage and connectors to Spark's config."""
    return SparkSession.builder.appName(name).config(map=_SESSION_CONF)
