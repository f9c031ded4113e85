"""Build a Spark session with this library's recommended settings. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Serialized payloads compress tenfold and are costly to decode, so small shuffles still need many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job reuses the same few hundred codegen classes for every delivery or micro-batch, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running with ``spark-submit``."""
    builder = SparkSession.builder.appName("shedflow").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
