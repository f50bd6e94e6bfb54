"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join over a sort-merge join when all partitions on one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load or graph traversal uses more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each streaming query gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partition count are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("tracemart")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
