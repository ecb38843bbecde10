"""Spark session setup for the CLI and tests."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # String parsing and decimal arithmetic are CPU-heavy, so use all cores even for small inputs.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Month-end processing runs many short, similar queries. Reduce their startup overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: dict | None = None
) -> SparkSession:
    """Get or create a session, using the cluster's resource sizing unless set in `extra_conf`.

    The library also runs on any other session: results do not depend on this configuration.
    """
    builder = SparkSession.builder.appName("ledgerloom").config(
        map=SPARK_CONFIG | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
