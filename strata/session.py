"""Session helpers: the shared checkpoint folder and recommended settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the warehouse jobs are tuned for. Adaptive execution re-plans joins from
# real sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The Spark context is pointed at it if it is not yet. Raises if no folder is
    configured: intermediate results must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    return configured or current


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set :data:`RECOMMENDED_CONF` on a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
