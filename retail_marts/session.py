"""Session settings these jobs are designed for.

The library never changes a running session's settings. ``RECOMMENDED_CONF``
lists what a cluster running the jobs should set, and ``build_session``
applies it to a new session, for scripts that own their session.

Sizing: the largest shuffles are the sales line-key dedup and the line-level
aggregations; with adaptive execution on, Spark starts from
``initialPartitionNum`` shuffle partitions and coalesces them towards the
advisory size, so one setting serves both small and very large inputs.
Scans are split at ``maxPartitionBytes``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # The jobs run headless; turn the web UI on only where someone reads it.
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    # Checkpointed intermediates are removed once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(
    app_name: str = "retail-marts",
    checkpoint_dir: str | None = None,
    master: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A new session with the recommended settings and a shared checkpoint folder.

    ``checkpoint_dir`` must be on storage every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
