"""Session helpers: the settings the library relies on and shared folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library depends on. UTC makes casts between zoned and wall-clock
# timestamps exact; AQE re-plans joins and splits skewed partitions at runtime.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # INT64 microsecond timestamps keep Parquet min/max statistics usable, so a
    # filter on a load stamp skips the files of other loads.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Suggested settings for a large cluster (around 1000 executors, 100 TB of
# bronze). Shuffles start with many partitions and AQE coalesces them to the
# advisory size, so small stages stay small and large ones never hold more
# than a few hundred megabytes per task; a partition several times the median
# and above the threshold is split by the skew-join rule.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library needs (runtime settings only)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "strata", cluster: bool = False,
                  **conf: str) -> SparkSession:
    """Create or get a session with the library's settings applied; ``cluster`` adds
    the large-cluster suggestions. Extra settings are given as keyword pairs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **(CLUSTER_CONF if cluster else {}), **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Raises when it is unset: checkpoints and streaming progress must live on
    storage every executor can reach, never on a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def unique_name(prefix: str) -> str:
    """A short unique name for per-run folders and namespaces."""
    return f"{prefix}{uuid.uuid4().hex[:10]}"


def stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back, which cuts their lineage."""
    path = f"{checkpoint_dir(rows.sparkSession)}/{unique_name('rows-')}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
