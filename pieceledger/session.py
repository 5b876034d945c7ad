"""Session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Lets a JSON object name a field twice, as valid JSON may; the last value counts.
REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"

# Lets Spark fit the partitions of a cached table to its size, as it does for other results.
FITTED_CACHE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Settings the jobs rely on.  Shuffle partitions are left to the cluster
# profile; AQE coalesces small ones and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    REPEATED_NAMES: "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(app_name: str = "pieceledger", master: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cached(df: DataFrame) -> DataFrame:
    """``df`` marked to be cached, in as many partitions as its size needs.

    Otherwise it would have one for every shuffle partition, and each table written from it as many files.
    """
    conf = df.sparkSession.conf
    before = conf.get(FITTED_CACHE)
    conf.set(FITTED_CACHE, "true")
    try:
        return df.persist()
    finally:
        conf.set(FITTED_CACHE, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``, a folder every executor can
    reach.  Only a session on one machine may leave it unset; the folder then
    lies under the session's warehouse folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_pieceledger"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
