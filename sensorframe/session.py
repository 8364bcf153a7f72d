"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job over the full history should run with: adaptive execution
# re-plans joins from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", conf.pop("spark.driver.memory", "8g"))
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _conf(spark: SparkSession, key: str):
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The folder is ``spark.checkpoint.dir``, else the context's checkpoint
    folder.  Only a local session with neither gets a fresh temporary folder,
    registered as its checkpoint folder so that later calls agree; a cluster
    session without a shared folder is an error.
    """
    root = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster run needs a shared folder for its tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorframe-"))
        root = spark.sparkContext.getCheckpointDir()
    return "/".join([root.rstrip("/"), *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, so that runs never share outputs."""
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def use_utc(spark: SparkSession) -> None:
    """Read dates and clock times of timestamps in UTC, as the jobs define them."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
