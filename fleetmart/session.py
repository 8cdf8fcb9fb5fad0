"""Spark session and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
import zlib

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "fleetmart", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session tuned for small runs: UTC clock, adaptive execution, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder that survives executor loss: the session's checkpoint directory.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetmart-"))
    return spark.sparkContext.getCheckpointDir()


# Session setting: folder in which jobs keep what they publish, from one run to the next.
HOME_SETTING = "fleetmart.home"


def job_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """Where a job keeps what it publishes, apart for each folder of source tables.

    Without the setting ``fleetmart.home`` every run has a new folder.
    """
    home = spark.conf.get(HOME_SETTING, None)
    if not home:
        return run_folder(spark, purpose)
    source = source.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9.]+", "-", source).strip("-")
    return f"{home.rstrip('/')}/{name}-{zlib.crc32(source.encode()):08x}/{purpose}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/fleetmart-{purpose}-{uuid.uuid4().hex[:12]}"
