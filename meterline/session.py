"""Session settings, the shared work folder, and the size-checked broadcast."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000


def build_session(
    master: str | None = None,
    app: str = "meterline",
    shuffle_partitions: int | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with the settings the jobs assume: zone-less timestamps pinned to UTC,
    ANSI mode, adaptive execution with skew-join splitting, and no web UI.

    `driver_memory` matters in local mode, where the driver's heap holds the executors too.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Settings the jobs rely on, applied to an existing session as well."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Java never compiles methods above 8000 bytes; the ingest's generated code would be interpreted for every row.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    When the session has none (a local run or a test), a folder of its own is
    set; on a cluster the setting must be given, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of a job."""
    return os.path.join(checkpoint_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def shuffled(df: DataFrame) -> DataFrame:
    """`df` as the side of a join that shuffles both sides.

    Spark judges stored tables by the size of their files. Ids pack well, so a file of a few MB can fill the driver's
    memory when it is broadcast.
    """
    return df.hint("merge")


_SIZE_CHECKS: dict[tuple[str, int, int], bool] = {}


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast `df` only after checking it has at most `max_rows` rows.

    Dimensions (zones, boroughs, codes) are small by nature, but their size is
    counted before every task gets a copy; above the limit the join shuffles
    both sides instead, even if its files are small. The answer is remembered per session and plan, so a
    stored dimension is counted once.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    small = _SIZE_CHECKS.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _SIZE_CHECKS[key] = small
    return F.broadcast(df) if small else shuffled(df)
