"""Session settings, shared work folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest number of rows a side may have to be broadcast by
# ``broadcast_if_small``; beyond it the join shuffles both sides.
BROADCAST_MAX_ROWS = 1_000_000


def build_session(app_name: str = "pluvium", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed join partitions; timestamps stay in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, a local session gets a fresh temporary
    folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pluvium-checkpoint-"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run's output under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its counted size is within ``max_rows``.

    The frame is computed once, for this call alone, and written, so that the
    count and the join read the same rows and a later call sees newer data.
    Beyond the limit the join shuffles.
    """
    df = write_and_read(df, fresh_dir(df.sparkSession, "lookup"))
    return F.broadcast(df) if df.count() <= max_rows else shuffled(df)


def shuffled(df: DataFrame) -> DataFrame:
    """Mark ``df`` for a join by shuffle, for frames that grow with the data.

    Sizes are estimated from compressed files. Readings take up to a hundred
    times that in memory, so an unmarked frame may be broadcast from a driver
    that cannot hold it.
    """
    return df.hint("merge")


def gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring rows of the same output partition together, so that files follow data size.

    Large partitions are split over several tasks and small ones share a task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet rows under ``path``, or none when nothing was written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet (optionally partitioned) and read it back with the same schema."""
    writer = gathered(df, partition_by or []).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return a frame reading it.

    This cuts the lineage (a lost executor recomputes from the written
    files, not the whole plan) and makes later actions reuse the result.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
