"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "casework",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session configured the way the operators expect.

    Dates and times are handled in UTC, adaptive execution re-plans joins and
    coalesces small shuffle partitions at runtime, and the web UI stays off.
    Streaming state lives in RocksDB, off the JVM heap, because exact distinct
    counts keep one entry per distinct (month, client) pair.  Checkpoint files of
    intermediate results are removed by Spark once nothing refers to them, so a
    long-running stream does not fill the checkpoint folder.  ``driver_memory``
    matters in local mode, where the driver JVM also runs the tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which on
    a cluster names storage every executor can reach.  Only when none is set and
    Spark runs in local mode does this create one under the local temp folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
            current = tempfile.mkdtemp(prefix="casework-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to :func:`work_dir` and read from there, cutting its lineage.

    Used where several outputs branch off one expensive input (parsed request
    bodies, a scanned CSV file), so the input is read and parsed only once.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


#: Names the folder of this process's intermediate tables.
_RUN = uuid.uuid4().hex


def _staging_dir(spark: SparkSession) -> str:
    return f"{work_dir(spark)}/casework/staged/{_RUN}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below :func:`work_dir`, and read from there.

    For an intermediate table that several steps read: a lost executor costs a
    reread of files, not the work that made them, and each step reads only the
    columns it needs.  :func:`remove_staged` deletes these tables.
    """
    path = f"{_staging_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession) -> None:
    """Delete the intermediate tables this process has staged; call it when no result that reads them is needed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(_staging_dir(spark))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark)}/casework/{label}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet") if "://" not in source_dir \
        else f"{source_dir.rstrip('/')}/{name}.parquet"
