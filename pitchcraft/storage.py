"""Where jobs read their tables and write results and streaming state.

Tables are Parquet datasets named ``<tables_dir>/<name>.parquet``.  Results and
streaming checkpoints go below the shared folder that the cluster names in
``spark.checkpoint.dir``; every executor must be able to read it.  Only when the
setting is missing and Spark runs in local mode (tests, a laptop) does
:func:`shared_dir` make a private folder and register it as the checkpoint
directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for results, checkpoints and streaming state."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that all executors share"
        )
    local = tempfile.mkdtemp(prefix="pitchcraft-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/pitchcraft/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def content_name(rows: DataFrame) -> str:
    """A name that two tables share only if they hold the same rows, in whatever order."""
    own = F.xxhash64(*rows.columns)
    found = rows.agg(F.count(F.lit(1)), F.sum(own.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(own, F.lit(1)))).first()
    return "-".join(f"{int(x or 0) % (1 << 64):x}" for x in found)


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder that the calling job created in this run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def local_path(path: str) -> str:
    """Strips a ``file:`` scheme for Python code that opens files directly."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.fspath(path)
