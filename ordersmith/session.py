"""Session helpers: where jobs keep intermediate files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, streaming progress and staged outputs below it, so
    it must be storage every executor can reach.  On a cluster it must be
    set; in local mode, where every executor runs on this machine, a fresh
    folder is made when none is set.
    """
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local Spark context (Spark Connect) use the setting alone.
        context = None
    path = (context.getCheckpointDir() if context else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        path = tempfile.mkdtemp(prefix="ordersmith-checkpoints-")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/ordersmith/{name}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions,
    even if executors are lost and tasks rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet to a fresh folder of this run; the rows read back and the folder.

    Unlike a checkpoint, the copy is columnar and its size is known, so joins with a small
    one are planned as such.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``staged`` has made in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
