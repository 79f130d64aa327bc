"""Where jobs keep intermediate and published tables.

Jobs cut long lineages with reliable checkpoints and publish snapshots as new
folders. Both live under the shared folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
private scratch folder, so tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``cut_lineage`` wrote in this process, and the frames that read them.
_STAGES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_WRITTEN: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, set up once per session.

    Uses the SparkContext checkpoint folder, else ``spark.checkpoint.dir``.
    A local-mode session with neither gets a fresh temporary folder; a cluster
    session with neither is an error, because a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lendwise-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared work folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and return it re-read.

    Used by iterative jobs so that each round starts from stored data rather
    than re-running every earlier round after an executor loss. A written
    table (unlike an RDD checkpoint) gives the optimizer its real size, so
    size estimates do not compound from round to round. ``rows_per_file`` limits
    the rows of a file, for tables of few and large rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    _WRITTEN.add(path)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    stored = spark.read.parquet(path)
    _STAGES[stored] = path
    return stored


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _WRITTEN.discard(path)


def release(*frames: DataFrame | None) -> None:
    """Delete the tables behind frames that ``cut_lineage`` returned, once nothing reads them any more.

    Iterative jobs call it for the tables of earlier rounds. Other frames are left alone.
    """
    for df in frames:
        if df is not None and (path := _STAGES.pop(df, None)) is not None:
            _delete(df.sparkSession, path)


def release_all(spark: SparkSession) -> None:
    """Delete all intermediate tables that this process wrote; results that were not saved or collected are lost."""
    _STAGES.clear()
    for path in list(_WRITTEN):
        _delete(spark, path)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a table snapshot as Parquet and return its path.

    Snapshots are never overwritten in place: callers write a new folder and
    switch readers to it once the write has completed.
    """
    df.write.mode(mode).parquet(path)
    return path


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``target`` whose key they do not carry.

    New keys are inserted, matching keys replaced, all other stored rows kept.
    """
    kept = target.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
