"""Scratch space on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from logloom.session import session_setting
from logloom.sources.filesystem import Folder

_ROWS_PER_TASK = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_dirs_by_app: dict[tuple[str, str], str] = {}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    root = get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _scratch_dirs_by_app:
        _scratch_dirs_by_app[cache_key] = (
            Folder(spark, root).make_temporary_child("logloom").path
        )
    return f"{_scratch_dirs_by_app[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to reliable storage, preserving its partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_root(df.sparkSession))
    return df.checkpoint()


def limit_partitions(
    df: DataFrame, size: int, size_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Coalesce to the partition count needed for ``size`` rows, or default parallelism if higher.

    Each write task produces a file, and the per-file overhead dominates for small partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(size // size_per_task + 1, parallelism))


def pin_partitions(scan_df: DataFrame) -> DataFrame:
    """Pin a file scan's input splits, which otherwise vary with the executors active per read."""
    spark = scan_df.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        scan_df._jdf.rdd(), scan_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def store_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cleaning up upstream shuffle files."""
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the scratch directory.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    Iterative jobs use it because size estimates for checkpointed joins compound each iteration.
    """
    return store_table(df, new_scratch_path(df.sparkSession, "table"))


class Workspace:
    """Temporary storage for a single job's intermediate tables; see ``workspace``."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def new_path(self) -> str:
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def table(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df``. The result is readable until the workspace is closed."""
        return store_table(df, self.new_path(), options)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace under the shared root and delete it when the context exits."""
    with Folder(spark, get_shared_root(spark)).temporary_child(
        "logloom-work"
    ) as folder:
        yield Workspace(folder)


def create_scratch_database(spark: SparkSession) -> str:
    """Create a catalog database that stores its managed tables in the scratch directory."""
    name = f"logloom_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :path",
        {"path": new_scratch_path(spark, "database")},
    )
    return name
