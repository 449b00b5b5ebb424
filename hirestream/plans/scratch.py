"""Intermediate tables stored in the shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from hirestream.sources.folders import Folder


class _ScratchFolder(Folder):
    """A randomly named folder from ``create_scratch_folder``. No other kind of folder is ever deleted."""

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)


_scoped_folders: ContextVar[list[_ScratchFolder]] = ContextVar("made_in_scope")


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirestream-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Make a new, empty folder under ``spark.checkpoint.dir``."""
    folder = _ScratchFolder(
        spark, f"{_checkpoint_root(spark).rstrip('/')}/hirestream-{uuid.uuid4().hex}"
    )
    folder.make()
    _scoped_folders.get([]).append(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to Parquet and reading it back.

    This truncates the lineage, enables column pruning in later scans, and gives the
    planner an actual size instead of an estimate.
    """
    spark = df.sparkSession
    location = (create_scratch_folder(spark) / "rows").location
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Materialize ``df`` and return it, followed by the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    result_df = materialize(
        df.observe(
            observation, *(metric.alias(f"m{i}") for i, metric in enumerate(metrics))
        )
    )
    return result_df, *(observation.get[f"m{i}"] for i in range(len(metrics)))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, without an extra scan."""
    return materialize_with_metrics(df, count("*"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Save any results before it ends.

    Folders created outside a scope are kept, because a returned DataFrame may still read from them.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()
