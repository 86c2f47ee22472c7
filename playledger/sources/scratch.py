"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def create_app_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty directory under ``spark.checkpoint.dir`` that is deleted on application exit."""
    base_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        base_dir = f"file://{tempfile.gettempdir()}"
    return TemporaryFolder(spark, base_dir)


def scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = create_app_scoped_folder(spark)
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Required for long-running streams."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a scratch directory for a dry run."""
    return str(out_dir) if out_dir else scratch_dir(spark)


def save(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame as Parquet, overwriting by default, and read it back."""
    df.write.parquet(path, mode=mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and return a copy with truncated lineage and a known size."""
    return save(df, f"{scratch_dir(df.sparkSession)}/rows", mode="error")


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step computation and clean up its intermediate scratch data."""
    path = f"{scratch_dir(spark)}/rows"
    with scratch_scope():
        return save(compute(), path, mode="error")
