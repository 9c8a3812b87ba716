"""Scratch space on shared storage, so intermediate results survive executor loss."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_local
from skyledger.settings import MissingSettingError
from skyledger.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_temporary_folders: ContextVar[list[Folder]] = ContextVar("temporary_folders")


def shared_folder(spark: SparkSession) -> Folder:
    """Return the shared scratch directory configured by `spark.checkpoint.dir`.

    It may be unset only in local mode, where it defaults to a temporary directory deleted on exit.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise MissingSettingError(
                f"missing setting: {CHECKPOINT_SETTING} (a shared folder)"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="skyledger-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        path = temp_dir.name
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return Folder(spark, path)


def new_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named subdirectory of the shared scratch directory."""
    folder = shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    _temporary_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_folders() -> Iterator[None]:
    """On exit, delete only the directories allocated by `new_folder` within this context."""
    created_folders: list[Folder] = []
    token = _temporary_folders.set(created_folders)
    try:
        yield
    finally:
        _temporary_folders.reset(token)
        for folder in created_folders:
            folder.delete()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared scratch directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory and read it back.

    Use this instead of `checkpoint` for iterative joins. A checkpoint inherits its plan's size
    estimate, which every join multiplies. After a dozen iterations the estimate has millions of
    digits and query planning stalls. A Parquet table's size estimate comes from its files instead.
    """
    path = new_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
