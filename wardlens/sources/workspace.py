"""Storage for intermediate results that must survive executor loss.

All files are written to the shared folder configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import InvalidSettingError
from wardlens.session import is_local
from wardlens.sources import files


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is optional only in local mode, which falls back to a temp folder removed on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise InvalidSettingError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_folder = Path(tempfile.mkdtemp(prefix="wardlens-")).as_uri()
    files.remove_on_exit(spark, temp_folder)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return `output` if given, otherwise a unique path under the shared folder."""
    return (
        output
        or f"{shared_folder(spark).rstrip('/')}/wardlens/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its exact partitions."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet, which provides size statistics and column pruning.

    Each call writes to a new folder that is removed when the application exits.
    """
    spark = frame.sparkSession
    folder = output_folder(spark, None, "staged")
    frame.write.parquet(folder, mode="errorifexists")
    files.remove_on_exit(spark, folder)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame until the context exits. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
