"""Read a declared table as a file stream."""

import math

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import ChangedInput
from wardlens.operators.frames import require_columns
from wardlens.schema import TABLES
from wardlens.sources import csv_files, files
from wardlens.sources.tables import Source, resolve_table_path, read_table
from wardlens.sources.workspace import stage

# Upper limit on files per micro-batch, regardless of backlog size.
MAX_FILES_PER_BATCH = 1000

_MIN_ROWS_PER_FILE = 2000


def stream_table(
    spark: SparkSession, source: Source, name: str, folder: str, num_batches: int = 3
) -> DataFrame:
    """Stream a table with its declared schema, processing the backlog in about `num_batches` batches.

    A folder of Parquet or CSV files is read in place, and files that arrive later are picked up.
    A single file is treated as an append-only log and split into replay files under `folder`. Later
    calls append its new rows, and raise an error if an ingested row was deleted or modified.
    """
    path = resolve_table_path(spark, source, name)
    if not files.is_folder(spark, path):
        log_path, path = path, f"{folder}/{name}_replay"
        _replay(read_table(spark, source, name), log_path, path, num_batches)
    files_per_batch = math.ceil(files.count_data_files(spark, path) / num_batches)
    reader = spark.readStream.options(
        maxFilesPerTrigger=min(
            files_per_batch or MAX_FILES_PER_BATCH, MAX_FILES_PER_BATCH
        ),
        # By default, Spark ignores new files whose timestamp is over a week older than the latest.
        maxFileAge="36500d",
    )
    if not path.endswith(".csv"):
        return reader.schema(TABLES[name]).parquet(path)
    raw_df = csv_files.read_raw_csv(
        spark, path, reader, default_header=TABLES[name].names
    )
    require_columns(raw_df, TABLES[name].names)
    return csv_files.typed(raw_df, TABLES[name])


def _replay(
    log_df: DataFrame, log_path: str, replay_path: str, num_batches: int
) -> None:
    """Sync the files at `replay_path` with the log by appending its new rows."""
    if not files.is_complete(log_df.sparkSession, replay_path):
        _split_into_files(log_df, replay_path, num_batches, "overwrite")
        return
    replayed_df = log_df.sparkSession.read.schema(log_df.schema).parquet(replay_path)
    if not replayed_df.exceptAll(log_df).isEmpty():
        raise ChangedInput(
            f"{log_path} no longer holds every row that the stream has taken in. "
            "Deliver new rows as new files in a folder, or start over with another output folder"
        )
    new_rows_df = stage(log_df.exceptAll(replayed_df))
    if not new_rows_df.isEmpty():
        _split_into_files(new_rows_df, replay_path, num_batches, "append")


def _split_into_files(df: DataFrame, path: str, num_batches: int, mode: str) -> None:
    """Write enough files for `num_batches` batches, targeting up to one file per core in each."""
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files_per_batch = max(
        1, min(parallelism, row_count // num_batches // _MIN_ROWS_PER_FILE)
    )
    rows_per_file = max(1, math.ceil(row_count / (num_batches * files_per_batch)))
    writer = df.write.options(
        maxRecordsPerFile=rows_per_file, **files.SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(path, mode=mode)
