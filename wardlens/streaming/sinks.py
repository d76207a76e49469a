"""Start streaming queries and write their micro-batches idempotently."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardlens.operators.frames import create_small_df
from wardlens.session import SHUFFLE_PARTITIONS, is_local, settings
from wardlens.sources import files
from wardlens.sources.tables import write_table
from wardlens.sources.versioned_table import VersionedTable

# State without a watermark outgrows the heap, and is too large to upload in full for every batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Run `write_batch` on each micro-batch. `every` is the trigger interval, e.g. "1 minute".

    Without `every`, the query processes all available data and stops. On restart, Spark replays
    any uncommitted batch with the same batch ID.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .trigger(**trigger)
    )
    with settings(
        stream_df.sparkSession, _get_unset_state_defaults(stream_df.sparkSession)
    ):
        return writer.start(checkpointLocation=checkpoint_location)


def _get_unset_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset state store settings. A query copies them at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each shuffle partition gets a state store, and adaptive execution can't coalesce them.
        defaults[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    return {
        name: defaults[name] for name in defaults if spark.conf.get(name, None) is None
    }


def start_upsert_stream(
    table: VersionedTable, aggregate_df: DataFrame, every: str | None
) -> StreamingQuery:
    """After each micro-batch, upsert the updated rows of an aggregate with one row per period."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df.repartition(1))

    return start(
        aggregate_df, write_batch, f"{table.folder}_progress", every, mode="update"
    )


def append_batches(tables: Mapping[str, DataFrame], folder: str, batch_id: int) -> None:
    """Append a micro-batch to each table as its own partition, which is overwritten on retry."""
    for name, df in tables.items():
        write_table(df, f"{folder}/{name}/batch_no={batch_id}")


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all micro-batches that `append_batches` has finished writing."""
    batch_paths = [f"{path}/{name}" for name in files.complete_subfolders(spark, path)]
    if not batch_paths:
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(*batch_paths)
