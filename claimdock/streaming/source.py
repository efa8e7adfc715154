"""Helpers for starting streaming queries and replaying a stored table as a stream."""

import math
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimdock.session import settings
from claimdock.sources.location import Location
from claimdock.sources.scratch import new_scratch_folder

REPLAY_BATCHES = 3
INPUT_BYTES_PER_PARTITION = 2**24

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A streaming query copies the session config on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


def write_batches(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and its id.

    The id is for :meth:`Table.has_batch`. It includes the query id because batch numbers restart
    with every new checkpoint.
    """

    def write_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}/{batch_number}")

    return stream_df.writeStream.foreachBatch(write_with_batch_id)


def start(
    writer: DataStreamWriter, checkpoint: Location, num_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    State grows with the number of records, so it is kept in RocksDB rather than on the heap,
    unless the session configures its own state store provider. State is split into
    ``num_partitions``, which defaults to the session's shuffle partitions and cannot change once
    the checkpoint exists.
    """
    conf = checkpoint.spark.conf
    with _query_start_lock:
        overrides = {
            _STATE_STORE_PROVIDER_KEY: conf.get(_STATE_STORE_PROVIDER_KEY, None)
            or _ROCKSDB_PROVIDER,
            _SHUFFLE_PARTITIONS_KEY: num_partitions
            or conf.get(_SHUFFLE_PARTITIONS_KEY),
        }
        with settings(checkpoint.spark, overrides):
            return writer.option("checkpointLocation", checkpoint.path).start()


def run_available(
    writer: DataStreamWriter, checkpoint: Location, num_partitions: int | None = None
) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    start(
        writer.trigger(availableNow=True), checkpoint, num_partitions
    ).awaitTermination()


def replay(
    source: Location,
    schema: StructType | str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Replay a Parquet file or folder through a streaming job in several micro-batches.

    The job stops after the first file and then resumes from its checkpoint, so a job that cannot
    start or resume fails fast, before most of the data is processed.
    """
    spark = source.spark
    work_dir = new_scratch_folder(source.spark, "replay")
    if len(source.children()) < REPLAY_BATCHES:
        source_df = spark.read.schema(schema).parquet(source.pattern)
        rows_per_file = max(1, math.ceil(source_df.count() / REPLAY_BATCHES))
        source = work_dir / "files"
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(source.path)
    first_file, *remaining_files = source.children()
    files_per_batch = max(1, math.ceil(len(remaining_files) / (REPLAY_BATCHES - 1)))
    for file_glob in (first_file.pattern.rpartition("/")[2], "*"):
        reader = spark.readStream.schema(schema).options(
            **file_stream_options(files_per_batch)
        )
        stream_df = reader.parquet(source.pattern, pathGlobFilter=file_glob)
        run_available(
            build_writer(stream_df),
            work_dir / "checkpoint",
            _choose_partition_count(source),
        )


def _choose_partition_count(source: Location) -> int:
    """Choose fewer partitions for small inputs, since AQE cannot coalesce a stream's partitions."""
    partitions_for_size = math.ceil(source.size() / INPUT_BYTES_PER_PARTITION)
    num_cores = source.spark.sparkContext.defaultParallelism
    return min(
        max(partitions_for_size, num_cores),
        int(source.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
    )


def file_stream_options(files_per_batch: int) -> dict[str, object]:
    """Return options to stream files of any age; by default Spark skips those over a week old."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
