"""Streaming ingestion of CSV files as they arrive in a directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from claimdock.plans.folder_landing import FolderLanding
from claimdock.runs import utc_now
from claimdock.sources.inbox import Inbox
from claimdock.sources.location import Location
from claimdock.streaming.source import file_stream_options, write_batches

FILES_PER_BATCH = 1_000


def land_arriving_files(
    inbox: Inbox, folder: str, landing: FolderLanding, file_glob: str = "*.csv"
) -> DataStreamWriter:
    """Return a writer that appends the records of each new file in the directory exactly once.

    A CSV stream uses one schema for all files, but each source system has its own header. The
    stream therefore only discovers new files, and each micro-batch parses them by their headers.
    Spark skips names starting with ``_`` or ``.``, so senders can upload under such a name and
    then rename. A hidden data file present at startup raises an error so it is not silently missed.
    """
    inbox.refuse_hidden_files(folder)
    source_dir = inbox.root / folder
    files_df = (
        inbox.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(**file_stream_options(FILES_PER_BATCH))
        .load(f"{source_dir.pattern}/{file_glob}")
    )

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        paths = [Location(inbox.spark, row.path) for row in batch_df.collect()]
        files = [
            inbox.open(loc, is_part=loc.path != (source_dir / loc.name).path)
            for loc in paths
        ]
        landing.append(inbox.read(files, landing.entity), utc_now(), batch_id)

    return write_batches(files_df.select("path"), ingest_batch)
