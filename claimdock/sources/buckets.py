"""Read and write bucketed Parquet folders for shuffle-free joins on the bucket key.

Spark stores bucketing metadata only in its catalog, so a folder is registered as an external table
just long enough to plan the read or write. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimdock.concurrency import named_lock
from claimdock.session import settings
from claimdock.sources.location import Location

# Otherwise Spark checks the glob path for streaming metadata and warns that it is not a directory.
_IGNORE_STREAM_METADATA = {"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
# Smaller pages make Parquet page skipping more effective when filtering sorted data.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2048}


def write_bucketed(
    df: DataFrame,
    folder: Location,
    key_cols: Sequence[str],
    buckets: int,
    rows_per_file: int = 0,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Write a new bucketed folder. Input not partitioned by bucket produces many small files."""
    writer = (
        df.write.format("parquet")
        .partitionBy(*partition_by)
        .bucketBy(buckets, *key_cols)
    )
    if sort_by:
        writer = writer.sortBy(*sort_by).options(**_SMALL_PAGE_OPTIONS)
    with _temp_table_name(folder.spark) as name:
        # Spark resolves the path again after writing, and must not interpret it as a glob.
        no_glob_writer = writer.option("__globPaths__", False)
        no_glob_writer.saveAsTable(
            name, path=folder.path, maxRecordsPerFile=rows_per_file
        )


def read_bucketed(
    parent: Location,
    folders: Sequence[str],
    schema: StructType,
    key_cols: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read folders written with the given bucket key and bucket count as a single table."""
    spark = parent.spark
    with named_lock(__name__), settings(
        spark, _IGNORE_STREAM_METADATA
    ), _temp_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({", ".join(key_cols)}) INTO {buckets} BUCKETS LOCATION :path""",
            args={"path": f"{parent.pattern}/{{{','.join(folders)}}}"},
        )
        # Drop table qualifiers: Spark only preserves bucketing in a union of unqualified columns.
        return spark.table(name).toDF(*schema.names)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"claimdock_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
