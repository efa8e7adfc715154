"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimdock.session import CONCURRENT_WRITER_SETTINGS, settings
from claimdock.sources.buckets import read_bucketed, write_bucketed
from claimdock.sources.frames import create_local_df
from claimdock.sources.location import Location

_app_scratch_folders: dict[tuple[str, str], str] = {}
_intermediates: ContextVar[list[Location]] = ContextVar("intermediates")


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """An unused path under ``spark.checkpoint.dir`` that lasts until the application ends."""
    root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _app_scratch_folders:
        folder = Location(spark, root).new_child("claimdock")
        folder.make_folder()
        folder.discard_on_exit()
        _app_scratch_folders[cache_key] = folder.path
    return Location(spark, _app_scratch_folders[cache_key]).new_child(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch space as Parquet and read them back, so they are computed once.

    This truncates lineage like a checkpoint. It also enables column pruning downstream and gives
    the planner the actual size when it chooses a join strategy.
    """
    folder = new_scratch_folder(rows.sparkSession, "rows")
    _intermediates.get([]).append(folder)
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)


def materialize_in_buckets(
    rows: DataFrame, key: Sequence[str], buckets: int, partition_by: str
) -> DataFrame:
    """:func:`materialize` rows already partitioned to match the buckets, keeping that partitioning.

    Files are split by the low-cardinality numeric column ``partition_by``, so filters on it can
    skip files. This needs a session setting that can break other partitioned or bucketed writes if
    it changes while they run, so the caller must own the rows' session, as in a micro-batch.
    """
    spark = rows.sparkSession
    partition_col = f"{partition_by}_part"
    folder = new_scratch_folder(spark, "rows")
    _intermediates.get([]).append(folder)
    with settings(spark, CONCURRENT_WRITER_SETTINGS):
        output_df = rows.withColumn(partition_col, rows[partition_by])
        write_bucketed(output_df, folder, key, buckets, partition_by=[partition_col])
    if partitions := [child.name for child in folder.children()]:
        return read_bucketed(folder, partitions, rows.schema.toNullable(), key, buckets)
    return create_local_df(spark, [], rows.schema)


@contextmanager
def intermediates() -> Iterator[list[Location]]:
    """Track the data this thread materializes within the block and delete it on exit."""
    folders: list[Location] = []
    token = _intermediates.set(folders)
    try:
        yield folders
    finally:
        _intermediates.reset(token)
        for folder in folders:
            folder.discard()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """:func:`materialize` rows and clean up on exit, so streams do not leak scratch files."""
    with intermediates():
        yield materialize(rows)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate results."""
    with intermediates() as folders:
        result_df = materialize(compute())
        result_folder = folders.pop()
    _intermediates.get([]).append(result_folder)
    return result_df


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="claimdock-"))
    return context.getCheckpointDir()
