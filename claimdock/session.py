"""Spark session creation and configuration. The library also works with any existing session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A group load runs a few hundred small plans, which are recompiled if evicted from the cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Let each task keep a few writers open instead of sorting its rows by output partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "5"}


def session_builder(app_name: str = "claimdock") -> SparkSession.Builder:
    """Return the CLI session builder, leaving master, memory and partitions to ``spark-submit``."""
    conf = SparkConf().setAppName(app_name).setAll(list(SETTINGS.items()))
    return SparkSession.Builder().config(conf=conf)


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Settings that already have the requested value are not restored on exit, since an overlapping
    block may have set them.
    """
    current = {name: spark.conf.get(name, None) for name in changes}
    to_restore = {
        name: value for name, value in current.items() if value != changes[name]
    }
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
