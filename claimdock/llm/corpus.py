"""Shared helpers for corpus operators: document preparation, joins and materialization."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from claimdock.session import settings
from claimdock.sources.dataset import Dataset
from claimdock.sources.scratch import materialize, materialize_result

MAX_BROADCAST_ROWS = 2_000_000

_STEP_SETTINGS = {
    # Each step is materialized before the next one starts, so its shuffle files are never reused.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory on any file system accessible to Spark."""
    return spark.read.parquet(Dataset(spark, data_dir).location(name).pattern)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def deduplicate_by_doc_id(rows: DataFrame) -> DataFrame:
    """Drop null IDs and deduplicate by ``doc_id``, keeping the row with the greatest ``text``.

    The duplicate check reads only the IDs, so text is not shuffled when they are already unique.
    """
    rows = rows.filter(isnotnull("doc_id"))
    if not rows.groupBy("doc_id").count().filter("count > 1").count():
        return rows
    other_columns = [name for name in rows.columns if name not in ("doc_id", "text")]
    deduped_df = rows.groupBy("doc_id").agg(
        F.max(struct("text", *other_columns)).alias("row")
    )
    return materialize(deduped_df.select("doc_id", "row.*").select(rows.columns))


def prepare_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null), then apply :func:`deduplicate_by_doc_id`."""
    return deduplicate_by_doc_id(
        docs_df.select(col("doc_id").cast("bigint"), text_or_empty())
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame of a few numeric columns and broadcast it if it is small enough.

    Broadcasting avoids shuffling the document text it is joined to. Above ``MAX_BROADCAST_ROWS``,
    the join shuffles both sides and produces the same result.
    """
    materialized_df = materialize(rows)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= MAX_BROADCAST_ROWS
        else materialized_df
    )


def without(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_df``, using an anti join."""
    excluded_ids_df = broadcast_if_small(excluded_df.select("doc_id"))
    return docs_df.join(excluded_ids_df, "doc_id", "left_anti").select(docs_df.columns)


def hash_bucket(key: Column | str, over: Column | int) -> Column:
    """Hash the key to a deterministic, uniformly distributed bucket in ``[0, over)``."""
    return pmod(xxhash64(key), lit(over)).cast("int")


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to run eagerly and materialize its result in shared scratch space.

    Intermediate tables and shuffle files are cleaned up. The result does not need to be recomputed
    if an executor is lost later.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with settings(rows.sparkSession, _STEP_SETTINGS):
            return materialize_result(lambda: step(rows, *args, **kwargs))

    return wrapper
