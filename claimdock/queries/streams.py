"""Queries that replay exported tables through the streaming jobs in batches, with a restart."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import DataStreamWriter

from claimdock.entities import CLAIM, KEY
from claimdock.functions.casts import to_amount
from claimdock.functions.values import sum_money
from claimdock.plans.folder_landing import FolderLanding
from claimdock.queries.shared import (
    SENDERS_FOLDER,
    STANDALONE_RUN,
    create_archive,
    with_hex_hashes,
)
from claimdock.sources.dataset import SCHEMAS, Dataset
from claimdock.sources.scratch import new_scratch_folder
from claimdock.streaming.landing import land_arriving_files
from claimdock.streaming.monitors import LandingMonitor, RunStatusMonitor
from claimdock.streaming.records import (
    StreamingDeduplicator,
    StreamingQuarantine,
    StreamingWarehouse,
)
from claimdock.streaming.source import replay, run_available


def _replay(
    data: Dataset, name: str, build_writer: Callable[[DataFrame], DataStreamWriter]
) -> None:
    replay(data.location(name), SCHEMAS[name], build_writer)


def stream_file_landing(
    spark: SparkSession, data_dir: str, folder: str = SENDERS_FOLDER
) -> DataFrame:
    """Land the senders' files as they arrive, and return counts and the billed total per file."""
    archive = create_archive(Dataset(spark, data_dir))
    work_dir = new_scratch_folder(spark, "landing")
    landing = FolderLanding(work_dir, CLAIM)
    entries = archive.entries(folder)
    for batch_entries in filter(None, (entries[:1], entries[1:])):
        for entry in batch_entries:
            archive.restore(entry, archive.root / "watched")
        run_available(
            land_arriving_files(archive, "watched", landing, "*"),
            work_dir / "checkpoint",
        )

    is_landed = isnull("reject_reason")
    return (
        landing.src.read()
        .unionByName(landing.rejects.read(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            count_if(is_landed).alias("landed"),
            count("reject_reason").alias("rejected"),
            count_if(is_landed & isnull("claim_id")).alias("without_claim_id"),
            sum_money(to_amount(col("billed_amount"))).alias("billed_total"),
        )
        .withColumn("file_name", archive.original_name("file_name"))
    )


def stream_claim_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the claim feed as a stream, and return the distinct claim versions."""
    job = StreamingDeduplicator(new_scratch_folder(spark, "versions"), CLAIM)
    _replay(Dataset(spark, data_dir), "claim_feed", job.writer)
    return with_hex_hashes(job.table.read())


def stream_claim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed claim feed into the warehouse, and return the final table."""
    data = Dataset(spark, data_dir)
    job = StreamingWarehouse(new_scratch_folder(spark, "claim"), CLAIM)
    job.table.adopt(data.location("dw_claim"))
    _replay(data, "claim_feed", partial(job.writer, run_id=STANDALONE_RUN.id))
    output_columns = ("claim_sk", KEY, "source_system", *CLAIM.columns, "landed_at")
    return with_hex_hashes(job.table.read().select(*output_columns))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and release claims as they arrive, and return the final quarantine table."""
    data = Dataset(spark, data_dir)
    job = StreamingQuarantine(new_scratch_folder(spark, "hold"), CLAIM)
    job.start_from(data["hold_claim"])
    _replay(data, "claim_feed", job.writer)
    return with_hex_hashes(job.table.read())


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and data quality metrics per sender in ten-minute windows as claims land."""
    job = LandingMonitor(new_scratch_folder(spark, "monitor"))
    _replay(Dataset(spark, data_dir), "claim_feed", job.writer)
    return job.table.read()


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process run start and end events, and return the run count per group and status."""
    data = Dataset(spark, data_dir)
    job = RunStatusMonitor(new_scratch_folder(spark, "run_board"))
    job.start_from(data["run_log"])
    _replay(data, "run_calls", job.writer)
    return job.counts.read()
