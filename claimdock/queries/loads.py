"""Single-entity load queries: individual phases, end-to-end file loads and backfills."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from claimdock.entities import (
    CLAIM,
    CLAIM_DIAGNOSIS,
    DEFAULT_SOURCE_SYSTEM,
    KEY,
    MEMBER,
)
from claimdock.functions.values import MONEY_TOTAL, delivery_day, landed_on, sum_money
from claimdock.operators.extract import landed_since, extract_batch_with_conflicts
from claimdock.operators.landing import TOO_WIDE, as_source_rows
from claimdock.plans import bulk, phases
from claimdock.plans.deliveries import catch_up, extract_deliveries
from claimdock.plans.folder_landing import FolderLanding
from claimdock.plans.layers import Layers
from claimdock.plans.run_log import RunLog
from claimdock.queries.shared import (
    CLAIM_FILE,
    DIAGNOSIS_FILE,
    SENDERS_FOLDER,
    STANDALONE_RUN,
    create_archive,
    create_claim_layers,
    with_hex_hashes,
    start_from,
)
from claimdock.reports.integrity import count_rows_by_layer
from claimdock.sources.dataset import Dataset
from claimdock.sources.frames import create_local_df
from claimdock.sources.scratch import new_scratch_folder
from claimdock.sources.table import Table

logger = logging.getLogger(__name__)

PHASE_COUNTS = """failed_phase string, landed bigint, extracted bigint, staged bigint, held bigint,
    inserted bigint, updated bigint"""

INCREMENTAL_CUTOFF = datetime(2025, 2, 24, 2, 10)
STRICT_REQUIRED_LIST = (
    "MemberID",
    "ProviderID",
    "ServiceFromDate",
    "BilledAmount",
    "ClaimStatus",
)


def claim_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the current claim file as strings and return its well-formed records.

    A file with malformed or ``too_wide`` records is not stored, but its records are still returned
    so that it can be repaired.
    """
    dataset = Dataset(spark, data_dir)
    layers = create_claim_layers(dataset)
    archive = create_archive(dataset)
    claim_file = archive.find(*CLAIM_FILE)
    records_df = archive.read([claim_file] if claim_file else [], CLAIM)
    if claim_file:
        phases.run_phases(
            {"landing": partial(phases.land, layers, records_df, STANDALONE_RUN)}
        )
    if layers.src.exists():
        return layers.src.read().withColumn("too_wide", lit(False))
    is_too_wide = col("reject_reason").eqNullSafe(TOO_WIDE)
    well_formed_df = records_df.filter(isnull("reject_reason") | is_too_wide)
    return as_source_rows(well_formed_df, STANDALONE_RUN.now).select(
        *CLAIM.source_schema.names, is_too_wide.alias("too_wide")
    )


def folder_landing(
    spark: SparkSession, data_dir: str, folder: str = SENDERS_FOLDER
) -> DataFrame:
    """Land a folder's claim files, parsing each by its own header and rejecting invalid records."""
    archive = create_archive(Dataset(spark, data_dir))
    landing = FolderLanding(new_scratch_folder(spark, "landing"), CLAIM)
    landing.replace(archive.read_folder(folder, CLAIM), STANDALONE_RUN.now)
    return landing.src.read().select(
        archive.original_name("file_name").alias("file_name"),
        *CLAIM.columns,
        "source_system",
    )


def claim_extract(
    spark: SparkSession, data_dir: str, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Extract each delivery of the claim feed into a separate raw table.

    Returns all distinct typed rows. Deliveries with ``conflicting`` rows are not written.
    """
    feed_df = Dataset(spark, data_dir)["claim_feed"]
    now = STANDALONE_RUN.now
    folder = new_scratch_folder(spark, "deliveries")
    stored_dfs, rejected_dates = [], []
    for day, delivery in extract_deliveries(
        feed_df, CLAIM, folder, now, source_system
    ).items():
        raw = Table(folder / f"raw-{day}", CLAIM.raw_schema)
        if phases.run_phases(
            {f"extract {day}": partial(delivery.store_as, raw)}
        ).failed_phase:
            rejected_dates.append(day)
        else:
            stored_dfs.append(raw.read().select(lit(day), "*", lit(False)))
    landed_df = feed_df.filter(landed_on(rejected_dates)).select("*", delivery_day())
    rejected_df = extract_batch_with_conflicts(
        landed_df, CLAIM, now, source_system, within=["delivery"]
    )
    return with_hex_hashes(reduce(DataFrame.union, stored_dfs, rejected_df))


def claim_extract_incremental(
    spark: SparkSession, data_dir: str, since: datetime | None = INCREMENTAL_CUTOFF
) -> DataFrame:
    """Extract claims landed at or after ``since`` as one batch, or all claims if it is None.

    If any rows are ``conflicting``, the batch is returned but the raw layer is not overwritten.
    """
    layers = create_claim_layers(Dataset(spark, data_dir), "src")
    now = STANDALONE_RUN.now
    extract = partial(phases.extract, layers, STANDALONE_RUN, since=since)
    if not phases.run_phases({"extract": extract}).failed_phase:
        return with_hex_hashes(layers.raw.read().withColumn("conflicting", lit(False)))
    landed_df = landed_since(layers.src.read(), since)
    return with_hex_hashes(extract_batch_with_conflicts(landed_df, CLAIM, now))


def claim_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending batch along with quarantined rows and return the staging layer."""
    layers = create_claim_layers(Dataset(spark, data_dir), "raw", "hold")
    logger.info("stage: %s", phases.stage(layers, STANDALONE_RUN))
    return with_hex_hashes(layers.stg.read().select(*CLAIM.staging_schema.names))


def quarantine_by_required_list(
    spark: SparkSession, data_dir: str, required: Sequence[str] = STRICT_REQUIRED_LIST
) -> DataFrame:
    """Stage the pending batch with custom required columns and return the quarantined rows."""
    layers = Layers(new_scratch_folder(spark, "claim"), CLAIM.requiring(required))
    start_from(layers, Dataset(spark, data_dir), "raw", "hold")
    logger.info("stage: %s", phases.stage(layers, STANDALONE_RUN))
    return with_hex_hashes(layers.hold.read())


def claim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and upsert the pending batch, then return the warehouse table."""
    layers = create_claim_layers(Dataset(spark, data_dir), "raw", "hold", "dw")
    phases.load_raw(layers, STANDALONE_RUN)
    return with_hex_hashes(layers.dw.read())


def claim_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batch into a new, empty warehouse table and return that table."""
    layers = create_claim_layers(Dataset(spark, data_dir), "raw")
    layers.create()
    phases.load_raw(layers, STANDALONE_RUN)
    return with_hex_hashes(layers.dw.read())


def _load_claim_file(data: Dataset) -> tuple[Layers, phases.LoadResult]:
    layers = create_claim_layers(data, "hold", "dw")
    return layers, phases.load_file(
        layers, create_archive(data), *CLAIM_FILE, STANDALONE_RUN
    )


def claim_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four phases on the current claim file and return the warehouse table."""
    layers, _ = _load_claim_file(Dataset(spark, data_dir))
    return with_hex_hashes(layers.dw.read())


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current claim file and return each stored layer's row count for verification."""
    layers, _ = _load_claim_file(Dataset(spark, data_dir))
    return count_rows_by_layer(
        {name: table.read() for name, table in layers.tables().items()}
    )


def phase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current claim file and return the row counts reported by each phase."""
    _, result = _load_claim_file(Dataset(spark, data_dir))
    return create_local_df(spark, [result.as_row()], PHASE_COUNTS)


def diagnosis_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the diagnosis file, which has a two-column natural key, into a new table."""
    layers = Layers(new_scratch_folder(spark, "diagnosis"), CLAIM_DIAGNOSIS)
    phases.load_file(
        layers,
        create_archive(Dataset(spark, data_dir)),
        *DIAGNOSIS_FILE,
        STANDALONE_RUN,
    )
    output_columns = ("diagnosis_sk", KEY, *CLAIM_DIAGNOSIS.columns, "row_hash")
    return with_hex_hashes(layers.dw.read().select(*output_columns))


def member_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load member deliveries in order into a new table, timestamping rows by delivery date."""
    folder = new_scratch_folder(spark, "member")
    layers = Layers(folder, MEMBER)
    feed_df = Dataset(spark, data_dir)["member_feed"]
    start_of_day = partial(datetime.combine, time=time.min)
    catch_up(feed_df, layers, RunLog(folder / "run_log"), time_of=start_of_day)
    return with_hex_hashes(
        layers.dw.read().select(
            "member_sk",
            KEY,
            *MEMBER.columns,
            col("effective_start_date").cast("date").alias("inserted_on"),
            col("last_updated_date").cast("date").alias("written_on"),
            "row_hash",
        )
    )


def claim_delivery_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay claim deliveries in order and return each run's counts and post-load totals."""
    dataset = Dataset(spark, data_dir)
    layers = create_claim_layers(dataset, "hold", "dw")
    hold_count = layers.hold.read().count()
    dw_count, total_paid = (
        layers.dw.read().agg(count("*"), sum_money("paid_amount")).first()
    )
    run_log = RunLog(layers.location / "run_log")
    run_metrics = []
    results = catch_up(
        dataset["claim_feed"], layers, run_log, control_total="paid_amount"
    )
    for day, result in results.items():
        hold_count = result.counts.get("held", hold_count)
        dw_count += result.counts.get("inserted", 0)
        total_paid += result.counts.get("total_change", 0)
        state = {
            "hold_rows": hold_count,
            "warehouse_rows": dw_count,
            "warehouse_paid": total_paid,
        }
        run_metrics.append({"delivery": day, **result.as_row(), **state})
    totals_schema = (
        f"hold_rows bigint, warehouse_rows bigint, warehouse_paid {MONEY_TOTAL}"
    )
    return create_local_df(
        spark, run_metrics, f"delivery date, {PHASE_COUNTS}, {totals_schema}"
    )


def claim_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse table from the full claim feed in a single pass and return it.

    IDs of any length are accepted, so keys are not truncated. Keys for IDs within the landing
    width limit are unaffected.
    """
    untruncated_entity = replace(CLAIM, key_width=None)
    layers = Layers(
        new_scratch_folder(spark, "claim"), untruncated_entity, bulk.HISTORY_COLUMNS
    )
    bulk.rebuild_warehouse(
        Dataset(spark, data_dir)["claim_feed"], layers, STANDALONE_RUN
    )
    history_columns = ("first_delivery", "last_delivery", "valid_versions")
    return layers.dw.read().select("claim_sk", *CLAIM.columns, *history_columns)


def claim_upsert_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full claim feed by comparing column values; return rows with their ``action``."""
    dataset = Dataset(spark, data_dir)
    layers = create_claim_layers(dataset, "dw", extra_columns=bulk.ACTION_COLUMN)
    bulk.merge_by_value(dataset["claim_feed"], layers, STANDALONE_RUN)
    output_columns = (
        "claim_sk",
        KEY,
        "source_system",
        *CLAIM.columns,
        "run_id",
        "action",
    )
    return with_hex_hashes(
        layers.dw.read().select(*output_columns).fillna({"action": "kept"})
    )
