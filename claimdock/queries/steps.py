"""Queries that run individual load steps in isolation, for debugging unexpected results.

Extract steps run on the claim feed; stage and load steps run on the pending raw batch.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    input_file_name,
    isnull,
    lit,
    zeroifnull,
)

from claimdock.entities import (
    AMOUNT,
    BATCH_ROWS,
    CLAIM,
    DATE,
    DEFAULT_SOURCE_SYSTEM,
    KEY,
)
from claimdock.operators import extract, load, stage
from claimdock.operators.landing import as_source_rows
from claimdock.queries.loads import INCREMENTAL_CUTOFF
from claimdock.queries.shared import (
    CLAIM_FILE,
    SENDERS_FOLDER,
    STANDALONE_RUN,
    create_archive,
    create_claim_layers,
    with_hex_hashes,
)
from claimdock.sources.dataset import Dataset
from claimdock.sources.scratch import materialize, new_scratch_folder
from claimdock.sources.table import Table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw line, fields and reject reason of each record in the current claim file."""
    archive = create_archive(Dataset(spark, data_dir))
    return archive.read_if_present(*CLAIM_FILE, CLAIM).drop("file_name")


def landing_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the senders' accepted records to the source schema, regardless of file headers."""
    records_df = create_archive(Dataset(spark, data_dir)).read_folder(
        SENDERS_FOLDER, CLAIM
    )
    accepted_df = as_source_rows(
        records_df.filter(isnull("reject_reason")), STANDALONE_RUN.now
    )
    return accepted_df.select(*CLAIM.source_schema.names)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed claims with a non-null claim ID."""
    return extract.drop_null_keys(Dataset(spark, data_dir)["claim_feed"], CLAIM)


def incremental_filter(
    spark: SparkSession, data_dir: str, since: datetime | None = INCREMENTAL_CUTOFF
) -> DataFrame:
    """Return the claims that landed at or after ``since``."""
    return extract.landed_since(Dataset(spark, data_dir)["claim_feed"], since)


def cast_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date columns of the landed claims."""
    date_fields = [field for field in CLAIM.fields if field.type == DATE]
    return extract.convert_fields(
        Dataset(spark, data_dir)["claim_feed"], CLAIM, date_fields
    )


def cast_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the amount columns of the landed claims."""
    amount_fields = [field for field in CLAIM.fields if field.type == AMOUNT]
    return extract.convert_fields(
        Dataset(spark, data_dir)["claim_feed"], CLAIM, amount_fields
    )


def stamp_source(
    spark: SparkSession, data_dir: str, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Replace each landed claim's source system and load date with those of the current load."""
    feed_df = Dataset(spark, data_dir)["claim_feed"]
    return extract.add_source_metadata(feed_df, source_system, STANDALONE_RUN.now)


def alternate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed alternate key of each landed claim with a non-null claim ID."""
    keyed_df = extract.with_alternate_key(
        extract.drop_null_keys(stamp_source(spark, data_dir), CLAIM), CLAIM
    )
    return with_hex_hashes(keyed_df.select("source_system", "claim_id", KEY))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the claim feed after casting its columns."""
    return extract.distinct_rows(Dataset(spark, data_dir)["claim_feed"], CLAIM)


def hold_supersede(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined claims superseded by the pending batch."""
    data = Dataset(spark, data_dir)
    return with_hex_hashes(stage.superseded_rows(data["hold_claim"], data["raw_claim"]))


def _with_retries(data: Dataset) -> DataFrame:
    batch_df = data["raw_claim"]
    return batch_df.union(
        stage.retried_rows(data["hold_claim"], batch_df, CLAIM, STANDALONE_RUN.now)
    )


def hold_reinject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pending batch with the quarantined claims being retried."""
    return with_hex_hashes(_with_retries(Dataset(spark, data_dir)))


def layer_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw layer with its own rows plus the retried claims, and return the result."""
    layers = create_claim_layers(Dataset(spark, data_dir), "raw", "hold")
    batch_df = layers.raw.read()
    retried_df = stage.retried_rows(
        layers.hold.read(), batch_df, CLAIM, STANDALONE_RUN.now
    )
    layers.raw.replace(batch_df.union(retried_df))
    return with_hex_hashes(layers.raw.read())


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the staging run's lineage columns to the pending batch."""
    return with_hex_hashes(
        stage.add_lineage(Dataset(spark, data_dir)["raw_claim"], STANDALONE_RUN)
    )


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row hashes to the pending batch."""
    return with_hex_hashes(
        stage.with_row_hash(Dataset(spark, data_dir)["raw_claim"], CLAIM)
    )


def flag_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pending claim is missing a required value."""
    validated_df = stage.validate(Dataset(spark, data_dir)["raw_claim"], CLAIM)
    return with_hex_hashes(
        validated_df.select(KEY, "claim_id", *CLAIM.required, "is_error")
    )


def hold_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending claim's hold reason, which names its missing required fields."""
    validated_df = stage.validate(Dataset(spark, data_dir)["raw_claim"], CLAIM)
    return with_hex_hashes(validated_df.select(KEY, "claim_id", "hold_reason"))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would be in quarantine after staging the pending batch."""
    validated_df = stage.validate(_with_retries(Dataset(spark, data_dir)), CLAIM)
    return with_hex_hashes(
        stage.quarantine_rows(validated_df, CLAIM, STANDALONE_RUN.now)
    )


def _classify_batch(data: Dataset) -> DataFrame:
    staged_df = stage.stage_rows(_with_retries(data), CLAIM, STANDALONE_RUN)
    return load.classify_by_hash(staged_df, data["dw_claim"], CLAIM)


def route_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged claims that need a write, by ``route``: ``errors``, ``new`` or ``changed``."""
    classified_df = _classify_batch(Dataset(spark, data_dir)).select(
        KEY, "claim_id", "data_change_code"
    )
    routes = load.route_rows(materialize(classified_df))._asdict()
    labeled_dfs = [df.withColumn("route", lit(name)) for name, df in routes.items()]
    return with_hex_hashes(reduce(DataFrame.union, labeled_dfs))


def insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse rows that loading the pending batch would insert."""
    data = Dataset(spark, data_dir)
    new_df = materialize(load.route_rows(_classify_batch(data)).new)
    inserts_df = load.inserted_rows(
        new_df, CLAIM, STANDALONE_RUN, create_claim_layers(data, "dw").dw.last_id()
    )
    return with_hex_hashes(inserts_df.select(*CLAIM.warehouse_schema.names))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key that each new claim in the pending batch would be assigned."""
    data = Dataset(spark, data_dir)
    new_df = materialize(
        load.route_rows(_classify_batch(data)).new.select(KEY, "claim_id")
    )
    return with_hex_hashes(
        load.with_surrogate_keys(
            new_df, CLAIM, create_claim_layers(data, "dw").dw.last_id()
        )
    )


def scd1_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse after applying only the pending batch's SCD Type 1 updates."""
    data = Dataset(spark, data_dir)
    warehouse = create_claim_layers(data, "dw").dw
    warehouse.upsert(
        load.updated_rows(
            load.route_rows(_classify_batch(data)).changed, STANDALONE_RUN
        )
    )
    return with_hex_hashes(warehouse.read())


def batched_write(
    spark: SparkSession, data_dir: str, rows_per_file: int = BATCH_ROWS
) -> DataFrame:
    """Write the claim feed with a per-file row limit, then count rows and oversized files."""
    table = Table(
        new_scratch_folder(spark, "src"),
        CLAIM.source_schema,
        rows_per_file=rows_per_file,
    )
    table.replace(Dataset(spark, data_dir)["claim_feed"])
    file_row_counts_df = table.read().groupBy(input_file_name()).count()
    return file_row_counts_df.agg(
        zeroifnull(F.sum("count")).alias("rows_written"),
        count_if(col("count") > rows_per_file).alias("oversized_files"),
    )
