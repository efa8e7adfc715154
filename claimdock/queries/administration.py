"""Warehouse administration queries: custom layouts, constraints, key migration and claim mart."""

import logging
from collections.abc import Sequence
from functools import partial, reduce
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from claimdock.concurrency import concurrently
from claimdock.entities import (
    CLAIM,
    CLAIM_ADJUSTMENT,
    CLAIM_DIAGNOSIS,
    DEFAULT_SOURCE_SYSTEM,
    KEY,
    MEMBER,
    PROVIDER,
    Entity,
)
from claimdock.errors import LoadError
from claimdock.functions.values import MONEY_TOTAL, any_of, sum_money
from claimdock.layouts import parse_layouts
from claimdock.operators.checks import excess_widths, forbidden_nulls
from claimdock.operators.load import is_insert_or_update
from claimdock.plans import phases
from claimdock.plans.deliveries import catch_up
from claimdock.plans.layers import Layers
from claimdock.plans.marts import build_claim_mart
from claimdock.plans.rekey import rekey
from claimdock.plans.run_log import RunLog
from claimdock.queries.shared import (
    ADJUSTMENT_FILE,
    CLAIM_FILE,
    DIAGNOSIS_FILE,
    PROVIDER_FILE,
    STANDALONE_RUN,
    create_archive,
    create_claim_layers,
    with_hex_hashes,
    start_from,
    write_and_read_back,
)
from claimdock.sources.dataset import Dataset
from claimdock.sources.frames import create_local_df
from claimdock.sources.scratch import new_scratch_folder

logger = logging.getLogger(__name__)

CLEARING_HOUSE = "NORTHERN-CLEARING-HOUSE-WEEKLY-REMITTANCE-IMPORT"
CLEARING_HOUSE_FILES = {"Payment": CLAIM_FILE, "Directory": PROVIDER_FILE}
REQUIRED_LISTS = ((), ("ProviderID",), ("MemberID", "ProviderID"))


def configured_entity_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two entities defined only in a layout file; return warehouse and quarantined rows."""
    entities = parse_layouts(
        (files(__package__) / "clearing_house.toml").read_text("utf-8")
    )
    archive = create_archive(Dataset(spark, data_dir))

    def load_entity(name: str, file: tuple[str, str]) -> DataFrame:
        layers = Layers(new_scratch_folder(spark, name), entities[name])
        phases.load_file(layers, archive, *file, STANDALONE_RUN, CLEARING_HOUSE)
        return _union_layers(
            {"dw": layers.dw.read(), "hold": layers.hold.read()}
        ).select(
            lit(name).alias("entity"),
            KEY,
            "layer",
            col(layers.entity.surrogate_key).alias("surrogate_key"),
            "row_hash",
            "hold_reason",
        )

    load_tasks = [
        partial(load_entity, *entry) for entry in CLEARING_HOUSE_FILES.items()
    ]
    return with_hex_hashes(reduce(DataFrame.union, concurrently(spark, load_tasks)))


def claim_load_constraints(
    spark: SparkSession,
    data_dir: str,
    required_lists: Sequence[Sequence[str]] = REQUIRED_LISTS,
) -> DataFrame:
    """Load the pending batch once per list of required fields and report constraint violations."""
    data = Dataset(spark, data_dir)
    initial_count, initial_paid = (
        data["dw_claim"].agg(count("*"), sum_money("paid_amount")).first()
    )
    violation_counts = [
        count_if(is_insert_or_update() & any_of(constraints(CLAIM).values())).alias(
            name
        )
        for name, constraints in (
            ("null_rows", forbidden_nulls),
            ("wide_rows", excess_widths),
        )
    ]

    def run_trial(trial_number: int, required_fields: Sequence[str]) -> dict:
        layers = Layers(
            new_scratch_folder(spark, "claim"), CLAIM.requiring(required_fields)
        )
        start_from(layers, data, "raw", "hold", "dw")
        result = phases.load_raw(layers, STANDALONE_RUN, control_total="paid_amount")
        return {
            "trial": trial_number,
            **result.counts,
            **layers.stg.read().agg(*violation_counts).first().asDict(),
            "load_failed": result.failed_phase is not None,
            "warehouse_rows": initial_count + result.counts.get("inserted", 0),
            "warehouse_paid": initial_paid + result.counts.get("total_change", 0),
        }

    trial_tasks = [
        partial(run_trial, *args) for args in enumerate(required_lists, start=1)
    ]
    return create_local_df(
        spark,
        concurrently(spark, trial_tasks),
        f"""trial int, staged bigint, held bigint, null_rows bigint, wide_rows bigint,
        load_failed boolean, inserted bigint, updated bigint, warehouse_rows bigint,
        warehouse_paid {MONEY_TOTAL}""",
    )


def claim_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five entities, then write and return the claims enriched with the other four."""
    data = Dataset(spark, data_dir)

    def load_entity(
        entity: Entity, file: tuple[str, str], *seed_layers: str
    ) -> DataFrame:
        layers = start_from(
            Layers(new_scratch_folder(spark, entity.name), entity), data, *seed_layers
        )
        phases.load_file(layers, create_archive(data), *file, STANDALONE_RUN)
        return layers.dw.read()

    def load_members() -> DataFrame:
        layers = Layers(new_scratch_folder(spark, MEMBER.name), MEMBER)
        catch_up(data["member_feed"], layers, RunLog(layers.location / "run_log"))
        return layers.dw.read()

    load_tasks = [
        partial(load_entity, CLAIM, CLAIM_FILE, "hold", "dw"),
        load_members,
        partial(load_entity, PROVIDER, PROVIDER_FILE),
        partial(load_entity, CLAIM_DIAGNOSIS, DIAGNOSIS_FILE),
        partial(load_entity, CLAIM_ADJUSTMENT, ADJUSTMENT_FILE),
    ]
    mart_df = write_and_read_back(
        build_claim_mart(*concurrently(spark, load_tasks)), "claim_mart"
    )
    return with_hex_hashes(mart_df.drop("claim_sk", "member_sk", "provider_sk"))


def warehouse_rekey(
    spark: SparkSession, data_dir: str, source_system: str = DEFAULT_SOURCE_SYSTEM
) -> DataFrame:
    """Rekey warehouse and quarantined rows to one source system; return their old and new keys."""
    layers = create_claim_layers(Dataset(spark, data_dir), "hold", "dw")
    try:
        tables = rekey(layers, STANDALONE_RUN, source_system)
    except LoadError as error:
        logger.warning("the migration failed: %s", error)
        unchanged_cols = {"old_key": col(KEY), "changed": lit(False)}
        tables = {
            n: layers.tables()[n].read().withColumns(unchanged_cols)
            for n in ("dw", "hold")
        }
    output_cols = (
        "claim_sk",
        "claim_id",
        "source_system",
        "row_hash",
        "run_id",
        "last_updated_date",
    )
    return with_hex_hashes(
        _union_layers(tables).select("layer", "old_key", KEY, *output_cols, "changed")
    )


def _union_layers(tables: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = [df.withColumn("layer", lit(name)) for name, df in tables.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs)
