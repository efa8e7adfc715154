"""Recovery scenarios that verify on real data that loads are idempotent and restartable."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimdock.plans import phases
from claimdock.plans.layers import Layers
from claimdock.queries.shared import (
    STANDALONE_RUN,
    create_claim_layers,
    with_hex_hashes,
    start_from,
)
from claimdock.runs import Run
from claimdock.sources.dataset import Dataset
from claimdock.sources.frames import create_local_df
from claimdock.sources.table import Table


class _SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


class _CrashingTable(Table):
    """A table that simulates a crash after writing data files but before committing them."""

    def __init__(self, table: Table) -> None:
        super().__init__(
            table.location,
            table.schema,
            key=table.key,
            id_column=table.id_column,
            rows_per_file=table.rows_per_file,
            bucketed=table.bucketed,
        )

    def _publish(self, version: object) -> None:
        raise _SimulatedCrash


def claim_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash during the warehouse write, rerun only the load phase and return the warehouse."""
    layers = create_claim_layers(Dataset(spark, data_dir), "raw", "hold", "dw")
    layers.dw = _CrashingTable(layers.dw)
    with suppress(_SimulatedCrash):
        phases.load_raw(layers, STANDALONE_RUN)

    reopened_layers = Layers(layers.location, layers.entity)
    phases.run_phases({"load": partial(phases.load, reopened_layers, STANDALONE_RUN)})
    return with_hex_hashes(reopened_layers.dw.read())


def claim_load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending batch twice, then an empty batch, and return each run's counts.

    The later runs write nothing to the warehouse but still retry quarantined rows.
    """
    dataset = Dataset(spark, data_dir)
    layers = create_claim_layers(dataset, "hold", "dw")
    seed_raw = partial(start_from, layers, dataset, "raw")
    layers.dw.ensure_bucketed()
    run_metrics = []
    dw_count = layers.dw.read().count()
    for run_no, prepare_raw in enumerate(
        (seed_raw, seed_raw, layers.raw.clear), start=1
    ):
        prepare_raw()
        result = phases.load_raw(
            layers, Run(STANDALONE_RUN.id + run_no - 1, STANDALONE_RUN.now)
        )
        failed = result.failed_phase is not None
        dw_count += result.counts.get("inserted", 0)
        run_metrics.append(
            {
                "run_no": run_no,
                "load_failed": failed,
                "warehouse_rows": dw_count,
                **result.counts,
            }
        )
    return create_local_df(
        spark,
        run_metrics,
        """run_no int, retried bigint, staged bigint, held bigint, load_failed boolean,
        inserted bigint, updated bigint, unchanged bigint, warehouse_rows bigint""",
    )
