"""Process a backlog of landed deliveries, with one run per delivery.

Width checks and extraction do not depend on earlier runs, so they process the whole backlog in one
pass. Only staging and loading are stateful and run once per delivery. The backlog is bucketed like
the warehouse, so those phases can join and write it without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from claimdock.entities import DEFAULT_SOURCE_SYSTEM, KEY, Entity
from claimdock.errors import LandingError
from claimdock.functions.hashing import alternate_key
from claimdock.functions.text import exceeds_max_width
from claimdock.functions.values import delivery_day, landed_on
from claimdock.operators.extract import extract_batch, with_alternate_key
from claimdock.operators.load import find_potential_key_conflicts
from claimdock.operators.stage import is_valid
from claimdock.plans.layers import Layers
from claimdock.plans.phases import (
    Counts,
    LoadResult,
    conflict_metrics,
    raise_on_key_conflicts,
    run_phases,
    stage_and_load,
)
from claimdock.plans.run_log import RunLog
from claimdock.runs import Run, utc_now
from claimdock.sources.buckets import write_bucketed
from claimdock.sources.location import Location
from claimdock.sources.scratch import intermediates, materialize
from claimdock.sources.table import Table

JOB_NAME = "catch_up"


@dataclass(frozen=True)
class Delivery:
    """One day's extraction result: rows not yet committed to a layer, or key conflict details."""

    folder: Location | None = None
    extracted: int = 0
    conflicts: int = 0
    example: str | None = None
    buckets: int = 0

    def store_as(self, raw_table: Table) -> Counts:
        """Overwrite the raw layer with the extracted rows, or raise if they have key conflicts."""
        raise_on_key_conflicts(self.conflicts, self.example)
        if self.extracted:
            raw_table.adopt(self.folder, self.buckets, self.extracted)
        else:
            raw_table.clear()
        return {"extracted": self.extracted}


def extract_deliveries(
    feed_df: DataFrame,
    entity: Entity,
    parent_dir: Location,
    now: datetime,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    buckets: int = 0,
) -> dict[date, Delivery]:
    """Extract all deliveries with keyed rows in one pass, into a new folder under ``parent_dir``.

    A delivery's partition is deleted if it has differing rows with the same key. If ``buckets`` is
    set, each delivery is bucketed by key into that many buckets.
    """
    folder = parent_dir.new_child("backlog")
    landed_df = feed_df.select("*", delivery_day())
    extracted_df = extract_batch(
        landed_df, entity, now, source_system, within=["delivery"]
    )
    if buckets:
        # Hashed keys do not compress, so drop them before the shuffle and recompute them after.
        key = alternate_key(entity, col("source_system"))
        repartitioned_df = with_alternate_key(
            extracted_df.drop(KEY).repartition(buckets, key), entity
        )
        write_bucketed(
            repartitioned_df, folder, [KEY], buckets, partition_by=["delivery"]
        )
    else:
        extracted_df.write.partitionBy("delivery").parquet(folder.path)
    written_df = feed_df.sparkSession.read.schema(extracted_df.schema).parquet(
        folder.pattern
    )
    metrics_df = written_df.groupBy("delivery").agg(
        count("*"), *conflict_metrics(entity).values()
    )
    deliveries = {}
    for day, *metrics in sorted(metrics_df.collect()):
        deliveries[day] = delivery = Delivery(
            folder / f"delivery={day}", *metrics, buckets
        )
        if delivery.conflicts:
            delivery.folder.discard()
    return deliveries


def _check_widths(landed: int, too_wide: int) -> Counts:
    if too_wide:
        raise LandingError(f"{too_wide} records are too wide")
    return {"landed": landed}


def _precompute_key_conflicts(layers: Layers, source_system: str) -> DataFrame | None:
    """Find potential natural key conflicts for all deliveries in a single warehouse scan."""
    entity = layers.entity
    if not entity.unique_across_sources:
        return None
    valid_quarantined_df = layers.hold.read().filter(is_valid(entity))
    return materialize(
        find_potential_key_conflicts(
            layers.dw.read(), valid_quarantined_df, entity, source_system
        )
    )


def catch_up(
    feed_df: DataFrame,
    layers: Layers,
    run_log: RunLog,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    time_of: Callable[[date], datetime] | None = None,
    control_total: str | None = None,
) -> dict[date, LoadResult]:
    """Load deliveries sequentially, oldest first. A failed delivery aborts only its own run.

    Args:
        feed_df: Landed rows, assigned to deliveries by ``load_date``.
        layers: The target's layers.
        run_log: The audit log, which records one closed run per delivery.
        source_system: The source system recorded on loaded rows.
        time_of: Maps a delivery date to its rows' timestamp, for backdating. Defaults to run start.
        control_total: An amount column whose net change each load reports; see :func:`load`.
    """
    entity, results = layers.entity, {}
    too_wide_count = count_if(exceeds_max_width(entity.landed_fields))
    width_stats = sorted(
        feed_df.groupBy(delivery_day()).agg(count("*"), too_wide_count).collect()
    )
    accepted_df = feed_df.filter(
        ~landed_on([day for day, _, too_wide in width_stats if too_wide])
    )
    with layers.exclusive(), intermediates():
        deliveries = extract_deliveries(
            accepted_df,
            entity,
            layers.raw.location,
            utc_now(),
            source_system,
            layers.align_buckets(),
        )
        potential_conflicts_df = _precompute_key_conflicts(layers, source_system)
        for day, *counts in width_stats:
            with run_log.audited(JOB_NAME) as record:
                run = Run(record.run_id, time_of(day)) if time_of else record.run
                phases = {
                    "landing": partial(_check_widths, *counts),
                    "extract": partial(
                        deliveries.get(day, Delivery()).store_as, layers.raw
                    ),
                    **stage_and_load(
                        layers, run, control_total, potential_conflicts_df
                    ),
                }
                results[day] = run_phases(phases)
                record.add(entity.name, results[day])
    return results
