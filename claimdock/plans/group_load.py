"""The main job: load every active entity of a configured group in one audited run."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from claimdock.concurrency import concurrently
from claimdock.entities import DEFAULT_SOURCE_SYSTEM, ENTITIES, Entity
from claimdock.operators.configuration import active_entries
from claimdock.plans.layers import Layers
from claimdock.plans.phases import LoadResult, load_file
from claimdock.plans.run_log import RunLog, RunRecord
from claimdock.runs import Run
from claimdock.sources.inbox import Inbox

JOB_NAME = "group_load"

Targets = Callable[[Entity, str, str], Layers]


@dataclass(frozen=True)
class GroupResult:
    """A run's final log record, and each configuration entry paired with its load result."""

    record: RunRecord
    loads: list[tuple[Row, LoadResult]]


@dataclass(frozen=True)
class GroupLoader:
    """Loads configured table groups.

    Attributes:
        groups: One row per group, as in ``table_group``.
        entries: One row per entity of a group, as in ``source_table_load``.
        inbox: Where the configured files arrive.
        targets: Returns the layers for an entity, target schema and target table.
        log: The audit log, which also assigns run ids.
        entities: The known entity definitions, keyed by name.
        source_system: The source system recorded on loaded rows.
    """

    groups: DataFrame
    entries: DataFrame
    inbox: Inbox
    targets: Targets
    log: RunLog
    entities: Mapping[str, Entity] = field(default_factory=ENTITIES.copy)
    source_system: str = DEFAULT_SOURCE_SYSTEM

    def run(self, group_name: str) -> GroupResult:
        """Load the group's active entities in order.

        If an entity fails, the run is marked as failed but the remaining entities still load. An
        unknown group fails the run; a group with no active entities succeeds.
        """
        loads = []
        with self.log.audited(JOB_NAME, group_name) as record:
            group_df = self.groups.filter(col("group_name") == group_name)
            entries = active_entries(group_df, self.entries).collect()
            if not entries and group_df.isEmpty():
                record.fail("lookup", f"there is no group named {group_name!r}")
            for entry in sorted(entries, key=lambda row: row.load_position):
                result = self._load(entry, record.run)
                loads.append((entry, result))
                record.add(entry.source_table_name, result)
        return GroupResult(record, loads)

    def run_concurrently(self, group_names: Sequence[str]) -> list[GroupResult]:
        """Run several groups concurrently. They block each other only on shared targets."""
        return concurrently(
            self.inbox.spark, [partial(self.run, name) for name in group_names]
        )

    def _load(self, entry: Row, run: Run) -> LoadResult:
        entity = self.entities.get(entry.source_table_name)
        if entity is None:
            return LoadResult(
                {}, "landing", f"there is no layout named {entry.source_table_name}"
            )
        layers = self.targets(entity, entry.target_schema_name, entry.target_table_name)
        folder = entry.source_folder_path
        file_name = entry.source_file_name
        return load_file(layers, self.inbox, folder, file_name, run, self.source_system)
