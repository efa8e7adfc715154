"""Queries that load configured entity groups in audited runs."""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from claimdock.entities import CLAIM, ENTITIES, Entity
from claimdock.operators.configuration import active_entries
from claimdock.plans.group_load import GroupLoader, Targets
from claimdock.plans.layers import Layers
from claimdock.plans.phases import LoadResult
from claimdock.queries.loads import PHASE_COUNTS
from claimdock.queries.shared import create_archive, create_run_log, start_from
from claimdock.reports.operations import check_file_readiness
from claimdock.runs import RUNNING
from claimdock.sources.archive import Archive
from claimdock.sources.dataset import Dataset
from claimdock.sources.frames import create_local_df
from claimdock.sources.location import encode_path_segment
from claimdock.sources.scratch import new_scratch_folder

TROUBLED_GROUPS = ("ROSTERS", "CORRECTIONS", "ARCHIVE", "EXTERNAL", "NO_SUCH_GROUP")


def active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's active entities with their load order and source file readiness."""
    data = Dataset(spark, data_dir)
    return check_file_readiness(
        data["table_group"],
        data["source_table_load"],
        data["landing_files"],
        data["landing_lines"],
    )


def _create_targets(data: Dataset) -> Targets:
    """Return a layer factory cached by entity and target; only claims start with exported data."""

    @cache
    def open_target(entity: Entity, schema: str, table: str) -> Layers:
        layers = Layers(
            new_scratch_folder(data.spark, encode_path_segment(f"{schema}.{table}")),
            entity,
        )
        return start_from(layers, data, "hold", "dw") if entity == CLAIM else layers

    return open_target


def _create_group_loader(data: Dataset) -> GroupLoader:
    groups_df = data["table_group"]
    entries_df = data["source_table_load"]
    return GroupLoader(
        groups_df,
        entries_df,
        create_archive(data),
        _create_targets(data),
        create_run_log(data),
    )


def group_load(
    spark: SparkSession, data_dir: str, group_name: str = "CLAIMS"
) -> DataFrame:
    """Load a group's active entities in one logged run and return phase counts per entity."""
    data = Dataset(spark, data_dir)
    outcome = _create_group_loader(data).run(group_name)
    return create_local_df(
        spark,
        [
            {"run_id": outcome.record.run_id, **entry.asDict(), **result.as_row()}
            for entry, result in outcome.loads
        ],
        f"""run_id bigint, source_table_load_id bigint, load_position int,
        source_table_name string, {PHASE_COUNTS}""",
    )


def group_load_failures(
    spark: SparkSession, data_dir: str, group_names: Sequence[str] = TROUBLED_GROUPS
) -> DataFrame:
    """Sequentially run groups with missing, malformed or empty files; return their run log rows."""
    data = Dataset(spark, data_dir)
    loader = _create_group_loader(data)
    run_counts = []
    for name in group_names:
        outcome = replace(loader, targets=_create_targets(data)).run(name)
        failed = [result.failed_phase is not None for _, result in outcome.loads]
        counts = {
            "entities_loaded": failed.count(False),
            "entities_failed": failed.count(True),
        }
        run_counts.append({"run_id": outcome.record.run_id, **counts})
    runs_df = create_local_df(
        spark, run_counts, "run_id long, entities_loaded long, entities_failed long"
    )
    return runs_df.join(loader.log.read(), "run_id").select(
        "run_id",
        "group_name",
        "status",
        "entities_loaded",
        "entities_failed",
        "error_activity",
        "error_message",
        "start_time",
        "end_time",
    )


class _SharedTarget:
    """Track load results for a target table shared by multiple runs."""

    def __init__(self, layers: Layers) -> None:
        self.layers = layers
        self.rows_before = layers.dw.read().count()
        self.results: list[LoadResult] = []
        self.run_ids: set[int] = set()

    def totals(self, closed_run_ids: set[int]) -> dict[str, int]:
        """Aggregate the load results and reconcile them against the warehouse and run log."""
        inserted, updated = (
            sum(result.counts.get(name, 0) for result in self.results)
            for name in ("inserted", "updated")
        )
        rows_after = self.layers.dw.read().count()
        return {
            "loads": len(self.results),
            "failed_loads": sum(
                result.failed_phase is not None for result in self.results
            ),
            "inserted": inserted,
            "updated": updated,
            "stored_rows": rows_after,
            "lost_rows": self.rows_before + inserted - rows_after,
            "unclosed_runs": len(self.run_ids - closed_run_ids),
        }


def concurrent_group_loads(
    spark: SparkSession, data_dir: str, copies: int = 2
) -> DataFrame:
    """Run each configured group ``copies`` times concurrently with a shared run log and targets.

    Returns one row per target with totals across all its loads. Two metrics must be 0:
    ``lost_rows`` (initial rows plus inserted rows, minus final rows) and ``unclosed_runs``
    (runs that loaded the target but have no closed record in the run log).
    """
    data = Dataset(spark, data_dir)
    return _run_groups_concurrently(_create_group_loader(data), copies)


def concurrent_branch_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concurrently load branch office groups that have conflicting values for the same records.

    Returns the same metrics as :func:`concurrent_group_loads`. The last write wins, so the final
    values and the update count depend on execution order.
    """
    data = Dataset(spark, data_dir)
    files_df = data["branch_files"]
    groups_df = files_df.groupBy("group_name").agg(F.min("file_id").alias("group_id"))
    column_mapping = {
        "file_id": "source_table_load_id",
        "entity_name": "source_table_name",
        "folder_path": "source_folder_path",
        "file_name": "source_file_name",
    }
    entries_df = files_df.withColumnsRenamed(column_mapping).withColumn(
        "is_active", lit(True)
    )
    entries_df = entries_df.join(groups_df, "group_name").drop("group_name")
    archive = Archive(files_df, data["branch_lines"])
    loader = GroupLoader(
        groups_df, entries_df, archive, _create_targets(data), create_run_log(data)
    )
    return _run_groups_concurrently(loader, copies=1)


def _run_groups_concurrently(loader: GroupLoader, copies: int) -> DataFrame:
    entries = active_entries(loader.groups, loader.entries).collect()
    key_cols = ("source_table_name", "target_schema_name", "target_table_name")
    get_target_key = itemgetter(*key_cols)
    targets = {
        (entity_name, schema, table): _SharedTarget(
            loader.targets(ENTITIES[entity_name], schema, table)
        )
        for entity_name, schema, table in set(map(get_target_key, entries))
        if entity_name in ENTITIES
    }
    is_new_run = col("run_id") > loader.log.table.last_id()

    for outcome in loader.run_concurrently(
        sorted({e.group_name for e in entries}) * copies
    ):
        for entry, result in outcome.loads:
            if target := targets.get(get_target_key(entry)):
                target.results.append(result)
                target.run_ids.add(outcome.record.run_id)

    new_runs = loader.log.read().filter(is_new_run).select("run_id", "status").collect()
    closed_run_ids = {run_id for run_id, status in new_runs if status != RUNNING}
    return create_local_df(
        loader.inbox.spark,
        [
            dict(zip(key_cols, key)) | target.totals(closed_run_ids)
            for key, target in targets.items()
        ],
        """source_table_name string, target_schema_name string, target_table_name string,
        loads bigint, failed_loads bigint, inserted bigint, updated bigint, stored_rows bigint,
        lost_rows bigint, unclosed_runs bigint""",
    )
