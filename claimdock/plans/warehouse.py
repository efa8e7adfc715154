"""A warehouse directory containing the configuration, the run log and every target's layers.

::

    <root>/meta/{table_group,source_table_load,run_log}
    <root>/targets/<schema>/<table>/{src,raw,stg,hold,dw}
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from claimdock.concurrency import named_lock
from claimdock.entities import DEFAULT_SOURCE_SYSTEM, ENTITIES, Entity
from claimdock.plans.group_load import GroupLoader
from claimdock.plans.layers import Layers
from claimdock.plans.run_log import RunLog
from claimdock.runs import utc_now
from claimdock.sources.dataset import SCHEMAS
from claimdock.sources.frames import create_local_df
from claimdock.sources.inbox import Inbox
from claimdock.sources.location import Location, encode_path_segment
from claimdock.sources.table import Table

DEFAULT_SCHEMA = "dw"


class Warehouse:
    """All state that persists between runs. The root directory is created on first write."""

    def __init__(
        self, spark: SparkSession, root: str, entities: Mapping[str, Entity] = ENTITIES
    ) -> None:
        self.root = Location(spark, root)
        self.entities = entities
        self.groups = self._configuration("table_group", "group_id")
        self.entries = self._configuration("source_table_load", "source_table_load_id")
        self.log = RunLog(self.root / "meta/run_log")

    def layers(
        self, entity: Entity, schema: str = DEFAULT_SCHEMA, table: str | None = None
    ) -> Layers:
        """Return the layers of target ``schema.table``. ``table`` defaults to the entity name."""
        target_path = f"targets/{encode_path_segment(schema)}/{encode_path_segment(table or entity.name)}"
        return Layers(self.root / target_path, entity)

    def loader(
        self, inbox: Inbox, source_system: str = DEFAULT_SOURCE_SYSTEM
    ) -> GroupLoader:
        """Return a loader that runs the configured groups on the files in ``inbox``."""
        groups_df = self.groups.read()
        entries_df = self.entries.read()
        return GroupLoader(
            groups_df,
            entries_df,
            inbox,
            self.layers,
            self.log,
            self.entities,
            source_system,
        )

    def configure(
        self,
        group_name: str,
        entity: Entity,
        folder: str,
        file_name: str,
        *,
        schema: str = DEFAULT_SCHEMA,
        table: str | None = None,
        load_order: int = 1,
        is_active: bool = True,
    ) -> None:
        """Add or update a group's file-to-target mapping, creating the group if needed."""
        with named_lock(self.root.path), self.groups.pinned(), self.entries.pinned():
            group_id = self._put(
                self.groups, {"group_name": group_name}, {"is_active": True}
            )
            source = {"source_folder_path": folder, "source_file_name": file_name}
            settings = {
                "source_table_name": entity.name,
                "target_schema_name": schema,
                "target_table_name": table or entity.name,
                "load_order": load_order,
                "is_active": is_active,
            }
            self._put(self.entries, {"group_id": group_id, **source}, settings)

    def _configuration(self, table_name: str, id_column: str) -> Table:
        location = self.root / f"meta/{table_name}"
        return Table(
            location, SCHEMAS[table_name], key=[id_column], id_column=id_column
        )

    def _put(self, table: Table, natural_key: dict, settings: dict) -> int:
        """Upsert the configuration row matching ``natural_key`` and return its id."""
        df = table.read()
        for name, value in natural_key.items():
            df = df.filter(col(name) == value)
        existing_row = df.head()
        new_row = {
            table.id_column: table.last_id() + 1,
            "created_date": utc_now(),
            **natural_key,
        }
        row = (existing_row.asDict() if existing_row else new_row) | settings
        table.upsert(create_local_df(self.root.spark, [row], table.schema))
        return row[table.id_column]
