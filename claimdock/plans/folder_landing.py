"""Land files from multiple senders together, without letting a bad record block the rest."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from claimdock.concurrency import concurrently
from claimdock.entities import Entity
from claimdock.operators.landing import as_source_rows
from claimdock.sources.inbox import refusing_unreadable_files
from claimdock.sources.location import Location
from claimdock.sources.table import Table


class FolderLanding:
    """A source layer that tracks each row's file name, plus a table of rejected lines."""

    def __init__(self, location: Location, entity: Entity) -> None:
        self.entity = entity
        self.src = Table(
            location / "src", entity.source_schema.add("file_name", "string")
        )
        self.rejects = Table(
            location / "rejects",
            "file_name string, line_text string, reject_reason string, load_date timestamp_ntz",
        )

    @refusing_unreadable_files()
    def replace(self, records_df: DataFrame, now: datetime) -> None:
        """Overwrite both tables with records from :meth:`Inbox.read`."""
        writes = [
            partial(table.replace, df) for table, df in self._routed(records_df, now)
        ]
        concurrently(records_df.sparkSession, writes)

    @refusing_unreadable_files()
    def append(self, records_df: DataFrame, now: datetime, batch_id: str) -> None:
        """Append a streaming micro-batch, skipping tables that have already committed it."""
        writes = [
            partial(table.append, df, batch_id=batch_id)
            for table, df in self._routed(records_df, now)
            if not table.has_batch(batch_id)
        ]
        concurrently(records_df.sparkSession, writes)

    def _routed(
        self, records_df: DataFrame, now: datetime
    ) -> list[tuple[Table, DataFrame]]:
        source_df = as_source_rows(records_df, now)
        is_accepted = isnull("reject_reason")
        return [
            (self.rejects, source_df.filter(~is_accepted)),
            (self.src, source_df.filter(is_accepted)),
        ]
