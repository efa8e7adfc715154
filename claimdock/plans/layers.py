"""Storage layout for the tables of one load target."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql.types import StructType

from claimdock.concurrency import named_lock
from claimdock.entities import KEY, Entity
from claimdock.operators.load import insert_only_columns
from claimdock.sources.frames import as_schema
from claimdock.sources.location import Location
from claimdock.sources.table import Table

LAYER_NAMES = ("src", "raw", "stg", "hold", "dw")


class Layers:
    """The five tables in an entity's load pipeline.

    Attributes:
        src: The most recently landed file, with all fields as strings.
        raw: Its typed rows, one per key, plus the quarantined rows being retried.
        stg: The raw rows with row hash, validation result, change code and warehouse match.
        hold: The quarantine for rows missing a required value. It persists across runs.
        dw: The warehouse: the latest valid version of each record. Rows are never deleted.

    ``extra_columns`` (DDL) extends the warehouse schema for jobs that store additional columns.
    """

    def __init__(
        self, location: Location, entity: Entity, extra_columns: str = ""
    ) -> None:
        self.location = location
        self.entity = entity
        staging_schema = entity.schema_of(
            *entity.staging_schema.names, *insert_only_columns(entity)
        )
        extra_fields = as_schema(extra_columns) if extra_columns else []
        self.src = Table(location / "src", entity.source_schema)
        self.raw = Table(location / "raw", entity.raw_schema, key=[KEY])
        self.stg = Table(
            location / "stg", staging_schema, key=[KEY], sort_by=["data_change_code"]
        )
        self.hold = Table(location / "hold", entity.hold_schema, key=[KEY])
        self.dw = Table(
            location / "dw",
            StructType([*entity.warehouse_schema, *extra_fields]),
            key=[KEY],
            id_column=entity.surrogate_key,
            rows_per_file=entity.batch_rows,
            bucketed=True,
        )

    def tables(self) -> dict[str, Table]:
        """Return the tables keyed by layer name, in the order a load writes them."""
        return {name: getattr(self, name) for name in LAYER_NAMES}

    def create(self) -> None:
        """Create any missing tables as empty tables. Otherwise they are created on first write."""
        for table in self.tables().values():
            if not table.exists():
                table.clear()

    def align_buckets(self) -> int:
        """Bucket the warehouse, staging layer and quarantine identically; return the bucket count.

        A batch with the same bucketing can then be retried, classified and written without a shuffle.
        """
        self.dw.ensure_bucketed()
        shuffle_partitions = self.location.spark.conf.get(
            "spark.sql.shuffle.partitions"
        )
        num_buckets = self.dw.buckets() or int(shuffle_partitions)
        for table in (self.stg, self.hold):
            if table.buckets() != num_buckets:
                table.compact(num_buckets)
        return num_buckets

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Isolate these layers from concurrent runs for the duration of a load.

        Runs in this application are serialized by a lock. Other applications cannot be locked out:
        the second writer to a table fails, and neither run sees the other's changes.
        """
        with named_lock(self.location.path), ExitStack() as stack:
            for table in self.tables().values():
                stack.enter_context(table.pinned())
            yield
