"""Entity definitions and the layer schemas derived from them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
AMOUNT = DecimalType(18, 2)

KEY = "alternate_key"
DEFAULT_SOURCE_SYSTEM = "CSV-IMPORT"
SOURCE_SYSTEM_WIDTH = 50
BATCH_ROWS = 150_000
# Existing warehouses truncated the built-in entities' keys to this length before hashing.
_BUILT_IN_KEY_WIDTH = 75

_METADATA_COLUMN_TYPES = {
    KEY: BinaryType(),
    "source_system": TEXT,
    "load_date": TimestampNTZType(),
    "run_id": LongType(),
    "is_error": BooleanType(),
    "hold_reason": TEXT,
    "data_change_code": IntegerType(),
    "row_hash": BinaryType(),
    "insert_date": TimestampNTZType(),
    "is_current": BooleanType(),
    "effective_start_date": TimestampNTZType(),
    "effective_end_date": TimestampNTZType(),
    "last_updated_date": TimestampNTZType(),
}
_WORKING_COLUMNS = (
    "action",
    "conflicting",
    "delivery",
    "file_name",
    "reason",
    "records",
)


@dataclass(frozen=True)
class Field:
    """A column definition: file header, column name, data type and maximum input length."""

    header: str
    name: str
    type: DataType = TEXT
    width: int = 20

    def __post_init__(self) -> None:
        if self.type not in (TEXT, DATE, AMOUNT):
            raise ValueError(
                f"{self.header} must be TEXT, DATE or AMOUNT, not {self.type}"
            )


@dataclass(frozen=True)
class Entity:
    """A declarative definition of a record type, with everything needed to load it.

    Attributes:
        name: The layout name referenced by the load configuration.
        fields: The business fields, in row hash order.
        natural_key: Text columns that identify a record within one source system.
        required: Columns that must be populated; records missing a value are quarantined.
        surrogate_key: Name of the warehouse-generated integer key.
        landed_only: Fields that are landed and length-checked but not passed downstream.
        unique_across_sources: Whether the natural key must be unique across source systems.
        not_null: Columns with a NOT NULL constraint in the warehouse, regardless of ``required``.
        key_width: Truncate the concatenated source system and natural key to this length before
            hashing, to match an existing warehouse. A resulting key collision fails the load.
        exact_hash: Compute the row hash from an unambiguous encoding. The default skips nulls, so
            it misses a value that moves to an adjacent null column. Changing this setting
            rewrites each row once.
        extra_date_formats: Spark datetime patterns to try after the built-in date formats.
        batch_rows: Maximum rows per warehouse file. Increase it for billions of rows.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...]
    required: tuple[str, ...]
    surrogate_key: str
    landed_only: tuple[Field, ...] = ()
    unique_across_sources: bool = False
    not_null: tuple[str, ...] = ()
    key_width: int | None = None
    exact_hash: bool = False
    extra_date_formats: tuple[str, ...] = ()
    batch_rows: int = BATCH_ROWS

    def __post_init__(self) -> None:
        if not self.natural_key:
            raise ValueError(f"{self.name} needs a natural key")
        if unknown := {*self.natural_key, *self.required, *self.not_null} - set(
            self.columns
        ):
            raise ValueError(
                f"{self.name} has no field named {', '.join(sorted(unknown))}"
            )
        if any(self.field(name).type != TEXT for name in self.natural_key):
            raise ValueError(
                f"the natural key of {self.name} must be text, which is never lost"
            )
        if reserved := set(self.columns) & {*_METADATA_COLUMN_TYPES, *_WORKING_COLUMNS}:
            raise ValueError(
                f"{self.name} uses the load's own {', '.join(sorted(reserved))}"
            )

    @property
    def columns(self) -> list[str]:
        """Column names of the business fields."""
        return [field.name for field in self.fields]

    @property
    def landed_fields(self) -> tuple[Field, ...]:
        """All fields read from an input file."""
        return self.fields + self.landed_only

    @property
    def converted_fields(self) -> list[Field]:
        """Fields that are cast from text to a date or amount."""
        return [field for field in self.fields if field.type != TEXT]

    def field(self, name: str) -> Field:
        """Look up a business field by column name or file header."""
        for field in self.fields:
            if name in (field.name, field.header):
                return field
        raise ValueError(f"{self.name} has no field named {name}")

    def requiring(self, names: Iterable[str]) -> Entity:
        """Return a copy with new required fields, given as column names or file headers."""
        return replace(self, required=tuple(self.field(name).name for name in names))

    def requiring_all_that_must_be_filled(self) -> Entity:
        """Return a copy that also requires the natural key and NOT NULL columns.

        Used by jobs that reject individual rows where a regular load would fail the whole batch.
        """
        return self.requiring(
            dict.fromkeys([*self.natural_key, *self.required, *self.not_null])
        )

    @property
    def keys_can_collide(self) -> bool:
        """Whether distinct natural keys can collide through truncation or an embedded separator."""
        max_length = SOURCE_SYSTEM_WIDTH + 1 + self.field(self.natural_key[0]).width
        return len(self.natural_key) > 1 or max_length > (self.key_width or max_length)

    @property
    def source_schema(self) -> StructType:
        """Source layer schema: all landed fields as strings, plus the load timestamp."""
        string_fields = [StructField(field.name, TEXT) for field in self.landed_fields]
        return StructType([*string_fields, *self.schema_of("load_date")])

    @property
    def raw_schema(self) -> StructType:
        """Raw layer schema: typed rows, one per key."""
        return self.schema_of(KEY, "source_system", *self.columns, "load_date")

    @property
    def staging_schema(self) -> StructType:
        """Staging schema: raw columns plus row hash, validation and change detection results."""
        metadata_columns = (
            "run_id",
            "is_error",
            "hold_reason",
            "data_change_code",
            "row_hash",
        )
        return self.schema_of(*self.raw_schema.names, *metadata_columns)

    @property
    def hold_schema(self) -> StructType:
        """Quarantine schema: invalid rows and the reason they were rejected."""
        return self.schema_of(
            KEY, "source_system", *self.columns, "insert_date", "hold_reason"
        )

    @property
    def warehouse_schema(self) -> StructType:
        """Warehouse schema: each record's latest valid version, with surrogate key and lineage."""
        validity = ("is_current", "effective_start_date", "effective_end_date")
        lineage = ("last_updated_date", "run_id", "row_hash")
        return self.schema_of(
            self.surrogate_key, KEY, "source_system", *self.columns, *validity, *lineage
        )

    def schema_of(self, *names: str) -> StructType:
        """Build a typed schema for the given business and metadata columns."""
        types = {field.name: field.type for field in self.fields}
        types |= {**_METADATA_COLUMN_TYPES, self.surrogate_key: LongType()}
        return StructType([StructField(name, types[name]) for name in names])


CLAIM = Entity(
    name="Claim",
    fields=(
        Field("ClaimID", "claim_id"),
        Field("MemberID", "member_id"),
        Field("ProviderID", "provider_id"),
        Field("ServiceFromDate", "service_from_date", DATE),
        Field("ServiceToDate", "service_to_date", DATE),
        Field("PaidAmount", "paid_amount", AMOUNT),
        Field("BilledAmount", "billed_amount", AMOUNT),
        Field("ClaimStatus", "claim_status"),
        Field("AdjudicationDate", "adjudication_date", DATE),
    ),
    landed_only=(Field("SourceSystem", "source_system", width=SOURCE_SYSTEM_WIDTH),),
    natural_key=("claim_id",),
    required=("member_id", "provider_id"),
    surrogate_key="claim_sk",
    unique_across_sources=True,
    not_null=("member_id", "provider_id"),
    key_width=_BUILT_IN_KEY_WIDTH,
)

CLAIM_DIAGNOSIS = Entity(
    name="ClaimDiagnosis",
    fields=(
        Field("ClaimID", "claim_id"),
        Field("Sequence", "sequence_no"),
        Field("DiagnosisCode", "diagnosis_code"),
        Field("OnsetDate", "onset_date", DATE),
    ),
    natural_key=("claim_id", "sequence_no"),
    required=("diagnosis_code",),
    surrogate_key="diagnosis_sk",
    key_width=_BUILT_IN_KEY_WIDTH,
)

CLAIM_ADJUSTMENT = Entity(
    name="ClaimAdjustment",
    fields=(
        Field("AdjustmentID", "adjustment_id"),
        Field("ClaimID", "claim_id"),
        Field("ReasonCode", "reason_code"),
        Field("AdjustmentAmount", "adjustment_amount", AMOUNT),
    ),
    natural_key=("adjustment_id",),
    required=("claim_id", "reason_code"),
    surrogate_key="adjustment_sk",
    key_width=_BUILT_IN_KEY_WIDTH,
)

MEMBER = Entity(
    name="Member",
    fields=(
        Field("MemberID", "member_id"),
        Field("MemberName", "member_name", width=100),
        Field("PlanCode", "plan_code"),
        Field("BirthDate", "birth_date", DATE),
        Field("CoverageStartDate", "coverage_start_date", DATE),
        Field("CoverageEndDate", "coverage_end_date", DATE),
    ),
    natural_key=("member_id",),
    required=("plan_code",),
    surrogate_key="member_sk",
    key_width=_BUILT_IN_KEY_WIDTH,
)

PROVIDER = Entity(
    name="Provider",
    fields=(
        Field("ProviderID", "provider_id"),
        Field("ProviderName", "provider_name", width=100),
        Field("Specialty", "specialty"),
    ),
    natural_key=("provider_id",),
    required=("provider_name",),
    surrogate_key="provider_sk",
    key_width=_BUILT_IN_KEY_WIDTH,
)

ENTITIES = {
    entity.name: entity
    for entity in (CLAIM, CLAIM_DIAGNOSIS, CLAIM_ADJUSTMENT, MEMBER, PROVIDER)
}
