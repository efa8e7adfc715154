"""Shared constants and helpers for the named queries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from claimdock.entities import CLAIM
from claimdock.functions.hashing import as_hex
from claimdock.plans.layers import Layers
from claimdock.plans.run_log import RunLog
from claimdock.runs import Run
from claimdock.sources.archive import Archive
from claimdock.sources.dataset import Dataset
from claimdock.sources.scratch import new_scratch_folder
from claimdock.sources.table import Table

# Loads not tracked in the run log use a fixed run ID and timestamp to keep results deterministic.
STANDALONE_RUN = Run(id=5_000_000_000, now=datetime(2025, 3, 4))

CLAIM_FILE = ("inbox/claim/", "claims_current.csv")
DIAGNOSIS_FILE = ("inbox/diagnosis/", "diagnoses.csv")
ADJUSTMENT_FILE = ("inbox/adjustment/", "adjustments.csv")
PROVIDER_FILE = ("inbox/provider/", "providers.csv")
SENDERS_FOLDER = "inbox/senders/"

_EXPORTED_LAYERS = {
    "src": "claim_feed",
    "raw": "raw_claim",
    "hold": "hold_claim",
    "dw": "dw_claim",
}


def start_from(layers: Layers, data: Dataset, *names: str) -> Layers:
    """Seed the named claim layers from their exported tables."""
    for name in names:
        layers.tables()[name].adopt(data.location(_EXPORTED_LAYERS[name]))
    return layers


def create_claim_layers(
    data: Dataset, *seed_layers: str, extra_columns: str = ""
) -> Layers:
    """Create scratch claim layers, seeding the named ones from exports and leaving others empty."""
    layers = Layers(new_scratch_folder(data.spark, "claim"), CLAIM, extra_columns)
    return start_from(layers, data, *seed_layers)


def create_archive(data: Dataset) -> Archive:
    """Create an archive of the delivered CSV files."""
    return Archive(data["landing_files"], data["landing_lines"])


def create_run_log(data: Dataset) -> RunLog:
    """Create a run log in scratch space, seeded from the exported run log."""
    run_log = RunLog(new_scratch_folder(data.spark, "run_log"))
    run_log.table.adopt(data.location("run_log"))
    return run_log


def write_and_read_back(df: DataFrame, table_name: str) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back."""
    table = Table(new_scratch_folder(df.sparkSession, table_name), df.schema)
    table.replace(df)
    return table.read()


def with_hex_hashes(df: DataFrame) -> DataFrame:
    """Convert binary columns (hash keys and row hashes) to hex strings."""
    binary_columns = [
        field.name for field in df.schema if field.dataType == BinaryType()
    ]
    return df.withColumns({name: as_hex(name) for name in binary_columns})
