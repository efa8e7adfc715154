"""Input dataset for the named queries: a directory with one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from claimdock.entities import CLAIM, MEMBER
from claimdock.sources.location import Location

SCHEMAS = {
    "claim_feed": CLAIM.source_schema,
    "raw_claim": CLAIM.raw_schema,
    "hold_claim": CLAIM.hold_schema,
    "dw_claim": CLAIM.warehouse_schema,
    "member_feed": MEMBER.source_schema,
    "landing_files": """
        file_id bigint, folder_path string, file_name string, entity_name string,
        header_text string, arrived_at timestamp_ntz""",
    "landing_lines": "line_id bigint, file_id bigint, line_text string",
    "branch_files": """
        file_id bigint, folder_path string, file_name string, entity_name string,
        header_text string, arrived_at timestamp_ntz, group_name string, load_order int,
        target_schema_name string, target_table_name string""",
    "branch_lines": "line_id bigint, file_id bigint, line_text string",
    "table_group": """
        group_id bigint, group_name string, group_description string, is_active boolean,
        created_date timestamp_ntz""",
    "source_table_load": """
        source_table_load_id bigint, group_id bigint, load_order int, source_table_name string,
        target_schema_name string, target_table_name string, source_folder_path string,
        source_file_name string, is_active boolean, created_date timestamp_ntz""",
    "run_log": """
        run_id bigint, job_name string, group_name string, start_time timestamp_ntz,
        end_time timestamp_ntz, status string, error_activity string, error_message string,
        rows_processed bigint""",
    "run_calls": """
        call_id bigint, called_at timestamp_ntz, call_kind string, run_id bigint, job_name string,
        group_name string, status string, error_activity string, error_message string,
        rows_processed bigint""",
}


class Dataset:
    """Read-only access to the tables by name: ``Dataset(spark, folder)["dw_claim"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = Location(spark, folder)

    def location(self, name: str) -> Location:
        """Return the location of a table's Parquet file or directory."""
        return self._folder / f"{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            self.location(name).pattern
        )
