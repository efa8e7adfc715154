"""Load configuration: named groups and the entities each group loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number


def active_entries(groups: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each group's active entries with ``group_name`` and a 1-based ``load_position``.

    Only the entry's ``is_active`` flag is checked: groups are run by name, even when inactive.
    """
    load_order_window = Window.partitionBy("group_id").orderBy(
        "load_order", "source_table_load_id"
    )
    return (
        entries.filter("is_active")
        .withColumn("load_position", row_number().over(load_order_window))
        .join(groups.select("group_id", "group_name"), "group_id")
    )
