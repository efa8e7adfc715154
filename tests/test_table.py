import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    length,
    lit,
    raise_error,
    upper,
    when,
)

from claimdock.errors import WriteConflictError
from claimdock.session import settings
from claimdock.sources.frames import create_local_df
from claimdock.sources.location import Location
from claimdock.sources.table import Table

SCHEMA = "id bigint, text string"


@pytest.fixture
def rows(spark):
    def make_df(text_by_id: dict):
        return create_local_df(
            spark, [{"id": n, "text": text} for n, text in text_by_id.items()], SCHEMA
        )

    return make_df


def open_table(folder: Location) -> Table:
    return Table(folder, SCHEMA, key=["id"], id_column="id")


def content(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def test_unwritten_table_is_empty(folder):
    table = open_table(folder)
    assert (content(table), table.exists(), table.last_id()) == ([], False, 0)


def test_successive_writes_persist_after_reopening(folder, rows):
    table = open_table(folder)
    table.replace(rows({1: "a", 2: "b", 3: "c"}))
    table.upsert(rows({2: "B", 9: "i"}))
    table.append(rows({4: "d"}))
    table.upsert(rows({2: None}))
    reopened = open_table(folder)
    assert content(reopened) == [(1, "a"), (2, None), (3, "c"), (4, "d"), (9, "i")]
    assert reopened.last_id() == 9


def test_self_overwrite_does_not_affect_existing_readers(folder, rows):
    table = open_table(folder)
    table.replace(rows({1: "a"}))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("text", upper("text")))
    assert (content(table), snapshot_df.head().text) == ([(1, "A")], "a")


def test_failed_check_rolls_back_write(folder, rows):
    def fail_check(metrics):
        raise ValueError(metrics["longest"])

    table = open_table(folder)
    table.replace(rows({1: "a"}))
    with pytest.raises(ValueError, match="3"):
        table.replace(
            rows({2: "bbb"}),
            measure={"longest": F.max(length("text"))},
            check=fail_check,
        )
    assert (content(table), table.unused_folders()) == ([(1, "a")], [])


def test_task_failure_during_write_leaves_table_unchanged(spark, folder, rows):
    table = open_table(folder)
    table.replace(rows({1: "a"}))
    failing_col = when(col("id") == 99, raise_error("disk is full")).otherwise("x")
    with pytest.raises(Exception, match="disk is full"):
        table.upsert(spark.range(100, numPartitions=4).withColumn("text", failing_col))
    assert (content(table), table.last_id()) == ([(1, "a")], 1)


def test_write_conflict_raises_and_preserves_concurrent_commit(folder, rows):
    def commit_concurrent_write(_):
        open_table(folder).replace(rows({2: "quick"}))

    with pytest.raises(WriteConflictError):
        open_table(folder).replace(rows({1: "slow"}), check=commit_concurrent_write)
    assert content(open_table(folder)) == [(2, "quick")]


def test_adopt_does_not_copy_or_modify_external_files(spark, tmp_path, folder, rows):
    rows({1: "a", 7: "g"}).write.parquet(f"{tmp_path}/export")
    original_files = {
        path: path.read_bytes() for path in Path(tmp_path, "export").iterdir()
    }
    table = open_table(folder)
    table.adopt(Location(spark, f"{tmp_path}/export"))
    assert [child.name for child in folder.children()] == ["versions"]
    table.upsert(rows({1: "A"}))
    table.compact()
    assert (content(table), table.last_id()) == ([(1, "A"), (7, "g")], 7)
    assert {
        path: path.read_bytes() for path in Path(tmp_path, "export").iterdir()
    } == original_files


def test_repeated_upserts_are_read_from_base_and_one_delta_folder(folder, rows):
    table = open_table(folder)
    table.replace(rows({1: "a", 2: "b", 3: "c"}))
    for key, text in zip((1, 2, 1), "xyz"):
        assert table.upsert(rows({key: text}), batch_id=text) == 1
    assert content(table) == [(1, "z"), (2, "y"), (3, "c")]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
    assert table.has_batch("z") and not table.has_batch("next")


def test_pinned_table_reads_snapshot_and_detects_write_conflict(folder, rows):
    table = open_table(folder)
    table.replace(rows({1: "ours"}))
    with table.pinned():
        open_table(folder).append(rows({2: "theirs"}))
        assert content(table) == [(1, "ours")]
        with pytest.raises(WriteConflictError):
            table.append(rows({2: "ours"}))
    assert content(table) == [(1, "ours"), (2, "theirs")]


def test_bucketed_table_reflects_writes_and_is_not_shuffled_in_join(
    spark, folder, rows, capsys
):
    expected = dict.fromkeys(range(50), "first")
    table = open_table(folder)
    table.replace(rows(expected))
    table.compact(buckets=3)
    table.upsert(rows({1: "second"}))
    table.compact()
    for updates in ({1: "third", 2: "second"}, {2: "third", 77: "new"}):
        table.upsert(rows(updates))
        expected |= updates
    table.append(rows({99: "new"}))

    batch_df = spark.range(100).filter("id < 4 OR id > 60")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = batch_df.join(open_table(folder).read(), "id")
        joined_df.explain()
        actual = dict(joined_df.collect())
        assert dict(content(table)) == expected | {99: "new"}
    assert actual == {
        0: "first",
        1: "third",
        2: "third",
        3: "first",
        77: "new",
        99: "new",
    }
    plan = capsys.readouterr().out
    assert (
        set(re.findall(r"Bucketed: (\w+)", plan)) == {"true"}
        and plan.count("Exchange") == 1
    )
    assert not spark.catalog.listTables()


def test_upsert_uses_null_safe_key_matching(folder, rows):
    table = Table(folder, f"{SCHEMA}, n int", key=["id", "text"])
    for n in range(3):
        table.upsert(rows({1: None}).withColumn("n", lit(n)))
    assert content(table) == [(1, None, 2)]


def test_write_respects_rows_per_file_limit(spark, folder):
    table = Table(folder, "id bigint", rows_per_file=30)
    table.replace(spark.range(100, numPartitions=1))
    row_counts_df = table.read().groupBy(input_file_name()).count()
    assert sorted(row_count for _, row_count in row_counts_df.collect()) == [
        10,
        30,
        30,
        30,
    ]


def test_write_with_missing_column_raises(spark, folder):
    with pytest.raises(ValueError, match="lack text"):
        open_table(folder).replace(spark.range(1))
