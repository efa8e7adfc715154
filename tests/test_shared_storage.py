import time
from types import SimpleNamespace

import pytest

from claimdock.concurrency import concurrently, named_lock
from claimdock.session import settings
from claimdock.sources.location import Location, encode_path_segment
from claimdock.sources.scratch import (
    materialize,
    materialize_result,
    materialized,
    new_scratch_folder,
)


def test_named_lock_is_mutually_exclusive(spark, folder):
    holders = []

    def count_lock_holders() -> int:
        with named_lock(folder.path):
            holders.append(True)
            time.sleep(0.05)
            holder_count = len(holders)
            holders.pop()
        return holder_count

    assert concurrently(spark, [count_lock_holders] * 6) == [1] * 6


def test_named_lock_is_released_on_exception(spark):
    lock = named_lock("table")
    with pytest.raises(ZeroDivisionError), lock:
        raise ZeroDivisionError
    assert concurrently(spark, [lambda: lock.acquire(blocking=False)]) == [True]


def test_materialize_result_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize_result(lambda: materialize(spark.range(3))))
        return intermediate_dfs[0].filter("id > 0")

    assert materialize_result(compute).count() == 2
    assert not [
        path
        for path in intermediate_dfs[0].inputFiles()
        if Location(spark, path).exists()
    ]


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with materialized(spark.range(3)) as df:
            assert df.count() == 3
        assert not list(tmp_path.rglob("*.parquet"))
        assert all(
            str(tmp_path) in path for path in materialize(spark.range(3)).inputFiles()
        )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


@pytest.mark.parametrize("name", ["..", "../x", "_hidden", "a/b", "c:*"])
def test_encode_path_segment_returns_single_non_hidden_segment(name):
    assert (
        not set(encode_path_segment(name)) & set("/:*")
        and encode_path_segment(name)[0] not in "._"
    )
