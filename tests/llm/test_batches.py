from pyspark.sql.functions import col, desc, lit, nullif

from claimdock.llm.batches import map_groups, map_rows, iter_text_chunks


def test_limits_chunk_size_without_splitting_long_texts():
    rows = [(1, "a" * 40), (2, "b" * 40), (3, "c" * 500), (4, "")]
    assert [ids for ids, _ in iter_text_chunks(rows, size=200)] == [(1, 2), (3,), (4,)]


def test_map_rows_replaces_invalid_utf8(spark):
    # The text is corrupted on purpose.
    invalid_utf8_df = spark.range(1).select(lit(b"a\xffb").cast("string"))
    assert map_rows(invalid_utf8_df, list, "text string").collect() == [("a\ufffdb",)]


def test_map_groups_passes_complete_sorted_groups_across_batches(spark):
    def check_descending(key, rows):
        numbers = [number for (number,) in rows]
        yield *key, len(numbers), numbers == sorted(numbers, reverse=True)

    df = spark.range(50_000).withColumn("key", nullif(col("id") % 2, lit(0)))
    schema = "key bigint, size int, is_falling boolean"
    result_df = map_groups(df, ["key"], check_descending, schema, order=[desc("id")])
    assert set(result_df.collect()) == {(None, 25_000, True), (1, 25_000, True)}
