"""Remove boilerplate lines repeated across a site's pages, using only DataFrame functions.

Line frequency is measured per site, so menus and footers are detected regardless of the site's
share of the corpus. Lines are hashed and partially aggregated before the shuffle. No step collects
a site's pages into one group, so skewed sites are safe. The page text is joined only once, to the
line positions to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimdock.llm.corpus import stored_step
from claimdock.operators.skew import SkewAwareLookup
from claimdock.sources.scratch import materialize


def drop_boilerplate_lines(
    pages: DataFrame,
    site: str = "host",
    page_id: str = "page_id",
    max_ratio: float = 0.05,
    min_pages: int = 5,
) -> DataFrame:
    """Drop lines from ``text`` that appear on more than ``max_ratio`` of their site's pages.

    A line must also appear on at least ``min_pages`` pages, so small sites do not lose all their
    content. Text is split on line feeds, and lines are compared after trimming ASCII whitespace.
    Each line counts once per page. Blank lines and lines at exactly ``max_ratio`` are kept.

    All rows and columns are returned, with the cleaned ``text`` and a ``lines_removed`` count that
    overwrites any existing column of that name. Null and empty texts are unchanged and count as
    pages, while boilerplate-only pages become empty. Null sites are treated as one site. Duplicate
    rows count as separate pages, IDs may be null, and text is never truncated. Empty input
    produces empty output.
    """
    content_hash = xxhash64(_site_key(site), "text")
    page_key = struct(col(page_id).alias("id"), content_hash.alias("content"))
    keyed_df = pages.select(
        page_key.alias("page"), _site_key(site).alias("site"), "text"
    )
    positions_df = _boilerplate_positions(keyed_df, max_ratio, min_pages)

    lines = col("lines")
    positions = col("positions")
    retained_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
    cleaned_text = array_join(
        transform(retained_positions, lambda pos: lines[pos]), "\n"
    )
    row = (
        col("row")
        .withField(
            "text", when(positions.isNull(), col("row.text")).otherwise(cleaned_text)
        )
        .withField("lines_removed", coalesce(array_size(positions), lit(0)))
    )
    return (
        pages.select(page_key.alias("page"), struct("*").alias("row"))
        .join(positions_df, "page", "left")
        .withColumn("lines", when(positions.isNotNull(), split("row.text", "\n")))
        .select(row.alias("row"))
        .select("row.*")
    )


def _site_key(site: str) -> Column:
    """Build a non-null join key that distinguishes null sites from empty strings."""
    return coalesce(concat(lit("/"), col(site).cast("string")), lit(""))


@stored_step
def _boilerplate_positions(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``positions`` of boilerplate lines for each ``page`` that has any."""
    whitespace = lit(string.whitespace)
    trimmed_lines = transform(split("text", "\n"), lambda line: btrim(line, whitespace))
    line_hashes = transform(
        trimmed_lines, lambda line: when(line != "", xxhash64(line))
    )
    hashed_df = materialize(pages.select("page", "site", line_hashes.alias("lines")))

    site_lookup = SkewAwareLookup(
        hashed_df.groupBy("site").agg(count("*").alias("total")), ["site"], "total"
    )
    frequent_lines_df = (
        hashed_df.select(
            "site", explode(array_distinct(array_compact("lines"))).alias("line")
        )
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    is_boilerplate = col("pages") / col("total") > max_ratio
    boilerplate_lookup = SkewAwareLookup(
        site_lookup.join(frequent_lines_df),
        ["site", "line"],
        "pages",
        only=is_boilerplate,
    )
    lines_df = hashed_df.select(
        "page", "site", posexplode("lines").alias("position", "line")
    )
    return (
        boilerplate_lookup.join(lines_df)
        .groupBy("page")
        .agg(collect_set("position").alias("positions"))
    )
