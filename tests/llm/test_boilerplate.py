import random
import string
from collections import Counter

from pyspark.sql.functions import lit

from claimdock.llm.boilerplate import drop_boilerplate_lines
from claimdock.llm.web import visible_text
from claimdock.operators import skew
from tests.llm.corpora import random_text, table

SCHEMA = "page_id bigint, host string, text string"


def run_boilerplate_removal(spark, rows, **options) -> Counter:
    pages_df = table(spark, rows, SCHEMA)
    result_df = drop_boilerplate_lines(pages_df, **options)
    assert result_df.columns == [*pages_df.columns, "lines_removed"]
    return Counter(
        map(
            tuple,
            result_df.select("page_id", "host", "text", "lines_removed").collect(),
        )
    )


def brute_force(rows, max_ratio, min_pages) -> Counter:
    def trim(line):
        return line.strip(string.whitespace)

    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in rows
        for line in set(map(trim, (text or "").split("\n"))) - {""}
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    result = Counter()
    for page_id, host, text in rows:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, trim(line)) not in boilerplate
        ]
        result[
            page_id,
            host,
            text and "\n".join(content_lines),
            len(lines) - len(content_lines),
        ] += 1
    return result


def test_removes_line_only_from_sites_where_it_is_frequent(spark):
    rows = [
        (1, "a", "menu\nhalf\n\none"),
        (2, "a", " menu\r\nhalf\n\nmenu"),
        (3, "a", "menu"),
    ]
    rows += [
        (4, "a", "\nfour"),
        (5, "b", "menu\nmenu\nmenu"),
        (6, "b", None),
        (7, "c", "alone"),
    ]
    expected = [(1, "a", "half\n\none", 1), (2, "a", "half\n", 2), (3, "a", "", 1)]
    expected += [(*row, 0) for row in rows[3:]]
    assert run_boilerplate_removal(spark, rows, max_ratio=0.5, min_pages=2) == Counter(
        expected
    )


def test_matches_brute_force_with_edge_cases_and_skewed_site(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 1, n]),
            rng.choice(["hot", "hot", "hot", "HOT", "", None]),
            rng.choice(
                [None, "", *["\n".join(random_text(rng, 1) for _ in range(12))] * 6]
            ),
        )
        for n in range(300)
    ]
    rows += rows[:20] + [(999, "hot", random_text(rng, 100_000).replace(" ", "\n"))]
    assert run_boilerplate_removal(
        spark, rows, max_ratio=0.1, min_pages=3
    ) == brute_force(rows, 0.1, 3)


def test_empty_input_returns_no_rows(spark):
    assert not run_boilerplate_removal(spark, [])


def test_visible_text_has_one_line_per_block(spark):
    html = (
        '<!DOCTYPE html><title>T</title><SCRIPT>a="</p>"</SCRIPT><!-- <p>no -->'
        "<ul><li><a href='/'>Home</a></ul><p>1 < 2 &amp;lt; <b>3</b><br>end<style>p{}"
    )
    (text,) = spark.range(1).select(visible_text(lit(html))).first()
    assert text == "T\nHome\n1 < 2 &lt; 3\nend"
