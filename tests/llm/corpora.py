"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimdock.sources.frames import as_schema, create_local_df

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñu öl".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(3, len(_VOCABULARY) + 3))
)

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "count size key digest copies start length row page site lines positions score rank salt "
    "keep_id component_id text_id sequence_id offset piece path rule verdict kind part overlap"
).split()


def words(rng: random.Random, num_words: int) -> list[str]:
    """Sample synthetic words from a Zipf distribution to mimic natural language."""
    return rng.choices(_VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def unique_punctuation(number: int) -> str:
    """Encode a number as punctuation, to make a text unique without adding words."""
    return f"{number:b}".replace("0", ".").replace("1", ",")


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        num_removed, num_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        tokens[position : position + num_removed] = words(rng, num_added)
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to test for name collisions."""
    columns = as_schema(schema).names
    df = create_local_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)
    return df.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES if name not in columns}
    )


def make_documents_df(
    spark: SparkSession, texts_by_id: Mapping[int, str | None], odd: bool = False
) -> DataFrame:
    """Create a documents DataFrame. ``odd`` adds duplicate and null ids that must have no effect."""
    rows = list(texts_by_id.items())
    if odd:
        doc_id, text = next(row for row in rows if row[1])
        rows += [(doc_id, text), (doc_id, None), (doc_id, text[:1]), (None, text)]
    return table(spark, rows, "doc_id bigint, text string")


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Collect the given columns into a dict of tuples by key, asserting that keys are unique."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
