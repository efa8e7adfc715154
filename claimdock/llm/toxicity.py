"""Score documents for toxicity with a weighted lexicon, and learn a lexicon from labels.

Scoring is a single pass with no shuffle. Training uses Spark to sum the presence scores of each
word and stem across toxic and clean documents. From the terms associated with toxic documents, it
then selects a small covering set, which keeps incidental words from heavily duplicated documents
out of the lexicon.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    sha2,
    split,
    unhex,
)

from claimdock.llm.batches import map_rows, iter_rows, iter_text_chunks
from claimdock.llm.corpus import broadcast_if_small, stored_step, text_or_empty
from claimdock.llm.lexicon import Lexicon, normalize_words
from claimdock.llm.term_cover import MIN_GAIN, select_covering_terms
from claimdock.sources.scratch import intermediates

STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40
MIN_PRECISION = 0.75
# Relative term frequency at which the presence score saturates at 1. An isolated use in a long,
# clean text, which would not get that text flagged, therefore barely penalises the term.
FULL_PRESENCE = 0.02

# Common English insults, with exceptions for benign phrases that contain them.
ENGLISH_INSULTS = Lexicon(
    weights={
        "asshole*": 1.0,
        "bastard*": 0.8,
        "bitch*": 1.0,
        "cretin*": 1.0,
        "dumbass*": 1.0,
        "fuck*": 1.0,
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "jerk": 0.5,
        "kill yourself": 1.0,
        "loser*": 0.5,
        "moron*": 1.0,
        "piece of shit": 1.0,
        "scum*": 0.8,
        "shut up": 0.3,
        "stupid": 0.5,
        "trash": 0.3,
    },
    exceptions=frozenset(
        {
            "bastard file",
            "clean and jerk",
            "idiot proof",
            "jerk chicken",
            "knee jerk",
            "pond scum",
            "soap scum",
            "trash bag*",
            "trash bin*",
            "trash can",
            "trash cans",
            "winners and losers",
        }
    ),
)


def toxicity_score(text: Column | str, lexicon: Lexicon = ENGLISH_INSULTS) -> Column:
    """Return a score from 0 to 1, where 0.5 or more is toxic. Null and empty texts score 0."""

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        rows = iter_rows([pa.record_batch({"text": texts})])
        return pa.array([lexicon.score(text) for (text,) in rows], pa.float64())

    # Mark the UDF nondeterministic, or Spark may inline it into a filter and evaluate it twice.
    return score_batch.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted``, which is 1 if the score is at least 0.5.

    Each row is scored independently on its full ``text``, so ids may be null or duplicated. Null
    and empty texts score 0, extra columns are ignored, and empty input produces no rows.
    """
    scored = docs.select(
        "doc_id", toxicity_score(text_or_empty(), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, base: Lexicon = ENGLISH_INSULTS
) -> Lexicon:
    """Extend a lexicon with words and stems learned from labelled documents, and fit its threshold.

    Terms, weights and the threshold are fitted on all labelled documents. Null labels and labels
    with no matching document are ignored, and a document with multiple labels is toxic if any of
    them is. Duplicate texts count once. With no toxic examples, the base terms are left unchanged.

    Args:
        labels: ``doc_id``, and ``toxic`` as 1 or 0.
    """
    with intermediates():
        examples = _build_labelled_examples(docs, labels)
        candidates = _candidate_terms(examples, base.padding_words)
        learned_weights = select_covering_terms(
            _extract_toxic_example_terms(examples, candidates), candidates
        )
        lexicon = replace(base, weights={**base.weights, **learned_weights})
        return replace(lexicon, threshold=_fit_threshold(examples, lexicon))


@stored_step
def _build_labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels and return the distinct (``toxic``, ``text``) pairs."""
    doc_labels = (
        labels.filter(isnotnull("doc_id") & isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    labelled = docs.select("doc_id", text_or_empty()).join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    return labelled.select("toxic", "text").distinct()


def _term_counts(words: list[str]) -> Counter[str]:
    """Count the occurrences of each word and stem in a list of normalised words."""
    counts = Counter(word for word in words if len(word) <= MAX_TERM_LENGTH)
    counts.update(
        f"{word[:n]}+" for n in STEM_LENGTHS for word in words if len(word) > n
    )
    return counts


def _term_presence_scores(text: str, padding_words: int) -> dict[str, float]:
    """Return a frequency-based presence score from 0 to 1 for each word and stem in a text."""
    words = normalize_words(text)
    saturation_count = FULL_PRESENCE * (len(words) + padding_words)
    return {
        term: min(count / saturation_count, 1.0)
        for term, count in _term_counts(words).items()
    }


@stored_step
def _candidate_terms(examples: DataFrame, padding_words: int) -> DataFrame:
    """Find the terms associated with toxic examples.

    Returns ``term``, ``holders`` (the number of toxic examples containing it) and ``clean`` (its
    total presence score in clean examples). The few terms whose normalisation is not idempotent
    are excluded, since a lexicon could never match them.
    """

    def aggregate_term_stats(rows: Iterator[tuple]) -> Iterator[tuple]:
        for labels, texts in iter_text_chunks(rows, 2**22):
            toxic_doc_counts = Counter()
            toxic_presence = Counter()
            clean_presence = Counter()
            for is_toxic, text in zip(labels, texts):
                scores = _term_presence_scores(text, padding_words)
                (toxic_presence if is_toxic else clean_presence).update(scores)
                toxic_doc_counts.update(scores.keys() if is_toxic else ())
            for term in toxic_presence.keys() | clean_presence.keys():
                yield term, toxic_doc_counts[term], toxic_presence[
                    term
                ], clean_presence[term]

    def filter_matchable(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (term, *stats)
            for term, *stats in rows
            if normalize_words(term) == [term.rstrip("+")]
        )

    term_stats = map_rows(
        examples,
        aggregate_term_stats,
        "term string, holders bigint, toxic double, clean double",
    )
    toxic_doc_count, toxic, clean = map(col, term_stats.columns[1:])
    candidates = (
        term_stats.groupBy("term")
        .agg(*[F.round(F.sum(name), 6).alias(name) for name in term_stats.columns[1:]])
        .filter(
            (toxic_doc_count - clean >= MIN_GAIN)
            & (toxic >= MIN_PRECISION * (toxic + clean))
        )
    )
    return map_rows(
        candidates.drop("toxic"),
        filter_matchable,
        "term string, holders bigint, clean double",
    )


@stored_step
def _extract_toxic_example_terms(
    examples: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidate terms in each toxic example as a space-separated ``terms`` column."""

    def extract_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (digest, " ".join(_term_counts(normalize_words(text))))
            for digest, text in rows
        )

    toxic_docs = examples.filter("toxic").select(
        unhex(sha2("text", 256)).alias("digest"), "text"
    )
    return (
        map_rows(
            toxic_docs, extract_terms, "digest binary, terms string", rows_per_batch=64
        )
        .select("digest", explode(split("terms", " ")).alias("term"))
        .join(broadcast_if_small(candidates.select("term")), "term", "left_semi")
        .groupBy("digest")
        .agg(array_join(collect_list("term"), " ").alias("terms"))
        .select("terms")
    )


def _fit_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Grid-search for the density threshold that misclassifies the fewest examples.

    Ties go to the value closest to the current threshold.
    """
    steps = sorted(range(-16, 17), key=abs)
    thresholds = [lexicon.threshold * 2 ** (step / 4) for step in steps]
    densities = map_rows(
        examples,
        lambda rows: ((is_toxic, lexicon.density(text)) for is_toxic, text in rows),
        "toxic boolean, density double",
    )
    error_counts = densities.agg(
        *[
            count_if((col("density") >= threshold) != col("toxic"))
            for threshold in thresholds
        ]
    ).first()
    return thresholds[np.argmin(error_counts)]
