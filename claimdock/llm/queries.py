"""Queries that run the corpus operators on exported tables with production parameters.

Each query takes ``(spark, data_dir)``. The directory contains ``documents``, ``labels``, ``pages``
and ``benchmark`` as ``<name>.parquet``, and is never modified.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, regexp_extract, sha2, size

from claimdock.llm.boilerplate import drop_boilerplate_lines
from claimdock.llm.corpus import read_table
from claimdock.llm.decontamination import find_benchmark_leaks, flag_contaminated
from claimdock.llm.exact_dedup import find_exact_copies
from claimdock.llm.jaccard_join import link_similar_documents
from claimdock.llm.lexicon import Lexicon
from claimdock.llm.packing import PackingPolicy, pack_pieces
from claimdock.llm.pseudonyms import pseudonymize
from claimdock.llm.repeats import remove_repeats
from claimdock.llm.tokens import tokenize_into_pieces
from claimdock.llm.toxicity import learn_lexicon, score_toxicity
from claimdock.llm.url_filter import Rule, classify_urls
from claimdock.llm.web import url_host, url_path, visible_text
from claimdock.sources.scratch import materialize

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PACKING = PackingPolicy(max_tokens=4096)
# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.claimdock.pseudonym.secret"
TRIAL_PSEUDONYM_KEY = "a public key for trials, which protects nothing"

_log = logging.getLogger(__name__)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts as bad
    if that document is labelled low quality or toxic.
    """
    pages, labels = (read_table(spark, data_dir, name) for name in ("pages", "labels"))
    raw_doc_id = regexp_extract(url_path(col("url")), r"/([0-9]+)(/|\.html?)?\z", 1)
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labelled_urls = pages.select(
        "url", raw_doc_id.try_cast("bigint").alias("doc_id")
    ).join(labels.select("doc_id", is_bad.alias("bad")), "doc_id")
    return classify_urls(pages, labelled_urls, URL_RULES)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and drop lines that are frequent on its host."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host(col("url")).alias("host"),
        visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate_lines(materialize(pages))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree (5-word shingle Jaccard >= 0.75)."""
    return link_similar_documents(read_table(spark, data_dir, "documents"))


def repeat_removal_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document statistics and checksums."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise personal data in each document using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_PSEUDONYM_KEY)
    if key == TRIAL_PSEUDONYM_KEY:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key.encode())
    return pseudonymized.withColumn("n_replaced", size("pseudonyms"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are not used in training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Train a toxicity lexicon on ``docs`` with labels from ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return learn_lexicon(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, train_toxicity_lexicon(docs, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items each one leaks."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, find_benchmark_leaks(docs, benchmark))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return token pieces with ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, PACKING.max_tokens
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 4,096-token sequences."""
    pieces = tokenize_with_checksums(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), PACKING)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return find_exact_copies(read_table(spark, data_dir, "documents"))
