"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the folder with the tables ``documents``, ``labels`` and ``benchmark``. All stages but
the last return exactly ``DOCUMENT_COLUMNS``. All of these columns are nullable, texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from claimdock.llm.boilerplate import drop_boilerplate_lines
from claimdock.llm.corpus import (
    deduplicate_by_doc_id,
    read_table,
    stored_step,
    text_or_empty,
    without,
)
from claimdock.llm.decontamination import find_benchmark_leaks
from claimdock.llm.jaccard_join import link_similar_documents
from claimdock.llm.packing import pack_pieces
from claimdock.llm.queries import (
    PACKING,
    tokenize_with_checksums,
    train_toxicity_lexicon,
)
from claimdock.llm.toxicity import toxicity_score

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more, using a lexicon trained on the labels.

    Rows are scored independently, including duplicates and rows with a null id. Null and empty
    texts are kept.
    """
    score = toxicity_score(text_or_empty(), train_toxicity_lexicon(docs, sf_dir))
    return docs.select(DOCUMENT_COLUMNS).filter(score < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are frequent within a ``source``, and update ``n_chars`` on changed rows.

    All rows are kept, including duplicates and rows left empty. Null sources count as one site.
    """
    cleaned_df = drop_boilerplate_lines(
        docs.select(DOCUMENT_COLUMNS), site="source", page_id="doc_id"
    )
    n_chars = when(col("lines_removed") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each cluster of exact and near duplicates.

    Texts without words never count as duplicates and are kept. Rows with a null id are dropped.
    For duplicate ids, the row whose text sorts highest is kept.
    """
    docs = deduplicate_by_doc_id(docs.select(DOCUMENT_COLUMNS))
    return without(docs, link_similar_documents(docs).filter("component_id != doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item.

    Null and empty texts are kept. Null and duplicate ids are handled as in the previous stage.
    """
    docs = deduplicate_by_doc_id(docs.select(DOCUMENT_COLUMNS))
    return without(
        docs, find_benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, and return each piece's ``ids`` with its sequence and offset.

    A null or empty text yields one piece with only the EOS token. Null and duplicate ids are
    handled as in the previous stage. Use ``claimdock.llm.packing.assemble_sequences`` to
    concatenate the pieces.
    """
    return pack_pieces(tokenize_with_checksums(docs), PACKING)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    run_stage = stored_step(lambda docs, stage: stage(spark, docs, sf_dir))
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs
