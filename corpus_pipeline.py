"""From raw documents to packed training sequences, in five stages.

Each stage reads the stored output of the previous stage. Run it as
``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from aidmatch.llm.corpus import read_table
from aidmatch.llm.decontamination import remove_contamination
from aidmatch.llm.jobs import SEQUENCE_TOKENS, build_training_tokenizer
from aidmatch.llm.line_dedup import remove_similar_lines
from aidmatch.llm.packing import pack_documents
from aidmatch.llm.quality import QualityRules
from aidmatch.llm.simhash import drop_near_duplicates
from aidmatch.llm.storage import store
from aidmatch.llm.word_columns import has_word
from aidmatch.runtime import new_shared_path
from aidmatch.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers within their group."""
    return QualityRules().filter(docs.select(DOCUMENT_COLUMNS))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result.

    Null or wordless texts pass through unchanged. Duplicate rows are kept and get the same text.
    """
    cleaned = remove_similar_lines(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        cleaned.filter((col("n_removed") == 0) | has_word("text"))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of near-duplicates.

    Duplicate rows form one cluster, as do all null and wordless texts.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the ``benchmark`` table, and drop documents left with no words.

    Null or wordless texts pass through unchanged, and duplicate rows are processed identically.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _recompute_n_chars(
        remove_contamination(docs.select(DOCUMENT_COLUMNS), benchmark)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into chunks of token IDs with their positions in the training sequences.

    A null or empty text produces a single end-of-text token.
    """
    return pack_documents(docs, build_training_tokenizer(), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under a new ``output``.

    Columns other than ``DOCUMENT_COLUMNS`` are dropped. Empty input produces empty output.
    """
    output_dir = output or new_shared_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = store(stage(spark, df, sf_dir), f"{output_dir}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.output)
