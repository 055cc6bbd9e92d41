"""Jobs that run each operator on a corpus directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    sort_array,
)

from aidmatch.functions.columns import alias_columns
from aidmatch.llm.archives.reader import read_archives, resolve_revisits
from aidmatch.llm.archives.writer import write_archives
from aidmatch.llm.corpus import read_table
from aidmatch.llm.decontamination import find_contamination
from aidmatch.llm.extraction.main_text import extract_main_text
from aidmatch.llm.license_templates import COMMON_NAMES
from aidmatch.llm.licenses import scan_licenses
from aidmatch.llm.line_dedup import remove_similar_lines
from aidmatch.llm.packing import pack_documents
from aidmatch.llm.quality import QualityRules
from aidmatch.llm.sharding import assign_shards, document_size
from aidmatch.llm.simhash import find_near_duplicates
from aidmatch.llm.storage import store
from aidmatch.llm.tokenizing import Tokenizer, resolve_vocabulary_path
from aidmatch.runtime import new_shared_path

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
N_SHARDS = 24


def build_training_tokenizer() -> Tokenizer:
    """Build the tokenizer for training sequences, with id 0 as the end-of-document token."""
    return Tokenizer(resolve_vocabulary_path(VOCABULARY_FILE), end_id=0)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clustered = find_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return clustered.select("doc_id", fingerprint, "component_id")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, build_training_tokenizer(), SEQUENCE_TOKENS, with_ids=False
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality filter result for its language and source."""
    scored = QualityRules().judge(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word sets have at least 0.8 Jaccard similarity to an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    return remove_similar_lines(docs).select("doc_id", "text", "n_lines", "n_removed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's contaminated words and the benchmark items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    summary_cols = alias_columns(
        n_items=size("item_ids").cast("bigint"),
        items_sha256=sha2(array_join("item_ids", ","), 256),
        contaminated=col("n_hit") > 0,
    )
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *summary_cols, "spans"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to web archives, then read them back and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(pages, output or new_shared_path(spark, "archives"))
    payload_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "payload_digest": sha1("payload"),
    }
    records = store(read_archives(archives).withColumns(payload_cols).drop("payload"))
    resolved = resolve_revisits(records, *payload_cols)
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and where common license names occur."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans.label)), ",")

    docs = read_table(spark, data_dir, "documents")
    spans = col("licenses")
    common_names = [template.name for template in COMMON_NAMES]
    base_spans = F.filter(spans, lambda span: span.template.isin(common_names))
    summary_cols = alias_columns(
        n_base=size(base_spans).cast("bigint"),
        first_word=array_min(base_spans.start_word),
        last_word=array_max(base_spans.start_word),
        base_labels=format_labels(base_spans),
        labels=format_labels(spans),
        score=coalesce(array_max(spans.score), lit(0.0)),
    )
    return scan_licenses(docs).select("doc_id", "n_words", *summary_cols)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 id-range shards of roughly equal byte size."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select(
        "doc_id", *alias_columns(size=document_size(), text_crc32=checksum)
    )
    return assign_shards(sizes, N_SHARDS, "size", order=sizes.columns).select(
        *sizes.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
