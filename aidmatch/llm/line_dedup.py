"""Corpus-wide removal of duplicate and near-duplicate lines, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from aidmatch.functions.columns import alias_columns, evaluate_once
from aidmatch.llm.corpus import (
    join_on_doc_key,
    doc_key,
    flatten_struct,
    temp_column_name,
)
from aidmatch.llm.set_join import JaccardJoin
from aidmatch.llm.storage import scratch, store
from aidmatch.llm.word_columns import has_word
from aidmatch.operators.joins import lookup, prefilter_by_join_key
from aidmatch.operators.ranking import top_k, deduplicate_by_key


def _find_first_occurrences(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Summarise the first occurrence of each distinct non-blank line.

    Lines are identified by a 128-bit hash and deduplicated map-side before the shuffle.
    """
    # Project the key separately: alongside the explode, it would rehash the text for every line.
    keyed = docs.select(doc_key().alias("doc"), "text")
    lines = keyed.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    hash_exprs = ["xxhash64(text) AS low", "xxhash64(1, text) AS high"]
    hashed = lines.selectExpr("struct(doc, line_no) AS place", *hash_exprs, "text")
    unique_lines = top_k(hashed, ["low", "high"], ["place"], 1, rank=None).select(
        "place", "text"
    )
    # Assign ids before filtering, or predicate pushdown would split every line a second time.
    summaries = join.summarise(unique_lines).withColumn(
        "set_id", monotonically_increasing_id()
    )
    return summaries.filter("size > 0")


def _with_text(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``text`` to materialised lines by looking up their positions in ``docs``."""
    lines_by_doc = lines.groupBy("place.doc").agg(
        collect_list(struct("*")).alias("wanted")
    )
    candidate_docs = prefilter_by_join_key(
        docs, lines.select("place.doc.doc_id"), "doc_id"
    )
    lines_with_text = (
        lookup(
            candidate_docs.select(doc_key().alias("doc"), "text"), lines_by_doc, "doc"
        )
        .select(split("text", "\n").alias("lines"), "wanted")
        .select("lines", inline("wanted"))
        .selectExpr(*lines.columns, "lines[place.line_no] AS text")
    )
    return deduplicate_by_key(lines_with_text, "set_id")


def _get_retained_line_numbers(
    unique_lines: DataFrame, removed_lines: DataFrame
) -> DataFrame:
    """Return the line ``numbers`` of each ``doc``'s first occurrences, excluding removed lines.

    Each block of 64 lines is aggregated into a bitmap, which avoids joining or sorting all lines.
    """
    block = "shiftright(place.line_no, 6) AS run"
    bit = "shiftleft(1L, place.line_no)"
    present_bits = unique_lines.selectExpr(
        "place.doc.*", block, f"{bit} AS present", "0L AS gone"
    )
    line_bits = present_bits.union(
        removed_lines.selectExpr("place.doc.*", block, "0L", bit)
    )
    keys = unique_lines.select("place.doc.*").columns
    bitmaps = line_bits.groupBy(*keys, "run").agg(
        expr("bit_or(present) & ~bit_or(gone) AS bits")
    )
    block_range = "sequence(64 * run, 64 * run + length(bin(bits)) - 1)"
    line_numbers = expr(f"filter({block_range}, at -> bit_get(bits, at & 63) = 1)")
    decoded = bitmaps.select(*alias_columns(doc=struct(*keys), numbers=line_numbers))
    # A numeric leading key makes the sort for this aggregation several times faster.
    by_doc = decoded.groupBy(xxhash64("doc"), "doc")
    aggregated = by_doc.agg(flatten(collect_list("numbers")).alias("numbers"))
    return aggregated.select("doc", "numbers")


def _rebuild_texts(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and its retained line ``numbers``."""
    tmp_col = temp_column_name()
    numbers = retained_lines.withColumnRenamed("numbers", tmp_col)

    def rebuild_text(lines: Column) -> Column:
        def select_lines(indices: Column) -> Column:
            text = array_join(transform(indices, lambda i: lines[i]), "\n")
            n_lines, n_kept = (
                coalesce(array_size(a), lit(0)) for a in (lines, indices)
            )
            return struct(
                *alias_columns(text=text, n_lines=n_lines, n_removed=n_lines - n_kept)
            )

        retained = coalesce(tmp_col, array())
        remaining = array_except(sequence(lit(0), array_size(lines) - 1), retained)
        blank = F.filter(remaining, lambda i: ~has_word(lines[i]))
        return evaluate_once(sort_array(concat(retained, blank)), select_lines)

    # As a plain column, the split would be inlined into a caller's filter and rerun for every line.
    result = evaluate_once(split("text", "\n"), rebuild_text)
    return flatten_struct(
        join_on_doc_key(docs, store(numbers)).withColumn(tmp_col, result), tmp_col
    )


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near duplicates of earlier lines from ``text``; add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds. Two lines are near duplicates if their word sets, split on ASCII
    whitespace, have a Jaccard similarity of at least ``threshold``. Lines are ordered by document
    id, then line number. The result is exact, and no Python runs on the executors.

    Blank lines are always retained. Null text stays null and has zero lines; text with every line
    removed becomes empty. Null ids sort last, and different texts with the same id are ordered by
    hash. Rows with the same id and text are treated as one document and get the same result.
    Lines are compared in full regardless of length. Empty input produces empty output.
    """
    join = JaccardJoin(threshold)
    with scratch(docs.sparkSession, "lines") as store_temp:
        unique_lines = store_temp(_find_first_occurrences(docs, join))
        duplicates = join.later_matches(
            unique_lines, lambda df: _with_text(df, docs), store_temp
        )
        return _rebuild_texts(
            docs, _get_retained_line_numbers(unique_lines, duplicates)
        )
