"""Detect license names and notices in documents by grouping word n-gram matches by diagonal.

An n-gram at document position ``d`` and template position ``t`` lies on diagonal ``d - t``. An
exact copy of the template has all its n-grams on one diagonal, and each inserted or deleted word
shifts the remaining ones to an adjacent diagonal. Based on Pearson and Lipman's FASTA (PNAS 1988).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    lag,
    posexplode_outer,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, LongType

from aidmatch.llm.corpus import join_on_doc_key, doc_key, slice_by_bytes
from aidmatch.llm.license_templates import TEMPLATES, LicenseTemplate
from aidmatch.llm.words import Words
from aidmatch.operators.arrow import Batches, map_batches

# Templates are broadcast, and the broadcast table is about 20 times the size of their text.
MAX_TEMPLATE_CHARACTERS = 5_000_000

_MATCH_COLUMNS = [
    "doc",
    "n_words",
    "template",
    "label",
    "length",
    "gram_words",
    "min_score",
    "max_drift",
]

# Count the words covered by n-gram hits that advance in both the document and the template.
_ALIGNED_WORDS_SQL = """
    aggregate(
        hits,
        named_struct('at', -gram_words, 'place', -gram_words, 'n', 0L),
        (last, hit) -> if(
            hit.at > last.at AND hit.place > last.place,
            named_struct(
                'at', hit.at,
                'place', hit.place,
                'n', last.n + least(gram_words, hit.at - last.at, hit.place - last.place)
            ),
            last
        ),
        last -> last.n
    )
"""


class _NgramHasher:
    """Computes rolling hashes of word n-grams for each n-gram length the templates require.

    Each word in the template vocabulary maps to its own digit, and all out-of-vocabulary words
    share one extra digit, so only an identical n-gram has the same hash as a template n-gram.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], gram_words: int):
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"Templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
            )
        words = Words.folded(
            pa.array([template.text for template in templates], pa.string())
        )
        self._templates, self._words = templates, words
        self._base = len(words.vocabulary) + 2
        self.lengths = sorted({min(n, gram_words) for n in words.counts.tolist()})
        if min(self.lengths, default=0) < 1 or self._base**gram_words >= 2**63:
            raise ValueError(
                "Every template needs a word, and a run's hash must fit 63 bits"
            )

    def _hashes(self, words: Words) -> np.ndarray:
        """Return a (word, n-gram length) hash matrix, with 0 where an n-gram overruns its text."""
        vocab_ids = pc.index_in(words.vocabulary, self._words.vocabulary).fill_null(
            self._base - 2
        )
        digits = (np.asarray(vocab_ids, dtype=np.int64) + 1)[words.ids]
        remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(len(digits))
        rolling_hash, columns = np.zeros_like(digits), []
        for length in range(1, self.lengths[-1] + 1):
            rolling_hash = rolling_hash * self._base + np.roll(digits, 1 - length)
            if length in self.lengths:
                columns.append(rolling_hash * (remaining >= length))
        return np.stack(columns, axis=1)

    def of_documents(self, batches: Batches) -> Batches:
        """Yield each ``doc`` with ``n_words`` and ``hashes``, ordered by position, then length."""
        for docs in (
            batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
        ):
            words = Words.folded(docs["text"])
            offsets = (words.bounds * len(self.lengths)).astype(np.int32)
            hashes = pa.ListArray.from_arrays(offsets, self._hashes(words).ravel())
            yield pa.record_batch(
                {"doc": docs["doc"], "n_words": words.counts, "hashes": hashes}
            )

    def of_templates(self, max_drift: int) -> pa.Table:
        """Return the ``hash`` and position (``place``) of every n-gram in every template."""
        rows = []
        by_template = np.split(self._hashes(self._words), self._words.bounds[1:-1])
        for (name, label, _, min_score), hashes in zip(self._templates, by_template):
            gram_words = min(len(hashes), self.lengths[-1])
            metadata = {
                "template": name,
                "label": label,
                "length": len(hashes),
                "gram_words": gram_words,
                "min_score": float(min_score),
                "max_drift": min(int((1 - min_score) * len(hashes)), max_drift),
            }
            ngram_hashes = np.trim_zeros(
                hashes[:, self.lengths.index(gram_words)]
            ).tolist()
            rows += [
                {"hash": h, "place": pos, **metadata}
                for pos, h in enumerate(ngram_hashes)
            ]
        return pa.Table.from_pylist(rows)


def _collect_diagonal_hits(
    docs: DataFrame, hasher: _NgramHasher, max_drift: int
) -> DataFrame:
    """Collect the positions of matching n-grams per document, template and diagonal.

    Each document's first n-gram is retained even if unmatched, to preserve its ``n_words``.
    """
    texts = docs.select(doc_key().alias("doc"), "text")
    schema = (
        texts.select("doc")
        .schema.add("n_words", "long")
        .add("hashes", ArrayType(LongType()))
    )
    hashed = map_batches(texts, hasher.of_documents, schema)
    template_ngrams = docs.sparkSession.createDataFrame(hasher.of_templates(max_drift))
    return (
        hashed.select(
            "doc", "n_words", posexplode_outer("hashes").alias("index", "hash")
        )
        .join(broadcast(template_ngrams), "hash", "left")
        .filter("template IS NOT NULL OR coalesce(index, 0) = 0")
        .withColumn("at", expr(f"index DIV {len(hasher.lengths)}"))
        .groupBy(*_MATCH_COLUMNS, expr("at - place AS diagonal"))
        .agg(collect_set(struct("at", "place")).alias("hits"))
    )


def _score_spans(diagonal_hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and score each band by its template coverage."""
    window = Window.partitionBy(_MATCH_COLUMNS).orderBy("diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("max_drift")
    return (
        diagonal_hits.withColumn("opens", is_band_start)
        .withColumn("band", count_if("opens").over(window))
        .groupBy(*_MATCH_COLUMNS, "band")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
        .withColumn("start_word", expr("hits[0].at"))
        .withColumn("end_word", expr("element_at(hits, -1).at + gram_words"))
        .withColumn(
            "score",
            expr(f"{_ALIGNED_WORDS_SQL} / greatest(length, end_word - start_word)"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the spans that match a template, sorted by position.

    Text is tokenised with ``Words.folded``. A span has ``start_word``, ``end_word`` (exclusive),
    ``template``, ``label`` and ``score``. The score is the number of words covered by in-order
    matching n-grams of length ``gram_words``, divided by the span or template length, whichever is
    greater. Up to ``max_drift`` words may be inserted or deleted at any one position. Document
    n-grams are broadcast-joined to the templates, so only the matches are shuffled.

    Text that is null or has no words yields an empty list. Overlapping and repeated spans are all
    included. Results depend only on the text, so null ids and duplicate rows are handled like any
    other row. Empty input produces empty output.
    """
    spans = _score_spans(
        _collect_diagonal_hits(docs, _NgramHasher(templates, gram_words), max_drift)
    )
    span = struct("start_word", "end_word", "template", "label", "score")
    matched_spans = collect_list(when(col("score") >= col("min_score"), span))
    licenses = spans.groupBy("doc", "n_words").agg(
        sort_array(matched_spans).alias("licenses")
    )
    return join_on_doc_key(docs, licenses)
