"""Extract main text by scoring DOM nodes and selecting the highest-scoring rooted subtree."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from aidmatch.llm.corpus import annotate
from aidmatch.llm.extraction.boosting import BoostedTrees
from aidmatch.llm.extraction.dom import DomForest, parse
from aidmatch.llm.extraction.features import compute_node_features
from aidmatch.llm.extraction.layouts import MAIN, compose_page
from aidmatch.llm.words import lengths_to_bounds


def _fit(forest: DomForest, is_main_text: Sequence[bool]) -> BoostedTrees:
    """Train a classifier to predict whether a node is or contains main text."""
    prefix_sums = lengths_to_bounds(is_main_text)
    return BoostedTrees.fit(
        compute_node_features(forest), prefix_sums[forest.end] > prefix_sums[:-1]
    )


@functools.cache
def layout_model(n_pages: int = 3000) -> BoostedTrees:
    """Return a model trained on ``n_pages`` synthetic pages, so no labelled data is required."""
    forest = parse(map(compose_page, range(n_pages)))
    return _fit(forest, [text.startswith(MAIN) for text in forest.texts])


def _label_blocks(blocks: list[str], main_text: str) -> np.ndarray:
    """Label the blocks found in ``main_text``, matching longest first and without overlap."""
    unmatched = f" {' '.join(main_text.split())} "
    labels = np.zeros(len(blocks), dtype=bool)
    for i in sorted(range(len(blocks)), key=lambda i: -len(blocks[i])):
        if blocks[i] and f" {blocks[i]} " in unmatched:
            unmatched, labels[i] = unmatched.replace(f" {blocks[i]} ", " \n ", 1), True
    return labels


def fit_model(labelled_df: DataFrame, max_pages: int = 2000) -> BoostedTrees:
    """Train on a sample of at most ``max_pages`` rows with non-null ``html`` and ``main_text``."""
    pages = labelled_df.select("html", "main_text").dropna()
    sample = pages.orderBy(xxhash64("html", "main_text")).take(max_pages)
    if not sample:
        raise ValueError("There is no labelled page to learn from")
    forest = parse(page.html for page in sample)
    page_blocks = (forest.texts[root : forest.end[root]] for root in forest.roots)
    labels = [
        _label_blocks(blocks, page.main_text)
        for blocks, page in zip(page_blocks, sample)
    ]
    return _fit(forest, np.concatenate(labels))


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the most likely node mask in which every selected node's parent is also selected.

    A bottom-up pass adds each node's positive gain to its parent. A top-down pass selects a node if
    its total gain is positive and its parent is selected. As a result, a prose-like paragraph is
    dropped with its enclosing comment section, while a container with a misleading cue is retained
    if it holds a high-scoring article.
    """
    gain, levels = log_odds.copy(), forest.levels()
    for level in reversed(levels):
        np.add.at(gain, forest.parent[level], np.maximum(gain[level], 0))
    selected = gain > 0
    for level in levels:
        selected[level] &= selected[forest.parent[level]]
    return selected


def predict_main_texts(
    pages: Iterable[str | None], model: BoostedTrees, separator: str = " "
) -> list[str]:
    """Return the selected text blocks of one or more pages, joined per page in document order."""
    forest = parse(pages)
    selected = (
        decode(forest, model.log_odds(compute_node_features(forest)))
        & (forest.n_chars > 0)
    ).tolist()
    return [
        separator.join(itertools.compress(forest.texts[root:end], selected[root:end]))
        for root, end in zip(forest.roots, forest.end[forest.roots])
    ]


def extract_main_text(
    pages: DataFrame, model: BoostedTrees | None = None, separator: str = " "
) -> DataFrame:
    """Add a ``text`` column with each page's article, without boilerplate, markup or user comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by ``separator``. The default model is ``layout_model``. No shuffle is required.

    If ``html`` is null, empty or has no article, ``text`` is an empty string. Pages are parsed in
    full regardless of length or depth, and unclosed or unmatched tags are tolerated. Each result
    depends only on the row's ``html``, so null ids and duplicate rows need no special handling.
    Empty input produces an empty DataFrame.
    """
    classifier = model or layout_model()

    def extract_batch(html: pa.Array) -> dict[str, list[str]]:
        return {"text": predict_main_texts(html.to_pylist(), classifier, separator)}

    return annotate(pages, "html", extract_batch, "text string", slice_bytes=1 << 20)
