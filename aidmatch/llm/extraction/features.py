"""Compute DOM node features from each node's subtree, cues, ancestors and siblings."""

from __future__ import annotations

import numpy as np

from aidmatch.llm.extraction.cues import (
    CONTENT_MASK,
    BOILERPLATE_MASK,
    ARTICLE_TAG_BIT,
    CUE_BITS,
)
from aidmatch.llm.extraction.dom import DomForest
from aidmatch.llm.words import lengths_to_bounds


class _TreeWalker:
    """Vectorized subtree sums and ancestor lookups over all nodes."""

    def __init__(self, forest: DomForest):
        self._forest = forest
        self._levels = forest.levels()
        self.root = forest.roots[np.cumsum(forest.depth == 0) - 1]

    def below(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_bounds(values)
        return prefix_sums[self._forest.end] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count each node's flagged ancestors, including the node itself."""
        n_closed = np.bincount(self._forest.end[flags], minlength=len(flags) + 1)[:-1]
        return np.cumsum(flags - n_closed)

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor (including itself), or its root if none."""
        ancestors = np.arange(len(flags))
        for level in self._levels:
            ancestors[level] = np.where(
                flags[level], level, ancestors[self._forest.parent[level]]
            )
        return ancestors


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return an (n_features, n_nodes) matrix. No feature depends on the words in the text."""
    walker = _TreeWalker(forest)
    parent = forest.parent
    nodes = np.arange(len(forest.parent))
    is_text = forest.n_chars > 0

    def has_cue(mask: int) -> np.ndarray:
        return forest.cues & mask != 0

    n_chars = walker.below(forest.n_chars)
    n_blocks = walker.below(is_text)
    link_density = _safe_ratio(walker.below(forest.n_link_chars), n_chars)
    page_fraction = _safe_ratio(n_chars, n_chars[walker.root])
    n_titles = walker.below(has_cue(CUE_BITS["title"]))
    n_paragraphs = walker.below(has_cue(CUE_BITS["paragraph"]))
    is_boilerplate = has_cue(BOILERPLATE_MASK)
    is_content = has_cue(CONTENT_MASK) & ~is_boilerplate
    is_article = is_content & has_cue(CUE_BITS["article"])
    n_content_nodes = walker.below(is_content)
    n_articles = walker.below(is_article)
    boilerplate_depth = walker.above(is_boilerplate)
    n_plain_chars = walker.below(
        (forest.n_chars - forest.n_link_chars) * (boilerplate_depth == 0)
    )
    subtree_features = [
        is_text,
        n_chars,
        n_blocks,
        _safe_ratio(n_chars, walker.below(forest.n_tags)),
        _safe_ratio(n_chars, n_blocks),
        link_density,
        page_fraction,
        _safe_ratio(n_plain_chars, n_plain_chars[walker.root]),
        n_titles,
        n_paragraphs,
        n_content_nodes,
        n_articles,
    ]

    node_cues = np.where(is_text, forest.cues | forest.cues[parent], forest.cues)
    cue_features = [
        is_boilerplate,
        is_content,
        *(node_cues & bit != 0 for bit in CUE_BITS.values()),
    ]

    boilerplate_ancestor = walker.nearest(is_boilerplate)
    content_ancestor = walker.nearest(is_content)
    titled_ancestor = walker.nearest(n_titles > 0)
    is_titled_section = (n_titles > 0) & (n_paragraphs > 0)
    n_titled_sections = walker.below(is_titled_section)
    ancestor_features = [
        forest.depth,
        boilerplate_depth,
        walker.above(has_cue(BOILERPLATE_MASK & ~CUE_BITS["header"]) & (n_titles == 0)),
        walker.above(has_cue(CUE_BITS["comments"]) & (n_titles == 0)),
        walker.above(is_content),
        walker.above(is_article),
        forest.depth[boilerplate_ancestor] - forest.depth[content_ancestor],
        has_cue(CUE_BITS["header"])[boilerplate_ancestor],
        has_cue(ARTICLE_TAG_BIT)[boilerplate_ancestor],
        n_titles[boilerplate_ancestor],
        n_content_nodes[boilerplate_ancestor],
        page_fraction[boilerplate_ancestor],
        n_titles[content_ancestor],
        page_fraction[content_ancestor],
        link_density[content_ancestor],
        forest.depth - forest.depth[titled_ancestor],
        n_titled_sections[titled_ancestor],
        page_fraction[titled_ancestor],
        n_titles[walker.root],
        walker.below(has_cue(CUE_BITS["title"]) & (boilerplate_depth == 0))[
            walker.root
        ],
        n_plain_chars[walker.root],
        n_content_nodes[walker.root],
        n_articles[walker.root],
    ]

    next_sibling = np.where(forest.end < forest.end[parent], forest.end, nodes)
    prev_sibling = nodes.copy()
    prev_sibling[next_sibling[next_sibling != nodes]] = nodes[next_sibling != nodes]
    n_siblings = np.bincount(parent, minlength=len(nodes))[parent]
    chars_before = lengths_to_bounds(forest.n_chars)[:-1]
    titles_before = lengths_to_bounds(has_cue(CUE_BITS["title"]))[:-1]
    sibling_features = [
        n_siblings,
        _safe_ratio(n_chars, n_chars[parent]),
        _safe_ratio(n_chars[parent], n_siblings),
        link_density[parent],
        link_density[parent[parent]],
        n_paragraphs[parent],
        *(
            np.where(sibling == nodes, -1, values[sibling])
            for sibling in (prev_sibling, next_sibling)
            for values in (n_chars, link_density)
        ),
        _safe_ratio(chars_before - chars_before[walker.root], n_chars[walker.root]),
        titles_before - titles_before[walker.root],
    ]
    return np.array(
        [*subtree_features, *cue_features, *ancestor_features, *sibling_features],
        dtype=np.float32,
    )
