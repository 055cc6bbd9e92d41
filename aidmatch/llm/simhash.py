"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and a Gray-order index.

Two fingerprints within Hamming distance ``d`` match exactly on at least one of ``d + 1`` segments.
Each segment has a table in which fingerprints are rotated to put that segment first, sorted by Gray
rank and split into blocks of bounded size. The upper levels of a table's index select the block
pairs to compare, and the lower levels are built inside the task that compares them. Each task
returns a spanning forest instead of all edges, so a dense cluster costs only a few rows per member.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct

from aidmatch.llm.corpus import join_on_doc_key, doc_key, rebatch, temp_column_name
from aidmatch.llm.gray_index import (
    IndexLevel,
    find_candidate_pairs,
    find_component_roots,
)
from aidmatch.llm.storage import Store, scratch, store
from aidmatch.llm.word_columns import lower_ascii, words
from aidmatch.operators.arrow import Batches, map_batches
from aidmatch.operators.components import connected_components
from aidmatch.operators.joins import lookup

_BLOCK_SCHEMA = "rotation int, first bigint, last bigint, mask bigint, pattern bigint, codes array<bigint>"
_BLOCK_PAIR_SCHEMA = "rotation int, first bigint, other bigint"


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute one SimHash ``fingerprint`` per distinct ``doc``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    ASCII-lowercased word n-grams joined by spaces, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    shingle = ", ".join(f"get(words, at + {offset})" for offset in range(shingle_words))
    shingle_hashes = (
        docs.select(doc_key().alias("doc"), words(lower_ascii("text")).alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - {shingle_words}, 0))) AS at",
        )
        .selectExpr(
            "doc.*",
            f"if(size(words) = 0, 0L, xxhash64(concat_ws(' ', {shingle}))) AS h",
        )
    )
    # Pack two 32-bit counters into each sum to halve the work per shingle.
    packed_sums = [
        expr(f"sum(shiftright(h, {bit}) & {1 << 32 | 1}) AS n{bit}")
        for bit in range(32)
    ]
    majority_bits = " | ".join(
        f"shiftleft(bigint(2 * {count} > n), {position})"
        for bit in range(32)
        for position, count in (
            (bit, f"(n{bit} & {2**32 - 1})"),
            (bit + 32, f"(n{bit} >> 32)"),
        )
    )
    key_cols = shingle_hashes.columns[:-1]
    bit_counts = shingle_hashes.groupBy(key_cols).agg(
        F.count("*").alias("n"), *packed_sums
    )
    return bit_counts.select(
        struct(*key_cols).alias("doc"), expr(majority_bits).alias("fingerprint")
    )


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(values).view(np.uint64)


@dataclass(frozen=True)
class _RotatedTables:
    """Rotated and sorted copies of the distinct fingerprints, one per segment."""

    max_distance: int
    block_size: int

    @property
    def segment_bits(self) -> int:
        return 64 // (self.max_distance + 1)

    @property
    def leading_segment(self) -> int:
        return 2**64 - 2 ** (64 - self.segment_bits)

    def sorted_codes(self, distinct_fingerprints: DataFrame) -> DataFrame:
        rotations = lit(
            [segment * self.segment_bits for segment in range(self.max_distance + 1)]
        )
        rotated = "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, -rotation)"
        codes = distinct_fingerprints.withColumn(
            "rotation", explode(rotations)
        ).selectExpr("rotation", f"{rotated} AS code", f"{rotated} AS rank")
        # A Gray code's rank is the prefix XOR of its bits, starting from the most significant.
        for shift in (1, 2, 4, 8, 16, 32):
            codes = codes.withColumn(
                "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
            )
        return codes.repartitionByRange("rotation", "rank").sortWithinPartitions(
            "rotation", "rank"
        )

    def blocks(self, batches: Batches) -> Batches:
        """Split sorted codes into blocks, each with its first and last rank and common bits."""
        for batch in rebatch(batches, self.block_size):
            rotations = np.asarray(batch["rotation"])
            for rotation in np.unique(rotations):
                block = batch.filter(rotations == rotation)
                ranks = np.asarray(block["rank"])
                codes = _as_uint64(block["code"])
                mask, pattern = IndexLevel.of_codes(codes).parents(len(codes))
                yield pa.record_batch(
                    {
                        "rotation": [rotation],
                        "first": ranks[:1],
                        "last": ranks[-1:],
                        "mask": mask.view(np.int64),
                        "pattern": pattern.view(np.int64),
                        "codes": [codes.view(np.int64)],
                    }
                )

    def meetings(self, blocks: pa.Table) -> pa.Table:
        """Pair each block of one table with itself and every later block that may hold a match."""
        blocks = blocks.sort_by("first")
        first_ranks = _as_uint64(blocks["first"])
        last_ranks = _as_uint64(blocks["last"])
        nodes = IndexLevel(_as_uint64(blocks["mask"]), _as_uint64(blocks["pattern"]))
        pairs = [np.tile(np.arange(len(blocks)), (2, 1))]
        for left, right in find_candidate_pairs(
            nodes, self.max_distance, self.leading_segment
        ):
            shares_segment = (last_ranks[left] ^ first_ranks[right]) & np.uint64(
                self.leading_segment
            ) == 0
            pairs.append(np.stack([left, right])[:, shares_segment])
        left, right = np.hstack(pairs)
        left_blocks = blocks.select(["rotation", "first"]).take(left)
        return left_blocks.append_column("other", blocks["first"].take(right))

    def forests(self, block_pairs: Batches) -> Batches:
        """Yield edges from fingerprints to their component root within each block or block pair."""
        for batch in block_pairs:
            for rotation, left_block, right_block in zip(*batch.columns):
                codes = _as_uint64(left_block.values)
                right_codes = _as_uint64(right_block.values)
                if len(right_codes):
                    codes = np.concatenate([codes, right_codes])
                    codes = codes[
                        (codes ^ right_codes[0]) & np.uint64(self.leading_segment) == 0
                    ]
                roots = find_component_roots(
                    codes, self.max_distance, self.leading_segment
                )
                shift = rotation.as_py()
                fingerprints = (codes >> shift | codes << -shift % 64).view(np.int64)
                non_roots = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.record_batch(
                    {
                        "node": fingerprints[non_roots],
                        "root": fingerprints[roots[non_roots]],
                    }
                )

    def links(self, distinct_fingerprints: DataFrame, store_temp: Store) -> DataFrame:
        """Return enough edges to connect all fingerprints within ``max_distance`` of each other."""
        blocks = store_temp(
            map_batches(
                self.sorted_codes(distinct_fingerprints), self.blocks, _BLOCK_SCHEMA
            )
        )
        block_pairs = (
            blocks.drop("codes")
            .groupBy("rotation")
            .applyInArrow(lambda table: self.meetings(table), _BLOCK_PAIR_SCHEMA)
        )
        right_blocks = blocks.selectExpr(
            "rotation", "first AS other", "codes AS others"
        )
        pairs = block_pairs.join(blocks, ["rotation", "first"]).join(
            right_blocks, ["rotation", "other"]
        )
        pairs = pairs.selectExpr(
            "rotation", "codes", "if(first = other, array(), others) AS later"
        )
        return map_batches(pairs, self.forests, "node bigint, root bigint")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, block_size: int = 65_536
) -> DataFrame:
    """Return each ``doc`` and ``fingerprint`` with ``leader``, the minimum doc in its component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical
    fingerprints are deduplicated before the search.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    with scratch(fingerprints.sparkSession, "simhash") as store_temp:
        distinct_fingerprints = fingerprints.select("fingerprint").distinct()
        edges = _RotatedTables(max_distance, block_size).links(
            distinct_fingerprints, store_temp
        )
        components = connected_components(edges, "node", "root").toDF(
            "fingerprint", "component"
        )
    members = lookup(fingerprints, components, "fingerprint", "left")
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    leaders = members.groupBy("component").agg(F.min("doc").alias("leader"))
    return lookup(members, leaders, "component").select("doc", "fingerprint", "leader")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the minimum id in the row's connected component.

    Null texts and texts with no words have fingerprint zero, which is matched like any other. Texts
    are never truncated. Rows with a null id are included, and their ``component_id`` is null only
    if every id in the component is null. Duplicate rows get the same result. Empty input produces
    empty output.
    """
    groups = group_fingerprints(
        store(compute_fingerprints(docs, shingle_words)), max_distance
    )
    return join_on_doc_key(
        docs, groups.selectExpr("doc", "fingerprint", "leader.doc_id AS component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the first row by ``doc_key`` in each ``find_near_duplicates`` component."""
    groups = group_fingerprints(
        store(compute_fingerprints(docs, shingle_words)), max_distance
    )
    key_col = temp_column_name()
    leaders = groups.filter("doc = leader").select(col("doc").alias(key_col))
    return (
        docs.withColumn(key_col, doc_key())
        .dropDuplicates([key_col])
        .join(leaders, key_col)
        .drop(key_col)
    )
