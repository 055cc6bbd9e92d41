"""Exact Jaccard similarity self-join that finds texts whose word set matches an earlier one.

Candidates are pruned with the prefix, length and positional filters of Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection" (WWW 2008). Two more lossless filters remove false
positives before verification: a parity bitmap for small sets (Sandes et al., Information Systems
2020) and an extended prefix that requires several shared tokens for large sets (Wang et al.,
SIGMOD 2012).

Sets that share a prefix token are compared pairwise, so each posting list is partitioned by size
band. Posting lists of frequent tokens are also partitioned by the next shared token (as in Wang
et al., "Local Similarity Search for Unstructured Text", SIGMOD 2016).

The filters operate on token hashes, where collisions can only add candidates; verification
compares the actual tokens. Only built-in DataFrame operations are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    min_by,
    pmod,
    xxhash64,
)

from aidmatch.llm.storage import Store
from aidmatch.llm.word_columns import distinct_words, shared_words
from aidmatch.operators.joins import lookup, prefilter_by_join_key
from aidmatch.operators.ranking import top_k

# Maximum number of 8-byte hash buckets in the token frequency table, which is sent to every task.
MAX_COUNT_BUCKETS = 1 << 18
# Approximate frequency at which pairwise comparison costs more than splitting the posting list.
COMMON_COUNT = 1 << 13
# Prefix token pairs grow quadratically with set size, so larger sets join on a single token.
MAX_SPLIT_SIZE = 128

# Short words tend to be frequent (Zipf's law of abbreviation), so they rank after all longer ones.
# Most prefixes end before them, which avoids hashing, counting and sorting half of all tokens.
_SHORT_BYTES = 5
# Sets up to this size include short tokens in the bitmap, which is otherwise not selective enough.
_SMALL_SET_SIZE = 24
_OVERLAP_PER_EXTRA_TOKEN = 48
_FIRST_WAVE, _WAVE_GROWTH = 6, 8
# Aggregate this many buckets per row so that a task's counts fit in the CPU cache.
_BUCKETS_PER_ROW = 4
_SUMMARY_COLUMNS = ["set_id", "size", "parity", "second_parity"]

# Each column of a shuffled row takes eight bytes, so a posting's token, size and position are
# packed into one ``key``. Size and position saturate at the 16-bit maximum.
_UINT16_MAX = (1 << 16) - 1
_POSTING_KEY_SQL = f"""shiftleft(bigint(token), 32)
    | shiftleft(least(size, {_UINT16_MAX}L), 16) | least(position, {_UINT16_MAX}L)"""

# In a summary, the first bitmap covers the long tokens. The second covers the short tokens of a
# small set, or half the long tokens of a larger one. For candidate sets, the bitmaps are rebuilt
# to cover all tokens and half of all tokens, respectively.
_FIRST = "a.parity ^ b.parity"
_SECOND = "a.second_parity ^ b.second_parity"
_SPLIT_PARITY_BOUND_SQL = f"bit_count({_FIRST} ^ {_SECOND}) + bit_count({_SECOND})"
_HASH_HALF_SQL = "bigint(shiftrightunsigned(h, 31))"


class _PostingFields(NamedTuple):
    """SQL expressions for the fields of a posting."""

    token: str
    size: str
    position: str

    @classmethod
    def in_columns(cls, table: str) -> _PostingFields:
        return cls(*(f"{table}.{name}" for name in cls._fields))

    @classmethod
    def in_key(cls, key: str) -> _PostingFields:
        size = f"(shiftright({key}, 16) & {_UINT16_MAX})"
        position = f"({key} & {_UINT16_MAX})"
        return cls(f"shiftrightunsigned({key}, 32)", size, position)


def _symmetric_difference_bounds(
    a: _PostingFields, b: _PostingFields
) -> tuple[str, str]:
    """Return SQL lower bounds on the size of two sets' symmetric difference, cheapest first."""
    combined_bound = f"""CASE
        WHEN least({a.size}, {b.size}) > {_SMALL_SET_SIZE} THEN {_SPLIT_PARITY_BOUND_SQL}
        WHEN greatest({a.size}, {b.size}) <= {_SMALL_SET_SIZE}
            THEN bit_count({_FIRST}) + bit_count({_SECOND})
        ELSE 0
    END"""
    return f"bit_count({_FIRST})", combined_bound


def _sql_let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    Keeping an array inside one expression avoids copying it into a row and decoding it on each use.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_token_fields(texts: DataFrame, fields: str) -> DataFrame:
    """Add columns from ``fields``, a SQL struct over the distinct ``tokens`` of ``text``."""
    words = array(distinct_words("text"))
    fields_struct = call_function("transform", words, expr(f"tokens -> {fields}"))[0]
    return texts.withColumn("fields", fields_struct).select(*texts.columns, "fields.*")


def _parity_bitmap_sql(hashes: str, bit: str = "1L") -> str:
    return f"aggregate({hashes}, 0L, (bits, h) -> bits ^ shiftleft({bit}, h))"


def _log_bucket_frequencies(sets: DataFrame, n_buckets: int) -> Column:
    """Return an array of each bucket's log frequency over all sets, shifted left by 32 bits."""
    n_rows = n_buckets // _BUCKETS_PER_ROW
    slots = range(_BUCKETS_PER_ROW)
    row_id = expr(
        f"bigint(shiftright(col, {slots[-1].bit_length()}) & {n_rows - 1})"
    ).alias("id")
    counts = (f"sum(shiftright({1 << slot}, col & {slots[-1]}) & 1)" for slot in slots)
    log_counts = array(
        *(expr(f"shiftleft(bigint(4 * log2(1 + {count})), 32)") for count in counts)
    )
    # A non-nullable column lets the sums skip null checks.
    tokens = sets.select(explode("hashes")).selectExpr("coalesce(col, 0) AS col")
    frequencies = tokens.groupBy(row_id).agg(log_counts.alias("logs"))
    bucket_rows = sets.sparkSession.range(n_rows).join(frequencies, "id", "left")
    entries = f"collect_list(struct(id, coalesce(logs, array_repeat(0L, {len(slots)})) AS logs))"
    return bucket_rows.selectExpr(f"flatten(sort_array({entries}).logs)").scalar()


def _with_full_bitmaps(texts: DataFrame) -> DataFrame:
    """Add parity bitmaps computed from all tokens of ``text``, both long and short."""
    bitmaps = f"{_parity_bitmap_sql('hashes')} AS parity, {_parity_bitmap_sql('hashes', _HASH_HALF_SQL)} AS second_parity"
    hashes = "transform(tokens, t -> hash(t))"
    return _with_token_fields(texts, _sql_let("hashes", hashes, f"struct({bitmaps})"))


def _explode_postings(candidate_sets: DataFrame) -> DataFrame:
    """Explode each candidate set's packed ``keys`` into one row per posting."""
    token, _, position = _PostingFields.in_key("key")
    exploded = candidate_sets.select(
        *_SUMMARY_COLUMNS, "place", explode("keys").alias("key")
    )
    return exploded.selectExpr(
        *_SUMMARY_COLUMNS, "place", f"{token} AS token", f"{position} AS position"
    )


class JaccardJoin:
    """Self-join that matches sets with a Jaccard similarity of at least ``threshold``."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        # Represent the threshold as p / q so that matching uses integer arithmetic.
        self._p, self._q = (
            Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def summarise(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its set ``size`` and the hashes and bitmaps used for filtering."""
        hashes_template = (
            "transform(filter(tokens, t -> octet_length(t) {} {}), t -> hash(t))"
        )
        long_hashes = hashes_template.format(">", _SHORT_BYTES)
        short_hashes = hashes_template.format("<=", _SHORT_BYTES)
        needs_short_tokens = (
            f"size(long_hashes) <= {self._prefix_length('size(tokens)')}"
        )
        half_bitmap = _parity_bitmap_sql("long_hashes", _HASH_HALF_SQL)
        summary = f"""struct(
            size(tokens) AS size,
            size(long_hashes) AS n_long,
            if({needs_short_tokens}, long_hashes || {short_hashes}, long_hashes) AS hashes,
            {_parity_bitmap_sql("long_hashes")} AS parity,
            if(size(tokens) <= {_SMALL_SET_SIZE}, {_parity_bitmap_sql(short_hashes)}, {half_bitmap}) AS second_parity
        )"""
        return _with_token_fields(
            texts, _sql_let("long_hashes", long_hashes, summary)
        ).drop("text")

    def later_matches(
        self, sets: DataFrame, with_text: Callable[[DataFrame], DataFrame], store: Store
    ) -> DataFrame:
        """Return ``set_id`` and ``place`` for each set that matches an earlier set.

        The earlier set counts even if it is itself a duplicate. ``sets`` is the materialized output
        of ``summarise``, with a unique ``set_id`` and a unique sort key ``place``. ``with_text``
        restores the ``text`` column for a subset of its rows.

        One match per set is enough, so large near-duplicate clusters are never expanded into all
        pairs. A semi-join finds the candidate sets. Those in long posting lists first probe the
        earliest sets in the list, which resolves nearly all of them, then probe growing samples
        while many pairs remain. Sets that are still unmatched are finally checked against all their
        candidates, best candidate first.
        """
        postings_by_set = self._paired_postings(sets).groupBy("set_id")
        keys = store(postings_by_set.agg(collect_list("key").alias("keys")))
        candidate_sets = store(
            _with_full_bitmaps(with_text(store(self._suspects(sets, keys))))
        )
        postings = _explode_postings(candidate_sets)
        matched = candidate_sets.select("set_id").limit(0)

        def exclude_matched(df: DataFrame) -> DataFrame:
            return df.join(matched, "set_id", "anti")

        def add_best_matches(pairs: DataFrame) -> DataFrame:
            closest_target = min_by("target_id", "differences")
            best_pairs = store(
                pairs.groupBy("set_id").agg(closest_target.alias("target_id"))
            )
            return matched.union(store(self._verified(best_pairs, candidate_sets)))

        sample_size = _FIRST_WAVE
        hot_tokens = store(
            postings.groupBy("token").count().filter(col("count") > 2 * sample_size)
        )
        probes = hot_postings = store(lookup(postings, hot_tokens, "token"))
        # Materialize so this doesn't share the join's partitioning, which prevents skew splitting.
        targets = store(
            top_k(hot_postings, ["token"], ["place"], sample_size, rank=None)
        )
        pair_budget = 2 * sample_size * hot_postings.count()
        while (
            probes.selectExpr("coalesce(sum(double(count)), 0)").first()[0]
            > pair_budget
        ):
            matched = add_best_matches(self._meetings(probes, targets))
            sample_size *= _WAVE_GROWTH
            probes = store(
                exclude_matched(probes.filter(col("count") > 2 * sample_size))
            )
            targets = hot_postings.filter(
                pmod(xxhash64("place"), "count") < sample_size
            )
        pairs = store(
            self._candidates(
                _explode_postings(exclude_matched(candidate_sets)), postings
            )
        )
        matched = add_best_matches(pairs)
        matched = matched.union(
            self._verified(store(exclude_matched(pairs)), candidate_sets).distinct()
        )
        return candidate_sets.select("set_id", "place").join(matched, "set_id", "semi")

    def _least_overlap(self, size: str = "size") -> str:
        return f"(({self._p}L * {size} + {self._q - 1}) DIV {self._q})"

    def _extra_tokens(self, smaller_size: str) -> str:
        """Return SQL for how many prefix tokens matching sets must share beyond the first."""
        return f"({smaller_size} DIV {_OVERLAP_PER_EXTRA_TOKEN * self._q // self._p})"

    def _prefix_length(self, size: str = "size") -> str:
        return f"int({size} - {self._least_overlap(size)} + 1 + {self._extra_tokens(size)})"

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return one row per join key of each prefix token, ranking tokens rarest first."""
        n_buckets = min(
            MAX_COUNT_BUCKETS, _BUCKETS_PER_ROW << sets.count().bit_length()
        )
        # Reference the counts only once so that Spark doesn't copy the array into every row.
        rank = f"coalesce(counts[h & {n_buckets - 1}] + h, 0L)"
        # Null checks would differ between the join sides and prevent shuffle reuse.
        ranked = sets.withColumn(
            "counts", _log_bucket_frequencies(sets, n_buckets)
        ).selectExpr(
            *(f"coalesce({name}, 0) AS {name}" for name in _SUMMARY_COLUMNS),
            "n_long",
            f"transform(hashes, h -> {rank}) AS ranks",
        )
        long_ranks = "slice(ranks, 1, n_long)"
        short_ranks = "slice(ranks, n_long + 1, size)"
        # Append the same sentinel to every set so that even the last shared token has a successor.
        sorted_tokens = (
            f"sort_array({long_ranks}) || sort_array({short_ranks}) || array(1L)"
        )
        prefix = f"slice(tokens, 1, {self._prefix_length()})"
        band, next_band_cutoff = self._bands()
        return (
            ranked.selectExpr(
                *_SUMMARY_COLUMNS, f"{band} AS band", f"{sorted_tokens} AS tokens"
            )
            .selectExpr("*", f"{next_band_cutoff} AS reach")
            .selectExpr("*", f"posexplode({prefix}) AS (position, token)")
            .selectExpr(
                "*", "explode(if(position <= reach, array(0, 1), array(0))) AS step"
            )
            .selectExpr("*", f"explode({self._followers()}) AS follower")
            .selectExpr(
                *_SUMMARY_COLUMNS,
                "position",
                "hash(token, follower, band + step) AS token",
            )
        )

    def _bands(self) -> tuple[str, str]:
        """Return SQL for a set's size ``band`` and the last position also indexed in the next band.

        Bands are wide enough that a larger matching set is in the same band or the next. A token is
        also indexed in the next band if it passes the length and positional filters against that
        band's minimum size.
        """
        p, q = self._p, self._q
        n_bits = max(1, ((q - 1) // p).bit_length())
        next_band_min_size = f"shiftleft(1L, int(band + 1) * {n_bits})"
        length_filter = f"{q}L * size DIV {p} >= {next_band_min_size}"
        min_overlap = (
            f"({p}L * (size + {next_band_min_size}) + {p + q - 1}) DIV {p + q}"
        )
        band = f"(length(bin(size)) - 1) DIV {n_bits}"
        return (
            band,
            f"if({length_filter}, {self._extra_tokens('size')} + size - {min_overlap}, -1)",
        )

    def _followers(self) -> str:
        """Return SQL for the possible next shared tokens after a frequent one (zero if unsplit)."""
        is_rare = f"token < {int(4 * math.log2(COMMON_COUNT)) << 32}L"
        next_tokens = f"slice(tokens, position + 2, {self._prefix_length()} - position)"
        return f"""CASE
            WHEN {is_rare} OR size > {MAX_SPLIT_SIZE} THEN array(0L)
            WHEN {self._q}L * size > {self._p * MAX_SPLIT_SIZE} THEN array(0L) || {next_tokens}
            ELSE {next_tokens}
        END"""

    def _may_match(
        self, a: _PostingFields, b: _PostingFields, *difference_bounds: str
    ) -> Column:
        """Check whether two postings of a token pass the bitmap, length and positional filters."""
        p, q = self._p, self._q
        total_size = f"({a.size} + {b.size})"
        min_size = f"least({a.size}, {b.size})"
        bitmap_filters = [
            f"{p + q}L * ({bound}) <= {q - p}L * {total_size}"
            for bound in difference_bounds
        ]
        length_filter = f"{q}L * {min_size} >= {p}L * greatest({a.size}, {b.size})"
        remaining = f"least({a.size} - {a.position}, {b.size} - {b.position})"
        positional_filter = f"{p + q}L * ({self._extra_tokens(min_size)} + {remaining}) >= {p}L * {total_size}"
        return expr(" AND ".join([*bitmap_filters, length_filter, positional_filter]))

    def _is_near(self, size: str) -> str:
        """Return SQL for a looser bitmap filter that rejects most pairs without overflow checks.

        A set's symmetric difference with a match is at most ``(q - p) / p`` times its size. That
        factor is rounded up to a power of two here.
        """
        shift = math.floor(math.log2(Fraction(self._p, max(self._q - self._p, 1))))
        direction = "left" if shift >= 0 else "right"
        return f"shift{direction}(bit_count({_FIRST}), {abs(shift)}) <= {size}"

    def _paired_postings(self, sets: DataFrame) -> DataFrame:
        """Return the ``key`` of each posting that passes the filters against another set."""
        packed_columns = (
            "set_id",
            "parity",
            "second_parity",
            f"{_POSTING_KEY_SQL} AS key",
        )
        postings = self._postings(sets).selectExpr(*packed_columns).hint("merge")
        a = _PostingFields.in_key("a.key")
        b = _PostingFields.in_key("b.key")
        passes_prefilter = expr(f"{self._is_near(a.size)} OR {a.size} = {_UINT16_MAX}")
        is_size_saturated = expr(
            f"{a.size} = {_UINT16_MAX} OR {b.size} = {_UINT16_MAX}"
        )
        may_match = passes_prefilter & (
            self._may_match(a, b, *_symmetric_difference_bounds(a, b))
            | is_size_saturated
        )
        join_condition = (
            expr(f"{a.token} = {b.token}") & may_match & expr("a.set_id != b.set_id")
        )
        paired = postings.alias("a").join(postings.alias("b"), join_condition, "semi")
        return paired.select("set_id", "key")

    def _suspects(self, sets: DataFrame, keys: DataFrame) -> DataFrame:
        """Return the sets with enough paired postings in the materialized ``keys`` to match."""
        set_metadata = prefilter_by_join_key(sets, keys, "set_id").select(
            "set_id", "place", "size"
        )
        has_enough_keys = f"size(keys) > {self._extra_tokens(self._least_overlap())}"
        return set_metadata.join(keys, "set_id").filter(has_enough_keys)

    def _meetings(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Join probes to earlier targets, with one row per shared token that passes the filters."""
        a = _PostingFields.in_columns("a")
        b = _PostingFields.in_columns("b")
        is_earlier_posting = expr("a.token = b.token AND b.place < a.place")
        extra_tokens = self._extra_tokens("least(a.size, b.size)")
        return (
            probes.hint("merge")
            .alias("a")
            .join(
                targets.alias("b"),
                self._may_match(a, b, _SPLIT_PARITY_BOUND_SQL) & is_earlier_posting,
            )
            .selectExpr("a.set_id", "b.set_id", _SPLIT_PARITY_BOUND_SQL, extra_tokens)
            .toDF("set_id", "target_id", "differences", "extra")
        )

    def _candidates(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the (probe, earlier target) pairs that share enough posting lists to match."""
        posting_matches = self._meetings(probes, targets)
        pairs = (
            posting_matches.groupBy(posting_matches.columns)
            .count()
            .filter("count > extra")
        )
        return pairs.select("set_id", "target_id", "differences")

    def _verified(self, pairs: DataFrame, candidate_sets: DataFrame) -> DataFrame:
        """Return the ``set_id`` of each materialized pair that passes the exact Jaccard check."""
        set_ids = pairs.select(explode(array("set_id", "target_id")).alias("set_id"))
        texts = prefilter_by_join_key(candidate_sets, set_ids, "set_id").select(
            "set_id", "size", "text"
        )
        targets = texts.toDF("target_id", "other_size", "other")
        text_pairs = lookup(lookup(pairs, texts, "set_id"), targets, "target_id")
        overlap = F.size(shared_words("text", "other")).cast("bigint")
        is_match = (self._p + self._q) * overlap >= expr(
            f"{self._p}L * (size + other_size)"
        )
        return text_pairs.filter(is_match).select("set_id")
