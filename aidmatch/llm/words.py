"""The words of many texts as flat NumPy arrays, for use inside tasks."""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aidmatch.llm.word_columns import NOT_ALPHANUMERIC, ASCII_WHITESPACE


@functools.cache
def _build_byte_lookup(characters: str) -> bytes:
    pattern = re.compile(f"[{characters}]".encode())
    return bytes(bool(pattern.match(bytes([value]))) for value in range(256))


def in_character_class(data: np.ndarray, characters: str) -> np.ndarray:
    """Which bytes are in a regular expression's character class."""
    return np.frombuffer(
        data.tobytes().translate(_build_byte_lookup(characters)), dtype=bool
    )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each. A null text has no bytes."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs of the given lengths: one more than there are runs."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after another."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each bound and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


@dataclass(frozen=True)
class Words:
    """The words of some texts in reading order. Text ``i`` has ``bounds[i]:bounds[i + 1]``.

    ``ids`` are places in ``vocabulary``; ``starts``, ``ends`` and ``text_starts`` are places in the
    bytes of all texts in a row.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def folded(cls, texts: pa.Array) -> Words:
        """Runs of ASCII letters, digits and all that is not ASCII, with A to Z in lower case."""
        return cls.of_bytes(*to_utf8_buffer(pc.ascii_lower(texts)), NOT_ALPHANUMERIC)

    @classmethod
    def of_bytes(
        cls,
        data: np.ndarray,
        text_bounds: np.ndarray,
        separators: str = ASCII_WHITESPACE,
        cuts: np.ndarray | None = None,
    ) -> Words:
        """Split the result of ``utf8`` at the separators, and before the bytes at ``cuts``."""
        inside = in_character_class(data, f"^{separators}")
        continues = np.zeros(len(data) + 1, dtype=bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[text_bounds] = False
        if cuts is not None:
            continues[cuts] = False
        starts = np.flatnonzero(inside & ~continues[:-1])
        ends = np.flatnonzero(inside & ~continues[1:]) + 1
        buffers = pa.py_buffer(lengths_to_bounds(ends - starts)), pa.py_buffer(
            data[inside]
        )
        coded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            np.asarray(coded.indices),
            coded.dictionary,
            bounds,
            starts,
            ends,
            text_bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @functools.cached_property
    def owners(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
