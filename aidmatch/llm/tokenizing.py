"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import os
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tokenizers

from aidmatch.llm.words import (
    Words,
    lengths_to_bounds,
    in_character_class,
    concat_ranges,
    to_utf8_buffer,
)

# Each worker caches token ids for about this many words (roughly 70 MB).
WORD_CACHE_SIZE = 500_000
ID_TYPE = np.dtype("<u4")
_WORDS_PER_CALL = 500


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer defined by a vocabulary file and an end-of-document token id.

    ``path`` must be readable on every worker. With ``specials_as_text``, special tokens that
    appear in the input are encoded as ordinary text.
    """

    path: str
    end_id: int
    specials_as_text: bool = False
    _instance: uuid.UUID = field(default_factory=uuid.uuid4, init=False, repr=False)

    def n_ids(self) -> int:
        """Return the largest possible token id plus one."""
        return max(
            tokenizers.Tokenizer.from_file(self.path).get_vocab_size(), self.end_id + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, ending each text with ``end_id``.

        Null texts are treated as empty.
        """
        ids, bounds = _load_encoder(self).encode(texts)
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))


class _TextEncoder:
    """Encodes each text in a single tokenizer call. Works with any vocabulary."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text or "") for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_bounds(list(map(len, ids)))

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, dtype=ID_TYPE)


class _CachedWordEncoder(_TextEncoder):
    """Caches token ids per word. Produces the same ids as ``_TextEncoder`` several times faster."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__(tokenizer)
        # Words never contain a newline, so its token id can delimit words encoded in one call.
        tokenizer.add_tokens([tokenizers.AddedToken("\n", normalized=False)])
        self._joint = tokenizer.token_to_id("\n")
        self._known: dict[str, bytes] = {}

    @staticmethod
    def suits(tokenizer: tokenizers.Tokenizer) -> bool:
        """Check that the pre-tokenizer drops whitespace and splits "." or "," after a letter."""
        pre_tokenizer = tokenizer.pre_tokenizer
        parts = (
            pre_tokenizer.pre_tokenize_str("a. b,\tc\nd\ve\ff\rg")
            if pre_tokenizer
            else []
        )
        return [part for part, _ in parts] == list("a.b,cdefg")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = to_utf8_buffer(texts)
        punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        words = Words.of_bytes(
            data,
            text_bounds,
            cuts=punct_idx[in_character_class(data[punct_idx - 1], "a-z")],
        )
        packed = self._packed(words.vocabulary.to_numpy(zero_copy_only=False).tolist())
        lengths = (
            np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
        )
        token_counts = lengths[words.ids]
        indices = concat_ranges(lengths_to_bounds(lengths)[words.ids], token_counts)
        return (
            np.frombuffer(b"".join(packed), ID_TYPE)[indices],
            lengths_to_bounds(token_counts)[words.bounds],
        )

    def _packed(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids packed as bytes, encoding only the cache misses."""
        if len(self._known) > WORD_CACHE_SIZE:
            # Evict the newest entries first, since common words tend to be cached early.
            while len(self._known) > 0.8 * WORD_CACHE_SIZE:
                self._known.popitem()
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            ids = self._ids("".join(f"{words[i]}\n" for i in batch))
            ends = np.flatnonzero(ids == self._joint) * ID_TYPE.itemsize
            id_bytes, start = ids.tobytes(), 0
            for i, end in zip(batch, ends.tolist(), strict=True):
                packed[i] = self._known[words[i]] = id_bytes[start:end]
                start = end + ID_TYPE.itemsize
        return packed


@functools.lru_cache(maxsize=1)
def _load_encoder(settings: Tokenizer) -> _TextEncoder:
    # Spark runs one task per core, so extra threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_file(settings.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = settings.specials_as_text
    return (
        _CachedWordEncoder if _CachedWordEncoder.suits(tokenizer) else _TextEncoder
    )(tokenizer)
