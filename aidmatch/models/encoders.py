"""Encoders turn a text column into an ``array<float>`` column. Any of them can build an index."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, when

from aidmatch.functions.columns import as_column
from aidmatch.functions.text import tokens
from aidmatch.functions.vectors import DEFAULT_WIDTH
from aidmatch.models.loading import load_once
from aidmatch.models.projections import normalize_rows
from aidmatch.operators.arrow import to_vectors
from aidmatch.runtime import ship_package

TextModel = Callable[[list[str]], np.ndarray]

_WINDOWS_PER_RUN = 32


class Encoder(Protocol):
    """A text encoder. An index stores its encoder's ``name`` and rejects queries from any other."""

    name: str
    width: int

    def encode(self, text: Column) -> Column:
        """Return a vector of ``width`` finite floats, or null if there is nothing to encode."""


def embed_text(df: DataFrame, text: Column | str, encoder: Encoder) -> DataFrame:
    """Add an ``embedding`` column computed from ``text``."""
    ship_package(df.sparkSession)
    return df.withColumn("embedding", encoder.encode(as_column(text)))


def embed_text_by_key(
    df: DataFrame, key: str, text: Column | str, encoder: Encoder
) -> DataFrame:
    """Return each row's key and ``embedding``, dropping rows with a null embedding."""
    return (
        embed_text(df, text, encoder)
        .select(key, "embedding")
        .filter("embedding IS NOT NULL")
    )


def vector_udf(func: Callable[[pa.Array], pa.Array]) -> Callable[[Column], Column]:
    """Wrap an Arrow function in a UDF that Spark evaluates only once per row.

    The UDF is marked nondeterministic. Otherwise the optimizer would inline it into any downstream
    filter on its result and evaluate it twice.
    """

    def encode(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(encode, "array<float>").asNondeterministic()


def to_unit_vectors(sums: np.ndarray) -> pa.Array:
    """Convert matrix rows to L2-normalized float32 vectors. All-zero rows become null."""
    is_nonzero = sums.any(axis=1)
    return to_vectors(normalize_rows(sums[is_nonzero]).astype(np.float32), is_nonzero)


@lru_cache(maxsize=1 << 18)
def _hash_and_sign(token: str) -> tuple[int, int]:
    digest = hashlib.md5(token.encode(), usedforsecurity=False).digest()
    return int.from_bytes(digest[:4], "big"), 1 if digest[4] < 0x80 else -1


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of a text's tokens (Weinberger et al., ICML 2009).

    Requires no model weights and captures lexical overlap rather than semantics. Each token
    occurrence adds +1 or -1 to one dimension; the sign and dimension come from the token's MD5.
    """

    width: int = DEFAULT_WIDTH

    @property
    def name(self) -> str:
        return f"hashing-{self.width}"

    def encode(self, text: Column) -> Column:
        return vector_udf(self._from_tokens)(tokens(text))

    def _from_tokens(self, token_lists: pa.Array) -> pa.Array:
        encoded = token_lists.flatten().dictionary_encode()
        hash_lookup = np.array(
            [_hash_and_sign(t) for t in encoded.dictionary.to_pylist()], np.int64
        )
        hashes, signs = hash_lookup.reshape(-1, 2)[encoded.indices.to_numpy()].T
        flat_indices = (
            token_lists.value_parent_indices().to_numpy() * self.width
            + hashes % self.width
        )
        sums = np.bincount(flat_indices, signs, minlength=len(token_lists) * self.width)
        return to_unit_vectors(sums.reshape(len(token_lists), self.width))


@dataclass(frozen=True)
class ModelEncoder:
    """An encoder backed by any Python model that maps a list of texts to a matrix.

    ``load`` runs once per Python worker, so weights are never serialized with a task. Null and
    blank texts get a null embedding, and duplicate texts within an Arrow batch are encoded once.
    """

    name: str
    load: Callable[[], TextModel]
    width: int = DEFAULT_WIDTH
    batch_size: int = 32

    def encode(self, text: Column) -> Column:
        return vector_udf(self._from_texts)(when(text.rlike(r"(?U)\S"), text))

    def _from_texts(self, texts: pa.Array) -> pa.Array:
        model = load_once(("encoder", self.name), self.load)
        encoded = texts.dictionary_encode()
        matrix = np.empty((len(encoded.dictionary), self.width), dtype=np.float32)
        # Batch texts of similar length together to minimize padding.
        length_order = np.argsort(pc.binary_length(encoded.dictionary))
        for start in range(0, len(length_order), self.batch_size):
            indices = length_order[start : start + self.batch_size]
            vectors = np.asarray(
                model(encoded.dictionary.take(indices).to_pylist()), dtype=np.float32
            )
            if (
                vectors.shape != (len(indices), self.width)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    f"{self.name} must return {self.width} finite numbers a text"
                )
            matrix[indices] = vectors
        embeddings = matrix[encoded.indices.drop_null().to_numpy()]
        return to_vectors(embeddings, np.asarray(texts.is_valid()))


class _OnnxSentenceModel:
    """Mean-pools and L2-normalizes token states. Long texts are windowed, not truncated."""

    def __init__(self, folder: str, window: int):
        import onnxruntime
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{folder}/tokenizer.json")
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(window)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self.session = onnxruntime.InferenceSession(f"{folder}/model.onnx", options)

    def _summed_states(self, windows: list) -> np.ndarray:
        """Run the windows as one padded batch and return each window's summed token states."""
        max_length = max(map(len, windows))
        for window in windows:
            window.pad(max_length)
        features = {
            "input_ids": [window.ids for window in windows],
            "attention_mask": [window.attention_mask for window in windows],
            "token_type_ids": [window.type_ids for window in windows],
        }
        inputs = {
            i.name: np.array(features[i.name], np.int64)
            for i in self.session.get_inputs()
        }
        return np.einsum(
            "wts,wt->ws", self.session.run(None, inputs)[0], features["attention_mask"]
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        text_windows = [
            [first, *first.overflowing] for first in map(self.tokenizer.encode, texts)
        ]
        windows = itertools.chain.from_iterable(text_windows)
        batches = itertools.batched(windows, _WINDOWS_PER_RUN)
        sums = np.concatenate([self._summed_states(list(batch)) for batch in batches])
        return normalize_rows(
            np.add.reduceat(sums, np.cumsum([0, *map(len, text_windows[:-1])]))
        )


def onnx_sentence_encoder(
    folder: str, width: int = DEFAULT_WIDTH, window: int = 256
) -> ModelEncoder:
    """A pretrained sentence encoder from ``model.onnx`` and ``tokenizer.json``.

    The folder must be readable on every executor, such as a mount or a ``--archives`` entry.
    """
    load = partial(_OnnxSentenceModel, folder, window)
    return ModelEncoder(f"onnx:{folder}:{window}", load, width)
