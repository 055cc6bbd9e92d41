"""Tests for encoders and language models. All prompts, answers and weights are synthetic."""

import sys
from unittest import mock

import numpy as np
import pytest

from aidmatch.models.encoders import (
    HashingEncoder,
    ModelEncoder,
    embed_text,
    onnx_sentence_encoder,
)
from aidmatch.plans import indexing


def texts(spark, *values):
    return spark.createDataFrame(
        list(enumerate(values)), "id long, prompt string"
    ).coalesce(1)


def embeddings(spark, encoder, *values):
    return [
        row.embedding
        for row in embed_text(texts(spark, *values), "prompt", encoder).collect()
    ]


def test_hashing_encoder(spark):
    values = [None, "Farmer, farmer widow", "", "widow_FARMER\nfarmer", "?!"]
    missing, original, empty, reordered, no_tokens = embeddings(
        spark, HashingEncoder(8), *values
    )
    assert (
        original
        == reordered
        == pytest.approx([0.894427, 0, 0, 0, 0, 0.447214, 0, 0], abs=1e-6)
    )
    assert missing is empty is no_tokens is None


def test_model_encoder_rejects_wrong_output_dimension(spark):
    encoder = ModelEncoder(
        "narrow", lambda: lambda batch: np.ones((len(batch), 1)), width=2
    )
    with pytest.raises(Exception, match="must return 2 finite numbers"):
        embeddings(spark, encoder, "text")


def _encode_protobuf(*fields):
    """Encode (field number, value) pairs as protobuf. Values are small ints, strings or bytes."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(field_number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return (
            encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload
        )

    return b"".join(encode_field(*field) for field in fields)


@pytest.fixture
def sentence_model(tmp_path):
    """Write an ONNX model that maps each token to a one-hot vector and return its directory."""
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "boat": 1, "net": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return _encode_protobuf(
            (1, name), (2, _encode_protobuf((1, _encode_protobuf((1, element_type)))))
        )

    embedding_table = _encode_protobuf(
        (1, 3),
        (1, 384),
        (2, 1),
        (8, "table"),
        (9, np.eye(3, 384, dtype="<f4").tobytes()),
    )
    gather = _encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    graph = _encode_protobuf(
        (1, gather),
        (2, "g"),
        (5, embedding_table),
        (11, encode_value_info("input_ids", 7)),
        (12, encode_value_info("states", 1)),
    )
    (tmp_path / "model.onnx").write_bytes(
        _encode_protobuf((1, 8), (7, graph), (8, _encode_protobuf((2, 13))))
    )
    return str(tmp_path)


def test_sentence_model_encodes_text_longer_than_window(spark, sentence_model):
    encoder = onnx_sentence_encoder(sentence_model, window=3)
    (vector,) = embeddings(spark, encoder, "boat boat boat net net net net")
    assert vector[:3] == pytest.approx([0, 0.6, 0.8])


def test_sentence_model_runs_once_per_padded_batch(sentence_model):
    model = onnx_sentence_encoder(sentence_model, window=3).load()
    model.session = mock.Mock(wraps=model.session)
    vectors = model(["net", "boat boat boat boat"])
    assert (
        vectors[:, :3].tolist() == [[0, 0, 1], [0, 1, 0]]
        and model.session.run.call_count == 1
    )


def test_index_records_encoder_name(configure, spark, odd_dir, sentence_model):
    learned = indexing.build_index_with_sentence_model(spark, odd_dir).toPandas()
    assert len(learned) == 9 and learned.encoder.str.startswith("latent-384").all()
    assert learned.norm.dropna().tolist() == pytest.approx([1] * 7)
    configure({indexing.SENTENCE_MODEL_SETTING: sentence_model})
    pretrained = indexing.build_index_with_sentence_model(spark, odd_dir).toPandas()
    assert (
        pretrained.encoder.str.startswith("onnx:").all()
        and (pretrained.width == 384).all()
    )
