import hashlib
import re
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litsieve.encoders import HashingEncoder, SentenceModelEncoder, encode_texts


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("abAB1 _\n\0éİ\u212a😀"), max_size=6))
def test_hashing_encoder_counts_terms_per_bucket(texts):
    def reference_encode(text):
        vector = [0.0] * 768
        for term in re.findall("[A-Za-z0-9]+", text):
            vector[
                int(hashlib.sha256(term.lower().encode()).hexdigest()[:8], 16) % 768
            ] += 1
        return vector

    vectors = encode_texts(HashingEncoder(), pa.array(texts, pa.string())).to_pylist()
    assert vectors == [
        None if text is None else reference_encode(text) for text in texts
    ]


def test_rejects_encoder_output_with_wrong_dimension():
    encoder = SimpleNamespace(
        name="short", dimension=3, encode=lambda texts: np.ones((1, 2))
    )
    with pytest.raises(ValueError, match="gave shape"):
        encode_texts(encoder, pa.array(["text"]))


class WordTokenizer:
    def __call__(self, text, **_):
        return {"offset_mapping": [word.span() for word in re.finditer(r"\S+", text)]}

    def num_special_tokens_to_add(self):
        return 2


class ThreeWordModel:
    """Fake SentenceTransformer that truncates each input to its first three words."""

    max_seq_length, tokenizer, loads = 5, WordTokenizer(), 0

    def __init__(self, name):
        ThreeWordModel.loads += 1

    def get_sentence_embedding_dimension(self):
        return 2

    def encode(self, texts):
        return np.array(
            [[text.split()[:3].count(word) for word in "az"] for text in texts]
        )


def test_sentence_encoder_loads_model_once_and_does_not_truncate(monkeypatch):
    fake_module = SimpleNamespace(SentenceTransformer=ThreeWordModel)
    monkeypatch.setitem(sys.modules, "sentence_transformers", fake_module)
    encoder = SentenceModelEncoder("three-words")
    short, empty, long = encoder.encode(["a z a", "", "a a a a a a z"])
    assert (encoder.dimension, ThreeWordModel.loads) == (2, 1)
    assert short.tolist() == [2, 1] and empty.tolist() == [0, 0] and long[1] > 0
