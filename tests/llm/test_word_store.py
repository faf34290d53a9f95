"""The store of encoded words gives the tokenizer's own ids, also after it was full."""

import os

import numpy as np
import pyarrow as pa

from vitrine.llm.token_store import _Encoder


def _model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_after_making_room():
    from tokenizers import Tokenizer

    model = _model()
    tokenizer, random = Tokenizer.from_str(model), np.random.default_rng(2)
    for vocabulary in (300, 5000):  # few words that come again, and too many to keep
        encoder = _Encoder(model, words_apart=True, bits=8)
        for _ in range(60):
            texts = [" ".join(f"wörd{x} it's" for x in random.zipf(1.3, 30) % vocabulary) for _ in range(5)]
            sizes, ids = encoder(pa.array([*texts, None, ""]))
            want = [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
            assert sizes.tolist() == [*map(len, want), 0, 0] and ids.tolist() == [i for own in want for i in own]


def test_plain_words_go_to_the_model_alone(monkeypatch):
    from tokenizers import Tokenizer

    model, whole = _model(), []
    usual = _Encoder._encoded
    monkeypatch.setattr(_Encoder, "_encoded", lambda self, texts: whole.extend(texts) or usual(self, texts))
    text = "Straße, Über ÉTÉ naïve's 12 ßÿÞ × 東京 it's"
    _, ids = _Encoder(model, words_apart=True)(pa.array([text]))
    assert ids.tolist() == Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids
    assert sorted(whole) == sorted([",", "naïve's", "12", "×", "東京", "it's"])


def test_words_that_the_tokenizer_cuts_or_marks():
    from tokenizers import Regex, Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(_model())
    tokenizer.normalizer = None
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    for pattern in ("[A-Z]?[a-z]+|[A-Z]|[^A-Za-z\\s]+", "[a-zA-Z]+|[^A-Za-z\\s]+"):
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(pattern), "removed", invert=True), level])
        text = "theHouse ofCards Überall naïve"
        _, ids = _Encoder(tokenizer.to_str(), words_apart=True)(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_marks_that_join_small_letters_only():
    from tokenizers import Tokenizer

    model = _model()
    for text in ("H\u0331a T\u0308", "J\u030c and W\u030a", "E\u0301te\u0301"):
        _, ids = _Encoder(model, words_apart=True)(pa.array([text]))
        assert ids.tolist() == Tokenizer.from_str(model).encode(text, add_special_tokens=False).ids
