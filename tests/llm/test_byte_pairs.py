"""Tokens against the tokenizers library, on made-up texts and on all characters."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from quantlake.llm.byte_pairs import Encoder, Vocabulary, encoded_texts

PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(PATH))


def expected(library, texts):
    return [encoding.ids for encoding in library.encode_batch(texts, add_special_tokens=False)]


def test_every_character_is_cut_as_by_the_library(library):
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}{c} 1{c}." for c in characters[i : i + 64]) for i in range(0, len(characters), 64)]
    encoder = Encoder(Vocabulary.load(PATH))
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    wrong = [i for i, ids in enumerate(expected(library, texts)) if ids != got[i]]
    assert not wrong, [hex(ord(characters[i * 64])) for i in wrong]


def test_texts_equal_the_library_and_decode_to_themselves(spark, library):
    rng = random.Random(3)
    texts = ["", " ", "It's  we'll\n\n  x\t", "a" * 5000, "<|endoftext|>", "a <|endoftext|><|endoftext|> b <|endoftext", "ababab" * 200, "日本語 é\x00\x1c\x85", "😀 🇩🇪"]
    texts += ["".join(rng.choice("abt he s\n'1é") for _ in range(rng.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame([*enumerate(texts), (2**60 + 1, None), (2**60 + 1, None), (None, "x")], "doc_id long, text string")
    rows = {r.doc_id: r for r in encoded_texts(docs.withColumn("ids", docs.doc_id), PATH).collect()}
    assert len(rows) == len(texts) + 2
    for i, ids in enumerate(expected(library, texts)):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids, texts[i]
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False) == texts[i]
    assert (rows[2**60 + 1].ids, rows[2**60 + 1].decoded) == (b"", "")
    assert encoded_texts(docs.limit(0), PATH).count() == 0


def test_texts_without_new_words(library):
    encoder = Encoder(Vocabulary.load(PATH))
    for texts in (["a b a"], ["b", " b a", ""], [""], []):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == expected(library, texts)


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        Vocabulary.load(PATH.with_name("word_bpe_49k.json"))


def test_frequent_words_are_encoded_once(monkeypatch, library):
    monkeypatch.setattr("quantlake.llm.byte_pairs._REMEMBERED", 4)
    encoded, encode_words = [], Vocabulary.encode_words
    monkeypatch.setattr(Vocabulary, "encode_words", lambda self, words: encoded.extend(words) or encode_words(self, words))
    encoder = Encoder(Vocabulary.load(PATH))
    texts = [f"often seen{chr(97 + i) * 3} é" for i in range(20)]
    got = [np.frombuffer(encoder.encode([text])[0], "<u4").tolist() for text in texts]
    assert got == expected(library, texts)
    assert encoded.count(b"often") == 1


def test_one_python_step_encodes_and_decodes(spark, capsys):
    """Each further step keeps a worker of its own, with the vocabulary and a batch of texts, in every running task."""
    encoded_texts(spark.createDataFrame([(1, "a")], "doc_id long, text string"), PATH).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
