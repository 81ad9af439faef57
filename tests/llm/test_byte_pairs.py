"""Byte-level BPE gives the ids of the public library and decodes to the same bytes."""

import os
import random

import pytest
import tiktoken

from tidewell.llm import byte_pairs as bp

# Texts made up for the test: odd spaces, control strings, several scripts, a very long word, nothing at all.
ODD = ["", None, " ", "   ", "a", " a  b   c ", "a\n\n b\t c \n", "it's I'LL they've", "<|endoftext|> <s>", "x" * 30_000, "-" * 77 + " " * 33,
       "naïve Ωmega 漢字かな 🙂🙂 é", "   x　", "\x00\x1c \x1d", "1234 5,678.90"]


def ranks_path(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_ids_and_bytes(spark, name):
    rng = random.Random(5)
    signs = list("  \n\t'stmrea-1.") + [chr(rng.randrange(0x20, 0x2FFF)) for _ in range(60)]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(2000)] + ["twice"] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    path = ranks_path(name)
    library = tiktoken.Encoding("test", pat_str=bp.PATTERN, mergeable_ranks=bp.read_ranks(path), special_tokens={})
    rows = bp.decode_ids(bp.encode_texts(docs, path), path).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, data in rows:
        assert ids == library.encode_ordinary(texts[doc_id] or "")
        assert bytes(data) == (texts[doc_id] or "").encode()


def test_every_token_is_itself():
    ranks = bp.read_ranks(ranks_path())
    _, tokens = bp.byte_pair_codec(ranks)
    assert {token: i for i, token in enumerate(tokens.to_pylist())} == ranks


def test_words_used_again_are_held():
    words, _ = bp.byte_pair_codec(bp.read_ranks(ranks_path()))
    words.held = 3
    for text in (" one two three four", " one five", " six one", " one two"):
        expected = bp.byte_pair_codec(bp.read_ranks(ranks_path()))[0].encode([text])
        assert words.encode([text]).to_pylist() == expected.to_pylist()
    assert "one" in words.known and "three" not in words.known | words.older


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bp.decode_ids(bp.encode_texts(docs, ranks_path()), ranks_path()).count() == 0


def test_gaps_in_ranks():
    with pytest.raises(ValueError):
        bp.sentencepiece_model({b"a": 0, b"b": 2})
