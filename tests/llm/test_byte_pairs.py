"""Encodings against the tiktoken library, and decoding back to the text."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tarmac.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    # Made-up texts of characters and words that the split treats in different ways.
    rng = random.Random(6)
    parts = ["a", "b", "the", "ing", "é", "ß", "и", "日本", "1", "½", " ", "\n", "\t", "\xa0", "　", "\x1c", "\x00", "'", "s", "ll", "re", "'ve", "!", "--", "🙂", "<|endoftext|>"]
    long = ["a" * 5000, "ab" * 3000, " " * 4000 + "x", "日本" * 2000, "-" * 3000, "".join(rng.choices("etaoin", k=20_000))]
    return ["", *long, *("".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(3000))]


@pytest.mark.parametrize(("slice_chars", "leaf_bytes"), [(50, 16), (1 << 20, 16), (1 << 20, 2)])
def test_equals_the_library(monkeypatch, ranks, texts, slice_chars, leaf_bytes):
    monkeypatch.setattr(byte_pairs, "SLICE_CHARS", slice_chars)
    monkeypatch.setattr(byte_pairs, "LEAF_BYTES", leaf_bytes)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids, counts = byte_pairs.BytePairs(ranks).encode(texts)
    assert ids.tolist() == [i for text in texts for i in library.encode_ordinary(text)]
    assert counts.tolist() == [len(library.encode_ordinary(text)) for text in texts]


def test_round_trip(spark, ranks, texts):
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    encoded = docs.select("text", byte_pairs.encoder(spark, ranks)("text").alias("ids"))
    back = encoded.select("text", "ids", F.decode(byte_pairs.decoder(spark, ranks)("ids"), "UTF-8").alias("back"))
    assert back.where("back <> coalesce(text, '') or ids is null").isEmpty()
    assert back.where("text is null and size(ids) = 0").count() == 1


def test_decoding_of_what_is_no_encoding(spark, ranks):
    ids = spark.createDataFrame([([0, None],), ([99_999_999],), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in ids.select(byte_pairs.decoder(spark, ranks)("ids")).collect()] == [None, None, None, b""]
