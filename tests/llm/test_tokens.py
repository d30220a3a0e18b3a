"""Token ids against the tiktoken library, and round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from paysentry.llm import tokens

# The rule by which a text is split before its bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    draw = random.Random(1)
    parts = ["a", "bc", " ", "  ", "\n", "\t", "'s", "é", "中", "🙂", "1", "٣", "!", "<|endoftext|>", "\x1c", "\x85", "　", "x'll", "́", "\x00"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 30))) for _ in range(1500)]
    return [*texts, None, "", "   ", "word " * 100_000, "x" * 50_000]


def test_ids_and_digests_equal_the_reference(spark, data_root, scratch, reference):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame(list(enumerate(odd_texts(), 1_000_000)), "doc_id long, text string")
    docs.unionByName(odd).write.parquet(f"{scratch}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.unionByName(odd).collect()}
    found = tokens.token_round_trips(spark, scratch)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        ids = reference.encode_ordinary(text)
        joined = " ".join(map(str, ids))
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_offsets_cover_the_text_and_parts_decode(spark):
    vocabulary = tokens.read_vocabulary()
    docs = spark.createDataFrame([("Straße 🙂 now", "old"), (None, "old"), (None, "old")], "text string, tokens string")
    encoded = tokens.encode_texts(docs, vocabulary)
    rows = tokens.decode_tokens(encoded.withColumn("first", F.slice("tokens.ids", 1, 3)), vocabulary, "first").collect()
    found = rows[0]["tokens"]
    covered = {i for a, b in zip(found["starts"], found["ends"], strict=True) for i in range(a, b)}
    assert covered == set(range(len("Straße 🙂 now")))
    assert "Straße 🙂 now".encode().startswith(rows[0]["decoded"]) and rows[0]["decoded"]
    assert [r["tokens"]["ids"] for r in rows[1:]] == [[], []]


def test_decoding_handles_nulls_and_unknown_ids():
    vocabulary = tokens.read_vocabulary()
    assert tokens.decode(pa.array([None, [], [0]], pa.list_(pa.int32())), vocabulary).to_pylist() == [None, b"", b"!"]
    assert tokens.encode(pa.array([], pa.string()), vocabulary).to_pylist() == []
    with pytest.raises(ValueError):
        tokens.decode(pa.array([[10**6]], pa.list_(pa.int32())), vocabulary)


def test_places_of_tokens_take_four_bytes_where_they_fit():
    found = tokens._gather(np.array([5, 0]), np.array([2, 3]))
    assert found.tolist() == [5, 6, 0, 1, 2] and found.dtype == np.int32
    assert tokens._gather(np.array([2**31]), np.array([2])).tolist() == [2**31, 2**31 + 1]


def _peak(run) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_encoding_holds_few_bytes_for_each_byte_of_text():
    vocabulary = tokens.read_vocabulary()
    texts = pa.array(["some plain words " * 10_000] * 20)
    tokens.encode(texts[:1], vocabulary)
    assert _peak(lambda: tokens.encode(texts, vocabulary)) < 10 * texts.nbytes


def test_ids_are_joined_in_order():
    ids = pa.array([[1, 23, 456] * 100] * 3000 + [[], None], pa.list_(pa.int32()))
    assert tokens.join_ids(ids).to_pylist() == [" ".join(["1 23 456"] * 100)] * 3000 + ["", None]
