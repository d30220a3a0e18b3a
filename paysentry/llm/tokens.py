"""Byte-level BPE: texts to token ids with character offsets, and back.

A byte-level vocabulary spells each of the 256 byte values with a printable character,
so any text can be encoded and token ids give back its exact bytes, also where two
tokens share a character. Merging is left to the ``tokenizers`` library.

No token crosses the border between a visible character and a following blank. Texts are
cut there, each different piece of a block is encoded once, and NumPy puts the
pieces' ids and offsets together.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paysentry.llm.text import string_buffers, text_blocks

# The library would start threads on every core beside Spark's own tasks.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

_BLANK = 32

#: Bytes of text encoded at a time: the more, the fewer pieces are encoded again.
_BLOCK_BYTES = 1 << 24
_PIECES = 1 << 13  # handed to the library at a time


@lru_cache(maxsize=2)
def _encoder(vocabulary: str):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_str(vocabulary)
    encoder.encode_special_tokens = True  # a text that spells one is ordinary text
    return encoder


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else the next from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b if b in printable else 0x100 + others.index(b)) for b in range(256)]


@lru_cache(maxsize=2)
def _token_bytes(vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in id order, and where each begins."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    data = json.loads(vocabulary)
    special = {t["id"]: t["content"].encode() for t in data["added_tokens"]}
    tokens = {i: bytes(map(byte_of.__getitem__, t)) for t, i in data["model"]["vocab"].items() if i not in special} | special
    parts = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all members of the ranges that begin at ``starts``, range after range."""
    before = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    kind = np.int32 if total + starts.max(initial=0) < 2**31 else np.int64  # there is one for every token
    found = np.repeat((starts - before).astype(kind), sizes)
    found += np.arange(total, dtype=kind)
    return found


def _encode_pieces(pieces: pa.Array, vocabulary: str) -> list[np.ndarray]:
    """Tokens per piece, then ids and character ranges of all tokens."""
    parts = [[np.zeros(0, np.int32)] * 3]
    for i in range(0, len(pieces), _PIECES):
        encoded = _encoder(vocabulary).encode_batch(pieces[i : i + _PIECES].to_pylist(), add_special_tokens=False)
        values = map(len, encoded), *(chain.from_iterable(x) for x in ((e.ids for e in encoded), (s for e in encoded for s in e.offsets)))
        parts.append([np.fromiter(v, np.int32) for v in values])
    sizes, ids, spans = (np.concatenate(x) for x in zip(*parts, strict=True))
    return [sizes, ids, spans.reshape(-1, 2)]


def _encode_block(texts: pa.Array, vocabulary: str) -> list[np.ndarray]:
    """Tokens per text, then ids, first and end character of all tokens."""
    data, offsets = string_buffers(texts)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (data[1:] == _BLANK) & (data[:-1] > _BLANK) & (data[:-1] < 127)
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
    pieces = pieces.dictionary_encode()
    sizes, ids, spans = _encode_pieces(pieces.dictionary, vocabulary)
    code = pieces.indices.to_numpy()
    # Characters are counted by piece, since an array over all bytes would be the largest here.
    first = np.concatenate([[0], np.cumsum(np.add.reduceat((data & 0xC0) != 0x80, cuts[:-1], dtype=np.int32))]).astype(np.int32)
    text_cuts = np.searchsorted(cuts, offsets)
    del pieces, data, cut, cuts
    shift = first[:-1] - np.repeat(first[text_cuts[:-1]], np.diff(text_cuts))
    per_piece = sizes[code]
    per_text = np.diff(np.concatenate([[0], np.cumsum(per_piece)])[text_cuts])
    members = _gather((np.cumsum(sizes) - sizes)[code], per_piece)
    columns = [per_text, ids[members]]
    for side in (0, 1):
        places = spans[members, side]
        places += np.repeat(shift, per_piece)
        columns.append(places)
    return columns


def encode(texts: pa.Array, vocabulary: str) -> pa.StructArray:
    """``ids``, ``starts`` and ``ends`` of each text's tokens; a null text is empty."""
    blocks = [_encode_block(texts[lo:hi], vocabulary) for lo, hi in text_blocks(texts, _BLOCK_BYTES)]
    # Each block gives up its part as soon as it is copied, or all tokens would be held twice.
    ends, starts, ids, counts = (np.concatenate([np.zeros(0, np.int32), *(b.pop() for b in blocks)]) for _ in range(4))
    columns = ids, starts, ends
    cuts = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(cuts, pa.array(c)) for c in columns], ["ids", "starts", "ends"])


def decode(ids: pa.Array, vocabulary: str) -> pa.Array:
    """The exact bytes that each list of token ids stands for; a null list gives null."""
    data, begins = _token_bytes(vocabulary)
    parts = []
    for i in range(0, len(ids), 256):
        some = ids[i : i + 256]
        flat = some.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        if len(flat) and not 0 <= flat.min() <= flat.max() < len(begins) - 1:
            raise ValueError("a token id lies outside the vocabulary")
        sizes = begins[flat + 1] - begins[flat]
        counts = pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[_gather(begins[flat], sizes)])])
        parts.append(pc.if_else(some.is_valid(), texts, None).cast(pa.binary()))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def read_vocabulary(path: str | None = None) -> str:
    """A byte-level BPE vocabulary in the ``tokenizers`` library's JSON form, for the functions below.

    The default is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. It is read
    where the job starts and travels with it (1.5 MB).
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add column ``tokens``: ``ids`` of the text's tokens, and their ``starts`` and ``ends``.

    Both count characters from 0, ends exclusive. Tokens that share a character all cover
    it. Null and empty texts have no tokens. Repeated rows stay; all other columns stay,
    and a ``tokens`` of the input is replaced.
    """

    def run(texts: pa.Array) -> pa.Array:
        return encode(texts, vocabulary)

    # Not to be run again for every use of its result.
    tokens = F.arrow_udf(run, "ids array<int>, starts array<int>, ends array<int>").asNondeterministic()
    return docs.withColumn("tokens", tokens(F.col("text").cast("string")))


def decode_tokens(docs: DataFrame, vocabulary: str, ids: str = "tokens.ids") -> DataFrame:
    """Add column ``decoded``: the bytes of the token ids, whole or any part of a text's.

    Cast it to a string where it holds whole characters. Null ids give null, an empty list
    empty bytes; an id outside the vocabulary is an error.
    """

    def run(tokens: pa.Array) -> pa.Array:
        return decode(tokens, vocabulary)

    return docs.withColumn("decoded", F.arrow_udf(run, "binary")(F.col(ids)))


def join_ids(ids: pa.Array) -> pa.Array:
    """Each list's decimal ids with a blank between; few lists at a time are held as separate strings."""
    parts = [pc.binary_join(ids[i : i + 256].cast(pa.list_(pa.string())), " ") for i in range(0, len(ids), 256)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


@F.arrow_udf(StringType())
def _joined(ids: pa.Array) -> pa.Array:
    return join_ids(ids)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode_texts(docs, vocabulary).select("doc_id", F.col("tokens.ids").alias("ids"))
    return decode_tokens(tokens.withColumn("joined", _joined("ids")), vocabulary, "ids").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("joined", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
