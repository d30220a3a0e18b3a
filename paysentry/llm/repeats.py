"""Remove passages that occur more than once in a corpus.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. Hashes are
dealt by value over the shuffle partitions and counted there; the starts of
repeated windows return to their documents, where overlapping windows merge into
maximal removal intervals.

A hash travels in packed arrays, about ten bytes a window. A window that already
repeats inside one Arrow batch is sent once from there, so a passage that stands
in a third of all documents costs each receiving task one entry a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.text import mix, range_hashes, text_blocks, window_starts, word_hashes

_PACKED = "bucket int, hashes binary, twice binary, docs binary, tags binary, counts binary, starts binary"
_FOUND = "home int, docs array<long>, tags array<int>, counts array<int>, starts array<int>"
_STARTS = "doc_key long, tag int, starts array<int>"
_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<first:int,last:int>>, kept_text string"
_NO_ID = -(2**63)


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, so that the shuffle's compression finds the zeros."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes() if len(values) else b""


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_starts(owner: np.ndarray, start: np.ndarray, ids: np.ndarray, tags: np.ndarray) -> list[bytes]:
    """Window starts in text order, as one entry a document and one gap a window."""
    heads = np.flatnonzero(np.diff(owner, prepend=-1))
    gaps = np.diff(start, prepend=0)
    gaps[heads] = start[heads]
    docs = owner[heads]
    counts = np.diff(np.append(heads, len(owner)))
    return [_pack(ids[docs]), _pack(tags[docs]), _pack(counts.astype(np.uint32)), _pack(gaps.astype(np.uint32))]


def _hash_windows(width: int, buckets: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_key").to_numpy(zero_copy_only=False)
            tags = batch.column("tag").to_numpy(zero_copy_only=False)
            parts = []
            for lo, hi in text_blocks(texts := batch.column("text")):
                words, bounds = word_hashes(texts[lo:hi])
                owner, at = window_starts(bounds, width)
                if len(at):
                    parts.append((range_hashes(words, at, at + width), (owner + lo).astype(np.int32), (at - bounds[owner]).astype(np.int32)))
            if not parts:
                continue
            hashes, owner, start = (np.concatenate(x) for x in zip(*parts, strict=True))
            del parts
            order = np.argsort(hashes)
            ranked = hashes[order]
            same = ranked[1:] == ranked[:-1]
            repeated = np.zeros(len(hashes), bool)
            repeated[order[1:][same]] = repeated[order[:-1][same]] = True
            twice = np.unique(ranked[1:][same])
            del order, ranked, same
            bucket_of = lambda h: ((h >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
            rows = []
            if repeated.any():  # their starts are settled: any bucket may pass them on
                rows.append([int(bucket_of(twice[:1])[0]), b"", b"", *_packed_starts(owner[repeated], start[repeated], ids, tags)])
            hashes, owner, start = hashes[~repeated], owner[~repeated], start[~repeated]
            bucket = bucket_of(hashes)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            twice_cuts = np.searchsorted(bucket_of(twice), np.arange(buckets + 1))
            for b in np.flatnonzero((np.diff(cuts) > 0) | (np.diff(twice_cuts) > 0)):
                own = order[cuts[b] : cuts[b + 1]]
                packed = _packed_starts(owner[own], start[own], ids, tags) if len(own) else [b""] * 4
                rows.append([int(b), hashes[own].tobytes(), twice[twice_cuts[b] : twice_cuts[b + 1]].tobytes(), *packed])
            for i in range(0, len(rows), 64):
                columns = list(zip(*rows[i : i + 64], strict=True))
                kinds = [pa.int32()] + [pa.binary()] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["bucket", "hashes", "twice", "docs", "tags", "counts", "starts"],
                )

    return hashed


def _regroup(order: np.ndarray, counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values``, which come in runs of ``counts``, with the runs in another order."""
    heads = np.cumsum(counts) - counts
    counts = counts[order]
    return values[np.repeat(heads[order] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())]


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(values))


def _find_repeats(homes: int):
    def find(table: pa.Table) -> pa.Table:
        """One row for each home of documents, so that rows don't grow with the places found."""
        docs, tags, counts, starts = _repeated_starts(table)
        home = mix(docs.view(np.uint64)) % np.uint64(homes)
        order = np.argsort(home, kind="stable")
        found, cuts = np.unique(home[order], return_index=True)
        cuts = np.append(cuts, len(order))
        starts = _regroup(order, counts, starts)
        ends = np.concatenate([[0], np.cumsum(counts[order])])
        columns = [_lists(cuts, x[order]) for x in (docs, tags, counts.astype(np.int32))]
        return pa.table([pa.array(found.astype(np.int32)), *columns, _lists(ends[cuts], starts)], ["home", "docs", "tags", "counts", "starts"])

    return find


def _gather_starts(table: pa.Table) -> pa.Table:
    """One row a document, with all starts that the buckets found in it."""
    docs, tags, counts, starts = (np.concatenate([np.asarray(x.values) for x in table.column(c)]) for c in ("docs", "tags", "counts", "starts"))
    order = np.lexsort((tags, docs))
    docs, tags = docs[order], tags[order]
    heads = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (tags[1:] != tags[:-1])))
    ends = np.concatenate([[0], np.cumsum(counts[order])])
    cuts = ends[np.append(heads, len(docs))]
    return pa.table([pa.array(docs[heads]), pa.array(tags[heads]), _lists(cuts, _regroup(order, counts.astype(np.int64), starts))], ["doc_key", "tag", "starts"])


def _repeated_starts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Documents, tags, numbers of starts and starts of windows whose hash repeats in this bucket."""
    rows = table.to_pylist()
    single = [np.frombuffer(r["hashes"], np.uint64) for r in rows]
    seen = np.sort(np.concatenate([*single, *(np.repeat(np.frombuffer(r["twice"], np.uint64), 2) for r in rows)]))
    repeated = np.unique(seen[1:][seen[1:] == seen[:-1]])
    del seen
    ids, tags, sizes, values = [], [], [], []
    for row, hashes in zip(rows, single, strict=True):
        counts = _unpack(row["counts"], np.uint32).astype(np.int64)
        if not len(counts):
            continue
        gaps = _unpack(row["starts"], np.uint32).astype(np.int64)
        doc = np.repeat(np.arange(len(counts)), counts)
        total = np.cumsum(gaps)
        heads = np.cumsum(counts) - counts
        start = total - (total[heads] - gaps[heads])[doc]
        if len(hashes):
            hit = np.zeros(len(hashes), bool)
            if len(repeated):
                place = np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)
                hit = repeated[place] == hashes
            doc, start = doc[hit], start[hit]
        found, size = np.unique(doc, return_counts=True)
        ids.append(_unpack(row["docs"], np.int64)[found])
        tags.append(_unpack(row["tags"], np.int32)[found])
        sizes.append(size)
        values.append(start.astype(np.int32))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(ids, np.int64), join(tags, np.int32), join(sizes, np.int64), join(values, np.int32)


def _cut(width: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = (text.as_py() or "").encode().split()
                spans, removed = [], 0
                if starts.is_valid and len(words):
                    covered = np.zeros(len(words) + 1, np.int64)
                    at = starts.values.to_numpy(zero_copy_only=False)
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + width, -1)
                    covered = np.cumsum(covered) > 0
                    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0)).reshape(-1, 2)
                    spans = [{"first": int(a), "last": int(b) - 1} for a, b in edges]
                    removed = int((edges[:, 1] - edges[:, 0]).sum())
                    ends = [0, *edges.ravel().tolist(), len(words)]
                    kept_words = [w for a, b in zip(ends[::2], ends[1::2], strict=True) for w in words[a:b]]
                else:
                    kept_words = words
                for column, value in zip(columns, (len(words), removed, spans, b" ".join(kept_words).decode()), strict=True):
                    column.append(value)
            span = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), span, pa.string()), strict=True))],
                ["doc_id", "n_words", "n_removed", "removed", "kept_text"],
            )

    return kept


def remove_repeated_passages(docs: DataFrame, width: int = 35) -> DataFrame:
    """Cut every word that a repeated window of ``width`` words covers.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (word ranges, both
    ends included) and ``kept_text`` (the other words, joined by single spaces).

    Windows are judged on the input, so all places of a repeated passage go, the
    first one too. A null text has no words and an empty ``kept_text``. A text with
    fewer than ``width`` words stays whole. Repeated rows count as repeats of each
    other. Null and repeated ``doc_id`` values are allowed.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_key"),
        F.hash("text").alias("tag"),
        "text",
    )
    starts = (
        keyed.filter(F.length("text") >= 2 * width - 1)
        .select("doc_key", "tag", "text")
        .mapInArrow(_hash_windows(width, buckets), _PACKED)
        .groupBy("bucket")
        .applyInArrow(_find_repeats(buckets), _FOUND)
        .groupBy("home")
        .applyInArrow(_gather_starts, _STARTS)
    )
    return (
        keyed.join(starts.hint("shuffle_hash"), ["doc_key", "tag"], "left")
        .select("doc_id", "text", "starts")
        .mapInArrow(_cut(width), _RESULT)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeated passages cover, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
