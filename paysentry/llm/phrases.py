"""Mine a corpus for phrases whose words belong together, language by language.

Every place where a word begins is the start of a suffix, read for four words at most.
Suffixes with the same leading words meet in one task, which sorts pointers to them
with a multikey three-way quicksort: the suffixes equal to the pivot so far share a
phrase, and their number is its count. Parts with too few suffixes are left unsorted.

A survey comes first. Leading words so common that their suffixes would overfill a task
are told apart by their second word too, or by the third and fourth; the counts of
such a beginning are added up over the tasks. Equal suffixes travel once per block of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.text import mix, string_buffers, text_blocks, word_hashes
from paysentry.session import materialize

LONGEST = 4  # words

#: Suffixes for one task to sort.
TASK_SUFFIXES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IN_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), list(b" \t"))


class Suffixes(NamedTuple):
    """Different suffixes of a block: ``words`` numbers their words from 1, 0 stands past a piece's end."""

    vocabulary: pa.Array
    words: np.ndarray  # int32 [LONGEST, suffixes], in ascending order
    counts: np.ndarray


def block_suffixes(texts: pa.Array) -> Suffixes:
    data, offsets = string_buffers(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    del begins, closes
    lengths = np.concatenate([[0], np.cumsum(ends - starts)])
    vocabulary = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(lengths), pa.py_buffer(data[inside])).dictionary_encode()
    word = np.append(vocabulary.indices.to_numpy().astype(np.int64) + 1, [0] * LONGEST)
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts]
    text = np.searchsorted(offsets, starts, "right")
    joined = np.zeros(len(starts) + LONGEST, bool)  # to the next word
    joined[: max(len(starts) - 1, 0)] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    # A suffix is the pair of words at its start and the pair two words on.
    n = len(starts)
    pairs, pair = np.unique(word[: n + 2] << 32 | np.where(joined[: n + 2], word[1 : n + 3], 0), return_inverse=True)
    after = np.where(joined[:n] & joined[1 : n + 1], pair[2 : n + 2] + 1, 0)
    found, counts = np.unique(pair[:n] << 32 | after, return_counts=True)
    pairs = np.append(0, pairs)
    both = pairs[(found >> 32) + 1], pairs[found & 0xFFFFFFFF]
    words = np.stack([half for p in both for half in (p >> 32, p & 0xFFFFFFFF)]).astype(np.int32)
    return Suffixes(vocabulary.dictionary.cast(pa.string()), words, counts)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, Suffixes]]:
    for lang in pc.unique(batch.column("lang")).to_pylist():
        texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
        for lo, hi in text_blocks(texts):
            yield lang, block_suffixes(texts[lo:hi])


def _spell(vocabulary: pa.Array, words: np.ndarray) -> pa.Array:
    """Phrases in text form, from word numbers by place in the phrase."""
    return pc.binary_join_element_wise(*[vocabulary.take(pa.array(w - 1)) for w in words], " ")


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words in all, as the empty phrase, and the common phrases of up to three words in each block."""
    names = ["lang", "phrase", "size", "n"]
    for batch in batches:
        for lang, (vocabulary, words, counts) in _by_language(batch):
            total = int(counts.sum())
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([""]), pa.array([0], pa.int32()), pa.array([total])], names)
            changed = np.zeros(words.shape[1], bool)
            changed[:1] = True
            for size in range(1, LONGEST):
                changed[1:] |= words[size - 1, 1:] != words[size - 1, :-1]
                heads = np.flatnonzero(changed)
                n = np.add.reduceat(counts, heads) if len(heads) else heads
                common = (n >= max(16, total >> 16)) & (words[size - 1, heads] > 0)
                phrases = _spell(vocabulary, words[:size, heads[common]])
                k = len(phrases)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * k, pa.string()), phrases, pa.array([size] * k, pa.int32()), pa.array(n[common])], names)


def _route(suffixes: Suffixes, common: list[tuple[str, ...]], tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """Task of each suffix, and how many leading words decide it."""
    vocabulary, words, _ = suffixes
    depth = np.ones(words.shape[1], np.uint8)
    pairs = words[0].astype(np.int64) << 32 | words[1]
    known = pc.index_in(pa.array([w for p in common for w in p], vocabulary.type), vocabulary).to_pylist()
    for phrase in sorted(common, key=len):
        own, known = known[: len(phrase)], known[len(phrase) :]
        if None in own:
            continue
        first, second, third = ([w + 1 for w in own] + [None, None])[:3]
        low = first << 32 | (second or 0)
        lo, hi = np.searchsorted(pairs, [low, low + 1 if second else (first + 1) << 32])
        if third:
            lo, hi = lo + np.searchsorted(words[2, lo:hi], [third, third + 1])
        depth[lo:hi] = len(phrase) + 1
    hashes = np.append(np.uint64(0), word_hashes(vocabulary)[0])
    task = np.zeros(len(depth), np.uint64)
    for k in range(LONGEST):
        task = np.where(depth > k, mix(task + hashes[words[k]]), task)
    return (task % np.uint64(tasks)).astype(np.int32), depth


_SENT = "lang string, task int, vocabulary array<string>, words binary, counts binary, depths binary"


def _send(common: dict[str, list[tuple[str, ...]]], tasks: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, suffixes in _by_language(batch):
                vocabulary, words, counts = suffixes
                task, depth = _route(suffixes, common.get(lang, []), tasks)
                order = np.argsort(task, kind="stable").astype(np.int32)
                found, cuts = np.unique(task[order], return_index=True)
                for t, own in zip(found, np.split(order, cuts[1:]), strict=True):
                    used, local = np.unique(np.append(0, words[:, own]), return_inverse=True)
                    row = [lang, int(t), vocabulary.take(pa.array(used[1:] - 1)).to_pylist()]
                    # Bytes of equal weight together compress best.
                    packed = [np.ascontiguousarray(x.astype(np.uint32).view(np.uint8).reshape(-1, 4).T).tobytes() for x in (local[1:], counts[own])]
                    row += [*packed, depth[own].tobytes()]
                    kinds = [pa.string(), pa.int32(), pa.list_(pa.string()), *[pa.binary()] * 3]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], k) for v, k in zip(row, kinds, strict=True)],
                        ["lang", "task", "vocabulary", "words", "counts", "depths"],
                    )

    return send


def sort_suffixes(words: np.ndarray, counts: np.ndarray, depths: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Phrases with at least ``least`` occurrences: pointer to a suffix that begins with it, words, count.

    Suffixes that the first ``d`` words sent here have depth ``d``. Shorter beginnings of
    theirs are counted only in part, and listed whatever their count.
    """
    found = []
    stack = [(np.arange(words.shape[1]), 0)]
    while stack:
        at, k = stack.pop()  # these suffixes share k words
        if not len(at) or (counts[at].sum() < least and depths[at].max() <= k + 1):
            continue
        keys = words[k, at]
        sample = np.sort(keys[:: len(keys) // 9 + 1])
        pivot = sample[len(sample) // 2]
        equal = at[keys == pivot]
        if len(equal) < len(at):
            stack += [(at[keys < pivot], k), (at[keys > pivot], k)]
        n = int(counts[equal].sum())
        if pivot and (n >= least or depths[equal[0]] > k + 1):
            found.append((int(equal[0]), k + 1, n))
            if k + 1 < LONGEST:
                stack.append((equal, k + 1))
    return found


def _count(least: int):
    def unpack(column: pa.ChunkedArray) -> list[np.ndarray]:
        planes = (np.frombuffer(b, np.uint8).reshape(4, -1).T for b in column.to_pylist())
        return [np.ascontiguousarray(p).view(np.uint32).ravel() for p in planes]

    def count(table: pa.Table) -> pa.Table:
        vocabulary = table.column("vocabulary").combine_chunks()
        sizes = pc.list_value_length(vocabulary).to_numpy()
        number = vocabulary.flatten().dictionary_encode()
        code = number.indices.to_numpy() + 1
        parts = []
        for local, end, size in zip(unpack(table.column("words")), np.cumsum(sizes), sizes, strict=True):
            parts.append(np.append(0, code[end - size : end])[local].reshape(LONGEST, -1))
        words = np.concatenate(parts, axis=1).astype(np.int32)
        counts = np.concatenate(unpack(table.column("counts"))).astype(np.int64)
        depths = np.frombuffer(b"".join(table.column("depths").to_pylist()), np.uint8)
        found = sort_suffixes(words, counts, depths, least)
        at, size, n = np.array(found, np.int64).reshape(-1, 3).T
        phrases = [_spell(number.dictionary, words[:k, at[size == k]]) for k in range(1, LONGEST + 1)]
        order = np.argsort(size, kind="stable")
        lang = pa.array([table.column("lang")[0].as_py()] * len(at), pa.string())
        return pa.table([lang, pa.concat_arrays(phrases), pa.array(size[order].astype(np.int32)), pa.array(n[order])], ["lang", "phrase", "size", "n"])

    return count


def count_phrases(docs: DataFrame, least: int = 30, task_suffixes: int = TASK_SUFFIXES) -> DataFrame:
    """Count all phrases of one to four words that occur at least ``least`` times in a language.

    Returns lang, phrase (its words joined by a space), size and n; the empty phrase of size
    0 counts all words. A-Z are lower-cased. Phrases don't cross ``. , ; : ! ?`` or line ends,
    and words end at spaces and tabs. Null languages are ``und``; null and empty texts have
    no words; repeated rows all count; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    kind = "lang string, phrase string, size int, n long"
    survey = materialize(texts.mapInArrow(_survey, kind).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")), "phrase_survey")
    totals = survey.filter("size = 0")
    tasks = max(1, -(-(totals.agg(F.sum("n")).first()[0] or 0) // task_suffixes))
    # At most six for each task, since no suffix begins with more than three of them.
    common: dict[str, list[tuple[str, ...]]] = {}
    for row in survey.filter((F.col("size") > 0) & (F.col("n") * 2 > task_suffixes)).collect():
        common.setdefault(row["lang"], []).append(tuple(row["phrase"].split(" ")))
    sent = texts.mapInArrow(_send(common, tasks), _SENT)
    counted = sent.groupBy("lang", "task").applyInArrow(_count(least), kind)
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).unionByName(totals)


def _part(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def find_collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words most often stand together.

    A phrase of two to four words with ``a`` occurrences is cut where that gives the lowest
    score, ``2,000,000 * a / (l + r)`` rounded down, ``l`` and ``r`` being the counts of
    the two sides. A phrase is left out if a longer one that contains it occurs at least
    ``covered_percent`` in a hundred times as often. Returns the ``top`` phrases by score, count and
    spelling: lang, rank, phrase, a, l, r, n (all words of the language) and score. Odd input
    counts as in ``count_phrases``.
    """
    counts = materialize(count_phrases(docs, least), "phrase_counts")
    words = F.split("phrase", " ")
    long = counts.filter("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    parts = counts.filter("size between 1 and 3").select("lang", "phrase", "n")
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (l + r)")
    scored = (
        cuts.withColumn("first", _part(F.col("words"), F.lit(1), F.col("k")))
        .withColumn("rest", _part(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")))
        .join(left, ["lang", "first"])
        .join(right, ["lang", "rest"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda size: F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: _part(F.col("words"), at, size)),
        )
    )
    covers = long.filter("size >= 3").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    kept = scored.join(covers, ["lang", "phrase"], "left").filter(
        F.col("cover").isNull() | (F.col("cover") * 100 < F.col("a") * covered_percent)
    )
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in ``documents``."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
