"""Link documents whose word n-grams overlap, by Jaccard similarity.

A document is the set of its ``width``-word shingles. Documents with equal sets count
as one from the start.

*Bringing candidates together.* Shingles are hashed into so many groups that two
linked documents must agree on whole groups. Each document sends the hashes of its
largest groups; documents that share one meet in a cluster. Sharing a passage is not
enough for that: nothing else may fall into the group.

*Joining a cluster.* The numbers of shingles by group make each document a point. The
points go into an R-tree whose boxes keep the largest counts; the sum of coordinate
minima bounds the overlap, and only pairs that pass it compare their sets. Pairs that
links already connect are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.llm.components import connected_components
from paysentry.llm.text import WORD_PATTERN, mix, range_hashes, text_blocks, word_hashes

#: A pair links when its shared shingles are at least 85 of every 100 in either.
PERCENT = 85

#: Sizes from one bound to the next share their number of groups.
_BAND = 1.5

_COORDINATES = 32
_FANOUT = 32


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    for lo, hi in text_blocks(column):
        words, bounds = word_hashes(column[lo:hi], lower=True)
        for a, b in zip(bounds.tolist(), bounds[1:].tolist(), strict=False):
            size = min(width, b - a)
            starts = np.arange(b - a - size + 1 if size else 0)
            yield np.unique(range_hashes(words[a:b], starts, starts + size)) if size else np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """Hash of a whole set as a signed 64-bit number."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def most_different(size: int, percent: int) -> int:
    """How many shingles at most stand in only one of a set of ``size`` and a linked one."""
    return (100 - percent) * size // percent


def group_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes of whole shingle groups, one of which every linked document shares.

    With at most ``d`` differing shingles, all but ``d`` groups agree. So the ``d + 1``
    first groups of two linked documents, in an order common to all, have one in common.
    Large groups come first, for they are rarely alike by chance. An empty group says
    nothing about a text, so it is sent with each of the ``d + 1`` smallest shingles,
    of which linked documents share one as well.
    """
    n = len(shingles)
    keep = most_different(n, percent) + 1
    band = int(np.log(n) / np.log(_BAND))
    band += (_BAND ** (band + 1) <= n) - (_BAND**band > n)
    bands = [band] if n * 100 < percent * _BAND ** (band + 1) else [band, band + 1]
    contents = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
    keys = []
    for band in bands:
        groups = most_different(int(_BAND ** (band + 1)) + 1, percent) * 5 // 4 + 1
        group = ((shingles >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
        cuts = np.searchsorted(group, np.arange(groups + 1, dtype=np.uint64))
        place = np.arange(groups, dtype=np.uint64) + np.uint64(band << 40)
        tokens = mix(contents[cuts[1:]] - contents[cuts[:-1]] + mix(place))
        sizes = np.diff(cuts)
        first = np.lexsort((tokens, -sizes))[:keep]
        filled, empty = first[sizes[first] > 0], first[sizes[first] == 0]
        keys += [tokens[filled], mix(tokens[empty][:, None] + mix(shingles[:keep])).ravel()]
    return np.concatenate(keys).view(np.int64)


def _describe(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_id(s) if len(s) else None) for s in shingle_sets(batch.column("text"), width)]
            sizes, ids = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())], ["doc_id", "n_shingles", "set_id"])

    return describe


def _keyed_sets(width: int, percent: int):
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, seen = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], set()
            for shingles in shingle_sets(batch.column("text"), width):
                if len(shingles) and (own := set_id(shingles)) not in seen:
                    seen.add(own)
                    keys.append(group_keys(shingles, percent))
                    owners.append(np.full(len(keys[-1]), own))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(owners))], ["key", "set_id"])

    return keyed


class CountTree:
    """R-tree over group counts, packed from the bottom; boxes keep upper corners and smallest sizes."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.levels = [(counts, sizes)]
        while len(self.levels[-1][0]) > _FANOUT:
            corners, smallest = self.levels[-1]
            heads = np.arange(0, len(corners), _FANOUT)
            self.levels.append((np.maximum.reduceat(corners, heads), np.minimum.reduceat(smallest, heads)))

    def search(self, counts: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points whose bound allows a link with the given one."""
        found = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[depth]
            most = np.minimum(corners[found], counts).sum(axis=1)
            found = found[(100 + percent) * most >= percent * (size + smallest[found])]
            if depth:
                found = (found[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return found


def linked_sets(sets: list[np.ndarray], percent: int = PERCENT, side: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first set that links connect it with.

    With ``side``, only pairs of different sides are compared.
    """
    if not sets:
        return np.zeros(0, np.int64)
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    counts = np.stack([np.bincount((sets[i] & np.uint64(_COORDINATES - 1)).astype(int), minlength=_COORDINATES) for i in order]).astype(np.int32)
    tree = CountTree(counts, sizes[order])
    root = np.arange(len(sets))
    for place, i in enumerate(order):
        near = tree.search(counts[place], int(sizes[i]), percent)
        near = order[near[near < place]]
        if side is not None:
            near = near[side[near] != side[i]]
        while len(near := near[root[near] != root[i]]):
            other, near = near[-1], near[:-1]
            both = len(np.intersect1d(sets[i], sets[other], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[other] - both):
                first, second = sorted((root[i], root[other]))
                root[root == second] = first
    return root


def _join_cluster(width: int, percent: int):
    def join(table: pa.Table) -> pa.Table:
        wanted, block = table.column("set_id").to_numpy(), table.column("block").to_numpy()
        texts = chain.from_iterable(shingle_sets(chunk, width) for chunk in table.column("text").chunks)
        # A repeated doc_id may bring along texts of other sets.
        own = [(i, shingles) for i, shingles in enumerate(texts) if set_id(shingles) == wanted[i]]
        kept = np.array([i for i, _ in own], np.int64)
        ids, block = wanted[kept], block[kept]
        across = table.column("left")[0].as_py() != table.column("right")[0].as_py()
        root = linked_sets([shingles for _, shingles in own], percent, block if across else None)
        linked = root != np.arange(len(root))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    return join


def link_similar(docs: DataFrame, width: int = 4, percent: int = PERCENT, block_shingles: int = 4_000_000) -> DataFrame:
    """Groups of documents that links connect, from ``doc_id`` and ``text``.

    Words are split at white space, A-Z in lower case. Two documents link when they
    share at least ``percent`` of every 100 shingles that occur in either; no link is
    missed. Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links reach.

    Texts without words link with nothing and stand alone; so do rows with a null
    ``doc_id``, whose ``component_id`` is null. Repeated rows fall into one group. Other
    columns are ignored. A cluster with more than ``block_shingles`` shingles is joined
    block by block in separate tasks.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.mapInArrow(_describe(width), "doc_id long, n_shingles long, set_id long").checkpoint()
    sets = (
        described.filter("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    )
    same_key = Window.partitionBy("key")
    meetings = (
        texts.filter("doc_id is not null")
        .mapInArrow(_keyed_sets(width, percent), "key long, set_id long")
        .withColumn("first", F.min("set_id").over(same_key))
        .filter("first < set_id")
        .select(F.col("set_id").alias("a"), F.col("first").alias("b"))
        .distinct()
    )
    clusters = connected_components(meetings).select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    members = clusters.join(sets, "set_id").checkpoint()
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
        .select("cluster", "set_id", "doc_id", "block", other)
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})
        .drop("other")
    )
    links = (
        tasks.join(texts, "doc_id")
        .select("cluster", "left", "right", "block", "set_id", "text")
        .groupBy("cluster", "left", "right")
        .applyInArrow(_join_cluster(width, percent), "a long, b long")
    )
    linked = connected_components(links).withColumnRenamed("node", "set_id")
    roots = sets.join(linked, "set_id", "left").select("set_id", "doc_id", F.coalesce("root", "set_id").alias("root"))
    smallest = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (
        described.join(roots.join(smallest, "root").select("set_id", "component_id"), "set_id", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of shingles and the group of near copies it belongs to."""
    return link_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of near copies, chosen by a hash; columns stay as they are.

    Near copies share at least 80 of every 100 five-word shingles that occur in either.
    Rows are told apart by id and text together: of repeated rows one stays, and a text
    that shares its id with a copy is kept. Texts without words all stay.
    """
    row = F.struct(*docs.columns).alias("row")
    has_words = F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    tagged = docs.filter(has_words).select(row, F.xxhash64("doc_id", "text").alias("tag"))
    copies = link_similar(tagged.select(F.col("tag").alias("doc_id"), "row.text"), width=5, percent=80)
    dropped = copies.filter("doc_id <> component_id").select(F.col("doc_id").alias("tag")).distinct()
    same = Window.partitionBy("tag").orderBy(F.xxhash64("row"))
    kept = tagged.withColumn("place", F.row_number().over(same)).filter("place = 1").join(dropped, "tag", "left_anti")
    return kept.select("row").union(docs.filter(~has_words).select(row)).select("row.*")
