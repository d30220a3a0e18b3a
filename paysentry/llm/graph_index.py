"""Nearest neighbours by cosine, with one navigable small-world graph per shard.

Vectors are dealt over shards by hash. Each shard gets a hierarchy of graphs: all
nodes on the ground level, ever fewer above, each tied to near nodes in different
directions. A shard is stored as one row of flat arrays. A search enters at the top,
walks to the nearest node of each level and widens on the ground; the results of all
shards are merged.

Equal vectors are one node, so thousands of copies neither crowd a graph nor hide
other neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysentry.session import shared_dir

_INDEX = "dims int, shard int, n_nodes int, vectors binary, owners binary, ids binary, level_sizes array<int>, neighbours binary"
_FOUND = "query_id long, vec_id long, score double"
_BLOCK = 1024


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``dims`` of rows with a direction.

    Null and zero vectors go, and those that hold a null or non-finite component.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0))
        .withColumn("dims", F.size("vector"))
    )


def link_level(vectors: np.ndarray, members: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``2 * degree`` neighbours for each member among the members, -1 where there are fewer.

    A node keeps a near one only if no neighbour kept before is nearer to it; that
    ties the node to different directions. Links also lead back.
    """
    own = vectors[members]
    width = min(3 * degree, len(members) - 1)
    table = np.full((len(members), 2 * degree), -1, np.int32)
    if width < 1:
        return table
    sources, targets, values = [], [], []
    for lo in range(0, len(members), _BLOCK // 2):
        like = own[lo : lo + _BLOCK // 2] @ own.T
        rows = np.arange(len(like))
        like[rows, rows + lo] = -np.inf
        near = np.argpartition(-like, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(like, near, 1), axis=1, kind="stable"), 1)
        value = np.take_along_axis(like, near, 1)
        between = own[near] @ own[near].transpose(0, 2, 1)
        kept = np.zeros(near.shape, bool)
        for j in range(width):
            hidden = (kept & (between[:, j] > value[:, j, None])).any(axis=1)
            kept[:, j] = ~hidden & (kept.sum(axis=1) < degree)
        row, column = np.nonzero(kept)
        sources.append(row + lo)
        targets.append(near[row, column])
        values.append(value[row, column])
    source, target, value = map(np.concatenate, (sources, targets, values))
    back = np.concatenate([np.zeros(len(source), int), np.ones(len(source), int)])
    ends, starts = np.concatenate([target, source]), np.concatenate([source, target])
    order = np.lexsort((-np.concatenate([value, value]), back, starts))
    starts, ends = starts[order], ends[order]
    rank = np.arange(len(starts)) - np.searchsorted(starts, starts)
    fits = rank < 2 * degree
    table[starts[fits], rank[fits]] = members[ends[fits]]
    return table


def build_graph(vectors: np.ndarray, degree: int = 16) -> tuple[list[int], list[np.ndarray]]:
    """Level sizes and neighbour tables, ground level first. Level ``l`` holds the first nodes."""
    sizes, tables = [len(vectors)], []
    while sizes[-1] > 2 * degree:
        sizes.append(sizes[-1] // degree)
    for size in sizes:
        tables.append(link_level(vectors, np.arange(size), degree))
    return sizes, tables


def search_graph(vectors: np.ndarray, tables: list[np.ndarray], queries: np.ndarray, k: int, beam: int) -> np.ndarray:
    """The ``k`` nearest nodes found for each query, -1 where there are fewer."""
    rows = np.arange(len(queries))
    at = np.zeros(len(queries), np.int64)
    best = queries @ vectors[0]
    for table in reversed(tables[1:]):
        while True:
            near = table[at]
            like = np.where(near >= 0, np.einsum("qd,qnd->qn", queries, vectors[near]), -np.inf)
            step = like.argmax(axis=1)
            better = like[rows, step] > best
            if not better.any():
                break
            at = np.where(better, near[rows, step], at)
            best = np.maximum(best, like[rows, step])
    width = min(beam, len(vectors))
    nodes = np.full((len(queries), width), -1, np.int64)
    likes = np.full((len(queries), width), -np.inf, np.float32)
    nodes[:, 0], likes[:, 0] = at, best
    opened = np.zeros((len(queries), width), bool)
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[rows, at] = True
    while True:
        waiting = np.where(opened | (nodes < 0), -np.inf, likes)
        pick = waiting.argmax(axis=1)
        active = np.flatnonzero(waiting[rows, pick] > -np.inf)
        if not len(active):
            return nodes[:, :k]
        pick = pick[active]
        opened[active, pick] = True
        near = tables[0][nodes[active, pick]].astype(np.int64)
        fresh = (near >= 0) & ~seen[active[:, None], near]
        seen[active[:, None], np.where(fresh, near, nodes[active, 0][:, None])] = True
        like = np.where(fresh, np.einsum("qd,qnd->qn", queries[active], vectors[near]), -np.inf)
        # A node may be listed twice, as a link and as a way back.
        near_sorted = np.argsort(near, axis=1, kind="stable")
        ranked = np.take_along_axis(near, near_sorted, 1)
        again = np.zeros(near.shape, bool)
        np.put_along_axis(again, near_sorted[:, 1:], ranked[:, 1:] == ranked[:, :-1], 1)
        like[again] = -np.inf
        all_nodes = np.concatenate([nodes[active], np.where(like > -np.inf, near, -1)], axis=1)
        all_likes = np.concatenate([likes[active], like], axis=1)
        all_opened = np.concatenate([opened[active], np.zeros(near.shape, bool)], axis=1)
        order = np.argsort(-all_likes, axis=1, kind="stable")[:, :width]
        nodes[active] = np.take_along_axis(all_nodes, order, 1)
        likes[active] = np.take_along_axis(all_likes, order, 1)
        opened[active] = np.take_along_axis(all_opened, order, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps tiny and huge vectors in range.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.asarray(x.values) for x in column])


def _index_shard(degree: int):
    def index(table: pa.Table) -> pa.Table:
        vectors = _matrix(table.column("vector"))
        order = np.random.default_rng(0).permutation(np.lexsort(vectors.T[:4]))
        vectors = vectors[order]
        ids = [table.column("ids")[int(i)].as_py() for i in order]
        sizes, tables = build_graph(_unit(vectors), degree)
        row = {
            "dims": table.column("dims")[0].as_py(),
            "shard": table.column("shard")[0].as_py(),
            "n_nodes": len(vectors),
            "vectors": vectors.tobytes(),
            "owners": np.repeat(np.arange(len(ids)), [len(x) for x in ids]).astype(np.int32).tobytes(),
            "ids": np.concatenate(ids).astype(np.int64).tobytes(),
            "level_sizes": sizes,
            "neighbours": b"".join(t.tobytes() for t in tables),
        }
        kinds = pa.schema([("dims", pa.int32()), ("shard", pa.int32()), ("n_nodes", pa.int32()), ("vectors", pa.binary()), ("owners", pa.binary()), ("ids", pa.binary()), ("level_sizes", pa.list_(pa.int32())), ("neighbours", pa.binary())])
        return pa.Table.from_pylist([row], kinds)

    return index


def build_index(vectors: DataFrame, k: int, shard_size: int = 4096, degree: int = 16) -> DataFrame:
    """One row of flat arrays per shard, over all ``vectors`` (from ``usable_vectors``).

    Shards hold about ``shard_size`` different vectors of one length. Of equal vectors a
    node names the ``k + 1`` smallest ids: no search for ``k`` neighbours can return more.
    """
    shards = max(1, -(-vectors.count() // shard_size))
    copies = Window.partitionBy("dims", "vector").orderBy("vec_id")
    return (
        vectors.withColumn("copy", F.row_number().over(copies))
        .filter(F.col("copy") <= k + 1)
        .groupBy("dims", "vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
        .groupBy("dims", "shard")
        .applyInArrow(_index_shard(degree), _INDEX)
    )


def _search_shard(k: int, beam: int, degree: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                cell = lambda name, row=row: batch.column(name)[row].as_py()
                vectors = np.frombuffer(cell("vectors"), np.float64).reshape(cell("n_nodes"), -1)
                flat, tables = np.frombuffer(cell("neighbours"), np.int32).reshape(-1, 2 * degree), []
                for size in cell("level_sizes"):
                    tables.append(flat[:size])
                    flat = flat[size:]
                queries, query_ids = np.array(cell("queries")), np.array(cell("query_ids"))
                near = search_graph(_unit(vectors), tables, _unit(queries), k + 1, max(beam, k + 1))
                owners, ids = np.frombuffer(cell("owners"), np.int32), np.frombuffer(cell("ids"), np.int64)
                first = np.searchsorted(owners, np.arange(len(vectors) + 1))
                query, column = np.nonzero(near >= 0)
                node = near[query, column]
                dot = (queries[query] * vectors[node]).sum(axis=1)
                score = dot / (np.linalg.norm(queries, axis=1)[query] * np.linalg.norm(vectors, axis=1)[node])
                copies = np.diff(first)[node]
                pair = np.repeat(np.arange(len(node)), copies)
                place = np.arange(len(pair)) - np.repeat(np.cumsum(copies) - copies, copies)
                found = ids[first[node[pair]] + place]
                asked = query_ids[query[pair]]
                other = found != asked
                yield pa.RecordBatch.from_arrays([pa.array(asked[other]), pa.array(found[other]), pa.array(score[pair][other])], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(index: DataFrame, queries: DataFrame, k: int, beam: int = 96, degree: int = 16) -> DataFrame:
    """The ``k`` nearest vectors found in ``index`` for each of the ``queries``, without the query itself.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the cosine of the
    original vectors in double precision, largest first, ties to the smaller ``vec_id``.
    Only vectors of the query's length are compared. Queries travel in blocks of
    1,024, once to each shard.
    """
    shards = index.select("dims", "shard")
    blocks = (
        queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-queries.count() // _BLOCK)))))
        .groupBy("dims", "block")
        .agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("queries"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        index.join(blocks.join(shards, "dims"), ["dims", "shard"])
        .mapInArrow(_search_shard(k, beam, degree), _FOUND)
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    shared_dir(spark)
    index = build_index(vectors, k=5).checkpoint()
    return nearest_neighbours(index, vectors.filter(F.col("vec_id") % 50 == 0), k=5)
