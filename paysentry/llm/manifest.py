"""A Merkle manifest of a dataset, and proofs that single rows belong to it.

Each group of rows has a binary hash tree over its rows in key order, and the groups' roots
have one of their own. Trees grow upwards in blocks of ``2**BLOCK_LEVELS`` nodes, so
no task sees more of a tree than a block, however large the group.

Rows are proved block by block, as an octopus multiproof: a block's task works out the
least set of nodes that its rows lack, fetches these once from the stored tree, derives
all nodes above its rows that they share, and reads every row's own proof off them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paysentry.session import materialize

BLOCK_LEVELS = 12

_NODES = "tree string, size long, level int, place long, hash string"
_MISSING = "tree string, block long, level int, place long"
_STEPS = "array<struct<sibling:string,on_left:boolean>>"


def hashed(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_hash(*columns: str | Column) -> Column:
    """Hash of a row: each value with its length in bytes, ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return hashed(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _pair_hash(left: str, right: str = "") -> str:
    return sha256((left + right).encode()).hexdigest()


def nodes_on_level(size: int, level: int) -> int:
    """Nodes that a tree over ``size`` rows has on a level; rows are level 0."""
    return -(-size >> level)


def missing_nodes(places: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes that a proof of all rows at ``places`` needs and cannot derive."""
    level, at = 0, np.unique(places)
    while nodes_on_level(size, level) > 1:
        beside = at ^ 1
        yield level, beside[~np.isin(beside, at) & (beside < nodes_on_level(size, level))]
        level, at = level + 1, np.unique(at >> 1)


def _place_rows(rows: DataFrame) -> DataFrame:
    """Add each row's ``place`` in its tree, and the tree's ``size``, by ``key`` and ``hash``.

    Spark sorts by ranges, so that one large tree is spread over many tasks; only the number
    of rows per task and tree is added up.
    """
    order = ["tree", "key", "hash"]
    ranked = materialize(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_rank", F.monotonically_increasing_id()),
        "manifest_rows",
    ).withColumn("_part", F.shiftright("_rank", 33))
    tree = Window.partitionBy("tree")
    parts = ranked.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_rank").alias("_first"))
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    placed = ranked.join(parts, ["tree", "_part"])
    return placed.withColumn("place", F.col("_rank") + F.col("_shift")).drop("_part", "_rank", "_shift")


def _raise_block(table: pa.Table, levels: int) -> pa.Table:
    """All nodes above a block's nodes, up to the block's own root or the tree's."""
    tree, size, level = (table.column(c)[0].as_py() for c in ("tree", "size", "level"))
    first, top = min(table.column("place").to_pylist()), level + levels
    nodes = [h for _, h in sorted(zip(table.column("place").to_pylist(), table.column("hash").to_pylist(), strict=True))]
    found = []
    while level < top and nodes_on_level(size, level) > 1:
        nodes = [_pair_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        level, first = level + 1, first >> 1
        found += [(tree, size, level, first + i, h) for i, h in enumerate(nodes)]
    names = ["tree", "size", "level", "place", "hash"]
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
    columns = zip(*found, strict=True) if found else [[]] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def grow_trees(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Store the hash trees over ``rows``, one for each value of ``tree``.

    ``rows`` has the columns tree (text, not null), key and hash. Rows ascend by key, null
    first, equal keys by hash. Every two consecutive nodes become the hash of both, a last
    single one the hash of itself, until one is left. Returns the nodes: tree, ``size``
    (rows of the tree), ``level`` (0 for rows), ``place`` (from 0) and hash; level 0 keeps
    the input's other columns, null above. Without rows there are no nodes.
    """

    def grow(block: pa.Table) -> pa.Table:
        return _raise_block(block, block_levels)

    placed = materialize(_place_rows(rows).withColumn("level", F.lit(0)), "manifest_leaves")
    largest = placed.agg(F.max("size")).first()[0] or 0
    nodes = tops = placed
    for level in range(0, max(largest - 1, 0).bit_length(), block_levels):
        unfinished = tops.filter((F.col("level") == level) & (F.col("size") > F.lit(2) ** level))
        block = F.shiftright("place", block_levels)
        plain = unfinished.select("tree", "size", "level", "place", "hash")
        tops = materialize(plain.groupBy("tree", block).applyInArrow(grow, _NODES), "manifest_nodes")
        nodes = nodes.unionByName(tops, allowMissingColumns=True)
    return nodes


def tree_roots(nodes: DataFrame) -> DataFrame:
    """The root hash of each tree: tree, root."""
    return nodes.filter(F.col("size") <= F.lit(2) ** F.col("level")).filter("place = 0").groupBy("tree").agg(
        F.min_by("hash", "level").alias("root")
    )


def _list_missing(table: pa.Table) -> pa.Table:
    places = table.column("place").to_numpy()
    found = list(missing_nodes(places, table.column("size")[0].as_py()))
    levels = np.repeat([level for level, _ in found], [len(p) for _, p in found]).astype(np.int32)
    missing = np.concatenate([np.zeros(0, np.int64), *(p for _, p in found)])
    own = [pa.array([table.column(c)[0].as_py()] * len(missing), kind) for c, kind in (("tree", pa.string()), ("block", pa.int64()))]
    return pa.table([*own, pa.array(levels), pa.array(missing)], ["tree", "block", "level", "place"])


def _expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every row's own proof, from the block's rows and the nodes fetched for all of them."""
    places = rows.column("place").to_pylist()
    nodes = {(0, p): h for p, h in zip(places, rows.column("hash").to_pylist(), strict=True)}
    nodes |= {(k, p): h for k, p, h in zip(*(fetched.column(c).to_pylist() for c in ("level", "place", "hash")), strict=True)}
    size = rows.column("size")[0].as_py() if len(places) else 0
    level, at, steps = 0, sorted(set(places)), []
    while nodes_on_level(size, level) > 1:
        steps.append({p: {"sibling": nodes.get((level, p ^ 1)), "on_left": bool(p & 1)} for p in at})
        for p in {p & ~1 for p in at}:
            nodes[level + 1, p >> 1] = _pair_hash(nodes[level, p], nodes.get((level, p + 1), ""))
        level, at = level + 1, sorted({p >> 1 for p in at})
    proofs = [[step[p >> k] for k, step in enumerate(steps)] for p in places]
    kind = pa.list_(pa.struct([("sibling", pa.string()), ("on_left", pa.bool_())]))
    return rows.append_column("proof", pa.array(proofs, kind))


def prove(wanted: DataFrame, nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add the ``proof`` of each wanted row.

    ``wanted`` holds rows of level 0 of ``nodes``, all or any of them. A proof has one step
    a level: the sibling's hash, null where the node stands alone, and whether it is on the left.
    """
    rows = wanted.withColumn("block", F.shiftright("place", block_levels))
    missing = rows.select("tree", "size", "place", "block").groupBy("tree", "block").applyInArrow(_list_missing, _MISSING)
    fetched = missing.join(nodes.select("tree", "level", "place", "hash"), ["tree", "level", "place"])
    schema = StructType([*rows.schema.fields, StructField("proof", StructType.fromDDL(f"steps {_STEPS}")["steps"].dataType)])
    return rows.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(_expand, schema).drop("block")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a row's hash and its proof."""

    def climb(node: Column, step: Column) -> Column:
        beside = F.coalesce(step["sibling"], F.lit(""))
        return F.when(step["on_left"], hashed(beside, node)).otherwise(hashed(node, beside))

    return F.aggregate(proof, leaf, climb)


def prove_dataset(docs: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every row of ``docs``, whose hash is in column ``leaf``.

    ``subroot`` is the root of the row's group, ``root`` that of the whole dataset: the tree
    over the groups' roots in the order of their names, null first. ``proof`` leads from leaf to root.
    Repeated rows each have a leaf; null keys come first; an empty table stays empty. All
    columns are stored once, so give only those wanted. Those of the added names are replaced.
    """
    name = F.col(group).cast("string")
    kept = [c for c in docs.columns if c not in (leaf, "subroot", "root", "proof")]
    rows = docs.select(
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
        F.col(key).alias("key"),
        F.col(leaf).alias("hash"),
        F.struct(*kept).alias("row"),
    )
    nodes = grow_trees(rows)
    groups = tree_roots(nodes).select(F.lit("groups").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("hash"))
    upper = grow_trees(groups)
    above = prove(upper.filter("level = 0").drop("row"), upper).join(tree_roots(upper), "tree")
    above = above.select(F.col("key").alias("tree"), F.col("hash").alias("subroot"), "root", F.col("proof").alias("above"))
    # By block, so that a large group's rows spread over many tasks.
    leaves = nodes.filter("level = 0").withColumn("block", F.shiftright("place", BLOCK_LEVELS))
    blocks = leaves.select("tree", "block").distinct().join(above, "tree")
    found = prove(leaves.join(blocks, ["tree", "block"]), nodes)
    return found.select("row.*", F.col("hash").alias(leaf), "subroot", "root", F.concat("proof", "above").alias("proof"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document against the manifest; a seventh of them claim one character too many."""

    def leaf(n_chars: Column) -> Column:
        return row_hash("doc_id", "source", "lang", n_chars, "text")

    n_chars = F.col("n_chars").cast("long")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang", leaf(n_chars).alias("leaf"), F.when(altered, leaf(n_chars + 1)).alias("claimed")
    )
    return prove_dataset(docs, "lang", "doc_id", "leaf").select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join("proof.sibling", ""), 256).alias("proof_sha256"),
        fold(F.coalesce("claimed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
