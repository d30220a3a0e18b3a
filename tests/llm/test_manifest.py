"""Merkle manifests against a plain recomputation of the trees."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(row):
    texts = [None if v is None else str(v) for v in row]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def plain_tree(leaves):
    """The root, and the siblings of every leaf from the bottom up as (hash, on the left)."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, i in enumerate(at):
            if i ^ 1 < len(level):
                paths[leaf].append((level[i ^ 1], bool(i & 1)))
            else:
                paths[leaf].append(("", False))
        level = [digest(*level[i : i + 2]) for i in range(0, len(level), 2)]
        at = [i // 2 for i in at]
    return level[0], paths


def plain_proofs(rows):
    """Expected result rows for documents with different ids."""
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: plain_tree([row_digest(r) for r in groups[n]]) for n in names}
    root, upper = plain_tree([trees[n][0] for n in names])
    out = []
    for name, above in zip(names, upper, strict=True):
        subroot, paths = trees[name]
        for row, path in zip(groups[name], paths, strict=True):
            leaf = row_digest(row)
            folded = leaf
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                folded = row_digest((*row[:3], row[3] + 1, row[4]))
            for sibling, on_left in path + above:
                folded = digest(sibling, folded) if on_left else digest(folded, sibling)
            proof = digest(*[s for s, _ in path + above])
            out.append((row[0], leaf, subroot, root, proof, folded, folded == root))
    return sorted(out)


def documents():
    rng = np.random.default_rng(5)
    texts = ["", None, "ü" * 5000, "same text", "a:b-", "x" * 200_000]
    langs = ["en"] * 60 + ["de"] * 12 + [None] * 5 + ["", "é", "zz"]
    return [
        (int(i) * 3 - 40, None if i % 11 == 0 else f"s{i % 4}", lang, None if i % 13 == 0 else int(rng.integers(9)), texts[i % 6])
        for i, lang in enumerate(langs)
    ]


def test_proofs_equal_plain_trees(spark, scratch):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = manifest.document_proofs(spark, scratch)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == plain_proofs(rows)


def test_repeated_rows_and_an_empty_table(spark, scratch):
    rows = [(1, "a", "en", 1, "t")] * 3 + [(None, None, None, None, None)] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/full/documents.parquet")
    found = manifest.document_proofs(spark, f"{scratch}/full").collect()
    assert len(found) == 5 and len({r["root"] for r in found}) == 1
    assert all(r["verified"] for r in found if r["doc_id"] is None)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/documents.parquet")
    assert manifest.document_proofs(spark, f"{scratch}/none").collect() == []


@pytest.mark.parametrize("block_levels", [2, 12])
def test_some_rows_are_proved_by_the_least_set_of_nodes(spark, block_levels):
    needed = {level: places.tolist() for level, places in manifest.missing_nodes(np.array([2, 3, 6]), 9)}
    assert needed == {0: [7], 1: [0, 2], 2: [], 3: [1]}
    rows = spark.range(300).select(F.lit("t").alias("tree"), F.col("id").alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    nodes = manifest.grow_trees(rows, block_levels)
    root = manifest.tree_roots(nodes).first()["root"]
    assert root == plain_tree([sha256(str(i).encode()).hexdigest() for i in range(300)])[0]
    some = manifest.prove(nodes.filter("level = 0 and key % 37 = 5"), nodes, block_levels)
    folded = some.select(manifest.fold(F.col("hash"), F.col("proof")).alias("root")).collect()
    assert len(folded) == 8 and {r["root"] for r in folded} == {root}
