"""Find benchmark questions and answers inside corpus documents.

All windows of the normalised benchmark items go into one Aho-Corasick automaton.
Each document is normalised and scanned once; hits map back to its words and to
character offsets of its original text.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.text import FOLD_TABLE, folded_words

_SPAN = "array<struct<first_char:int,last_char:int>>"
_RESULT = f"n_words long, n_hit long, item_ids array<string>, spans {_SPAN}"
_FOLDED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def build_automaton(items: list[tuple[object, str | None]], width: int) -> ahocorasick.Automaton:
    """Automaton over every ``width``-word window of the items' texts.

    A shorter item is one window; an item without words has none. Each window
    holds its number of words and the items it comes from.
    """
    windows: dict[str, tuple[int, set]] = {}
    for item_id, text in items:
        words = folded_words(text or "")
        size = min(width, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            # Latin-1 keeps one character for each UTF-8 byte.
            window = f" {b' '.join(words[i : i + size]).decode('latin-1')} "
            windows.setdefault(window, (size, set()))[1].add(item_id)
    automaton = ahocorasick.Automaton()
    for window, found in windows.items():
        automaton.add_word(window, found)
    if windows:
        automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, int, list[str], list[dict]]:
    """Words, words inside windows, ids of found items, and hit character ranges of one text."""
    words = (text or "").encode().translate(FOLD_TABLE).split()
    if not words or not len(automaton):
        return len(words), 0, [], []
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line))
    if not found:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(spaces, [end for end, _ in found])
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, last - [size for _, (size, _) in found], 1)
    np.add.at(covered, last, -1)
    covered = np.cumsum(covered) > 0
    edges = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0)).reshape(-1, 2)
    places = [m.span() for m in _FOLDED_WORD.finditer(text)]
    spans = [{"first_char": places[a][0], "last_char": places[b - 1][1] - 1} for a, b in edges]
    ids = sorted({str(i) for _, (_, items) in found for i in items if i is not None})
    return len(words), int(covered.sum()), ids, spans


def _scanner(items: list[tuple[object, str | None]], width: int):
    built: list[ahocorasick.Automaton] = []  # filled once in each worker

    def scan(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(build_automaton(items, width))
        rows = [scan_text(t.as_py(), built[0]) for t in texts]
        n_words, n_hit, ids, spans = zip(*rows, strict=True) if rows else ((), (), (), ())
        span = pa.list_(pa.struct([("first_char", pa.int32()), ("last_char", pa.int32())]))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), span)
        arrays = [pa.array(x, k) for x, k in zip((n_words, n_hit, ids, spans), kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, ["n_words", "n_hit", "item_ids", "spans"])

    return F.arrow_udf(scan, _RESULT).asNondeterministic()


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, width: int = 13, max_item_chars: int = 20_000_000
) -> DataFrame:
    """Add column ``found`` to ``docs``: what each text shares with the benchmark items.

    ``found`` holds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``item_ids`` (as sorted strings) and ``spans`` (character ranges of the original
    text, both ends included). All other columns stay; a ``found`` of the input is
    replaced. ``items`` needs ``item_id`` and ``text``.

    A null or empty text has no words and no hits. Items with a null text have no
    windows; items with a null id count as hits but are not listed. Without items
    nothing is found.

    The items are a stated query set that every worker holds in memory. More than
    ``max_item_chars`` characters raise an error: scan such a set in several calls.
    """
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > max_item_chars:
        raise ValueError(f"the items hold {size} characters; at most {max_item_chars} fit one automaton")
    rows = [tuple(r) for r in items.select("item_id", "text").filter("text is not null").collect()]
    return docs.withColumn("found", _scanner(rows, width)(F.col("text")))


def is_contaminated(found: str = "found"):
    """True when hits make up at least one twentieth of a text's words."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words shared with benchmark items, the items, and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_text(docs, items).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without those that repeat benchmark text; columns stay as they are."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    row = docs.select(F.struct("*").alias("row"), F.col("text"))
    return find_benchmark_text(row, items).filter(~is_contaminated()).select("row.*")
