"""Phrase counts and collocations against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from paysentry.llm import phrases


def plain_counts(rows):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for size in range(1, min(4, len(words) - i) + 1):
                    counts[lang][" ".join(words[i : i + size])] += 1
    return counts, totals


def plain_collocations(rows, least=30, top=2000):
    out = []
    counts, totals = plain_counts(rows)
    for lang, found in counts.items():
        candidates = {p: n for p, n in found.items() if n >= least and " " in p}
        scored = []
        for phrase, a in candidates.items():
            words = phrase.split(" ")
            if any(f" {phrase} " in f" {q} " and q != phrase and 100 * n >= 80 * a for q, n in candidates.items()):
                continue
            sides = [(k, found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, x, y in sides)
            scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus():
    rng = np.random.default_rng(3)
    words = ["The", "of", "cat", "ünder", "a b", "x\x01", "|", "É", "new", "york", "10", "中文"]
    ends = [" ", "  ", "\t", ". ", ",", "\n", "\x0b", " ! "]
    rows = []
    for i in range(900):
        size = int(rng.integers(1, 40))
        picks = rng.choice(len(words), size, p=[0.3, 0.1, *[0.06] * 10])
        gaps = rng.choice(len(ends), size, p=[0.7, 0.05, 0.05, *[0.04] * 5])
        rows.append((["en", "de", None, ""][i % 4 if i % 3 else 0], "".join(words[p] + ends[g] for p, g in zip(picks, gaps, strict=True))))
    rows += [("en", "one line that many texts share, word for word")] * 50
    return rows + [("en", None), ("de", ""), (None, " .,"), ("fr", "only once"), ("en", "tail of the cat " * 20_000)]


def test_collocations_equal_plain_counting(spark, scratch):
    rows = corpus()
    spark.createDataFrame(rows, "lang string, text string").repartition(6).write.parquet(f"{scratch}/documents.parquet")
    found = phrases.collocations(spark, scratch)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found = sorted(map(tuple, found.collect()))
    assert found == plain_collocations(rows) and len(found) > 100


@pytest.mark.parametrize("task_suffixes", [300, 5_000])
def test_common_beginnings_spread_over_tasks(spark, task_suffixes):
    """Small tasks tell suffixes apart by all four words; the counts stay the same."""
    rows = corpus()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    found = {(r["lang"], r["phrase"]): r["n"] for r in phrases.count_phrases(docs, 30, task_suffixes).filter("size > 0").collect()}
    counts, _ = plain_counts(rows)
    assert found == {(lang, p): n for lang, c in counts.items() for p, n in c.items() if n >= 30}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, text string, phrase string")
    assert phrases.find_collocations(docs).collect() == []
