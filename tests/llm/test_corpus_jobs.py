"""Whole jobs over the small test tables, against plain Python versions of their results."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from paysentry.llm.decontaminate import benchmark_contamination
from paysentry.llm.licences import BASE_NOTICES, licence_notices
from paysentry.llm.mixture import source_mixture
from paysentry.llm.overlap_join import similar_documents

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def folded(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase]


def test_licence_notices(spark, folder, texts):
    rows = licence_notices(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.n_base for r in rows)
    for r in rows:
        words = folded(texts[r.doc_id])
        found = {label: places(words, phrase.split()) for phrase, label in BASE_NOTICES.items()}
        starts = [s for own in found.values() for s in own]
        labels = sorted(label for label, own in found.items() if own)
        expected = (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_benchmark_contamination(spark, folder, texts):
    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = folded(item.text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    rows = benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        words, hit, items = folded(texts[r.doc_id]), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= own
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected = (len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words))
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == expected


def test_source_mixture(spark, folder, texts):
    rows = source_mixture(spark, folder).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    source_of = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    total, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        total[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.taken
        target[source_of[r.doc_id]] = r.target
        assert r.taken <= 2 * r.size
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, expected = 1.5 * sum(total.values()), set(names), {}
    while full := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 2 * total[s]}:
        expected |= {s: 2.0 * total[s] for s in full}
        left, free = left - sum(expected[s] for s in full), free - full
    expected |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    longest = max(sizes.values())
    for s in names:
        assert target[s] == pytest.approx(expected[s]) and abs(taken[s] - target[s]) <= longest + 1
