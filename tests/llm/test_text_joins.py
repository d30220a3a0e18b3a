"""Repeated passages, benchmark text and similar documents against brute force on small rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from paysentry.llm.components import connected_components
from paysentry.llm.decontaminate import drop_contaminated, find_benchmark_text, is_contaminated
from paysentry.llm.overlap_join import group_keys, keep_one_of_each, link_similar, linked_sets, shingle_sets
from paysentry.llm.repeats import remove_repeated_passages

COLUMNS = "doc_id long, text string, lang string, n_words long, kept_text string"


def made_up_rows(seed=3):
    """Invented texts: passages shared by several documents, near copies, odd and repeated rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    passage = text(45)
    rows = [(i, text(20) + (passage if i % 4 == 0 else []) + text(rng.randrange(90))) for i in range(40)]
    for i in range(40, 60):  # near copies of an earlier text
        copy = list(rows[i % 7][1])
        copy[rng.randrange(len(copy))] = "changed"
        rows.append((i, copy))
    out = [(i, " ".join(w).replace("w1 ", "W1\n\t"), "en", -1, "x") for i, w in rows]
    return [*out, out[3], (70, None, None, None, None), (71, "", "en", 0, ""), (72, " \n ", "en", 0, ""), (None, out[5][1], None, 1, None), (73, "a b", "en", 2, ""), (74, "A b", "en", 2, "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), COLUMNS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(docs):
    width = 12
    texts = [words_of(r[1]) for r in made_up_rows()]
    windows = Counter(tuple(w[i : i + width]) for w in texts for i in range(len(w) - width + 1))
    expected = Counter()
    for row, words in zip(made_up_rows(), texts, strict=True):
        gone = {i + j for i in range(len(words) - width + 1) if windows[tuple(words[i : i + width])] > 1 for j in range(width)}
        expected[row[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    result = remove_repeated_passages(docs, width).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in result) == expected
    assert all(sum(s.last - s.first + 1 for s in r.removed) == r.n_removed for r in result)


def test_similar_documents_match_brute_force(docs):
    sets = {}
    for doc_id, text, *_ in made_up_rows():
        words = words_of((text or "").lower())
        shingles = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        sets[doc_id] = shingles
    known = {i: i for i in sets if i is not None}
    for _ in known:
        for a in known:
            for b in known:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    known[a] = known[b] = min(known[a], known[b])
    result = link_similar(docs).collect()
    assert len(result) == len(made_up_rows())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in result} == {(i, len(s), known.get(i)) for i, s in sets.items()}
    assert link_similar(docs, block_shingles=150).select("doc_id", "component_id").distinct().exceptAll(
        link_similar(docs).select("doc_id", "component_id").distinct()
    ).isEmpty()


def test_linked_sets_find_every_link():
    import pyarrow as pa

    texts = [r[1] for r in made_up_rows() if words_of(r[1])]
    sets = list(shingle_sets(pa.array(texts), 4))
    root = linked_sets(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            both = len(set(a.tolist()) & set(b.tolist()))
            if 100 * both >= 85 * (len(a) + len(b) - both):
                assert root[i] == root[j]


def test_short_linked_texts_share_a_key():
    import pyarrow as pa

    rng = random.Random(5)
    for size in range(9, 60):
        for _ in range(10):
            words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
            one, other = shingle_sets(pa.array([" ".join(words), " ".join([*words, "more"])]), 4)
            both = len(set(one.tolist()) & set(other.tolist()))
            assert 100 * both >= 85 * (len(one) + len(other) - both)
            assert set(group_keys(one).tolist()) & set(group_keys(other).tolist())


def test_short_unrelated_texts_share_no_key():
    rng = np.random.default_rng(2)
    for size, percent in ((4, 80), (5, 85)):
        keys = Counter()
        for _ in range(5_000):
            keys.update(set(group_keys(np.unique(rng.integers(0, 2**64, size, np.uint64)), percent).tolist()))
        assert max(keys.values()) == 1


def test_one_row_of_each_group_stays(spark):
    words = [f"w{i}" for i in range(30)]
    copy, clean = " ".join(words), " ".join(reversed(words))
    rows = [(1, copy), (2, copy), (2, clean), (2, copy), (None, copy), (3, None), (3, None), (4, " "), (5, "one two")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, tag string")
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.text for r in kept.collect()) == {copy: 1, clean: 1, None: 2, " ": 1, "one two": 1}
    assert keep_one_of_each(spark, docs.limit(0), "").isEmpty()


def test_text_with_a_fifth_appended_is_a_near_copy(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(1, " ".join(words[:100]), "x"), (2, " ".join(words), "y"), (3, " ".join(words[60:]), "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) in ([1, 3], [2, 3])


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (102, 101), (7, 7), (200, 200), (None, 3)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**dict.fromkeys(range(31), 0), 100: 100, 101: 100, 102: 100, 200: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_benchmark_text(spark, docs, tmp_path):
    question = "What is the Capital, of France: answer it in one short word now please"
    rows = [(1, f"Intro. {question.upper()}! End", "kept"), (2, "short item", "kept"), (3, None, None), (4, "", "x"), (5, "clean text " * 9, "kept"), (5, "clean text " * 9, "kept")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, found string")
    items = spark.createDataFrame([(10, question), (9, "Short ITEM"), (8, None), (7, "...")], "item_id long, text string")
    result = {r.doc_id: r for r in find_benchmark_text(texts, items).withColumn("bad", is_contaminated()).collect()}
    assert (result[1].found.n_words, result[1].found.n_hit, result[1].found.item_ids, result[1].bad) == (16, 14, ["10"], True)
    span = result[1].found.spans[0]
    assert rows[0][1][span.first_char : span.last_char + 1] == question.upper()
    assert result[2].found.item_ids == ["9"]
    assert all(result[i].found.n_hit == 0 and not result[i].bad for i in (3, 4, 5))
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = drop_contaminated(spark, texts, str(tmp_path))
    assert kept.columns == texts.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 5]
    assert find_benchmark_text(texts, items.limit(0)).filter(is_contaminated()).isEmpty()
