"""Language, toxicity, quality and licence operators on small invented texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysentry.llm.language import UNDETERMINED, Compressors, fit_dictionaries, identify_language
from paysentry.llm.licences import BASE_NOTICES, MORE_NOTICES, NoticeFinder, find_licence_notices
from paysentry.llm.quality import fit_quality, score_quality

ODD = [(900, None), (901, ""), (902, "12 ... 34"), (903, "x" * 300_000), (903, "x" * 300_000)]


def made_up_texts(n, seed):
    """Invented words from two syllable sets; a few texts hold a made-up insult or symbol junk."""
    rng = random.Random(seed)
    sounds = {"aa": ["ka", "to", "mi", "ren", "sul"], "bb": ["gru", "vosh", "pli", "che", "dra"]}
    rows = []
    for i in range(n):
        lang = "aa" if i % 3 else "bb"
        words = ["".join(rng.choices(sounds[lang], k=rng.randrange(1, 4))) for _ in range(60)]
        toxic, good = int(i % 5 == 0), int(i % 4 != 0)
        if toxic:
            words[::12] = ["zornik"] * len(words[::12])
        rows.append((i, (" " if good else "$$# ").join(words), lang, toxic, good))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(made_up_texts(200, 1), "doc_id long, text string, lang string, toxic int, quality int")


@pytest.fixture(scope="module")
def held_out(spark):
    rows = made_up_texts(60, 2) + [(*o, None, None, None) for o in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")


def test_language(held_out, labelled):
    rows = identify_language(held_out.withColumnRenamed("quality", "language"), fit_dictionaries(labelled)).collect()
    assert len(rows) == 65
    assert all(r.language.lang == r.lang for r in rows if r.lang)
    assert {r.doc_id: r.language.lang for r in rows}[902] == UNDETERMINED
    assert all(r.language.rejected for r in rows if r.doc_id in (900, 901, 902))
    empty = fit_dictionaries(labelled.limit(0))
    assert empty == {} and identify_language(held_out, empty).filter("language.lang <> 'und'").isEmpty()


def test_copies_take_one_place_in_a_dictionary(spark, labelled):
    first = labelled.filter("lang = 'aa'").orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(120)).select(*labelled.columns)
    assert fit_dictionaries(labelled.union(copies)) == fit_dictionaries(labelled)


def test_quality(held_out, labelled):
    model = fit_quality(labelled)
    rows = score_quality(held_out, model).collect()
    known = [r for r in rows if r.quality is not None]
    assert sum((r.quality_score >= 0.5) == r.quality for r in known) >= 0.95 * len(known)
    assert all(0 <= r.quality_score <= 1 for r in rows)
    assert fit_quality(labelled.limit(0)) is None


def test_licence_notices(spark):
    rows = [
        (1, "Under the MIT License. Again: under the mit-license, CC-BY-NC"),
        (2, "released under teh mit license"),
        (3, "Apache License, Version 3"),
        (4, "the GNU Genral Public License applies"),
        *ODD,
    ]
    found = {r.doc_id: r.notices for r in find_licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].base_starts, found[1].base_labels, found[1].score) == ([0, 5, 9], ["cc-by-nc", "mit"], 1.0)
    assert not found[3].matches
    assert [(m.label, m.edits, m.first_word) for m in found[4].matches] == [("gpl", 1, 1)]
    assert found[4].base_labels == [] and 0.9 < found[4].score < 1
    assert all(found[i].score == 0 for i, _ in ODD)


def test_licence_numbers_and_word_ends():
    finder = NoticeFinder(BASE_NOTICES, MORE_NOTICES)
    labels = lambda text: [m["label"] for m in finder.find(text)[3]]
    assert labels("BSD 2-Clause License") == ["bsd-2"]
    assert labels("BSD 4-Clause Licence, BSD 3 Clause License") == ["bsd-4", "bsd-3"]
    assert labels("BSD 33-Clause License") == labels("under the mit licenseholdersclub") == []
    assert labels("under the MIT licenses") == ["mit"]
    assert labels("SPDX-License-Identifier: LGPL-2.1") == ["lgpl"]


def test_numbers_are_no_letters():
    known = Compressors({"en": b"the cat and the hat"}, 2_048)
    assert known.classify("² ½ ①", 0.0)[0] == UNDETERMINED and known.classify("ª 1", 0.0)[0] == "en"
