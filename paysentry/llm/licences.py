"""Find short licence notices, also misspelt ones.

A notice that may hold ``k`` edits is split into ``k + 1`` seeds, one of which must
stand unchanged in every such text. One Aho-Corasick automaton finds the seeds; a
bounded-error regular expression then checks the few places around them and reports
edits and position.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.text import FOLD_TABLE

#: Notices whose exact wording decides the base columns.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further notices, found exactly or with edits.
MORE_NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause license": "bsd-2",
    "bsd 3 clause license": "bsd-3",
    "bsd 4 clause license": "bsd-4",
    "isc license": "isc",
    "boost software license": "bsl",
    "released into the public domain": "public-domain",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "permission is hereby granted free of charge": "mit",
    "spdx license identifier mit": "mit",
    "spdx license identifier apache 2 0": "apache-2",
    "spdx license identifier gpl": "gpl",
    "spdx license identifier lgpl": "lgpl",
    "spdx license identifier mpl": "mpl",
    "spdx license identifier bsd 2 clause": "bsd-2",
    "spdx license identifier bsd 3 clause": "bsd-3",
}

#: Short forms after these words are never matched with edits: one edit turns gpl into lgpl.
IDENTIFIER = "spdx license identifier "

#: One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

_MATCH = "struct<label:string,edits:int,first_word:int,last_word:int>"
_RESULT = f"n_words long, base_starts array<int>, base_labels array<string>, matches array<{_MATCH}>, score double"


class Notice(NamedTuple):
    phrase: str
    label: str
    base: bool
    edits: int
    pattern: regex.Pattern


def _misspelt(words: str, edits: int) -> str:
    return f"(?:{regex.escape(words, literal_spaces=True)}){{e<={edits}}}" if words else ""


def _notice(phrase: str, label: str, base: bool) -> Notice:
    edits = 0 if phrase.startswith(IDENTIFIER) else len(phrase) // CHARS_PER_EDIT
    # Numbers must be right; only the words may be misspelt.
    parts, at = [], 0
    for number in re.finditer("[0-9]+", phrase):
        parts += [_misspelt(phrase[at : number.start()], edits), f"(?<![0-9]){number[0]}(?![0-9])"]
        at = number.end()
    parts.append(_misspelt(phrase[at:], edits))
    # The line ends in a space, so a match cannot end inside a word.
    fuzzy = f"(?b)(?<![^ ]){''.join(parts)}(?= )"
    return Notice(phrase, label, base, edits, regex.compile(fuzzy))


class NoticeFinder:
    """Seeds of all notices in one automaton; built once in a worker."""

    def __init__(self, base: dict[str, str], more: dict[str, str]):
        self.notices = [_notice(p, label, True) for p, label in base.items()]
        self.notices += [_notice(p, label, False) for p, label in more.items()]
        seeds: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, notice in enumerate(self.notices):
            cuts = np.linspace(0, len(notice.phrase), notice.edits + 2).astype(int).tolist()
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                seeds[notice.phrase[lo:hi]].append((n, lo))
        self.automaton = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.automaton.add_word(seed, (len(seed), places))
        if seeds:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[int], list[str], list[dict], float]:
        """Words, base starts and labels, all matches, and the best match's similarity."""
        words = (text or "").encode().translate(FOLD_TABLE).split()
        if not words or not self.notices:
            return len(words), [], [], [], 0.0
        line = (b" ".join(words) + b" ").decode("latin-1")
        around = {(n, end + 1 - size - lo) for end, (size, places) in self.automaton.iter(line) for n, lo in places}
        found: dict[tuple[int, int], tuple[int, int]] = {}
        exact: set[tuple[int, int]] = set()
        for n, start in sorted(around):
            notice = self.notices[n]
            end = start + len(notice.phrase)
            if line[max(start, 0) : end] == notice.phrase and line[start - 1 : start] in ("", " ") and line[end : end + 1] in ("", " "):
                exact.add((n, start))
                found[n, start] = (0, end)
            elif notice.edits:
                lo = max(0, start - notice.edits)
                match = notice.pattern.search(line, lo, min(len(line), end + notice.edits + 1))
                # Each part between numbers may hold all edits, but not several parts together.
                if match and (edits := sum(match.fuzzy_counts)) <= notice.edits:
                    key = (n, match.start())
                    found[key] = min(found.get(key, (edits, match.end())), (edits, match.end()))
        if not found:
            return len(words), [], [], [], 0.0
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        word_at = lambda char: int(np.searchsorted(spaces, char))
        matches = [
            {"label": self.notices[n].label, "edits": e, "first_word": word_at(start), "last_word": word_at(end - 1)}
            for (n, start), (e, end) in sorted(found.items(), key=lambda x: (x[0][1], x[0][0]))
        ]
        base = [(word_at(start), self.notices[n].label) for n, start in exact if self.notices[n].base]
        score = max(1 - e / len(self.notices[n].phrase) for (n, _), (e, _) in found.items())
        return len(words), sorted(start for start, _ in base), sorted({label for _, label in base}), matches, score


def _scanner(base: dict[str, str], more: dict[str, str]):
    built: list[NoticeFinder] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(NoticeFinder(base, more))
        rows = [built[0].find(t.as_py()) for t in texts]
        columns = zip(*rows, strict=True) if rows else ((),) * 5
        match = pa.struct([("label", pa.string()), ("edits", pa.int32()), ("first_word", pa.int32()), ("last_word", pa.int32())])
        kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(match), pa.float64())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, ["n_words", "base_starts", "base_labels", "matches", "score"])

    return F.arrow_udf(scan, _RESULT).asNondeterministic()


def find_licence_notices(
    docs: DataFrame, base: dict[str, str] = BASE_NOTICES, more: dict[str, str] = MORE_NOTICES
) -> DataFrame:
    """Add column ``notices`` to ``docs``: licence notices in each whole text.

    ``base`` and ``more`` map a phrase of lower-case words to its label. ``notices``
    holds ``n_words``, ``base_starts`` (word positions, from 0, of every exact place of
    a base phrase), ``base_labels``, ``matches`` (all notices with edits and word range)
    and ``score``, the similarity of the best match: 1 for an exact one, 0 for none.

    Null and empty texts have no words and no matches. All other columns stay; a
    ``notices`` of the input is replaced.
    """
    return docs.withColumn("notices", _scanner(dict(base), dict(more))(F.col("text")))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: exact places of the base notices, and the labels of all notices found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = F.array_union("notices.base_labels", F.transform("notices.matches", lambda m: m["label"]))
    return find_licence_notices(docs).select(
        "doc_id",
        "notices.n_words",
        F.size("notices.base_starts").cast("long").alias("n_base"),
        F.array_min("notices.base_starts").cast("long").alias("first_word"),
        F.array_max("notices.base_starts").cast("long").alias("last_word"),
        F.array_join("notices.base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        "notices.score",
    )
