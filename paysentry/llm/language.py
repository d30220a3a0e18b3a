"""Tell a text's language by compression.

Each language has a Zstandard dictionary of raw text. A text is compressed with
every dictionary; the language whose dictionary gives the smallest result wins. The
text goes in short pieces, because a long one would soon learn from itself and
forget the dictionary. Case, digits and punctuation are folded away first.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Texts with fewer bytes of letters hold too little to be rejected for a narrow margin.
SHORT_BYTES = 64

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_RESULT = "lang string, score double, margin double, rejected boolean"


def letters_only(text: str) -> bytes:
    """Lower-cased words of letters and non-ASCII characters, joined by single spaces."""
    return b" ".join(text.encode().translate(_FOLD).split())


def fit_dictionaries(labelled: DataFrame, dictionary_bytes: int = 49_152, excerpt_chars: int = 1_024) -> dict[str, bytes]:
    """One raw-content dictionary for each value of ``lang``, from ``text`` and ``lang``.

    A dictionary joins excerpts of at most ``excerpt_chars`` characters, each from a
    different text, taken in hash order until ``dictionary_bytes`` are full. This
    bounded sample is all that the fit needs; rows with a null ``lang`` or without a
    letter teach nothing. Excerpts come from a hashed place in their text. The most
    frequent language comes first.
    """
    per_language = 2 * dictionary_bytes // excerpt_chars + 1
    pick = Window.partitionBy("lang").orderBy("tag")
    start = F.pmod("tag", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast("int") + 1
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("tag"))
    # Copies count once, or a large group of them could fill a language's places.
    chosen = usable.select("lang", "tag").distinct().withColumn("rank", F.row_number().over(pick)).filter(F.col("rank") <= per_language)
    excerpts = (
        usable.join(F.broadcast(chosen), ["lang", "tag"])
        .groupBy("lang", "rank")
        .agg(F.min(F.substring("text", start, F.lit(excerpt_chars))).alias("text"))
        .orderBy("lang", "rank")
        .collect()
    )
    ranked = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    known = {row["lang"] for row in excerpts}
    texts: dict[str, list[bytes]] = {row["lang"]: [] for row in ranked if row["lang"] in known}
    for row in excerpts:
        texts[row["lang"]].append(letters_only(row["text"]))
    return {lang: b" ".join(dict.fromkeys(parts))[:dictionary_bytes] for lang, parts in texts.items()}


class Compressors:
    """Compressors with one dictionary each; built once in a worker."""

    def __init__(self, dictionaries: dict[str, bytes], piece_bytes: int, level: int = 6):
        self.piece_bytes = piece_bytes
        self.by_lang = {}
        params = zstandard.ZstdCompressionParameters.from_level(level, write_content_size=0, write_dict_id=0)
        for lang, data in dictionaries.items():
            content = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            self.by_lang[lang] = zstandard.ZstdCompressor(dict_data=content, compression_params=params)

    def classify(self, text: str | None, min_margin: float) -> tuple[str, float, float, bool]:
        """Best language, its score from 0 to 1, the margin to the next one, and whether it is too narrow."""
        if not text or not self.by_lang or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0, True
        data = letters_only(text)
        pieces = [data[i : i + self.piece_bytes] for i in range(0, len(data), self.piece_bytes)]
        sizes = {lang: sum(len(c.compress(p)) for p in pieces) for lang, c in self.by_lang.items()}
        lang = min(sizes, key=sizes.get)
        best, *others = sorted(sizes.values())
        margin = 1 - best / others[0] if others else 1.0
        return lang, min(1.0, 0.5 + 5 * margin), margin, margin < min_margin and len(data) >= SHORT_BYTES


def _classifier(dictionaries: dict[str, bytes], piece_bytes: int, min_margin: float):
    built: list[Compressors] = []

    def classify(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Compressors(dictionaries, piece_bytes))
        rows = [built[0].classify(t.as_py(), min_margin) for t in texts]
        columns = zip(*rows, strict=True) if rows else ((), (), (), ())
        kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        return pa.StructArray.from_arrays(arrays, ["lang", "score", "margin", "rejected"])

    return F.arrow_udf(classify, _RESULT).asNondeterministic()


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], piece_bytes: int = 2_048, min_margin: float = 0.005
) -> DataFrame:
    """Add column ``language`` to ``docs``: ``lang``, ``score``, ``margin`` and ``rejected``.

    ``margin`` is the share of bytes saved against the second-best language; below
    ``min_margin`` the text counts as rejected. Null texts and texts without a letter
    are ``und`` with score 0 and rejected, as is everything when no dictionary is
    given. Ties go to the language listed first, with margin 0. Texts too short to tell
    languages apart (``SHORT_BYTES``) keep their best guess and are not rejected. All other columns
    stay; a ``language`` of the input is replaced. Every text is compressed whole.
    """
    return docs.withColumn("language", _classifier(dictionaries, piece_bytes, min_margin)(F.col("text")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = fit_dictionaries(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.rejected",
    )


def drop_unclear_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose language is clear; columns stay as they are."""
    row = docs.select(F.struct("*").alias("row"), F.col("text"))
    return identify_language(row, fit_dictionaries(docs)).filter(~F.col("language.rejected")).select("row.*")
