"""Score document quality from its passages by attention-based multiple-instance learning.

Only whole documents carry labels. Every passage is encoded; gated attention, learnt
from the document labels, weighs the passages; and the weighted mean of their codes
gives the document's score. A single page of junk inside a long text can thus count
for more than its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.text import string_buffers, text_blocks

PASSAGE_BYTES = 512

#: Bytes 0-127 count one by one, those of other characters together; the last
#: feature is the share of bytes that repeat what stood a few words before.
_KINDS = 129
_FEATURES = _KINDS + 1
_REPEAT_BYTES = 8


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of every text, and each text's range among them.

    An empty text is one passage of zeros.
    """
    data, offsets = string_buffers(column)
    size = np.diff(offsets)
    pieces = np.maximum(-(-size // PASSAGE_BYTES), 1)
    bounds = np.concatenate([[0], np.cumsum(pieces)])
    place = np.arange(len(data)) - np.repeat(offsets[:-1], size)
    passage = np.repeat(bounds[:-1], size) + place // PASSAGE_BYTES
    total = np.maximum(np.bincount(passage, minlength=bounds[-1]), 1)
    features = np.empty((bounds[-1], _FEATURES), np.float32)
    kinds = np.bincount(passage * _KINDS + np.minimum(data, _KINDS - 1), minlength=bounds[-1] * _KINDS)
    features[:, :_KINDS] = np.sqrt(kinds.reshape(-1, _KINDS) / total[:, None])
    features[:, _KINDS] = _repeats(data, passage, bounds[-1]) / total
    return features, bounds


def _repeats(data: np.ndarray, passage: np.ndarray, n: int) -> np.ndarray:
    """How many 8-byte strings of each passage also stand earlier in it."""
    if len(data) < _REPEAT_BYTES:
        return np.zeros(n)
    strings = np.lib.stride_tricks.sliding_window_view(data, _REPEAT_BYTES)
    words = np.ascontiguousarray(strings).view(np.uint64).ravel() * np.uint64(0x9E3779B97F4A7C15)
    passage = passage[: len(words)]
    # 4,096 slots hold the at most 512 strings of a passage; a few more meet by chance.
    slots = np.zeros(n * 4096, bool)
    slots[passage * 4096 + (words >> np.uint64(52)).astype(np.int64)] = True
    distinct = slots.reshape(n, 4096).sum(axis=1)
    return np.bincount(passage, minlength=n) - distinct


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def _forward(m: QualityModel, x: np.ndarray, starts: np.ndarray, doc: np.ndarray):
    code = np.tanh(x @ m.encoder + m.encoder_bias)
    content, gate = np.tanh(code @ m.content), 1 / (1 + np.exp(-(code @ m.gate)))
    logit = (content * gate) @ m.attention
    weight = np.exp(logit - np.maximum.reduceat(logit, starts)[doc])
    weight /= np.add.reduceat(weight, starts)[doc]
    pooled = np.add.reduceat(code * weight[:, None], starts)
    score = 1 / (1 + np.exp(-np.clip(pooled @ m.output + m.bias[0], -30, 30)))
    return code, content, gate, weight, pooled, score


def train(x: np.ndarray, bounds: np.ndarray, y: np.ndarray, codes: int = 16, steps: int = 250, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit encoder and attention to document labels with Adam; the same input gives the same model."""
    random = np.random.default_rng(seed)
    start = lambda *shape: random.normal(0, shape[0] ** -0.5, shape)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    m = QualityModel(mean, scale, start(x.shape[1], codes), np.zeros(codes), start(codes, codes), start(codes, codes), start(codes), start(codes), np.zeros(1))
    m = QualityModel(*(w.astype(np.float32) for w in m))
    x = (x - m.mean) / m.scale
    starts, doc = bounds[:-1], np.repeat(np.arange(len(y)), np.diff(bounds))
    first = [np.zeros_like(w) for w in m[2:]]
    second = [np.zeros_like(w) for w in m[2:]]
    for step in range(1, steps + 1):
        code, content, gate, weight, pooled, score = _forward(m, x, starts, doc)
        error = ((score - y) / len(y)).astype(np.float32)
        to_pooled = np.outer(error, m.output)[doc]
        to_weight = (code * to_pooled).sum(axis=1)
        to_logit = weight * (to_weight - np.add.reduceat(weight * to_weight, starts)[doc])
        both = np.outer(to_logit, m.attention)
        to_content, to_gate = both * gate * (1 - content**2), both * content * gate * (1 - gate)
        to_code = weight[:, None] * to_pooled + to_content @ m.content.T + to_gate @ m.gate.T
        to_code *= 1 - code**2
        slopes = [x.T @ to_code, to_code.sum(axis=0), code.T @ to_content, code.T @ to_gate, (content * gate).T @ to_logit, pooled.T @ error, error.sum(keepdims=True)]
        for weights, slope, a, b in zip(m[2:], slopes, first, second, strict=True):
            slope = slope + 1e-4 * weights
            a += 0.1 * (slope - a)
            b += 0.001 * (slope**2 - b)
            weights -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
    return m


def fit_quality(labelled: DataFrame, sample_docs: int = 4_000) -> QualityModel | None:
    """Fit from ``text`` and ``quality`` (0 or 1); null labels and texts are left out.

    The fit uses at most about ``sample_docs`` different texts, chosen by a hash, with all
    their passages; copies count once. Without both classes there is no model.
    """

    def encode(texts: pa.Array) -> pa.Array:
        rows = []
        for lo, hi in text_blocks(texts):
            features, bounds = encode_passages(texts[lo:hi])
            rows += [features[a:b].astype(np.float16).tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
        return pa.array(rows, pa.binary())

    labelled = labelled.filter(F.col("quality").isin(0, 1) & F.col("text").isNotNull())
    share = int(2**31 * min(1.0, sample_docs / max(labelled.count(), 1)))
    sample = (
        labelled.filter(F.pmod(F.xxhash64("text", F.lit("quality")), F.lit(2**31)) <= share)
        .select(F.col("quality").cast("double").alias("y"), "text", F.xxhash64("text").alias("tag"))
        .dropDuplicates(["y", "tag"])
        .select("y", F.arrow_udf(encode, "binary")("text").alias("x"))
        .orderBy("y", "x")
        .toArrow()
    )
    y = sample.column("y").to_numpy()
    if len(np.unique(y)) < 2:
        return None
    parts = [np.frombuffer(x.as_py(), np.float16).reshape(-1, _FEATURES) for x in sample.column("x")]
    return train(np.concatenate(parts).astype(np.float32), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), y)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add column ``quality_score`` to ``docs``, from 0 to 1; higher is better.

    Null and empty texts count as one empty passage. Without a model every score is
    0.5. All other columns stay; a ``quality_score`` of the input is replaced.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for lo, hi in text_blocks(texts):
            features, bounds = encode_passages(texts[lo:hi])
            doc = np.repeat(np.arange(hi - lo), np.diff(bounds))
            out.append(_forward(model, (features - model.mean) / model.scale, bounds[:-1], doc)[-1])
        return pa.array(np.concatenate(out).astype(np.float64))

    return docs.withColumn("quality_score", F.arrow_udf(score, "double").asNondeterministic()(F.col("text")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs.join(labels.filter(~held_out), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
