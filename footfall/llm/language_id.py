"""Language of a text from the mean of hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import as_bytes, values

#: Hashed subwords: pieces of three and four bytes of the lower-cased text, spaces included.
HASHES = 1 << 14
_CHUNK = 1 << 20
_LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def subwords(text: bytes | None) -> np.ndarray | None:
    """How often each hashed subword occurs in a whole text; None for a text without letters."""
    line = (text or b"").decode(errors="replace").lower()
    if not _LETTER.search(line):
        return None
    data = np.frombuffer(f" {line}  ".encode(), np.uint8)
    counts = np.zeros(HASHES)
    for at in range(0, len(data) - 3, _CHUNK):
        x = data[at : at + _CHUNK + 3].astype(np.uint32)
        three = x[:-3] * np.uint32(0x9E3779B1) + x[1:-2] * np.uint32(0x85EBCA77) + x[2:-1] * np.uint32(0xC2B2AE3D)
        for h in (three, three + x[3:] * np.uint32(0x27D4EB2F)):
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            counts += np.bincount(h >> np.uint32(18), minlength=HASHES)
    return counts


class LanguageModel(NamedTuple):
    """weights: what each subword says for each language; scores below ``least`` are rejected."""

    languages: list[str]
    weights: np.ndarray
    least: float

    def predict(self, text: bytes | None) -> tuple[str, float]:
        counts = subwords(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        p = _softmax(counts @ self.weights / counts.sum())
        return self.languages[int(p.argmax())], float(p.max())


#: The subwords that a text has, and how often.
Counts = np.dtype([("at", "<u2"), ("n", "<f4")])


def _sparse(counts: np.ndarray) -> np.ndarray:
    at = np.flatnonzero(counts)
    found = np.empty(len(at), Counts)
    found["at"], found["n"] = at, counts[at]
    return found


def _shares(rows: Sequence[np.ndarray]) -> np.ndarray:
    shares = np.zeros((len(rows), HASHES), np.float32)
    for share, row in zip(shares, rows, strict=True):
        share[row["at"]] = row["n"] / row["n"].sum()
    return shares


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(x: Sequence[np.ndarray], y: np.ndarray, languages: list[str], size: int = 16, epochs: int = 12, rate: float = 0.5,
          seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent on ``x`` (Counts of each text) with labels ``y``.

    A fifth of the rows stays out of the fit.  On it, the logits are scaled so
    that the score of a prediction is its chance to be right; a prediction that
    is more likely wrong than right is rejected.
    """
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(x))
    aside, rows = order[: len(x) // 5], order[len(x) // 5 :]
    embed = draw.normal(0, 0.1, (HASHES, size)).astype(np.float32)
    out = draw.normal(0, 0.1, (size, len(languages))).astype(np.float32)
    truth = np.eye(len(languages), dtype=np.float32)[y]
    # Subwords are rare, so their mean is scaled up to give steps of a useful size.
    scale = np.float32(30)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for batch in np.array_split(draw.permutation(rows), max(1, len(rows) // 64)):
            share = _shares([x[i] for i in batch])
            mean = scale * (share @ embed)
            error = (_softmax(mean @ out) - truth[batch]) / len(batch)
            back = scale * (share.T @ (error @ out.T))
            out -= step * (mean.T @ error)
            embed -= step * back
    weights = scale * (embed @ out)
    judge = aside if len(aside) else rows
    logits = np.concatenate([_shares([x[i]]) @ weights for i in judge])
    sure = (len(judge) + 1) / (len(judge) + 2)  # no finite sample shows that a prediction is always right

    def cost(sharpness: float) -> float:
        right = np.clip(_softmax(sharpness * logits)[np.arange(len(judge)), y[judge]], 1e-7, 1 - 1e-7)
        return -(sure * np.log(right) + (1 - sure) * np.log(1 - right)).mean()

    return LanguageModel(languages, (min(2.0 ** np.arange(-6, 6.5, 0.5), key=cost) * weights).astype(np.float32), 0.5)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
        per_language: int = 800) -> LanguageModel:
    """Learn from about ``per_language`` rows of each labelled language, drawn by a hash of id and text.

    One task gets the subwords of these rows, with their counts, and returns the weights.
    Rows without a label or a letter teach nothing; without any other rows,
    all texts are unknown.
    """
    labelled = docs.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text"),
                           F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("draw")).where("lang is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    nothing = LanguageModel([], np.zeros((HASHES, 0), np.float32), 0.5)
    if not languages:
        return nothing
    # All 64 bits of the hash count, so that a language of any size gets its rows.
    last = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, (min(per_language, n) << 64) // n - (1 << 63) - 1)))

    @F.arrow_udf("binary")
    def counts(texts: pa.Array) -> pa.Array:
        found = (subwords(t) for t in values(texts))
        return pa.array([None if c is None else _sparse(c).tobytes() for c in found], pa.binary())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, y = [], []
        for b in batches:
            x += [np.frombuffer(v, Counts) for v in values(b.column("x"))]
            y += map(languages.index, b.column("lang").to_pylist())
        if x:
            model = train(x, np.array(y), languages)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.least])], ["weights", "least"])

    drawn = labelled.where(F.col("draw") <= last[F.col("lang")]).select("draw", "lang", counts(as_bytes("text")).alias("x"))
    model = drawn.where("x is not null").repartition(1).sortWithinPartitions("draw", "lang", "x").mapInArrow(
        learn, "weights binary, least double").first()
    if model is None:
        return nothing
    return LanguageModel(languages, np.frombuffer(model.weights, np.float32).reshape(HASHES, -1), model.least)


def language(text: Column | str, model: LanguageModel) -> Column:
    """Column (lang, score, rejected) for each whole text.

    A null text and one without letters are ``und`` with score 0, and rejected.
    """

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t) for t in values(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64()),
             pa.array([x == UNKNOWN or p < model.least for x, p in found], pa.bool_())], ["lang", "score", "rejected"])

    return predict(as_bytes(text))
