"""Draw the documents that look most like a target collection, by importance weights of hashed word runs."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import Split

from footfall.llm.prefix import in_blocks, running_sums
from footfall.llm.words import as_bytes, values

#: What stands between words: all of ASCII but digits and lower-case letters.
_GAP = Regex(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ONE_SPACE, _WORDS = Replace(_GAP, " "), Split(_GAP, "removed")
#: Pieces of about 1,000 bytes, which end at the end of a word.
_PIECE = re.compile(rb"[\x00-\xff]{1,1000}[0-9a-z\x80-\xff]*")


def feature_buckets(text: bytes | None, longest: int = 1, buckets: int = 10_000) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to ``longest`` consecutive words.

    A-Z are lower-cased.  The pre-tokenizer gives the words with their offsets;
    a pair of offsets cuts each run out of the line, where one space stands
    between words.  The last words of a piece are put before the next one, so
    that no run is lost.
    """
    words, found, kept, tail = 0, [], 0, ""
    for piece in _PIECE.findall((text or b"").lower()):
        line = piece.decode()
        if longest > 1:
            line = _ONE_SPACE.normalize_str(f"{tail} {line}")
        spans = [offsets for _, offsets in _WORDS.pre_tokenize_str(line)]
        words += len(spans) - kept
        for n in range(longest):
            found += [crc32(line[first[0]:last[1]].encode()) % buckets
                      for first, last in zip(spans[max(0, kept - n):], spans[max(n, kept):], strict=False)]
        if longest > 1 and spans:
            last = spans[1 - longest:]
            kept, tail = len(last), line[last[0][0]:last[-1][1]]
    return words, np.array(found, np.int64)


def _features(docs: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """``docs`` with n_words, n_features and the features' buckets as packed integers, for every whole text."""
    small = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("struct<n_words:long,n_features:long,packed:binary>")
    def found(texts: pa.Array) -> pa.Array:
        rows = [feature_buckets(t, longest, buckets) for t in values(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in rows], pa.int64()), pa.array([len(x) for _, x in rows], pa.int64()),
             pa.array([x.astype(small).tobytes() for _, x in rows], pa.binary())], ["n_words", "n_features", "packed"])

    return docs.withColumn("f", found(as_bytes(F.col(f"`{text_col}`")))).select(
        *(c for c in docs.columns if c != text_col), "f.*")


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; tasks send one row for each bucket that they met."""
    small = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in values(batch.column(0)):
                totals += np.bincount(np.frombuffer(packed, small), minlength=buckets)
        met = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(totals[met])], ["bucket", "n"])

    rows = features.select("packed").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    totals = np.zeros(buckets, np.int64)
    for bucket, n in rows:
        totals[bucket] = n
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1,000 times the log of how much likelier the target has it than the source, rounded down.

    Every bucket counts once more than it was met, so that none is impossible.
    """
    s_all, t_all = (int(x.sum()) + len(x) for x in (source, target))
    return np.array([math.floor(1000 * math.log(((t + 1) * s_all) / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", longest: int = 1,
              buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """All documents with n_features, weight, score and rank; those with a rank are drawn.

    The weight is the mean gain of a document's features, rounded down; Gumbel
    noise made from ``seed`` and the id is added, so that the highest scores
    are a draw without replacement by weight.  ``percent`` of the documents of
    ``least_words`` or more are drawn, ties by id.  Null and empty texts have
    no features and weight 0.  Rows without an id share their noise and win
    ties; repeated rows each take part.  An empty target gives every document
    a weight that only its own features' rarity decides.
    """
    ours = _features(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")), "text",
                     longest, buckets).checkpoint()
    theirs = _features(target.select(F.col(f"`{text_col}`").alias("text")), "text", longest, buckets)
    gain = gains(_histogram(ours, buckets), _histogram(theirs, buckets))
    small = np.min_scalar_type(buckets - 1)

    @F.arrow_udf("long")
    def weight(packed: pa.Array) -> pa.Array:
        rows = (np.frombuffer(x, small) for x in values(packed))
        return pa.array([int(gain[x].sum()) // len(x) if len(x) else 0 for x in rows], pa.int64())

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share)))
    scored = ours.select("id", "n_features", weight("packed").alias("weight"), (F.col("n_words") >= least_words).alias("able"))
    scored = scored.withColumn("score", F.col("weight") + noise)
    order = [F.col("able").desc(), F.col("score").desc(), F.col("id").asc()]
    one = F.lit(1).cast("long")
    ranked = running_sums(in_blocks(scored, *order), [], order, {"before": one, "able_n": F.col("able").cast("long")})
    drawn = F.floor(F.col("able_n_all") * percent / 100)
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("before") < drawn, F.col("before") + 1).alias("rank"))
