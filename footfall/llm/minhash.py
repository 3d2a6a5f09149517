"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash of each shingle fills all bins of a sketch (one-permutation hashing):
the bin comes from the hash's upper bits, and the smallest hash stays.  A bin
that stays empty borrows from the filled bin that comes first in the empty
bin's own random order, so that equal bins stay as likely as equal shingles.

Rows of bins make a band, equal bands make a bucket, and each member of a
bucket is joined to its smallest member only.  These stars connect all sets
that may be similar into clusters.  Inside a cluster, links are confirmed on
the full sets, in blocks of bounded size and of like set sizes.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.prefix import in_blocks, running_sums
from footfall.llm.words import as_bytes, spaced_words, values, word_hashes

BANDS = 48
#: Chance that two sets at the threshold have no band in common.
MISS = 1e-6
#: Shingles in a block of sets that one task compares with another block; each set counts 200 more.
BLOCK = 400_000
_COLUMNS = 2048


def shingle_hashes(text: bytes | None, shingle: int = 5) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are lower-cased (A-Z) runs between white space.  A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    words = word_hashes(spaced_words(text))
    n = max(1, len(words) - shingle + 1) if len(words) else 0
    mixed = np.full(n, min(len(words), shingle), np.uint64)
    for i in range(min(len(words), shingle)):
        mixed = (mixed ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def band_rows(percent: int) -> int:
    """As many bins for a band as ``MISS`` allows."""
    return min(16, int(math.log(1 - MISS ** (1 / BANDS)) / math.log(min(percent, 99) / 100)))


@lru_cache(maxsize=1)
def _borrow_order(bins: int) -> np.ndarray:
    """For each bin, a random rank of every bin."""
    return np.random.default_rng(bins).random((bins, bins), np.float32)


def sketch(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each bin; empty bins hold what they borrowed.  ``hashes`` are sorted and not empty."""
    at = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(at.astype(np.int64), return_index=True)
    found = np.zeros(bins, np.uint64)
    found[filled] = hashes[first]
    empty = np.setdiff1d(np.arange(bins), filled, assume_unique=True)
    found[empty] = found[filled[_borrow_order(bins)[np.ix_(empty, filled)].argmin(1)]]
    return found


def bands(hashes: np.ndarray, percent: int) -> list[int]:
    """One number for each band of a set's sketch; similar sets have some in common."""
    rows = sketch(hashes, BANDS * band_rows(percent)).reshape(BANDS, -1)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), k) - (1 << 63) for k, row in enumerate(rows)]


def shingle_sets(text: Column | str, shingle: int, percent: int, part: str) -> Column:
    """Column (n, key) of each text's set of shingles, with its bands or its hashes as ``part`` says.

    ``key`` stands for the whole set and is null for an empty one.  Sets that
    are too small to be similar to any other set have no bands.
    """
    least = percent / max(100 - percent, 1)

    @F.arrow_udf(f"struct<n:long,key:binary,{part}:{'array<long>' if part == 'bands' else 'binary'}>")
    def found(texts: pa.Array) -> pa.Array:
        sets = [shingle_hashes(t, shingle) for t in values(texts)]
        keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        more = (pa.array([bands(s, percent) if len(s) >= least else [] for s in sets], pa.list_(pa.int64())) if part == "bands"
                else pa.array([s.tobytes() for s in sets], pa.binary()))
        return pa.StructArray.from_arrays([pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), more],
                                          ["n", "key", part])

    return found(as_bytes(text))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 85) -> DataFrame:
    """One row per document: its id, n_shingles (of its set), component_id and kept.

    Documents are linked if their sets share at least ``percent`` of a hundred
    parts of their union; component_id is the smallest id that a document
    reaches, itself included, and kept marks the documents that name theirs.
    Null, empty and blank texts have no shingles and are linked with nothing.
    Repeated rows each keep their row.  A null id is kept and never names a
    component unless all its members lack an id.  Other columns are not read.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found = texts.select("id", shingle_sets("text", shingle, percent, "bands").alias("s")).select("id", "s.*").checkpoint()
    distinct = found.where("key is not null").groupBy("key").agg(
        F.min("id").alias("first"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands"))
    members = _blocks(_clusters(distinct.where(F.size("bands") > 0))).checkpoint()
    wanted = members.select(F.col("first").alias("id")).distinct()
    full = texts.join(wanted, texts["id"].eqNullSafe(wanted["id"]), "left_semi").select(
        shingle_sets("text", shingle, percent, "hashes").alias("s")).select("s.key", "s.hashes").dropDuplicates(["key"])
    roots = connected_components(_links(members, full, percent)).withColumnRenamed("node", "key")
    named = found.select("id", "n", "key").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = named.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least"))
    return named.join(least, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def _clusters(sets: DataFrame) -> DataFrame:
    """(cluster, key, first, n) of all sets that share a bucket with another, directly or through others."""
    entries = sets.select(F.xxhash64("key").alias("node"), F.explode("bands").alias("band"))
    hubs = entries.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    stars = entries.join(hubs, "band").where("node != hub").select("node", "hub").distinct()
    found = connected_components(stars)
    found = found.union(found.select("root", "root")).distinct()
    return sets.select(F.xxhash64("key").alias("node"), "key", "first", "n").join(found, "node").select(
        F.col("root").alias("cluster"), "key", "first", "n")


def _blocks(members: DataFrame) -> DataFrame:
    """Cut each cluster into blocks of bounded size, smaller sets first."""
    order = [F.col("cluster"), F.col("n"), F.col("key")]
    placed = running_sums(in_blocks(members, *order), ["cluster"], order, {"before": F.col("n") + 200})
    return placed.select("cluster", "key", "first", "n", F.floor(F.col("before") / BLOCK).alias("part"))


def _links(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs of keys that connect all sets with enough in common.

    Each two blocks of a cluster meet in one task, unless the sets of one are
    too small for those of the other.
    """
    parts = members.groupBy("cluster", "part").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    a, b = parts.alias("a"), parts.alias("b")
    pairs = a.join(b, (F.col("a.cluster") == F.col("b.cluster")) & (F.col("a.part") <= F.col("b.part"))
                   & (F.col("a.most") * 100 >= F.col("b.least") * percent)).select(
        "a.cluster", F.col("a.part").alias("left"), F.col("b.part").alias("right"))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("left", "right"))).alias("part"))
    rows = members.join(full, "key").join(sides, ["cluster", "part"])

    def compare(block: pa.Table) -> pa.Table:
        keys = block.column("key").to_pylist()
        one = block.column("part").to_numpy() == block.column("left").to_numpy()
        two = block.column("part").to_numpy() == block.column("right").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in values(block.column("hashes"))]
        i, j = similar(sets, np.flatnonzero(one), np.flatnonzero(two), percent)
        return pa.table([pa.array([keys[x] for x in i], pa.binary()), pa.array([keys[x] for x in j], pa.binary())], ["a", "b"])

    return rows.select("cluster", "left", "right", "part", "key", "hashes").groupBy("cluster", "left", "right").applyInArrow(
        compare, "a binary, b binary")


def similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect each set to the first one that it reaches over similar pairs of a left and a right set."""
    sizes = np.array([len(s) for s in sets])
    _, shingle, met = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), met[shingle] > 1
    owner, shingle = owner[shared], (np.cumsum(met > 1) - 1)[shingle[shared]]
    order = np.argsort(shingle, kind="stable")
    owner, shingle = owner[order], shingle[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, _COLUMNS):
        a, b = np.searchsorted(shingle, [at, at + _COLUMNS])
        has = np.zeros((len(sets), min(_COLUMNS, int(shingle[-1]) + 1 - at)), np.float32)
        has[owner[a:b], shingle[a:b] - at] = 1
        common += has[left] @ has[right].T
    i, j = np.nonzero(100 * common >= percent * (sizes[left][:, None] + sizes[right][None, :] - common))
    i, j = left[i], right[j]
    first, before = np.arange(len(sets)), None
    while before is None or (first != before).any():
        before = first.copy()
        np.minimum.at(first, i, before[j])
        np.minimum.at(first, j, before[i])
    moved = np.flatnonzero(first != np.arange(len(sets)))
    return moved, first[moved]
