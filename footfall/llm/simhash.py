"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints within a few bits of each other are found by the general
pigeonhole principle.  Bits that agree with each other are put into one part,
and each part gets its own threshold: if the thresholds plus one sum to the
allowed distance plus one, two close fingerprints are within the threshold in
at least one part.  Dynamic programming picks the thresholds that leave the
fewest candidates; the candidates are then checked on all bits.

All steps after the fingerprints work on distinct fingerprints, so a text that
a third of the corpus repeats counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.components import connected_components
from footfall.llm.words import as_bytes, spaced_words, values

BITS = 64
#: Members up to which all of a bucket are compared; larger ones are linked through shared neighbours.
DENSE = 64
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """Fingerprint of a text: a bit is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle`` lower-cased words joined by spaces,
    repeats included, hashed by XXH64 with seed 42.  A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    words = spaced_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(spaces[: n - 1] + 1).tolist()]
    stops = [*spaces[shingle - 1 :].tolist(), len(line)] if n > 1 else [len(line)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        part = zip(starts[at : at + _CHUNK], stops[at : at + _CHUNK], strict=True)
        hashes = np.fromiter((digest(line[a:b], 42) for a, b in part), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Column of fingerprints as signed longs; null and empty texts give 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((simhash(t, shingle) for t in values(texts)), np.uint64, len(texts)).view(np.int64))

    return of(as_bytes(text))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """One row per document: its id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; component_id is the smallest id that a document reaches, itself
    included.  Null and empty texts share fingerprint 0.  Repeated rows each
    keep their row.  A null id is kept and never names a component unless all
    its members lack an id.  Other columns are not read.
    """
    prints = docs.select(F.col(f"`{id_col}`").alias("doc_id"), fingerprint(F.col(f"`{text_col}`"), shingle).alias("fp"))
    prints = prints.checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(close_pairs(distinct.select("fp"), distance))
    named = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    names = named.join(least, "root").select("fp", "component_id")
    return prints.join(names, "fp").select(F.col("doc_id").alias(id_col), F.col("fp").alias("fingerprint"),
                                           "component_id")


def close_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Edges between distinct fingerprints (column fp) that connect all within ``distance`` bits.

    In a bucket of up to ``DENSE`` members all are compared, and the close ones
    connected by as few edges as possible.  The members of larger buckets are
    connected through the fingerprints halfway between them.  Either way the
    edges grow with the members, not with their pairs; the components are the same.
    """
    parts = best_parts(prints, distance)
    probes = F.flatten(F.array(*(_probes(k, mask, threshold) for k, (mask, threshold) in enumerate(parts))))
    entries = prints.select("fp", F.explode(probes).alias("e")).select("fp", "e.*")
    # Of two close fingerprints, one is in the bucket of its own key.
    sizes = entries.groupBy("part", "key").agg(F.count("*").alias("n"), F.bool_or("own").alias("owned")).where("n > 1 and owned")
    members = entries.join(sizes, ["part", "key"]).select("part", "key", "n", "fp").checkpoint()
    few = members.where(F.col("n") <= DENSE).groupBy("part", "key").agg(F.collect_list("fp").alias("prints"))
    dense = members.where(F.col("n") > DENSE).select("fp").distinct()
    return few.select("prints").mapInArrow(_spanning_edges(distance), "a long, b long").union(_through_neighbours(dense, distance))


def _spanning_edges(distance: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the fingerprints of each list; gives edges that connect the close ones without a circle."""

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            prints = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            after = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(prints))  # members from each one to its list's end
            above: dict[int, int] = {}

            def root(x: int) -> int:
                while (up := above.get(x, x)) != x:
                    above[x] = x = above.get(up, up)
                return x

            edges = []
            for step in range(1, int(sizes.max(initial=0))):
                left = np.flatnonzero(after > step)
                close = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= distance]
                for a, b in zip(prints[close].tolist(), prints[close + step].tolist(), strict=True):
                    if (x := root(a)) != (y := root(b)):
                        above[max(x, y)] = min(x, y)
                        edges.append((a, b))
            ends = np.array(edges, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    return connect


def _probes(part: int, mask: int, threshold: int) -> Column:
    """The keys within ``threshold`` bits of a fingerprint's own key in one part."""
    key = F.col("fp").bitwiseAND(F.lit(_signed(mask)))
    return F.transform(_longs(_flips(mask, threshold)), lambda flip: F.struct(
        F.lit(part).alias("part"), key.bitwiseXOR(flip).alias("key"), (flip == 0).alias("own")))


def _through_neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """Edges from each fingerprint to the smallest one near a point between them.

    Two fingerprints are within 2r bits exactly if some point is within r bits
    of both; for odd distances one side goes a bit further.
    """
    every = (1 << BITS) - 1
    points, sources = (prints.select("fp", F.explode(F.transform(
        _longs(_flips(every, radius)), lambda flip: F.col("fp").bitwiseXOR(flip))).alias("point"))
        for radius in (distance - distance // 2, distance // 2))
    least = sources.groupBy("point").agg(F.min("fp").alias("m"))
    return points.join(least, "point").where("fp != m").select("fp", "m").distinct()


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _longs(numbers: Iterator[int]) -> Column:
    """A constant array, which stays a single value in the compiled code however long it is."""
    return F.split(F.lit(",".join(str(_signed(x)) for x in numbers)), ",").cast("array<long>")


def _flips(mask: int, most: int) -> Iterator[int]:
    """All changes of up to ``most`` bits inside ``mask``."""
    bits = [1 << b for b in range(BITS) if mask >> b & 1]
    return (sum(c) for n in range(most + 1) for c in combinations(bits, n))


def best_parts(prints: DataFrame, distance: int) -> list[tuple[int, int]]:
    """Bit masks with their thresholds, for the division with the fewest candidates and probes."""
    count, together = bit_statistics(prints)
    choices = {m: correlated_parts(together / max(count, 1), m) for m in range(2, distance + 3)}
    flat = [(m, k, mask) for m, masks in choices.items() for k, mask in enumerate(masks)]
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("key"))
                     for i, (_, _, mask) in enumerate(flat)))
    groups = prints.select(F.explode(keys).alias("e")).groupBy("e.i", "e.key").count()
    # Members of large buckets are not compared in pairs, so each costs one row.
    n = F.col("count").cast("double")
    same = dict(groups.groupBy("i").agg(F.sum(F.when(n <= DENSE, n * (n - 1) / 2).otherwise(n))).collect())
    ones = np.diag(together) / max(count, 1)
    found = []
    for masks in choices.values():
        costs = [candidate_costs(mask, ones, count, same.get(flat.index((len(masks), k, mask)), 0.0), distance)
                 for k, mask in enumerate(masks)]
        found.append(allocate(costs, distance + 1) + (masks,))
    _, thresholds, masks = min(found, key=lambda x: x[0])
    return [(mask, t) for mask, t in zip(masks, thresholds, strict=True) if t >= 0]


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each two bits are set together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for b in batches:
            x = b.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(x, axis=1, bitorder="little").astype(np.float32)
            both, n = both + bits.T @ bits, n + len(x)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS + 1), pa.int32()),
                                          pa.array([*both.tolist(), [float(n)]], pa.list_(pa.float64()))], ["i", "row"])

    rows = (prints.select("fp").mapInArrow(count, "i int, row array<double>").select("i", F.posexplode("row"))
            .groupBy("i", "pos").agg(F.sum("col").alias("v")).collect())  # 64 x 64 + 1 rows at any size
    found = np.zeros((BITS + 1, BITS))
    for i, j, v in rows:
        found[i, j] = v
    return int(found[BITS, 0]), found[:BITS]


def correlated_parts(together: np.ndarray, parts: int) -> list[int]:
    """Divide the bits into ``parts`` masks of near equal width, bits that agree with each other in one.

    ``together``: the share of fingerprints in which each two bits are set.
    """
    p = np.diag(together)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    close = np.abs((together - np.outer(p, p)) / np.outer(spread, spread))
    left, masks = list(range(BITS)), []
    for k in range(parts, 0, -1):
        width = len(left) // k
        chosen = [max(left, key=lambda b: close[b, left].sum())]
        while len(chosen) < width:
            chosen.append(max((b for b in left if b not in chosen), key=lambda b: close[b, chosen].sum()))
        left = [b for b in left if b not in chosen]
        masks.append(sum(1 << b for b in chosen))
    return masks


def candidate_costs(mask: int, ones: np.ndarray, count: int, same: float, most: int) -> list[float]:
    """Expected candidates plus probes of a part for each threshold from -1 (left out) to ``most``.

    ``same`` is the counted number of candidates that agree in the whole part.
    Pairs at a greater distance are estimated from each bit's own share.
    """
    at = np.zeros(most + 2)
    at[0] = 1.0
    width = 0
    for b in range(BITS):
        if mask >> b & 1:
            differs = 2 * ones[b] * (1 - ones[b])
            at[1:] = at[1:] * (1 - differs) + at[:-1] * differs
            at[0] *= 1 - differs
            width += 1
    pairs = count * (count - 1) / 2
    probes = np.cumsum([float(len(list(combinations(range(width), n)))) if n < 3 else float(width) ** n
                        for n in range(most + 1)])
    return [0.0, *(same + pairs * at[1 : t + 1].sum() + count * probes[t] for t in range(most + 1))]


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose values plus one sum to ``total``: (cost, thresholds)."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, more in enumerate(options):
                if used + t <= total and (used + t not in step or cost + more < step[used + t][0]):
                    step[used + t] = (cost + more, [*chosen, t - 1])
        best = step
    return best[total]


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                distance: int = 2) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Rows with one id are one document; without an id, rows with equal text
    are.  Of such rows the one with the smallest hash stays.
    """
    row_id, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    key = F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"),
                   F.when(row_id.isNull(), F.xxhash64(text)).alias("text"))
    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), key.alias("key"))
    found = near_duplicates(keyed.select("key", F.col("doc")[text_col].alias("text")), "key", "text", shingle, distance)
    first = found.where("key <=> component_id").select("key").distinct()
    same = Window.partitionBy("key").orderBy(F.xxhash64("doc"))
    kept = keyed.join(first, keyed["key"].eqNullSafe(first["key"])).select("doc", keyed["key"])
    return kept.withColumn("n", F.row_number().over(same)).where("n = 1").select("doc.*")
