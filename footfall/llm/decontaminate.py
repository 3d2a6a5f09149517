"""Benchmark decontamination by suffix arrays of the training text.

Each task sorts the suffixes of its own documents, shard by shard, and looks up
every suffix of the benchmark items by binary search.  Only stretches of
training text whose words all occur in the benchmark can hold a match, so only
their suffixes are sorted.  The benchmark lies in the shared folder in blocks of
bounded size, and a task holds one of them at a time; documents never move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import as_bytes, letter_words, values
from footfall.streaming.workspace import new_run

#: Bytes of benchmark text in one block, and of training text in one shard.
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 8 << 20
#: Occurrences handled at once.
_STEP = 1 << 20

RESULT = ("struct<n_words:long,n_hit:long,items:array<string>,"
          "matches:array<struct<item_id:string,item_start:long,start:long,length:long>>>")


class Benchmark:
    """Words of benchmark items as numbers, and where each window begins."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        texts = [letter_words(t) for _, t in items]
        self.ids = [i for i, _ in items]
        self.number = {w: k for k, w in enumerate(dict.fromkeys(chain.from_iterable(texts)), 1)}
        lengths = np.array([len(t) for t in texts], np.int64)
        self.text = np.fromiter(map(self.number.get, chain.from_iterable(texts)), np.int64, int(lengths.sum()))
        wide = np.minimum(lengths, window)
        counts = np.where(lengths > 0, lengths - wide + 1, 0)
        self.item = np.repeat(np.arange(len(items)), counts)
        self.offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.begin = np.repeat(np.cumsum(lengths) - lengths, counts) + self.offset
        self.width = np.repeat(wide, counts)


class SuffixArray:
    """Suffixes of a sequence of numbers, sorted by their first ``depth`` entries; 0 ends a suffix."""

    def __init__(self, text: np.ndarray, depth: int):
        n, step = len(text), 1
        rank = np.concatenate([text, np.zeros(depth + 1, np.int64)])
        order = np.argsort(text, kind="stable")
        while step < depth and n:
            key = rank[:n] * (int(rank.max()) + 1) + np.where(rank[:n] > 0, rank[step : step + n], 0)
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.concatenate([[1], np.diff(key[order]) > 0]))
            rank[order] = new
            rank[:n][text == 0] = 0
            step *= 2
        self.text = np.concatenate([text, np.zeros(depth + 1, np.int64)])
        self.order = order

    def find(self, texts: np.ndarray, begin: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with texts[begin : begin + width], for each query."""
        low, high = np.zeros(len(begin), np.int64), np.full(len(begin), len(self.order))
        for depth in range(int(width.max(initial=0))):
            live = np.flatnonzero((depth < width) & (low < high))
            word = texts[begin[live] + depth]
            low[live], high[live] = (self._edge(low[live], high[live], depth, word + more) for more in (0, 1))
        return low, high

    def _edge(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
        """The first suffix in each range whose entry at ``depth`` is not below ``word``."""
        while (open_ := low < high).any():
            mid = (low + high) // 2
            below = open_ & (self.text[self.order[np.minimum(mid, len(self.order) - 1)] + depth] < word)
            low, high = np.where(below, mid + 1, low), np.where(open_ & ~below, mid, high)
        return low


def _runs(known: np.ndarray, least: int) -> np.ndarray:
    """Positions inside runs of at least ``least`` true entries."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known.view(np.int8), [0]])))
    starts, stops = edges[::2], edges[1::2]
    long = stops - starts >= least
    starts, sizes = starts[long], (stops - starts)[long]
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search(texts: list[list[bytes]], benchmark: Benchmark) -> Iterator[tuple[int, int, int, int, int]]:
    """Longest matches with the benchmark as (text, item, start in the item, start in the text, length)."""
    if not len(benchmark.begin):
        return
    sizes = np.array([len(t) + 1 for t in texts], np.int64)  # a gap after each text
    ends = np.cumsum(sizes)
    gap = [b""]
    words = np.fromiter(map(benchmark.number.get, chain.from_iterable(chain(t, gap) for t in texts), repeat(0)),
                        np.int64, int(ends[-1]) if len(ends) else 0)
    at = _runs(words > 0, int(benchmark.width.min()))
    if not len(at):
        return
    place = np.arange(len(at)) + np.concatenate([[0], np.cumsum(np.diff(at) > 1)])  # a gap after each run
    text, source = np.zeros(place[-1] + 2, np.int64), np.zeros(place[-1] + 2, np.int64)
    text[place], source[place] = words[at], at
    suffixes = SuffixArray(text, int(benchmark.width.max()))
    low, high = suffixes.find(benchmark.text, benchmark.begin, benchmark.width)
    found = np.flatnonzero(high > low)
    if not len(found):
        return
    # Windows of an item stay together, so that a match is never cut.
    groups = np.cumsum(high[found] - low[found]) // _STEP
    parts = np.split(found, np.flatnonzero(np.diff(groups) * (np.diff(benchmark.item[found]) != 0)) + 1)
    starts = source[suffixes.order]
    for query, start in chain.from_iterable(_occurrences(p, low[p], high[p], benchmark, starts) for p in parts):
        order = np.lexsort((start, start - benchmark.offset[query], benchmark.item[query]))
        query, start = query[order], start[order]
        new = np.ones(len(query), bool)
        new[1:] = (np.diff(start) != 1) | (np.diff(benchmark.offset[query]) != 1) | (np.diff(benchmark.item[query]) != 0)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(query)) - 1
        of = np.searchsorted(ends, start[first], side="right")
        yield from zip(of.tolist(), benchmark.item[query[first]].tolist(), benchmark.offset[query[first]].tolist(),
                       (start[first] - (ends - sizes)[of]).tolist(),
                       (start[last] - start[first] + benchmark.width[query[last]]).tolist(), strict=True)


def _listed(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of some ranges, and the range of each."""
    sizes = high - low
    each = np.repeat(np.arange(len(low)), sizes)
    return np.arange(len(each)) + (low - np.cumsum(sizes) + sizes)[each], each


def _occurrences(windows: np.ndarray, low: np.ndarray, high: np.ndarray, benchmark: Benchmark,
                 starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows and where they start in the text, given their ranges in ``starts``.

    Repetitive items can occur in a repetitive text at nearly every place.
    They are taken in bands of distance between both starts: a match lies in
    one band, and each window starts at most once at each distance.
    """
    if (high - low).sum() <= 2 * _STEP:
        at, each = _listed(low, high)
        yield windows[each], starts[at]
        return
    ranges, which = np.unique(np.stack([low, high]), axis=1, return_inverse=True)
    at, each = _listed(*ranges)
    reach = int(starts.max()) + 2
    places = np.sort(each * reach + starts[at])  # the starts of each range in ascending order
    offset = benchmark.offset[windows]
    band = max(1, _STEP // len(windows))
    for distance in range(-int(offset.max()), reach, band):
        edges = (np.searchsorted(places, which * reach + np.clip(offset + d, 0, reach - 1)) for d in (distance, distance + band))
        at, each = _listed(*edges)
        if len(at):
            yield windows[each], places[at] % reach


def covered(spans: list[tuple[int, int]]) -> int:
    """Words in the union of (start, length) spans."""
    total, end = 0, 0
    for start, length in sorted(spans):
        total += max(0, start + length - max(start, end))
        end = max(end, start + length)
    return total


def _shards(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in values(texts):
        held.append(letter_words(text))
        size += len(text or b"")
        if size >= SHARD_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Files in the shared folder with all items, each of about ``BLOCK_BYTES`` of text."""
    spark, folder = benchmark.sparkSession, new_run(benchmark.sparkSession, "benchmark")
    rows = benchmark.select(F.col(f"`{id_col}`").cast("string").alias("id"), as_bytes(F.col(f"`{text_col}`")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows.repartition(math.ceil(size / BLOCK_BYTES) or 1).write.parquet(folder)
    return sorted(spark.read.schema(rows.schema).parquet(folder).inputFiles())


@lru_cache(maxsize=1)
def _block(file: str, window: int) -> Benchmark:
    store, path = pafs.FileSystem.from_uri(file)
    rows = pq.read_table(path, filesystem=store)
    return Benchmark([(i, t or b"") for i, t in zip(rows["id"].to_pylist(), rows["text"].to_pylist(), strict=True)], window)


def benchmark_matches(text: Column | str, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = 10) -> Column:
    """For each text: its words, words hit, items found and longest verbatim matches.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.  A word inside an occurrence of a window is hit.  ``items``
    are the ids with an occurring window, sorted as strings; repeated ids
    count once, a null id is listed as null.  ``matches`` has where each
    longest match starts in the item and in the text, in words.  A null or
    empty text has no words, and an empty benchmark hits nothing.
    """
    blocks = benchmark_blocks(benchmark, id_col, text_col)

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for shard in _shards(texts):
            rows = [{"n_words": len(t), "n_hit": 0, "items": [], "matches": []} for t in shard]
            for file in blocks:
                block = _block(file, window)
                for k, item, item_start, start, length in search(shard, block):
                    rows[k]["matches"].append({"item_id": block.ids[item], "item_start": item_start,
                                               "start": start, "length": length})
            for row in rows:
                if row["matches"]:
                    row["n_hit"] = covered([(m["start"], m["length"]) for m in row["matches"]])
                    row["items"] = sorted({m["item_id"] for m in row["matches"]}, key=lambda x: (x is None, x or ""))
            out += rows
        return pa.array(out, ARROW_RESULT)

    return scan(as_bytes(text))


ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
    ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()),
                                    ("length", pa.int64())])))])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    hit = benchmark_matches(F.col(f"`{text_col}`"), benchmark, window=window)["n_hit"]
    return docs.where(hit == 0)
