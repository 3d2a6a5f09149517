"""Language model scores from an n-gram trie in Elias-Fano levels that tasks map into memory.

The first level holds all words of the training text with their counts.  The
second holds, for each word, the words that follow it with their smoothed
probabilities, and the third the same for each pair.  Probabilities are stored
in two bytes, in equal steps of their logarithm.  A word that never followed a
pair is scored by the word before it, and then by itself.  Each level is cut into shards by
hash; the successors of one word are spread over as many shards as the first
level has.  Tasks build the shards from packed counts and write them to a
folder that all executors share; scoring maps the shards and looks up the
words of many documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.llm.storage import located, whole_file
from footfall.llm.words import as_bytes, spaced_words, values, word_hashes

#: Hashes of the marks before and after a text.
START, END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0x1B873593CC9E2D51)
LOWER = np.uint64(0xFFFFFFFF)
#: Bytes of text whose words a task counts or looks up at once, and of training text in a shard.
CHUNK_BYTES = 6 << 20
SHARD_BYTES = 16 << 20
#: Each of so many passes over the text counts the triples of one part of the shards, so that only these lie on disk at a time.
PASSES = 2
#: Taken off each count and given to words that did not follow (absolute discounting).
DISCOUNT = 0.75
#: Steps in which each halving of a probability is stored.  Two bytes reach down to 2**-63, below the share of any count.
STEPS = 1024


def coded(chances: np.ndarray) -> np.ndarray:
    """Probabilities above 0 in two bytes each; the relative error is below 0.04 percent."""
    return np.rint(-STEPS * np.log2(chances)).astype("<u2")


def decoded(codes: np.ndarray) -> np.ndarray:
    return np.exp2(codes / -STEPS)


class EliasFano:
    """A rising sequence of 64-bit numbers: low bytes as they are, the rest in unary."""

    @staticmethod
    def encode(numbers: np.ndarray, top_bits: int) -> dict[str, np.ndarray]:
        n = max(1, len(numbers))
        # The number of low bytes that takes the least room; the unary part and its rank have a bit for each entry and each step.
        low = min(range(8), key=lambda b: b * n + ((1 << max(0, top_bits - 8 * b)) + n) // 4)
        high = (numbers >> np.uint64(8 * low)).astype(np.int64)
        ones = high + np.arange(len(numbers))
        bits = np.zeros((max(1 << max(0, top_bits - 8 * low), int(high[-1]) + 1 if len(high) else 1) + len(numbers)) // 64 * 64 + 64, np.uint8)
        bits[ones] = 1
        words = np.packbits(bits, bitorder="little").view("<u8")
        rank = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        parts = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :low]
        return {"low": np.ascontiguousarray(parts).reshape(-1), "upper": words, "rank": rank, "size": np.array([len(numbers), low])}

    def __init__(self, parts: dict[str, np.ndarray]):
        self.upper, self.rank = parts["upper"], parts["rank"]
        self.n, self.bytes = (int(x) for x in parts["size"])
        self.low = parts["low"].reshape(self.n, self.bytes)
        self.zeros = np.arange(len(self.rank)) * 64 - self.rank

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Where the k-th one (or zero) of the unary part is."""
        before = self.rank if bit else self.zeros
        word = np.searchsorted(before, k, side="right") - 1
        word = np.minimum(word, len(self.upper) - 1)
        left = k - before[word]
        bits = self.upper[word] if bit else ~self.upper[word]
        at = np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = np.bitwise_count((bits >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.int64)
            over = left >= part
            at, left = at + width * over, left - part * over
        return word * 64 + at

    def _low(self, i: np.ndarray) -> np.ndarray:
        out = np.zeros(len(i), np.uint64)
        for b in range(self.bytes):
            out |= self.low[i, b].astype(np.uint64) << np.uint64(8 * b)
        return out

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        return ((self._select(i, 1) - i).astype(np.uint64) << np.uint64(8 * self.bytes)) | self._low(i)

    def successor(self, x: np.ndarray) -> np.ndarray:
        """The place of the first number that is not below each x."""
        high = (x >> np.uint64(8 * self.bytes)).astype(np.int64)
        stop = self._select(high, 0) - high
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - np.maximum(high - 1, 0), 0)
        rest = x & np.uint64((1 << (8 * self.bytes)) - 1)
        return lower_bound(start, stop, lambda i: self._low(i) < rest)


def lower_bound(low: np.ndarray, high: np.ndarray, below) -> np.ndarray:
    """Binary search in many ranges at once; ``below`` tells for places whether their entry is too small."""
    while (live := low < high).any():
        middle = np.where(live, (low + high) // 2, 0)
        small = below(middle) & live
        low, high = np.where(small, middle + 1, low), np.where(live & ~small, middle, high)
    return low


def write_level(folder: str, name: str, parts: dict[str, np.ndarray]) -> None:
    """Write arrays as one Arrow file; a task that runs twice replaces the file whole."""
    lists = [pa.LargeListArray.from_arrays(pa.array([0, len(v)], pa.int64()), pa.array(v)) for v in parts.values()]
    batch = pa.RecordBatch.from_arrays(lists, list(parts))
    with whole_file(folder, name) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)


@lru_cache(maxsize=4096)
def level(kind: type, folder: str, name: str):
    """A shard, mapped into memory where the folder is a mounted one; None if no word fell into it."""
    store, path = located(folder)
    if store.get_file_info(f"{path}/{name}").type != pafs.FileType.File:
        return None
    file = pa.memory_map(f"{path}/{name}") if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(f"{path}/{name}")
    batch = pa.ipc.open_file(file).get_batch(0)
    return kind({k: batch.column(i).values.to_numpy() for i, k in enumerate(batch.schema.names)})


class Words:
    """A shard of the first level: hashes of words, their exact counts, and how many different words follow."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.keys, self.counts = EliasFano(parts), parts["counts"]

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        return EliasFano.encode(keys, 64) | {"counts": counts}

    def find(self, keys: np.ndarray, mask: np.uint64 = np.uint64(0)) -> np.ndarray:
        """Places of words, -1 for unknown ones.  Bits under ``mask`` are not compared."""
        at = np.minimum(self.keys.successor(keys & ~mask), self.keys.n - 1)
        return np.where((self.keys[at] ^ keys) & ~mask == 0, at, -1)


class Followers:
    """Words that follow each entry of the level above: where each entry's range begins, the words, and their chances."""

    def __init__(self, parts: dict[str, np.ndarray], name: str):
        self.pointers = EliasFano({k: parts[f"{name}_{k}"] for k in ("low", "upper", "rank", "size")})
        self.words, self.codes = parts[f"{name}_words"], parts[f"{name}_codes"]

    @staticmethod
    def build(name: str, first: np.ndarray, words: np.ndarray, chances: np.ndarray) -> dict[str, np.ndarray]:
        parts = EliasFano.encode(np.append(first, len(words)).astype(np.uint64), len(words).bit_length()) | {
            "words": words.astype("<u4"), "codes": coded(chances)}
        return {f"{name}_{k}": v for k, v in parts.items()}

    def sizes(self, entries: np.ndarray) -> np.ndarray:
        """How many different words follow each entry."""
        return self.pointers[entries + 1].astype(np.int64) - self.pointers[entries].astype(np.int64)

    def find(self, entries: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places of words after entries of the level above; -1 if they never followed, or for entry -1."""
        each, where = np.unique(entries, return_inverse=True)
        low, high = (np.where(each >= 0, self.pointers[np.maximum(each + k, 0)], 0).astype(np.int64)[where] for k in (0, 1))
        at = lower_bound(low, high, lambda i: self.words[i] < words)
        return np.where((at < high) & (self.words[np.minimum(at, len(self.words) - 1)] == words), at, -1)

    def chances(self, places: np.ndarray) -> np.ndarray:
        """The discounted shares of the words at some places; 0 for place -1."""
        return np.where(places >= 0, decoded(self.codes[places]), 0.0)


class Successors:
    """A shard of the second and third level: contexts, the words that follow them, and the words that follow those pairs.

    ``rest`` is what the discounts of a pair's successors leave to words that did not follow it.
    """

    def __init__(self, parts: dict[str, np.ndarray]):
        self.contexts = EliasFano({k: parts[f"context_{k}"] for k in ("low", "upper", "rank", "size")})
        self.pairs, self.triples, self.rest = Followers(parts, "pair"), Followers(parts, "triple"), parts["rest"]

    @staticmethod
    def build(pairs: np.ndarray, after: np.ndarray, counts: np.ndarray, words: Words) -> dict[str, np.ndarray]:
        """From sorted pairs, the word after each, how often all three came together, and the shard of their first words."""
        start = _starts(pairs)
        each, different = pairs[start], np.diff(np.append(start, len(pairs)))
        together = np.add.reduceat(counts, start)
        context = _starts(each >> np.uint64(32))
        names = each[context] >> np.uint64(32)
        total = np.repeat(words.counts[words.find(names << np.uint64(32), LOWER)], np.diff(np.append(context, len(each))))
        # A rare word whose hash is cut to that of another one shares its successors, which can be more than its count.
        return {f"context_{k}": v for k, v in EliasFano.encode(names, 32).items()} | Followers.build(
            "pair", context, each & LOWER, (np.minimum(together, total) - DISCOUNT) / total) | Followers.build(
            "triple", start, after, (counts - DISCOUNT) / np.repeat(together, different)) | {
            "rest": coded(DISCOUNT * different / together)}

    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """All contexts, and how many successors each has."""
        every = np.arange(self.contexts.n)
        return self.contexts[every], self.pairs.sizes(every)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Places of pairs, -1 for those that never occurred."""
        each, where = np.unique(pairs >> np.uint64(32), return_inverse=True)
        place = np.minimum(self.contexts.successor(each), self.contexts.n - 1)
        return self.pairs.find(np.where(self.contexts[place] == each, place, -1)[where], (pairs & LOWER).astype("<u4"))


class Model(NamedTuple):
    """Where the levels are, how many shards the first has, and the training texts, tokens and distinct tokens."""

    folder: str
    shards: int
    texts: int
    tokens: int
    types: int


def _chunks(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in values(texts):
        held.append(spaced_words(text))
        size += len(text or b"")
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _tokens(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of some texts, the token before and after each, and each text's number of tokens."""
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    ends = np.cumsum(sizes) - 1
    tokens = np.empty(int(sizes.sum()), np.uint64)
    inner = np.ones(len(tokens), bool)
    inner[ends] = False
    tokens[inner], tokens[ends] = word_hashes(chain.from_iterable(texts)), END
    before, after = np.roll(tokens, 1), np.roll(tokens, -1)
    before[ends - sizes + 1] = after[ends] = START
    return tokens, before, after, sizes


def _pairs(tokens: np.ndarray, before: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pair in 64 bits, and its shard; a context's shard of the first level can be told from it."""
    n = np.uint64(shards)
    return (before & ~LOWER) | (tokens >> np.uint64(32)), (before % n) * n + tokens % n


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    first = _starts(keys)
    return keys[first], np.add.reduceat(counts[order], first, dtype=counts.dtype) if len(first) else counts[:0]


def _summed_triples(pairs: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    each, where = np.unique(pairs, return_inverse=True)
    keys, counts = _summed(where.astype(np.uint64) << np.uint64(32) | after, counts)
    return each[keys >> np.uint64(32)], (keys & LOWER).astype("<u4"), counts


def _packed_counts(texts: DataFrame, shards: int, triples: bool, turn: int = 0, turns: int = 1) -> DataFrame:
    """Counts of words or triples as (shard, keys, after, counts), one row for each chunk of text and shard.

    Only shards whose number leaves ``turn`` when divided by ``turns`` are counted.
    Keys are sorted and stored byte by byte, the first bytes of all keys
    together, since these compress well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                keys, before, after, _ = _tokens(chunk)
                keys, shard = _pairs(keys, before, shards) if triples else (keys, keys % np.uint64(shards))
                mine = np.flatnonzero(shard % np.uint64(turns) == turn)
                if not len(mine):
                    continue
                order = mine[np.argsort(shard[mine], kind="stable")]
                keys, after, shard = keys[order], after[order] >> np.uint64(32), shard[order]
                rows = []
                for a, b in pairwise([*_starts(shard), len(shard)]):
                    one = np.ones(b - a, "<u4")
                    found, *rest = _summed_triples(keys[a:b], after[a:b], one) if triples else _summed(keys[a:b], one)
                    rows.append((int(shard[a]), found.view(np.uint8).reshape(-1, 8).T.tobytes(),
                                 rest[0].tobytes() if triples else b"", rest[-1].tobytes()))
                kinds = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 ["shard", "keys", "after", "counts"])

    return texts.mapInArrow(count, "shard int, keys binary, after binary, counts binary")


def _joined(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The shard, and its keys, words after them (none for single words) and counts from all chunks."""
    keys = np.concatenate([np.frombuffer(x.as_py(), np.uint8).reshape(8, -1).T.copy().view("<u8")[:, 0] for x in table["keys"]])
    after, counts = (np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in table[c]]) for c in ("after", "counts"))
    return table["shard"][0].as_py(), keys, after, counts.astype(np.int64)


def _written(shards: DataFrame) -> list[Row]:
    """Run a job that writes shards and return its summary, one row for each; the counts that it shuffled leave the disk at once."""
    conf, key = shards.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return shards.select("*").collect()  # the setting counts for frames that are made under it
    finally:
        conf.set(key, before)


def build(docs: DataFrame, folder: str, text_col: str = "text") -> Model:
    """Count all texts and write the trie under ``folder``, which all executors must share.

    Null and empty texts count as one end mark.  Without rows every word is unknown.
    """
    texts = docs.select(as_bytes(F.col(f"`{text_col}`")).alias("text"))
    size, n_texts = docs.agg(F.coalesce(F.sum(F.octet_length(F.col(f"`{text_col}`"))), F.lit(0)), F.count("*")).first()
    shards = max(1, int(np.ceil(np.sqrt(size / SHARD_BYTES))))
    summary = "types long, tokens long"

    def words(table: pa.Table) -> pa.Table:
        shard, keys, _, counts = _joined(table)
        keys, counts = _summed(keys, counts)
        with_start = (np.append(keys, START), np.append(counts, n_texts)) if int(START) % shards == shard else (keys, counts)
        write_level(folder, f"words-{shard}", Words.build(*_summed(*with_start)))
        return pa.table({"types": [len(keys)], "tokens": [int(counts.sum())]})

    def successors(table: pa.Table) -> pa.Table:
        shard, *triples = _joined(table)
        pairs, after, counts = _summed_triples(*triples)
        first = level(Words, folder, f"words-{shard // shards}")
        write_level(folder, f"successors-{shard}", Successors.build(pairs, after, counts, first))
        return pa.table({"types": [len(pairs)], "tokens": [shard]})

    one = _packed_counts(texts, shards, triples=False)
    made = _written(one.groupBy("shard").applyInArrow(words, summary))
    for turn in range(PASSES):
        more = _packed_counts(texts, shards, triples=True, turn=turn, turns=PASSES)
        _written(more.groupBy("shard").applyInArrow(successors, summary))

    def followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(b.column(0).to_pylist() for b in batches):
            first = level(Words, folder, f"words-{shard}")
            each = np.zeros(first.keys.n if first else 0, np.int64)
            for k in range(shard * shards, (shard + 1) * shards):
                if second := level(Successors, folder, f"successors-{k}"):
                    contexts, sizes = second.sizes()
                    each[first.find(contexts << np.uint64(32), LOWER)] += sizes
            write_level(folder, f"followers-{shard}", {"different": each})
            yield pa.RecordBatch.from_arrays([pa.array([shard])], ["shard"])

    docs.sparkSession.range(shards).mapInArrow(followers, "shard long").collect()
    return Model(folder, shards, n_texts, sum(r.tokens for r in made), sum(r.types for r in made))


def _score(texts: list[list[bytes]], model: Model) -> dict[str, np.ndarray]:
    tokens, before, after, sizes = _tokens(texts)
    starts = np.cumsum(sizes) - sizes
    words, where = np.unique(np.append(tokens, START), return_inverse=True)
    counts, different = np.zeros((2, len(words)), np.int64)
    shard = words % np.uint64(model.shards)
    for s in range(model.shards):
        mine = np.flatnonzero(shard == s)
        if len(mine) and (found := level(Words, model.folder, f"words-{s}")):
            place = found.find(words[mine])
            mine, place = mine[place >= 0], place[place >= 0]
            counts[mine] = found.counts[place]
            different[mine] = level(dict, model.folder, f"followers-{s}")["different"][place]
    count, context = counts[where[:-1]], np.roll(where[:-1], 1)
    context[starts] = where[-1]
    pairs, shard = _pairs(tokens, before, model.shards)
    # Each token's chance after the one before, the next one's chance after the two, and what the two leave to other words.
    seen, followed, rest = np.zeros((3, len(tokens)))
    order = np.argsort(shard, kind="stable")
    for a, b in pairwise([*_starts(shard[order]), len(order)]):
        at = order[a:b]
        if found := level(Successors, model.folder, f"successors-{shard[at[0]]}"):
            place = found.find(pairs[at])
            at, place = at[place >= 0], place[place >= 0]
            seen[at], rest[at] = found.pairs.chances(place), decoded(found.rest[place])
            followed[at] = found.triples.chances(found.triples.find(place, (after[at] >> np.uint64(32)).astype("<u4")))
    total, types = max(model.tokens, 1), model.types
    single = (np.maximum(count - DISCOUNT, 0) + (DISCOUNT * types or total) / (types + 1)) / total
    left = np.where(different > 0, DISCOUNT * different / np.maximum(counts, 1), 1.0)[context]
    chance = np.minimum(seen + left * single, 1)
    known = np.flatnonzero((seen > 0) & (tokens != END))  # pairs with a token after them
    chance[known + 1] = np.minimum(followed[known] + rest[known] * chance[known + 1], 1)
    score = np.log10(chance)
    base = np.log10((count + 1) / (model.tokens + types + 1))
    return {"n_tokens": sizes, "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts)}


def scores(text: Column | str, model: Model) -> Column:
    """Column (n_tokens, n_known, base_score, score) for each whole text.

    Tokens are lower-cased words between white space, then one end mark.
    score is the log10 probability under the trie; base_score that of single
    words with one added to each count.  A null or empty text is one end mark.
    """

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def score(texts: pa.Array) -> pa.Array:
        found = [_score(chunk, model) for chunk in _chunks(texts)]
        names = ["n_tokens", "n_known", "base_score", "score"]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([f[n] for f in found]) if found else [], k)
                                           for n, k in zip(names, kinds, strict=True)], names)

    return score(as_bytes(text))
