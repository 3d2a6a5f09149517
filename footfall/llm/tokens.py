"""Token ids of whole texts, and files of them in ORC."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.llm.prefix import running_sums
from footfall.llm.words import as_bytes

#: Bytes of words and their ids that a task keeps, in each of two generations.
CACHED_BYTES = 40 << 20
#: ORC keeps the smallest and largest id of each stripe and of every 10,000 rows, and a Bloom filter of the ids.
ORC_OPTIONS = {"orc.bloom.filter.fpp": "0.01", "orc.row.index.stride": "10000", "orc.stripe.size": str(64 << 20)}


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Kept:
    """Byte strings by key, of which those in use stay.

    When the new generation is full, it becomes the old one, and the entries
    that nobody asked for since then go.  Entries of the old generation that
    are asked for move to the new one.
    """

    _ENTRY = 200  # bytes of a key, a value and their place in the table, besides their text

    def __init__(self, room: int):
        self.new, self.old, self.room, self.held = {}, {}, room, 0

    def get(self, key: bytes | str) -> bytes | None:
        found = self.new.get(key)
        if found is None:
            found = self.old.get(key)
            if found is not None:
                self.put(key, found)
        return found

    def put(self, key: bytes | str, value: bytes) -> bytes:
        if self.held > self.room:
            self.old, self.new, self.held = self.new, {}, 0
        self.new[key] = value
        self.held += len(key) + len(value) + self._ENTRY
        return value


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    Tokenizers that drop white space and normalise letter by letter give a
    text the ids of its words in turn.  For those, the ids of frequent words
    are kept.  Letters are lowered first if the tokenizer does so too, and
    marks at the end of a word are encoded by themselves, so that a word is
    looked up in one spelling.  Any other tokenizer gets whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_word = _drops_space(self.tokenizer)
        self.ids = Kept(CACHED_BYTES)
        self.letters = _letters(self.tokenizer) if self.by_word else {}
        self.table = str.maketrans(self.letters)
        self.plain = re.compile(f"[{''.join(self.letters) or '^\\s\\S'}]+").fullmatch
        self.lowers = self.by_word and self.tokenizer.normalizer is not None and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        marks = _marks(self.tokenizer) if self.by_word else ""
        mark = f"[{re.escape(marks)}]"
        self.marks = re.compile(f"{mark}(?<=[A-Za-z].){mark}*+(?!\\S)".encode()) if marks else None

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole(text.decode())
        words = self._one_spelling(text).split()
        found = list(map(self.ids.new.get, words))
        if None in found:
            found = [x or self._word(w) for w, x in zip(words, found, strict=True)]
        return b"".join(found)

    def _one_spelling(self, text: bytes) -> bytes:
        """A text with the same ids, in lower case and with spaces before final marks where that is safe."""
        line = text.decode()
        low = line.lower()
        if any(t in low for t in self.added):
            return text
        # Accents that are still apart could join a small letter only, and a final sigma has a small letter of its own.
        if self.lowers and "Σ" not in line and is_normalized("NFC", line) and is_normalized("NFC", low):
            text = low.encode()
        return self.marks.sub(rb" \g<0>", text) if self.marks else text

    def _word(self, word: bytes) -> bytes:
        """Ids of a word that is not in use; one of plain letters needs only the last step of the tokenizer."""
        found = self.ids.get(word)
        if found is None:
            text = word.decode()
            found = self.ids.put(word, self._spelled(text) if self.plain(text) else self._whole(text))
        return found

    def _spelled(self, letters: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(letters.translate(self.table))]).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _marks(tokenizer: Tokenizer) -> str:
    """ASCII marks that the tokenizer cuts off the end of a word, alone and in a row."""
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str
    apart = [m for m in map(chr, range(0x21, 0x7F)) if not m.isalnum() and [x[1] for x in pieces(f"a{m}{m}")] == [(0, 1), (1, 3)]]
    return "".join(apart)


def _letters(tokenizer: Tokenizer) -> dict[str, str]:
    """How the tokenizer's model gets to see each Latin letter, for letters that stay single words."""
    seen = {}
    for letter in filter(str.isalpha, map(chr, range(0x41, 0x180))):
        normal = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        if normal.isalpha() and len(pieces) == 1:
            seen[letter] = pieces[0][0]
    return seen


def _drops_space(tokenizer: Tokenizer) -> bool:
    """Whether a text's ids are those of its words: no step looks or writes across white space."""
    steps = json.loads(tokenizer.to_str())
    normal = steps["normalizer"] or {"type": "Sequence", "normalizers": []}
    kinds = [x["type"] for x in normal.get("normalizers", [normal])]
    spaces = [x for x in normal.get("normalizers", []) if x["type"] == "Replace"]
    if set(kinds) - {"NFC", "Lowercase", "Replace"} or any(x["pattern"] != {"Regex": r"\s+"} or x["content"] != " " for x in spaces):
        return False
    if tokenizer.pre_tokenizer is None:
        return False
    sample = "one two, three.\n4 5 ; six's \t seven"
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(sample)
    return all(sample[a:b].split() == [sample[a:b]] for _, (a, b) in pieces)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each process, which keeps its words from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _encoded(texts: pa.Array, path: str, tail: bytes) -> list[bytes]:
    encode = encoder(path).encode
    return [encode(t.as_py() or b"") + tail for t in texts]


def token_ids(text: Column | str, path: str, end: int | None = None) -> Column:
    """Column of the ids of each whole text, then ``end`` if given; a null text is empty."""
    tail = b"" if end is None else np.array([end], "<u4").tobytes()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = _encoded(texts, path, tail)
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    return ids(as_bytes(text))


def token_count(text: Column | str, path: str) -> Column:
    """Column of how many ids each whole text has; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(x) // 4 for x in _encoded(texts, path, b"")], pa.int64())

    return count(as_bytes(text))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write (id, tokens) to new ORC files under ``path``, ids ascending within and across the files.

    ORC stores the ids of a stripe run by run with as few bits as they need,
    so stripes can be read in parallel and skipped by their row index and Bloom
    filter.  Null ids come first; null texts have only the end id.
    """
    ordered = docs.select(F.col(f"`{id_col}`").alias(id_col), as_bytes(F.col(f"`{text_col}`")).alias("text"))
    ordered = ordered.repartitionByRange(F.col(f"`{id_col}`")).sortWithinPartitions(F.col(f"`{id_col}`"))
    written = ordered.select(f"`{id_col}`", token_ids(F.col("text"), tokenizer, end).alias("tokens"))
    written.write.options(**ORC_OPTIONS, **{"orc.bloom.filter.columns": id_col}).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; a filter on the id skips files, stripes and row groups by their metadata."""
    return spark.read.orc(path)


def token_digests(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Per document as the files hold it: start (ids before it), n_tokens and ids_crc32 (unsigned, of the id bytes)."""

    @F.arrow_udf("long")
    def crc32(lists: pa.Array) -> pa.Array:
        data = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        edges = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(data[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.int64())

    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    read = read_tokens(spark, path).select(F.col(f"`{id_col}`").alias("id"), F.size("tokens").cast("long").alias("n_tokens"),
                                           crc32("tokens").alias("ids_crc32"), part.alias("block")).checkpoint()
    order = [F.col("id"), F.col("ids_crc32"), F.col("n_tokens")]
    return running_sums(read, [], order, {"start": F.col("n_tokens")}).select(
        F.col("id").alias(id_col), "start", "n_tokens", "ids_crc32")
