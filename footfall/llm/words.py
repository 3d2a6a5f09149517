"""Words of a text, as byte strings, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_LETTERS = bytes.maketrans(
    bytes(range(128)),
    bytes(c if c in _KEPT else c + 32 if 65 <= c <= 90 else 32 for c in range(128)),
)


def as_bytes(text: Column | str) -> Column:
    """A text column as UTF-8 bytes; null stays null."""
    return (F.col(text) if isinstance(text, str) else text).cast("string").cast("binary")


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space; none for null."""
    return text.lower().split() if text else []


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of a-z, 0-9 and non-ASCII characters; none for null."""
    return text.translate(_LETTERS).split() if text else []


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64)


def values(texts: pa.Array) -> Iterator[bytes | None]:
    """The byte strings of an Arrow array, one at a time."""
    return (x.as_py() for x in texts)
