"""The count-list text that audience jobs publish and displays read.

A count list looks like ``[('staff', 3), ('student', 12)]``.  A name is
written in single quotes unless it holds a single quote, then in double
quotes.  Readers accept an optional ``u`` before the name, as older
publishers wrote, and reject any other text: the body is matched as a whole
against the grammar and never evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.timing import col_of

_NAME = r"""(?:'([^']*)'|"([^"]*)")"""
_PAIR = r"\(u?" + _NAME + r", ([0-9]+)\)"
_PAIR_NC = r"""\(u?(?:'[^']*'|"[^"]*"), [0-9]+\)"""
# Whole-text grammar: '[' pairs joined by ', ' ']' (zero pairs allowed).  The
# repetition never backtracks, so a list may have any length.
COUNT_LIST_RE = r"\A\[(?:" + _PAIR_NC + r"(?:, " + _PAIR_NC + r")*+)?\]\z"
PAIR_RE = _PAIR


def quote_name(name) -> Column:
    n = col_of(name)
    return F.when(F.instr(n, "'") > 0, F.concat(F.lit('"'), n, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), n, F.lit("'")))


def format_pair(name, value) -> Column:
    return F.concat(F.lit("("), quote_name(name), F.lit(", "), col_of(value).cast("string"), F.lit(")"))


def encode_pairs(pairs, name_field: str = "type_name", value_field: str = "n") -> Column:
    """Write an array of (name, value) structs, in array order, as a count list."""
    body = F.array_join(F.transform(col_of(pairs), lambda p: format_pair(p[name_field], p[value_field])), ", ")
    return F.concat(F.lit("["), body, F.lit("]"))


def is_count_list(text) -> Column:
    return col_of(text).rlike(COUNT_LIST_RE)


def parse_pairs(text) -> Column:
    """Pairs of a valid count list as ``array<struct<position int, type_name string, n bigint>>``.

    Null when the text does not follow the grammar, or when a count or the
    total of all counts does not fit a bigint.
    """
    t = col_of(text)
    single = F.regexp_extract_all(t, F.lit(PAIR_RE), 1)
    double = F.regexp_extract_all(t, F.lit(PAIR_RE), 2)
    digits = F.regexp_extract_all(t, F.lit(PAIR_RE), 3)
    zipped = F.arrays_zip(single.alias("s"), double.alias("d"), digits.alias("v"))
    pairs = F.transform(
        zipped,
        lambda p, i: F.struct(
            (i + 1).cast("int").alias("position"),
            F.when(F.length(p["s"]) > 0, p["s"]).otherwise(p["d"]).alias("type_name"),
            p["v"].try_cast("bigint").alias("n"),
        ),
    )
    total = F.aggregate(pairs, F.lit(0).cast("bigint"), lambda acc, p: F.try_add(acc, p["n"]))
    return F.when(is_count_list(t) & total.isNotNull(), pairs)
