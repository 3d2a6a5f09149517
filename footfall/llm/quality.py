"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"

#: Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "for", "was", "on", "with", "as", "by", "this", "are",
    "der", "die", "und", "den", "von", "das", "zu", "sich", "mit", "für", "nicht", "des", "auf", "ist", "im", "ein",
    "de", "la", "le", "et", "en", "les", "un", "du", "une", "que", "pour", "est", "dans", "qui", "par", "au", "sur",
    "el", "las", "y", "los", "se", "del", "por", "con", "para", "no", "su", "al", "es", "lo",
)


class Rule(NamedTuple):
    """A text passes if ``low`` <= ``metric`` <= ``high``; metric is SQL over the columns of ``measures``."""

    name: str
    metric: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", "try_divide(word_chars, n_words)", 2, 14),
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", 0, 0.25),
    Rule("stop_word_share", "try_divide(n_stop_words, n_words)", 0.04, 1),
    Rule("repeated_line_share", "try_divide(n_dup_lines, n_lines)", 0, 0.5),
)
#: Rules that hold before all others.
BASE_RULES = (
    Rule("too_short", "n_words", 50, float("inf")),
    Rule("repeats_itself", "try_divide(n_repeat_words, n_words)", 0, 0.5),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def compiled(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row of measures breaks; a text without words breaks all."""
    broken = (F.when(F.coalesce(F.expr(r.metric).between(r.low, r.high), F.lit(False)), F.lit(None).cast("string"))
              .otherwise(F.lit(r.name)) for r in rules)
    return F.array_compact(F.array(*broken))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _repeated(hashes: Column, width: int) -> Column:
    """Words inside windows whose hash occurs twice or more; ``hashes`` has one for each window, in order."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _let(ordered, lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"])
                                             | (x["h"] == F.get(s, i + 1)["h"])))
    starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
    start = F.struct(F.lit(-width).alias("last"), F.lit(0).cast("long").alias("n"))
    total = F.aggregate(starts, start, lambda a, i: F.struct(
        i.alias("last"), (a["n"] + F.least(F.lit(width), i - a["last"])).alias("n")))["n"]
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(total)


def measures(docs: DataFrame, text_col: str = "text", window: int = 3) -> DataFrame:
    """Columns doc (all columns of ``docs``) and ``MEASURES`` (long) of each whole text.

    Words are runs without ASCII white space.  A line that has a word and
    equals an earlier one is repeated.  n_repeat_words counts the words in
    windows of ``window`` words that the text holds at least twice.  Null and
    empty texts measure 0 everywhere; repeated rows each keep their row.
    """
    text = F.coalesce(F.col("doc")[text_col].cast("string"), F.lit(""))
    split = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).select(
        "doc",
        F.array_remove(F.split(text, f"[{SPACE}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\f\r")) != "").alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    windows = F.when(F.size("words") >= window, F.transform(
        F.sequence(F.lit(0), F.size("words") - window),
        lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(window))))).otherwise(F.array().cast("array<long>"))
    counted = split.select(
        "doc", "n_symbols", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _let(windows, lambda h: _repeated(h, window)).alias("n_repeat_words"))
    return counted.select("doc", *MEASURES)


def judged(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` with base_failed, kept and the names of the broken rules."""
    checked = measures(docs, text_col).select("*", compiled(BASE_RULES).alias("base"), compiled(rules).alias("more"))
    return checked.select("doc", *MEASURES, (F.size("base") > 0).alias("base_failed"),
                          (F.size("base") + F.size("more") == 0).alias("kept"),
                          F.concat("base", "more").alias("broken_rules"))


def good_documents(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    # A filter would be pushed below the measures and repeat their work for every word; a generator stays here.
    return judged(docs, text_col, rules).select(F.inline(F.when(F.col("kept"), F.array("doc"))))
