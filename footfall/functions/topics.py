"""Topic binding patterns: ``*`` matches one word, ``#`` zero or more.

A pattern becomes an anchored regular expression over the routing key with a
leading dot, so every word, including an empty one, is ``\\.`` followed by
non-dot characters.  The expression runs inside the JVM (``rlike``), so
matching stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column

from footfall.functions.envelope import topic
from footfall.functions.timing import col_of
from pyspark.sql import functions as F


def _literal(word: str) -> str:
    out = []
    for ch in word:
        if ch.isascii() and not (ch.isalnum() or ch == "_"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def pattern_regex(pattern: str) -> str:
    """Anchored Java regex for a binding key, to be matched against ``'.' + topic``."""
    parts = []
    for word in pattern.split("."):
        if word == "*":
            parts.append(r"\.[^.]*")
        elif word == "#":
            parts.append(r"(?:\.[^.]*)*")
        else:
            parts.append(r"\." + _literal(word))
    return r"\A" + "".join(parts) + r"\z"


def regex_of(pattern: Column) -> Column:
    """``pattern_regex`` for a column of binding keys."""
    def quoted(word: Column) -> Column:
        return F.concat(F.lit(r"\.\Q"), F.replace(word, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))

    parts = F.transform(F.split(pattern, r"\."), lambda word: F.when(word == "*", r"\.[^.]*")
                        .when(word == "#", r"(?:\.[^.]*)*").otherwise(quoted(word)))
    return F.concat(F.lit(r"\A"), F.array_join(parts, ""), F.lit(r"\z"))


def pattern_token(pattern: Column) -> Column:
    """A token that every topic matching the binding key has among its ``topic_tokens``.

    It is the last literal word, which tells topics apart best.  Keys of
    wildcards alone ask for a number of words, or for at least that many.
    """
    words = F.split(pattern, r"\.")
    literal = F.filter(words, lambda w: ~w.isin("*", "#"))
    stars = F.size(F.filter(words, lambda w: w == "*")).cast("string")
    count = F.concat(F.when(F.array_contains(words, "#"), "at least ").otherwise("exactly "), stars)
    return F.when(F.size(literal) > 0, F.concat(F.lit("word "), F.element_at(literal, -1))).otherwise(count)


def topic_tokens(routing_topic: Column) -> Column:
    """The distinct words of a topic and the word counts that it meets, as ``pattern_token`` writes them."""
    words = F.split(routing_topic, r"\.")
    return F.concat(F.transform(F.array_distinct(words), lambda w: F.concat(F.lit("word "), w)),
                    F.array(F.concat(F.lit("exactly "), F.size(words).cast("string"))),
                    F.transform(F.sequence(F.lit(0), F.size(words)), lambda n: F.concat(F.lit("at least "), n.cast("string"))))


def matches(pattern: str,routing_key="routing_key") -> Column:
    """True where the routing key (``/`` read as ``.``) matches the binding pattern."""
    return F.concat(F.lit("."), topic(col_of(routing_key))).rlike(pattern_regex(pattern))
