"""Address lists: encode a snapshot, split a snapshot or history list.

Sensors join addresses with comma and space.  The original readers split on
the bare comma, which left a leading space on every address after the first;
``trim=False`` reproduces that, the default trims.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.timing import col_of


def split_tokens(text, trim: bool = True, keep_empty: bool = False) -> Column:
    """Split a list on every comma; optionally trim spaces and drop empty tokens."""
    parts = F.split(col_of(text), ",", -1)
    if trim:
        parts = F.transform(parts, lambda t: F.trim(t))
    if not keep_empty:
        parts = F.filter(parts, lambda t: F.length(t) > 0)
    return parts


def history_fields(text) -> tuple[Column, Column, Column]:
    """(address list text, serial, has_colon) of a history body ``list:serial[:...]``."""
    t = col_of(text)
    fields = F.split(t, ":", -1)
    has_colon = F.instr(t, ":") > 0
    return F.get(fields, 0), F.when(has_colon, F.get(fields, 1)), has_colon


def encode_snapshot(macs) -> Column:
    """Addresses, distinct and sorted, joined by comma and space."""
    return F.array_join(F.sort_array(F.array_distinct(col_of(macs))), ", ")
