"""Audience share and display slots.

A display divides its ten slots among person types: each type's share of the
audience is rounded to two decimals and multiplied by ten, then truncated.
Rounding works on the exact binary value of the double share, so a share
stored as 0.29499999... (59 of 200) rounds to 0.29 and gets 2 slots, while a
share of 0.09500000... (19 of 200) rounds to 0.10 and gets 1.

``floor(10 * round2(share))`` equals the number of boundaries
``(j - 0.05) / 10`` (j = 1..10) that the share lies strictly above.  No such
boundary is a double, so for each one we take the smallest double above it;
``share >= that double`` is then exact, with no decimal conversion at run time.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall import config
from footfall.functions.timing import col_of


def _smallest_double_above(q: Fraction) -> float:
    d = float(q)
    return d if Fraction(d) > q else math.nextafter(d, math.inf)


# Smallest doubles above 0.095, 0.195, ..., 0.995: a share at or above the
# j-th one rounds to at least j tenths.
SLOT_THRESHOLDS = tuple(
    _smallest_double_above(Fraction(20 * j - 1, 200)) for j in range(1, config.DISPLAY_SLOTS + 1)
)


def share(n, total) -> Column:
    """``n / total`` as a double; null when the total is zero or null."""
    return F.try_divide(col_of(n).cast("double"), col_of(total).cast("double"))


def slots_from_share(share_col) -> Column:
    """Display slots for a share; 0 when the share is null."""
    s = col_of(share_col)
    steps = [F.when(s >= F.lit(t), F.lit(1)).otherwise(F.lit(0)) for t in SLOT_THRESHOLDS]
    total = steps[0]
    for step in steps[1:]:
        total = total + step
    return F.coalesce(total.cast("bigint"), F.lit(0).cast("bigint"))


def display_slots(n, total) -> Column:
    return slots_from_share(share(n, total))


def python_slots(n: int, total: int) -> int:
    """The same rule in plain Python, for checks."""
    return int(round(n / total, 2) * 10)
