"""Message envelope: topic normalisation, message kind, site and body text.

MQTT bridges publish ``a/b/c`` where AMQP publishes ``a.b.c``; both name the
same topic.  The system's three topics are

* ``campusnet.coletor.<site>``: a sensor's presence snapshot,
* ``campusnet.historico.coletor.<site>``: the same snapshot plus ``:serial``,
* ``campusnet.frequencia.<site>``: a site's audience count list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall import config
from footfall.functions.timing import col_of

SNAPSHOT, HISTORY, COUNTS, OTHER = "snapshot", "history", "counts", "other"


def topic(routing_key="routing_key") -> Column:
    """Routing key with every ``/`` replaced by ``.``."""
    return F.translate(col_of(routing_key), "/", ".")


def _words(topic_col: Column) -> Column:
    # split with limit -1 keeps empty words ("a..b" has three words).
    return F.split(topic_col, r"\.", -1)


def topic_kind(topic_col) -> Column:
    """``snapshot``, ``history``, ``counts`` or ``other``; case-sensitive, site non-empty."""
    t = col_of(topic_col)
    w = _words(t)
    n = F.size(w)
    ns = F.get(w, 0) == F.lit(config.NAMESPACE)
    last = F.get(w, n - 1)
    site_ok = F.length(last) > 0
    return (
        F.when(ns & (n == 3) & (F.get(w, 1) == config.SNAPSHOT_WORD) & site_ok, F.lit(SNAPSHOT))
        .when(ns & (n == 4) & (F.get(w, 1) == config.HISTORY_WORD) & (F.get(w, 2) == config.SNAPSHOT_WORD)
              & site_ok, F.lit(HISTORY))
        .when(ns & (n == 3) & (F.get(w, 1) == config.COUNTS_WORD) & site_ok, F.lit(COUNTS))
        .otherwise(F.lit(OTHER))
    )


def topic_site(topic_col, kind_col) -> Column:
    """Last word of a system topic; null for other messages."""
    w = _words(col_of(topic_col))
    return F.when(col_of(kind_col) != F.lit(OTHER), F.get(w, F.size(w) - 1))


def body_text(body="body") -> Column:
    """Body decoded as UTF-8, null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(col_of(body).cast("string"))


def snapshot_key(site) -> Column:
    return F.concat(F.lit(f"{config.NAMESPACE}.{config.SNAPSHOT_WORD}."), col_of(site))


def history_key(site) -> Column:
    return F.concat(F.lit(f"{config.NAMESPACE}.{config.HISTORY_WORD}.{config.SNAPSHOT_WORD}."), col_of(site))


def counts_key(site) -> Column:
    return F.concat(F.lit(f"{config.NAMESPACE}.{config.COUNTS_WORD}."), col_of(site))
