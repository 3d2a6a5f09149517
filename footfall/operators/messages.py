"""The topic log: ingest, classify, split and decode system messages.

Redeliveries repeat a whole row with the same ``msg_id``; ingest keeps one
copy.  Later operators work on the ingested log so every job sees each
message once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall import config
from footfall.functions import envelope
from footfall.functions.counts import encode_pairs, parse_pairs
from footfall.functions.slots import slots_from_share
from footfall.functions.timing import plus_seconds, window_start
from footfall.functions.tokens import history_fields, split_tokens


def normalize(messages: DataFrame) -> DataFrame:
    """Add topic, kind, site and text to each message row (no deduplication)."""
    t = envelope.topic("routing_key")
    kind = envelope.topic_kind(t)
    return messages.select(
        "msg_id", "ts", "exchange", t.alias("topic"), kind.alias("kind"),
        envelope.topic_site(t, kind).alias("site"), envelope.body_text("body").alias("text"), "body")


def ingest(messages: DataFrame) -> DataFrame:
    """One row per distinct msg_id with topic, kind, site and decoded text.

    Redeliveries are copies of the whole row, so whole rows are compared;
    filters on kind or time then apply before the shuffle, at the scan.
    """
    return normalize(messages.select("msg_id", "ts", "exchange", "routing_key", "body").distinct())


def ingest_view(ingested: DataFrame) -> DataFrame:
    return ingested.select("msg_id", "ts", "exchange", "topic", "kind", "site", "text")


def of_kind(ingested: DataFrame, kind: str) -> DataFrame:
    return ingested.where(F.col("kind") == F.lit(kind))


def snapshot_tokens(ingested: DataFrame, trim: bool = True, keep_empty: bool = False) -> DataFrame:
    """One row per sighted address of each snapshot message, numbered from 1."""
    snaps = of_kind(ingested, envelope.SNAPSHOT).where(F.col("text").isNotNull())
    return snaps.select(
        "msg_id", "site", "ts", window_start("ts", 60).alias("window_start"),
        F.posexplode(split_tokens("text", trim=trim, keep_empty=keep_empty)).alias("pos", "mac"),
    ).select("msg_id", "site", "ts", "window_start", (F.col("pos") + 1).cast("int").alias("position"), "mac")


def history_parse(ingested: DataFrame) -> DataFrame:
    """History messages as (macs, serial, status): ok, empty or malformed."""
    hist = of_kind(ingested, envelope.HISTORY).where(F.col("text").isNotNull())
    addresses, serial, has_colon = history_fields("text")
    macs = split_tokens(addresses)
    status = (F.when(~has_colon, F.lit("malformed")).when(F.size(macs) == 0, F.lit("empty"))
              .otherwise(F.lit("ok")))
    return hist.select("msg_id", "site", "ts", macs.alias("macs"), serial.alias("serial"), status.alias("status"))


def decoded_counts(ingested: DataFrame) -> DataFrame:
    """Counts messages with their parsed pairs (null when the text is rejected).

    The pairs are emitted through a one-element ``explode``, so that filters on
    them run on the parsed value; otherwise each filter parses the text again.
    """
    counts = of_kind(ingested, envelope.COUNTS).where(F.col("text").isNotNull())
    return counts.select("msg_id", "site", "ts", F.explode(F.array(parse_pairs("text"))).alias("pairs"))


def count_decode(ingested: DataFrame) -> DataFrame:
    """One row per (type, count) pair of each accepted count list."""
    return (decoded_counts(ingested).where(F.col("pairs").isNotNull())
            .select("msg_id", "site", "ts", F.inline("pairs")))


def slotted_counts(ingested: DataFrame) -> DataFrame:
    """Accepted count lists with a positive total, each pair given its share and slots.

    Totals are computed inside each message's array, so no shuffle is needed.
    """
    dec = decoded_counts(ingested).where(F.col("pairs").isNotNull())
    total = F.aggregate("pairs", F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"])
    with_total = dec.select("msg_id", "site", "ts", "pairs", total.alias("total")).where(F.col("total") > 0)
    pairs = F.transform("pairs", lambda p: F.struct(
        p["position"].alias("position"), p["type_name"].alias("type_name"), p["n"].alias("n"),
        F.try_divide(p["n"].cast("double"), F.col("total").cast("double")).alias("share")))
    pairs = F.transform(pairs, lambda p: p.withField("slots", slots_from_share(p["share"])))
    return with_total.select("msg_id", "site", "ts", "total", pairs.alias("pairs"))


def count_message_slots(ingested: DataFrame) -> DataFrame:
    return (slotted_counts(ingested)
            .select("msg_id", "site", "ts", "total", F.inline("pairs"))
            .select("msg_id", "site", "ts", "position", "type_name", "n", "total", "share", "slots"))


def count_encode(counts: DataFrame, period_s: int = 60) -> DataFrame:
    """Count-list message per site and window, pairs in code-point order of type name."""
    return (
        counts.groupBy("site", "window_start")
        .agg(F.sort_array(F.collect_list(F.struct("type_name", "n"))).alias("pairs"),
             F.sum("n").cast("bigint").alias("total"))
        .select("site", "window_start", plus_seconds("window_start", period_s).alias("ts"),
                envelope.counts_key("site").alias("routing_key"), encode_pairs("pairs").alias("body"), "total")
    )


def message_quarantine(ingested: DataFrame) -> DataFrame:
    """System messages whose bodies cannot be used, with the first reason that applies."""
    sysmsg = ingested.where(F.col("kind") != F.lit(envelope.OTHER))
    addresses, _, has_colon = history_fields("text")
    is_hist = F.col("kind") == F.lit(envelope.HISTORY)
    is_counts = F.col("kind") == F.lit(envelope.COUNTS)
    reason = (
        F.when(F.col("text").isNull(), F.lit("bad_utf8"))
        .when(is_hist & ~has_colon, F.lit("malformed"))
        .when(is_hist & (F.size(split_tokens(addresses)) == 0), F.lit("empty"))
        .when(is_counts & parse_pairs("text").isNull(), F.lit("unparsed"))
    )
    return (sysmsg.select("msg_id", "kind", "site", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def fan_out_snapshots(snapshots: DataFrame) -> DataFrame:
    """Two messages per snapshot: the bare list on the audience topic, ``list:serial`` on history.

    Input: (site, serial, ts, body).  One scan, no union.
    """
    return snapshots.select(
        "site", "serial", "ts",
        F.inline(F.array(
            F.struct(envelope.snapshot_key("site").alias("routing_key"), F.col("body").alias("body")),
            F.struct(envelope.history_key("site").alias("routing_key"),
                     F.concat(F.col("body"), F.lit(":"), F.col("serial")).alias("body")),
        )))


def _identity(df: DataFrame, name: str) -> Column:
    """Text of an identity column; times as microseconds, which no time zone changes."""
    is_time = df.schema[name].dataType.typeName() == "timestamp"
    return (F.unix_micros(name) if is_time else F.col(name)).cast("string")


def as_log_rows(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Envelope for appending published messages to the log.

    ``msg_id`` is a hash of the message's identity columns, so republishing
    the same message after a restart writes the same id and readers collapse it.
    """
    return df.select(
        F.sha2(F.concat_ws("\u0001", *[_identity(df, c) for c in id_cols]), 256).substr(1, 26)
        .alias("msg_id"),
        F.col("ts"), F.lit(config.EXCHANGE).alias("exchange"), F.col("routing_key"),
        F.col("body").cast("binary").alias("body"))


def lost_messages(ingested: DataFrame, period_s: int = 60) -> DataFrame:
    """Snapshots and history messages without their twin, per site and minute.

    A sensor publishes each address list twice.  Equal lists of one site and
    minute pair off one to one; the rest reached one destination only.
    Messages that no job can use (undecodable, or a history message without a
    serial) have no twin.  Lists are compared by digest, so the shuffle
    carries no addresses.
    """
    addresses, _, has_colon = history_fields("text")
    is_snapshot = F.col("kind") == envelope.SNAPSHOT
    macs = split_tokens(F.when(is_snapshot, F.col("text")).otherwise(addresses))
    sent = ingested.where(F.col("kind").isin(envelope.SNAPSHOT, envelope.HISTORY)).select(
        "site", window_start("ts", period_s).alias("minute_start"), is_snapshot.alias("is_snapshot"),
        F.coalesce(F.col("text").isNotNull() & (is_snapshot | has_colon), F.lit(False)).alias("usable"),
        F.coalesce(F.sha2(F.array_join(macs, ","), 256), F.lit("")).alias("list"),
        F.coalesce(F.size(macs), F.lit(0)).alias("addresses"))
    lists = sent.groupBy("site", "minute_start", "usable", "list").agg(
        F.first("addresses").alias("addresses"), F.count_if("is_snapshot").alias("s"), F.count_if(~F.col("is_snapshot")).alias("h"))
    paired = F.when(F.col("usable"), F.least("s", "h")).otherwise(0)
    left = lists.select("site", "minute_start", "addresses", (F.col("s") - paired).alias("s"), (F.col("h") - paired).alias("h"))
    return left.where("s + h > 0").groupBy("site", "minute_start").agg(
        F.sum("s").alias("snapshots_only"), F.sum("h").alias("histories_only"),
        F.sum(F.col("s") * F.col("addresses")).alias("missing_visits"),
        F.sum(F.col("h") * F.col("addresses")).alias("missing_audience"))
