"""Topic routing over the stored log: binding patterns, queues and the prefix flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.envelope import topic
from footfall.functions.topics import matches, pattern_token, regex_of, topic_tokens


def topic_match(messages: DataFrame, pattern: str) -> DataFrame:
    """Distinct messages whose routing key matches the binding pattern."""
    return (messages.select("msg_id", "routing_key").where(matches(pattern))
            .dropDuplicates(["msg_id"]))


def topic_subscribe(messages: DataFrame, bindings: DataFrame) -> DataFrame:
    """(queue, msg_id, matched): each matching message once per queue.

    Binding keys meet the distinct topics that share a word with them, and only
    those are matched in full.  Messages then join their topic's queues.
    """
    msgs = messages.select("msg_id", topic(F.col("routing_key")).alias("topic")).dropDuplicates(["msg_id"])
    topics = messages.select(topic(F.col("routing_key")).alias("topic")).distinct()
    keys = bindings.select("binding_key").distinct().select(
        "binding_key", regex_of(F.col("binding_key")).alias("regex"), pattern_token(F.col("binding_key")).alias("token"))
    matched = (topics.select("topic", F.explode(topic_tokens(F.col("topic"))).alias("token")).join(keys, "token")
               .where(F.rlike(F.concat(F.lit("."), F.col("topic")), F.col("regex"))).select("topic", "binding_key"))
    queues = (matched.join(bindings.select("queue", "binding_key").distinct(), "binding_key")
              .groupBy("topic", "queue").agg(F.count("*").cast("int").alias("matched")))
    return msgs.join(queues, "topic").select("queue", "msg_id", "matched")


def prefix_flag(messages: DataFrame, prefix: str = "ef") -> DataFrame:
    """Every distinct message, flagged when its body's first bytes are the prefix's UTF-8 bytes."""
    flag = F.coalesce(F.startswith(F.col("body"), F.lit(bytearray(prefix.encode("utf-8")))), F.lit(False))
    return messages.select("msg_id", "routing_key", flag.alias("flagged")).dropDuplicates(["msg_id"])
