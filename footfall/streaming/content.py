"""The content loop: ask for news for each count list, keep the replies, update the screens.

The log and the content service's replies are read in one stream.  Requests
and replies go to tables of their own and meet when they are read, so a reply
may come before its request, at once, or long after it.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.timing import utc_day
from footfall.operators import messages, playlist
from footfall.plans import writers
from footfall.sources.tables import read_stream, read_table
from footfall.streaming import changelog
from footfall.streaming.jobs import start_query, wait_for
from footfall.streaming.workspace import new_run

REQUEST_SCHEMA = "display_serial string, window_start timestamp, msg_id string, request string, day date"
REPLY_SCHEMA = "display_serial string, window_start timestamp, body string, day date"
_KEY = ["display_serial", "window_start"]


def start_content_loop(spark: SparkSession, root: str, out: str, checkpoint: str,
                       client: Callable[[pd.Series], pd.Series] | None = None, max_files: int | None = None,
                       available_now: bool = True, every: str = "60 seconds") -> list[StreamingQuery]:
    """Write each display's requests (``out/requests``) and the replies to them (``out/replies``).

    Replies arrive in the table ``responses``.  With a ``client`` (see
    ``playlist.ask_content_service``), every micro-batch also sends the
    requests that have no reply yet, old ones included, and keeps the answers;
    an answered request is not sent again.  A running job has a micro-batch in
    every period even if nothing arrives, so that silence does not stop the
    retries.
    """
    displays = read_table(spark, root, "displays")

    def handle(batch: DataFrame, batch_id: int) -> None:
        slotted = messages.slotted_counts(messages.ingest(batch.where(F.col("msg_id").isNotNull())))
        asked = playlist.content_requests(slotted, displays).withColumn("day", utc_day("window_start"))
        writers.append_new(spark, asked, f"{out}/requests", ["display_serial", "msg_id"], ["day"])
        arrived = batch.where(F.col("reply").isNotNull()).select(*_KEY, F.col("reply").alias("body")).distinct()
        if client is not None:
            known = _replies(spark, out).where(F.col("batch_id") < batch_id).select(*_KEY).union(arrived.select(*_KEY))
            open_requests = _requests(spark, out).join(known, _KEY, "left_anti")
            answers = playlist.ask_content_service(open_requests, client).where(F.col("reply").isNotNull())
            arrived = arrived.union(answers.select(*_KEY, "reply"))
        changelog.write_batch(arrived.withColumn("day", utc_day("window_start")), f"{out}/replies", batch_id)

    log = read_stream(spark, root, "messages", max_files)
    replies = read_stream(spark, root, "responses", max_files).withColumnRenamed("body", "reply")
    stream = log.unionByName(replies, allowMissingColumns=True)
    if client is not None and not available_now:
        stream = stream.unionByName(spark.readStream.format("rate").load().select(F.lit(None).cast("string").alias("msg_id")),
                                    allowMissingColumns=True)
    return [start_query(stream, handle, f"{checkpoint}/content", available_now, every)]


def _requests(spark: SparkSession, out: str) -> DataFrame:
    return changelog.read_log(spark, f"{out}/requests", REQUEST_SCHEMA)


def _replies(spark: SparkSession, out: str) -> DataFrame:
    return changelog.read_log(spark, f"{out}/replies", REPLY_SCHEMA)


def content_view(spark: SparkSession, out: str) -> DataFrame:
    """Each display's requested minutes: whether answered, the reply, and how many items it has."""
    return playlist.requested_content(_requests(spark, out).select(*_KEY).distinct(), _replies(spark, out))


def playlist_view(spark: SparkSession, root: str, out: str, base_url: str = "") -> DataFrame:
    """What each display shows now, with image bytes; a late reply counts as of the minute that was asked for."""
    items = playlist.response_items(_replies(spark, out)).join(_requests(spark, out).select(*_KEY).distinct(), _KEY)
    return playlist.current_playlist(items, read_table(spark, root, "assets"), base_url)


def content_loop_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the loop over all stored messages and replies; the requests with their replies."""
    run = new_run(spark, "content")
    wait_for(start_content_loop(spark, root, f"{run}/out", f"{run}/checkpoint"))
    return content_view(spark, f"{run}/out")


def display_playlists_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the loop over all stored messages and replies; the playlists that it leaves."""
    run = new_run(spark, "playlists")
    wait_for(start_content_loop(spark, root, f"{run}/out", f"{run}/checkpoint"))
    return playlist_view(spark, root, f"{run}/out")
