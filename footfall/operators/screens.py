"""Reports on the screens: who saw which news, and which displays had something to show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.timing import window_start
from footfall.operators import playlist
from footfall.operators.messages import decoded_counts

HOUR_S = 3600
DAY_S = 86_400


def shown_positions(requests: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """(display_serial, window_start, position, image): what a display shows from each requested minute on.

    Replies overwrite a playlist by position, so each of the first ``k``
    positions holds its latest item up to that minute; items of older, longer
    replies stay behind shorter ones.  Positions never filled have a null image.
    """
    key = ["display_serial", "window_start", "position"]
    minutes = requests.select("display_serial", "window_start").distinct()
    slots = minutes.withColumn("position", F.explode(F.sequence(F.lit(1), F.lit(k))))
    items = playlist.response_items(responses).where(F.col("position") <= k).select(*key, "image")
    past = Window.partitionBy("display_serial", "position").orderBy("window_start")
    return slots.join(items, key, "left").withColumn("image", F.last("image", ignorenulls=True).over(past))


def shown_images(requests: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """(display_serial, window_start, images): the distinct images of ``shown_positions``."""
    return shown_positions(requests, responses, k).groupBy("display_serial", "window_start").agg(
        F.collect_set("image").alias("images"))


def screen_time(requests: DataFrame, responses: DataFrame, k: int = 10) -> DataFrame:
    """(display_serial, day, image, seconds): how long each image was on each screen.

    A screen shows its filled positions in turn, so they share each moment
    equally.  Time ends at the latest request of any display.
    """
    shown = shown_positions(requests, responses, k).groupBy("display_serial", "window_start").agg(F.collect_list("image").alias("images"))
    end = requests.agg(F.max("window_start").alias("end"))
    following = F.lead("window_start").over(Window.partitionBy("display_serial").orderBy("window_start"))
    spans = shown.withColumn("following", following).join(F.broadcast(end), F.lit(True)).select(
        "display_serial", "images", F.unix_seconds("window_start").alias("start"),
        F.unix_seconds(F.coalesce("following", "end")).alias("stop")).where((F.size("images") > 0) & (F.col("start") < F.col("stop")))
    days = F.sequence(F.floor(F.col("start") / DAY_S), F.floor((F.col("stop") - 1) / DAY_S))
    seconds = F.least("stop", (F.col("d") + 1) * DAY_S) - F.greatest("start", F.col("d") * DAY_S)
    return (spans.withColumn("d", F.explode(days))
            .select("display_serial", F.date_from_unix_date(F.col("d").cast("int")).alias("day"), F.explode("images").alias("image"),
                    (seconds / F.size("images")).alias("seconds"))
            .groupBy("display_serial", "day", "image").agg(F.sum("seconds").alias("seconds")))


def news_audience(slotted: DataFrame, displays: DataFrame, responses: DataFrame) -> DataFrame:
    """(image, type_name, showings, audience): for each image, the audiences of the count lists it was shown for."""
    requests = playlist.content_requests(slotted, displays).select("display_serial", "window_start", "msg_id")
    counts = (slotted.select("msg_id", F.inline("pairs")).groupBy("msg_id", "type_name").agg(F.sum("n").alias("n")))
    shown = requests.join(shown_images(requests, responses), ["display_serial", "window_start"]).where(F.size("images") > 0)
    # Displays that showed the same images for a message count together before the types are added.
    alike = shown.groupBy("msg_id", F.array_sort("images").alias("images")).agg(F.count("*").alias("screens"))
    return (alike.join(counts, "msg_id").select(F.explode("images").alias("image"), "type_name", "screens", "n")
            .groupBy("image", "type_name").agg(F.sum("screens").alias("showings"),
                                               F.sum(F.col("screens") * F.col("n")).alias("audience")))


def display_coverage(ingested: DataFrame, slotted: DataFrame, displays: DataFrame, responses: DataFrame) -> DataFrame:
    """Per site and hour: displays there, how many got a count list, got news, and had news to show.

    Hours run from the first to the last one with a count list at any site.  A
    playlist stays until newer items replace it, so ``showed`` never falls.
    """
    def hour(ts: str):
        return window_start(ts, HOUR_S).alias("hour_start")

    sites = playlist.display_sites(displays).groupBy("site").agg(F.count("*").alias("displays"))
    lists = decoded_counts(ingested).where(F.col("pairs").isNotNull()).select("site", hour("ts"))
    hours = lists.agg(F.explode(F.sequence(F.min("hour_start"), F.max("hour_start"), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    news = playlist.response_items(responses).select("display_serial", "window_start").distinct()
    refreshed = (playlist.requested_windows(slotted, displays).join(news, ["display_serial", "window_start"])
                 .select("display_serial", hour("window_start")).distinct().join(playlist.display_sites(displays), "display_serial"))
    first = refreshed.groupBy("site", "display_serial").agg(F.min("hour_start").alias("hour_start"))
    key = ["site", "hour_start"]

    def total(column: str):
        return F.coalesce(F.sum(column).over(Window.partitionBy("site").orderBy("hour_start")), F.lit(0))

    return (sites.join(F.broadcast(hours), F.lit(True))
            .join(lists.distinct().withColumn("got", F.lit(True)), key, "left")
            .join(refreshed.groupBy(*key).agg(F.count("*").alias("refreshed")), key, "left")
            .join(first.groupBy(*key).agg(F.count("*").alias("started")), key, "left")
            .select(*key, "displays", F.when(F.col("got"), F.col("displays")).otherwise(0).alias("received"),
                    F.coalesce("refreshed", F.lit(0)).alias("refreshed"), total("started").alias("showed")))
