"""Read the system's tables with declared schemas, as batches or streams.

Tables are Parquet datasets named ``<root>/<name>.parquet``.  Streams read the
same layout with ``readStream`` so a directory that receives new files (new
uploads, new log segments) is processed incrementally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of the Parquet files that arrive in it.

    A table stored as a folder (``<root>/<name>.parquet/part-*``) is streamed
    as that folder; a table stored as a single file is streamed from its
    parent folder, restricted to that file name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root.rstrip("/"))


@dataclass(frozen=True)
class Registry:
    """The four lookup tables that map devices to people and sensors to places."""

    devices: DataFrame
    persons: DataFrame
    person_types: DataFrame
    locations: DataFrame


def read_registry(spark: SparkSession, root: str) -> Registry:
    return Registry(
        devices=read_table(spark, root, "devices"),
        persons=read_table(spark, root, "persons"),
        person_types=read_table(spark, root, "person_types"),
        locations=read_table(spark, root, "locations"),
    )


def read_messages(spark: SparkSession, root: str, exchange: str | None = None, pattern: str | None = None,
                  stream: bool = False) -> DataFrame:
    """The topic log as a table or a stream, optionally one exchange and one binding pattern.

    This is the log-based form of subscribing to a topic: the pattern uses
    ``*`` for one word and ``#`` for zero or more, matched on the routing key
    with ``/`` read as ``.``.
    """
    from pyspark.sql import functions as F

    from footfall.functions.topics import matches

    df = read_stream(spark, root, "messages") if stream else read_table(spark, root, "messages")
    if exchange is not None:
        df = df.where(F.col("exchange") == F.lit(exchange))
    if pattern is not None:
        df = df.where(matches(pattern))
    return df
