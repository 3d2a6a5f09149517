"""WARC archives of web pages, and an audit of their replicas by Merkle trees.

An archive is a folder of files with gzipped records, and an index that tells
where each page lies and how its record was hashed.  A replica is a copy of the
files.  The audit reads all records from each replica and hashes ordered ranges
of offsets into a tree; below the roots it follows only branches that differ.
"""

from __future__ import annotations

import gzip
import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.storage import located, whole_file
from footfall.llm.words import values

#: Bytes of page text in one file, before compression.
FILE_BYTES = 128 << 20
#: Bytes of a file whose records form one leaf of the tree, and children of each node above.
RANGE_BYTES, FANOUT = 1 << 18, 64


def warc_record(record_id: Column, url: Column, html: Column) -> Column:
    """One page as a WARC/1.1 resource record, in bytes.  Null fields are empty."""
    payload = F.coalesce(html.cast("string"), F.lit("")).cast("binary")
    address = F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"[\r\n]", "%20")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
                    F.lit(">\r\nWARC-Target-URI: "), address, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head.cast("binary"), payload, F.lit("\r\n\r\n").cast("binary"))


def file_name(number: int) -> str:
    return f"pages-{number:06d}.warc.gz"


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write pages (page_id, url, html) in order of page_id to WARC files under ``folder``, with their index.

    Every row gets a record, also repeated ones and those without an id.  Other columns are not read.
    """
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    records = pages.select("page_id", warc_record(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))
    order = [F.col("page_id"), F.xxhash64("record")]
    files = records.repartitionByRange(math.ceil(size / FILE_BYTES) or 1, *order).sortWithinPartitions(*order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None or not len(first):
            return
        number, offset = first["file"][0], 0
        with whole_file(folder, file_name(number.as_py())) as out:
            while first is not None:
                sizes, hashes = [], []
                for record in values(first["record"]):
                    member = gzip.compress(record, 1, mtime=0)
                    out.write(member)
                    sizes.append(len(member))
                    hashes.append(hashlib.sha256(member).hexdigest())
                offsets = [offset := offset + n for n in [0, *sizes]][:-1]
                offset = offsets[-1] + sizes[-1]
                yield pa.RecordBatch.from_arrays([first["page_id"], pa.repeat(number, len(first)), pa.array(offsets), pa.array(sizes), pa.array(hashes)],
                                                 ["page_id", "file", "offset", "length", "hash"])
                first = next((b for b in batches if len(b)), None)

    kind = pages.schema["page_id"].dataType.simpleString()
    index = files.withColumn("file", F.spark_partition_id()).mapInArrow(write, f"page_id {kind}, file int, offset long, length long, hash string")
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record of an archive lies: page_id, file, offset, length, and its hash when it was written."""
    return spark.read.parquet(f"{folder}/index")


def stored_hashes(index: DataFrame, folder: str) -> DataFrame:
    """The index with each record's hash as it is now under ``folder``; null where the file is gone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = located(folder)
        number, file = None, None
        for batch in batches:
            hashes = []
            for k, offset, length in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")), strict=True):
                if k != number:
                    number, name = k, f"{path}/{file_name(k)}"
                    file = store.open_input_file(name) if store.get_file_info(name).type == pafs.FileType.File else None
                left = max(0, min(length, file.size() - offset)) if file else 0
                hashes.append(hashlib.sha256(file.read_at(left, offset) if left else b"").hexdigest() if file else None)
            yield batch.set_column(batch.schema.get_field_index("hash"), "hash", pa.array(hashes, pa.string()))

    return index.mapInArrow(read, index.schema)


def _digest(node: Column, children: Column) -> Column:
    """One hash of all children in the order of their places."""
    lines = F.transform(F.sort_array(F.collect_list(F.struct(node.alias("at"), F.coalesce(children, F.lit("-")).alias("hash")))),
                        lambda c: F.concat(c["at"].cast("string"), F.lit(":"), c["hash"]))
    return F.sha2(F.array_join(lines, ","), 256).alias("hash")


def damaged_records(index: DataFrame, replicas: dict[str, str]) -> DataFrame:
    """Records that are not in every replica as they were written: page_id, file, offset, length, damaged.

    ``replicas`` names the folders; ``damaged`` lists those in which the record
    is changed, cut off or lost with its file.  The index counts as one more
    tree, so damage that all replicas share is found as well.
    """
    files, longest = index.agg(F.coalesce(F.max("file"), F.lit(0)), F.coalesce(F.max("offset"), F.lit(0))).first()
    width = FANOUT  # ranges in a file, rounded up so that no node holds parts of two files
    while width * RANGE_BYTES <= longest:
        width *= FANOUT
    records = index.withColumn("replica", F.lit(None).cast("string"))
    for name, folder in replicas.items():
        records = records.union(stored_hashes(index, folder).withColumn("replica", F.lit(name)))
    node = F.col("file").cast("long") * width + F.floor(F.col("offset") / RANGE_BYTES)
    records = records.withColumn("node", node).checkpoint()
    tree = [records.groupBy("replica", "node").agg(_digest(F.col("offset"), F.col("hash"))).checkpoint()]
    span = 1
    while span < (files + 1) * width:
        span *= FANOUT
        tree.append(tree[-1].groupBy("replica", F.floor(F.col("node") / FANOUT).alias("up")).agg(
            _digest(F.col("node"), F.col("hash"))).withColumnRenamed("up", "node").checkpoint())
    suspects = None
    for level in reversed(tree):
        if suspects is not None:
            level = level.join(suspects, F.floor(level["node"] / FANOUT) == suspects["differs"], "left_semi")
        suspects = level.groupBy("node").agg(F.count_distinct("hash").alias("n")).where("n > 1").select(F.col("node").alias("differs"))
    below = records.join(suspects, records["node"] == suspects["differs"], "left_semi")
    written = F.max(F.when(F.col("replica").isNull(), F.col("hash")))
    found = below.groupBy("file", "offset", "length").agg(
        F.first("page_id").alias("page_id"), written.alias("written"),
        F.collect_list(F.when(F.col("replica").isNotNull(), F.struct("replica", "hash"))).alias("now"))
    damaged = F.filter("now", lambda r: ~r["hash"].eqNullSafe(F.col("written")))
    return found.select("page_id", F.format_string("pages-%06d.warc.gz", "file").alias("file"), "offset", "length",
                        F.sort_array(damaged["replica"]).alias("damaged")).where(F.size("damaged") > 0)
