"""Counting the tokens of documents in flat token files.

Such a file is one run of token ids of fixed width, without an index; an
end-of-document id stands behind each document. Blocks of the files are searched
side by side, and a running sum over each file's blocks joins the documents that
cross from one block to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def read_token_files(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The files of a folder in blocks: file, block (from 0), content.

    Files may hold up to 2 GB, as Spark reads each as one value before it is cut.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
    cut = F.transform(
        F.sequence(F.lit(0), F.floor((F.length("content") - 1) / F.lit(block_bytes)).cast("int")),
        lambda i: F.substring(F.col("content"), i * block_bytes + 1, F.lit(block_bytes)))
    return files.select(F.col("path").alias("file"), F.posexplode(cut).alias("block", "content"))


def count_tokens(blocks: DataFrame, end_id: int = 0, id_type: str = "<u2") -> DataFrame:
    """One row for each document: file, document (from 0), start, n_tokens, ended.

    ``start`` and ``n_tokens`` count ids, without the end id. Two end ids in a row
    enclose an empty document. Ids behind a file's last end id form a document
    with ``ended`` false. Blocks must hold whole ids of the numpy type ``id_type``.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = np.frombuffer(batch.column("content")[row].as_buffer(), id_type)
                ends = np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file").slice(row, 1), batch.column("block").slice(row, 1), pa.array([len(ids)], pa.int64()),
                     pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64()))],
                    ["file", "block", "n_ids", "ends"])

    found = blocks.select("file", F.col("block").cast("int"), "content").mapInArrow(
        search, "file string, block int, n_ids long, ends array<long>")
    in_file = Window.partitionBy("file").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    placed = found.select(
        "file", "ends", "n_ids", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents"),
        F.lead("block").over(in_file).isNull().alias("is_last"))
    # the first document of a block begins behind the last end id of the blocks before
    last_end = F.max(F.when(F.size("ends") > 0, F.col("before") + F.element_at("ends", -1))).over(
        Window.partitionBy("file").orderBy("before").rowsBetween(Window.unboundedPreceding, -1))
    joined = placed.withColumn("first", F.coalesce(last_end + 1, F.lit(0)))
    total = F.col("before") + F.col("n_ids")
    ends = F.transform("ends", lambda e: e + F.col("before"))
    closed = joined.select("file", "documents", "first", "is_last", total.alias("total"), ends.alias("ends")).select(
        "*", F.when(F.col("is_last") & (F.coalesce(F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1) + 1, F.col("first")) < F.col("total")),
                    F.array_append("ends", F.col("total"))).otherwise(F.col("ends")).alias("stops"))
    return closed.select("file", "documents", "first", "total", F.col("stops"), F.size("ends").alias("n_ended"),
                         F.posexplode("stops").alias("i", "stop")).select(
        "file", (F.col("documents") + F.col("i")).cast("long").alias("document"),
        F.when(F.col("i") == 0, F.col("first")).otherwise(F.get("stops", F.col("i") - 1) + 1).alias("start"),
        "stop", (F.col("i") < F.col("n_ended")).alias("ended"),
    ).select("file", "document", "start", (F.col("stop") - F.col("start")).alias("n_tokens"), "ended")
