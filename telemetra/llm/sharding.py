"""A uniform random shuffle of documents into shards of exact size.

A matrix of how many rows each partition sends to each shard is drawn from the
multivariate hypergeometric distribution, as a uniform shuffle of all rows would
have it. Each partition deals its rows out by its line of the matrix in random
order; inside a shard the rows are put in random order again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemetra.llm.tables import read_documents
from telemetra.session import written_once

N_SHARDS = 8
# Rows of a shard that are put in order by one task, about.
ROWS_PER_BUCKET = 4096


def draw_share(rng: np.random.Generator, wanted: int, other: int, draws: int) -> int:
    """How many of ``draws`` rows, taken at random without replacement, are among the
    ``wanted`` ones: a draw from the hypergeometric distribution, at any size.

    The distribution is summed up over all values within twelve standard deviations
    of its mean, beyond which it has less weight than a double can tell from none.
    """
    total = wanted + other
    mean = draws * (wanted / total)
    reach = 40 + int(12 * math.sqrt(mean * (other / total) * ((total - draws) / max(total - 1, 1))))
    x = np.arange(max(0, draws - other, int(mean) - reach), min(wanted, draws, int(mean) + reach) + 1)
    here, there = x[:-1].astype(float), x[1:].astype(float)
    log_chance = np.concatenate([[0], np.cumsum(np.log(wanted - here) + np.log(draws - here) - np.log(there) - np.log(other - draws + there))])
    chance = np.cumsum(np.exp(log_chance - log_chance.max()))
    return int(x[np.searchsorted(chance, rng.random() * chance[-1], "right")])


def communication_matrix(partition_rows: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shards differ by one row at most."""
    total = sum(partition_rows)
    left = [total // n_shards + (k < total % n_shards) for k in range(n_shards)]
    rng, lines = np.random.default_rng(seed), []
    for rows in partition_rows:
        line = []
        for k in range(n_shards):
            after = sum(left[k + 1:])
            line.append(draw_share(rng, left[k], after, rows - sum(line)) if after else rows - sum(line))
        left = [a - b for a, b in zip(left, line)]
        lines.append(line)
    return np.array(lines, np.int64).reshape(len(partition_rows), n_shards)


def shuffle_into_shards(rows: DataFrame, n_shards: int = N_SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot``, its place there from 0.

    The rows are first written to the checkpoint folder with their partition and
    place, from which shard and order follow; so a repeated task deals them out as
    before. Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = rows.drop("shard", "slot")
    # the number has the partition above its lowest 33 bits, and the row's place in these
    fixed = written_once(kept.withColumn("_row", F.monotonically_increasing_id()), "sharding")
    part = F.shiftright("_row", 33)
    counts = dict(fixed.groupBy(part).count().collect())  # one number for each partition
    parts = sorted(counts)
    matrix = dict(zip(parts, communication_matrix([counts[p] for p in parts], n_shards, seed)))

    @F.pandas_udf("int")
    def deal(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        part, shards = None, np.empty(0, np.int32)
        for batch in batches:
            numbers, own = batch.to_numpy(), np.empty(len(batch), np.int32)
            edges = [0, *(np.flatnonzero(np.diff(numbers >> 33)) + 1).tolist(), len(numbers)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    if numbers[a] >> 33 != part:
                        part = int(numbers[a] >> 33)
                        shards = np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(n_shards, dtype=np.int32), matrix[part]))
                    own[a:b] = shards[numbers[a:b] & ((1 << 33) - 1)]
            yield pd.Series(own)

    # A shard's random order in buckets: slots follow from the buckets' sizes and the order inside each.
    buckets = max(1, sum(counts.values()) // n_shards // ROWS_PER_BUCKET)
    dealt = fixed.withColumns({"shard": deal("_row"), "_order": F.xxhash64(F.lit(seed), "_row")}).withColumn("_bucket", F.pmod("_order", F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy("shard", "_bucket").count()
    before = sizes.select("shard", "_bucket", F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("_order", "_row"))
    return (dealt.withColumn("_place", place).join(before, ["shard", "_bucket"])
            .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long"))
            .select(*kept.columns, "shard", "slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, under the law that shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_documents(spark, tables_dir)).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
