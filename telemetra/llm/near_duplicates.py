"""Near duplicates by SimHash.

A text's fingerprint has 64 bits, set where most of its word shingles' hashes
have them set. Texts link when their fingerprints differ in few bits; documents
connected by links form a group.

Finding the links: each fingerprint becomes the vector of its bits' counts in
two-bit segments. The Manhattan distance of two such vectors is never more than
the number of differing bits, so only close vectors need an exact look. The grid
for the join comes from the same bound: ``max_bits`` differing bits touch at most
that many of the ``max_bits + GRID_SPARE`` blocks of segments, so the counts of
some ``GRID_SPARE`` blocks agree, and each choice of blocks is one grid.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.tables import read_documents
from telemetra.llm.words import split_words, text_slices

SHINGLE_WORDS = 4
MAX_BITS = 4
# Blocks that agree in a grid. Larger corpora want more: each makes cells about
# 500 times as selective, at the price of more grids.
GRID_SPARE = 3
# The lower bit of every two-bit segment.
LOW_BITS = 0x5555555555555555


def _hash_shingles(text: bytes, lengths: np.ndarray, size: int) -> list[int]:
    """Unsigned XXH64 (seed 42) of each run of ``size`` words.

    ``text`` has its words joined by single spaces; ``lengths`` are the words' bytes.
    """
    if not len(lengths):
        return []
    ends = np.cumsum(lengths + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[size - 1:].tolist() or [len(text)]
    digest = xxhash.xxh64_intdigest
    return [digest(text[a:b], 42) for a, b in zip(starts, last)]


def _majority_bits(hashes: np.ndarray) -> int:
    """The bits set in over half of the hashes."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``bits``, the 64-bit SimHash of each whole text as a long.

    Texts of fewer words than a shingle are one shingle; texts without words,
    null included, have fingerprint 0.
    """
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, starts = split_words(part.column("text"))
            lengths = pc.binary_length(words).to_numpy().astype(np.int64)
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(starts, pa.int32()), words), " ")
            bits = [_majority_bits(np.array(_hash_shingles(text, lengths[a:b], shingle_words), np.uint64))
                    for text, a, b in zip(joined.cast(pa.binary()).to_pylist(), starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(fingerprint, "doc_id long, bits long")


def _segment_counts(bits: Column) -> Column:
    """The 32 counts (0 to 2) of a fingerprint's two-bit segments, two bits each."""
    low, high = bits.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def _blocks(n: int) -> list[int]:
    """Masks that share out the 32 segments among ``n`` blocks."""
    edges = [2 * round(32 * i / n) for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, grid_spare: int = GRID_SPARE) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct ``bits`` that differ in at most ``max_bits`` bits.

    A pair may share many grids' cells; it counts in the first of them only.
    """
    masks = _blocks(max_bits + grid_spare)
    grids = [sum(chosen) for chosen in combinations(masks, grid_spare)]
    cells = prints.select("bits", _segment_counts(F.col("bits")).alias("counts")).select(
        "bits", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(_signed(g))) for g in grids])).alias("grid", "cell"))
    left, right = cells.alias("l"), cells.alias("r")
    a, b = F.col("l.counts"), F.col("r.counts")
    # A segment's counts differ by 0, 1 or 2: their XOR is 00, 01 or 11 (1 against 2) and 10 (0 against 2).
    apart = a.bitwiseXOR(b)
    low, high = apart.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(apart, 1).bitwiseAND(F.lit(LOW_BITS))
    manhattan = F.bit_count(low) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(low)))
    agree = [a.bitwiseXOR(b).bitwiseAND(F.lit(_signed(m))) == 0 for m in masks]
    agreeing = sum((F.when(x, F.lit(1 << i)).otherwise(F.lit(0)) for i, x in enumerate(agree)), F.lit(0))
    # for each set of agreeing blocks, the grid made of its first ones
    blocks = range(len(masks))
    order = {chosen: i for i, chosen in enumerate(combinations(blocks, grid_spare))}
    firsts = [order.get(tuple(i for i in blocks if s >> i & 1)[:grid_spare], -1) for s in range(1 << len(masks))]
    first = F.get(F.array(*map(F.lit, firsts)), agreeing) == F.col("l.grid")
    return left.join(right, (F.col("l.grid") == F.col("r.grid")) & (F.col("l.cell") == F.col("r.cell"))
                     & (F.col("l.bits") < F.col("r.bits")) & (manhattan <= max_bits)
                     & (F.bit_count(F.col("l.bits").bitwiseXOR(F.col("r.bits"))) <= max_bits) & first,
                     ).select(F.col("l.bits").alias("a"), F.col("r.bits").alias("b"))


def connect(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is its component's least node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its least neighbour, then its smaller ones. Components turn
    into stars around their least nodes in a logarithmic number of steps. A star's
    centre is never gathered in one place: only minima and joins are used.
    """
    edges = links.select("a", "b").where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # now every edge points from a larger to a smaller node
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = small.select("e.*").where("a <> b").distinct().checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, ``bits`` and ``component_id``, the least doc_id among all connected documents.

    Rows without doc_id keep a row, but give no component its name.
    """
    marked = fingerprints(docs, shingle_words).checkpoint()
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connect(link_fingerprints(prints, max_bits))
    linked = prints.join(roots, prints.bits == roots.node, "left").select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(linked.join(names, "root").select("bits", "component_id"), "bits")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group: the one with the least doc_id.

    Rows that share their doc_id and text count as one document. Rows without a
    doc_id can't be told apart, so all of them stay.
    """
    ids = near_duplicate_groups(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("n_rows")).checkpoint()
    single = docs.join(ids.where("n_rows = 1"), "doc_id", "left_semi").union(docs.where("doc_id is null"))
    repeated = ids.where("n_rows > 1")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
