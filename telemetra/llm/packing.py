"""Packing documents into training sequences of a fixed length.

Documents are tokenised and end with an end token; only those longer than a
sequence are cut. Pieces are dealt into groups of some thousands, each packed by
itself. Sets of pieces that provably belong together in some best packing are
fixed first; what is left is packed by best fit, longest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.llm.tables import read_documents
from telemetra.llm.tokens import vocabulary_path, word_encoder
from telemetra.llm.words import text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
# Documents and characters of text in a group, at most about: enough for close
# fits, few enough for one task's memory.
GROUP_DOCUMENTS = 8192
GROUP_CHARS = 64_000_000
# Placed pieces that leave a group at a time.
BATCH_PIECES = 1024
# Bytes of text encoded at a time, at most about; the work on them takes many times that.
SLICE_BYTES = 2 << 20


def binary_rows(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary values of ``lengths`` ids each, from all their ids in a row."""
    edges = np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)])


def widen_ids(pieces: pa.RecordBatch) -> pa.Array:
    """The pieces' ids as little-endian unsigned 32-bit ids, from two or four bytes each."""
    ids, lengths = pieces.column("ids"), pieces.column("length").to_numpy()
    edges = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]
    width = int(edges[-1] - edges[0]) // int(lengths.sum())
    flat = np.frombuffer(ids.buffers()[2], np.uint8)[edges[0]:edges[-1]].view(f"<u{width}")
    return binary_rows(flat.astype("<u4"), lengths)


def token_pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_ID, vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens in pieces: doc_id, piece, start, length, ids.

    ``ids`` are little-endian unsigned ids, of 16 bits if the vocabulary allows it
    and else of 32. A null text is empty and gives one piece with the end token.
    ``vocabulary`` is a file on every machine.
    """
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            encoder = word_encoder(path)
            ids, starts = encoder.encode(part.column("text"))
            counts = np.diff(starts)
            flat = np.full(len(ids) + len(counts), end_id, "<u2" if max(encoder.greatest_id, end_id) < 1 << 16 else "<u4")
            flat[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
            counts = counts + 1
            pieces = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(counts[doc] - piece * size, size)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * size, pa.int64()),
                pa.array(length, pa.int64()), binary_rows(flat, length),
            ], ["doc_id", "piece", "start", "length", "ids"])

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return slim.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each piece, using as few sequences as it can.

    First the reduction: from the longest piece down, a partner is fixed for good
    where the pair dominates every other set with that piece, so that some best
    packing has it. That is so where the partner fills the sequence, and where
    no two others fit beside the piece and the partner is the longest that does.
    A piece beside which nothing fits stands alone. Then best fit for the rest.
    """
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        by_length.setdefault(n, []).append(i)
    present = sum(1 << n for n in by_length)  # a bit for each length that is left
    sequences: list[list[int]] = []

    def take(n: int) -> int:
        nonlocal present
        items = by_length[n]
        item = items.pop()
        if not items:
            present &= ~(1 << n)
        return item

    changed = True
    while changed:
        changed, todo = False, present
        while todo:
            n = todo.bit_length() - 1
            todo &= ~(1 << n)
            while present >> n & 1:
                item, room = take(n), size - n
                fits = present & ((1 << (room + 1)) - 1)
                partner = fits.bit_length() - 1
                if not fits:
                    sequences.append([item])
                    changed = True
                    continue
                least = (present & -present).bit_length() - 1
                rest = present & ~(1 << least)
                second = least if len(by_length[least]) > 1 else (rest & -rest).bit_length() - 1
                if partner == room or second < 0 or least + second > room:
                    sequences.append([item, take(partner)])
                else:
                    by_length[n].append(item)
                    present |= 1 << n
                    break
                changed = True
    rooms: dict[int, list[list[int]]] = {}
    open_rooms = 0  # a bit for each room that some open sequence has
    for n in sorted((n for n in by_length if by_length[n]), reverse=True):
        for item in by_length[n]:
            fitting = open_rooms >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                sequence = rooms[room].pop()
                if not rooms[room]:
                    open_rooms &= ~(1 << room)
            else:
                room, sequence = size, []
                sequences.append(sequence)
            sequence.append(item)
            rooms.setdefault(room - n, []).append(sequence)
            open_rooms |= 1 << (room - n)
    number, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for k, sequence in enumerate(sequences):
        at = 0
        for item in sequence:
            number[item], offset[item] = k, at
            at += int(lengths[item])
    return number, offset


def count_groups(docs: DataFrame) -> int:
    """Into how many groups the documents' pieces are dealt."""
    documents, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    return max(1, -(-documents // GROUP_DOCUMENTS), -(-chars // GROUP_CHARS))


def pack_pieces(pieces: DataFrame, groups: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    Columns besides length travel along; ``ids`` of 16 bits become ids of 32 bits.
    Pieces of equal doc_id and number, as repeated rows have, are packed each for
    itself.
    """

    def pack(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches).drop_columns(["_group"])
        number, offset = pack_lengths(group.column("length").to_numpy(), size)
        number += key[0].as_py() << 32
        # together a group's wide ids would take much memory here and in the executor
        for start in range(0, len(group), BATCH_PIECES):
            part = group.slice(start, BATCH_PIECES).combine_chunks().to_batches()[0]
            end = start + part.num_rows
            yield pa.RecordBatch.from_arrays(
                [*(widen_ids(part) if name == "ids" else part.column(name) for name in part.schema.names),
                 pa.array(number[start:end]), pa.array(offset[start:end])],
                [*part.schema.names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(pack, schema)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places, with a checksum of their ids."""
    return training_sequences(read_documents(spark, tables_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def training_sequences(docs: DataFrame) -> DataFrame:
    """The packed pieces with their ids; ordered by offset, they make up the sequences."""
    return pack_pieces(token_pieces(docs), count_groups(docs))
