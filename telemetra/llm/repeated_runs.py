"""Stretches of text that repeat themselves: "a b c a b c a b c".

A run is a stretch of words with a period: words that far apart are the same. It
is at least twice as long as its smallest period and as long as the words allow.

Runs are found while words are appended, by catching squares (a passage and its
immediate repetition). Every completed block of 1, 2, 4, ... words becomes a
catcher, which waits for its own copy at the distances that its size serves: a
passage of p words holds a whole aligned block of over p/4 words, and repeats it p
words later. Each appended word completes one window of every size; it is compared
with the two blocks whose distance fits. A copy is then followed to both sides for
as long as words agree, so all squares of one run merge. Copies that reach the last
word stay open, and the next words carry them on.

Windows are compared by 64-bit hashes, so equal ones are never missed. Runs are
checked word by word at the end; should hashes have met by chance, other ones are
tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.words import split_words, text_slices

# The shortest run that counts, in words.
MIN_WORDS = 12
# Texts are searched in slices of about this many bytes, words appended so many at a time.
SLICE_BYTES, APPEND_WORDS = 2 << 20, 1 << 17

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SquareCatcher:
    """Finds the runs of a sequence of word codes (not negative) as it is appended.

    ``longest`` bounds the length of any run; longer ones may be missed.
    """

    def __init__(self, longest: int, seed: int = 0) -> None:
        self.seed = np.uint64(seed)
        # blocks of b words serve periods from 2b - 1 to 4b - 2
        self.sizes = [1]
        while 4 * self.sizes[-1] - 1 <= longest // 2:
            self.sizes.append(2 * self.sizes[-1])
        self.words = np.empty(0, np.int64)
        self.windows = [np.empty(0, np.uint64) for _ in self.sizes]
        self.open = self.closed = np.empty((0, 3), np.int64)

    def append(self, words: np.ndarray) -> None:
        """Take in the next words and catch the squares that they complete."""
        self.words = np.concatenate([self.words, words])
        caught = [self.open]
        for level, size in enumerate(self.sizes):
            old = self.windows[level]
            if level == 0:
                new = _mix(words.astype(np.uint64) + self.seed)
            else:
                half = self.windows[level - 1]
                first, second = half[len(old):max(len(half) - size // 2, len(old))], half[len(old) + size // 2:]
                new = _mix(first * np.uint64(0x9E3779B97F4A7C15) + second + np.uint64(level))
            self.windows[level] = np.concatenate([old, new])
            caught += self._copies(self.windows[level], size, len(old))
        self._follow(np.concatenate(caught))

    def _copies(self, windows: np.ndarray, size: int, start: int) -> Iterator[np.ndarray]:
        """Windows from ``start`` on that equal an aligned block at a distance served, as (start, end, period)."""
        at = np.arange(max(start - size, 0), len(windows))
        nearest = (at - (2 * size - 1)) // size * size
        for block in (nearest, nearest - size):
            same = (block >= 0) & (windows[at] == windows[np.maximum(block, 0)])
            # where the block before had its copy at the same distance, that one is followed already
            same[size:] &= ~same[:-size] if size < len(same) else True
            same &= at >= start
            yield np.stack([at[same], at[same] + size, at[same] - block[same]], axis=1)

    def _follow(self, copies: np.ndarray) -> None:
        """Follow copies to both sides as far as words agree, and keep those that are squares."""
        start, end, period = copies.T.copy()
        for level in reversed(range(len(self.sizes))):
            size, windows = self.sizes[level], self.windows[level]
            going = np.arange(len(end))
            while len(going := going[end[going] + size <= len(self.words)]):
                going = going[windows[end[going]] == windows[end[going] - period[going]]]
                end[going] += size
            going = np.arange(len(start))
            while len(going := going[start[going] - period[going] >= size]):
                going = going[windows[start[going] - size] == windows[start[going] - period[going] - size]]
                start[going] -= size
        found = np.unique(np.stack([start, end, period], axis=1), axis=0)
        unfinished = found[:, 1] == len(self.words)
        self.open = found[unfinished]
        self.closed = np.concatenate([self.closed, _squares(found[~unfinished])])

    def runs(self) -> np.ndarray:
        """Start, length and smallest period of all runs so far, in this order."""
        found = np.concatenate([self.closed, _squares(self.open)])
        found[:, 0] -= found[:, 2]
        found[:, 1] -= found[:, 0]
        found = found[np.lexsort(found.T[::-1])]
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 0)
        return found[new]

    def holds(self, runs: np.ndarray) -> bool:
        """Whether the words of all runs really have their periods."""
        for start, length, period in runs.tolist():
            if not np.array_equal(self.words[start:start + length - period], self.words[start + period:start + length]):
                return False
        return True


def _squares(copies: np.ndarray) -> np.ndarray:
    """Copies as long as their distance: with what they copy, they make a square."""
    return copies[copies[:, 1] - copies[:, 0] >= copies[:, 2]]


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, length, period) of all runs of ``min_words`` or more words, by start, then length."""
    seed = 0
    while True:
        catcher = SquareCatcher(longest, seed)
        for at in range(0, len(words), APPEND_WORDS):
            catcher.append(words[at:at + APPEND_WORDS])
        runs = catcher.runs()
        runs = runs[runs[:, 1] >= min_words]
        if catcher.holds(runs):
            return runs
        seed += 1


def _search_texts(texts: pa.Array, min_words: int) -> tuple[pa.Array, pa.Array]:
    """Each text's runs, and its words without the repetitions, joined by single spaces."""
    words, starts = split_words(texts, lower=False)
    coded, lengths = words.dictionary_encode(), np.diff(starts)
    codes = coded.indices.to_numpy().astype(np.int64)
    # a word of its own behind each text keeps runs inside texts
    text_of = np.repeat(np.arange(len(lengths)), lengths)
    sequence = np.repeat(len(coded.dictionary) + np.arange(len(lengths)), lengths + 1)
    places = np.arange(len(codes)) + text_of
    sequence[places] = codes
    sequence[starts[1:] + np.arange(len(lengths))] = len(coded.dictionary) + np.arange(len(lengths))
    runs = find_runs(sequence, int(lengths.max(initial=0)), min_words)
    begins = starts[:-1] + np.arange(len(lengths))
    of_text = np.searchsorted(begins, runs[:, 0], "right") - 1
    order = np.lexsort((runs[:, 2], runs[:, 0], of_text))
    runs, of_text = runs[order], of_text[order]
    # words behind the first period of a run repeat it
    change = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[places] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[starts]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
    found = pa.StructArray.from_arrays([pa.array(runs[:, 0] - begins[of_text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of_text, np.arange(len(lengths) + 1)), pa.int32()), found), collapsed


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document's runs, and its text with each run cut down to its first period.

    Returns doc_id, ``runs`` (start and length in words, smallest period; by start,
    then period) and ``text``, the remaining words joined by single spaces. Words are
    what ASCII white space separates, compared exactly. A word goes if any run holds
    it behind that run's first period. Null texts have no words, and so an empty
    text. Rows stay as they are repeated; other columns of ``docs`` are left out.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            runs, text = _search_texts(part.column("text"), min_words)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), runs, text], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, f"doc_id long, runs {_RUNS}, text string")


def describe_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each document: how many runs it has, the longest one, and digests.

    The longest run (ties: first start, then least period) has ``start``, ``length``,
    ``period`` and ``exponent_milli``, a thousand times its length in periods, rounded
    down; all null without runs. ``runs_sha256`` covers the lines ``start,length,period``
    of all runs, ``collapsed_sha256`` the text without repetitions.
    """
    found = collapse_runs(docs, min_words).select("doc_id", "runs", F.sha2("text", 256).alias("collapsed_sha256"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("fast"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.fast")).alias("period"), F.floor(F.try_divide(1000 * F.col("longest.length"), -F.col("longest.fast"))).alias("exponent_milli"),
        F.sha2(F.concat(lines, F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"), "collapsed_sha256")
