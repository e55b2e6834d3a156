"""Splitting Arrow batches of texts into words, for operators that use numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this many bytes, whatever a batch holds.
SLICE_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def drop_empty(words: pa.Array, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """``words`` without empty ones, and where each text's words then start."""
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    if real.all():
        return words, starts
    return words.filter(pa.array(real)), np.concatenate([[0], np.cumsum(real)])[starts]


def split_words(texts: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and where each text's words start.

    Words are what ASCII white space separates. ``lower`` turns A to Z into small
    letters. Null texts have no words. The second array has one entry more than
    there are texts.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    return drop_empty(words, starts - starts[0])
