"""Whole texts as Arrow columns: bounded slices, and words cut at ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once inside a task; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches between rows so that a slice holds about ``limit`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = (np.cumsum(size, dtype=np.int64) - size) // limit
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and the row number of each; nulls have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, rows = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), rows.filter(real).to_numpy()


def encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``(code of each word, distinct words)``."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def code_points(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def per_row(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sums by row number, 0 for rows without entries."""
    return np.bincount(rows, weights, n).astype(np.int64)
