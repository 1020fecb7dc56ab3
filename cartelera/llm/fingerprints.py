"""SimHash fingerprints of word shingles.

A text is lower-cased in ASCII, cut into words at ASCII white space, and each run of ``width``
consecutive words is hashed with XXH64. Bit ``b`` of the fingerprint is set when more than half of
the shingle hashes have it set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

HASH_SEED = 42
#: Rows summed at once: a byte holds the count of a bit over at most this many hashes.
_BYTE_ROWS = 255


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit fingerprint of ``text`` as a signed integer; 0 if it has no word or is null."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words]
    digests = b"".join([xxh64_digest(s, HASH_SEED) for s in map(b" ".join, shingles)])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    # Eight bit counters travel in one 64-bit addition.
    lanes = np.unpackbits(hashes, axis=1).view(np.uint64)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), _BYTE_ROWS), axis=0)
    counts = sums.view(np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, key: str, text: str, width: int = 3) -> DataFrame:
    """``(key, fp)``: one signed 64-bit fingerprint per row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["key", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, fp long")
