"""Importance resampling: draw the documents that look most like a target set.

A text's features are its words and runs of up to ``LONGEST`` consecutive words, hashed into buckets. How
much likelier a bucket is in the target than in the corpus is its gain; a document's weight is the sum of
gains over its features. Gumbel noise on the weights makes the highest scores a sample without replacement.

Words are found by a 256-byte table that lower-cases ASCII letters and blanks separators in UTF-8. The
CRC-32 of a run continues that of the run one word shorter, so no run is ever built. Tasks count buckets in
Counters, which Spark adds up; only the sums of the fixed number of buckets reach the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartelera.llm.ranking import with_sorted_rank
from cartelera.llm.texts import text_slices
from cartelera.sources.tables import staged

BUCKETS = 10_000
#: Words in the longest run.
LONGEST = 3

_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TABLE = bytes.maketrans(_UPPER + _SEPARATORS, _UPPER.lower() + b" " * len(_SEPARATORS))


def feature_buckets(body: bytes, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """``(bucket of every feature of a UTF-8 text, number of its words)``."""
    words = body.translate(_TABLE).split()
    codes = list(map(crc32, words))
    later, found = [b" " + w for w in words], list(codes)
    for size in range(1, LONGEST):
        codes = list(map(crc32, later[size:], codes))
        found += codes
    return np.array(found, np.int64) % buckets, len(words)


def _bodies(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in text_slices(batches, 0):
            for body in _bodies(batch, 0):
                counts.update(feature_buckets(body, buckets)[0].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], ["bucket", "n"])

    sums = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency of each bucket, every bucket counted once more."""
    more = len(corpus)
    whole, aimed = float(corpus.sum() + more), float(target.sum() + more)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * aimed))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted_documents(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_words, n_features, weight)`` for every row of ``docs``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            rows = []
            for body in _bodies(batch, 1):
                found, words = feature_buckets(body, len(gains))
                rows.append((words, len(found), int(gains[found].sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*rows))], names)

    names = [key, "n_words", "n_features", "weight"]
    return docs.select(key, text).mapInArrow(weigh, T.StructType([docs.schema[key], *(T.StructField(c, T.LongType()) for c in names[1:])]))


def gumbel_noise(seed: int, key: str) -> Column:
    """Thousandths of a standard Gumbel variate that only depends on the seed and the key."""
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))


def resampled_documents(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20,
    key: str = "doc_id", text: str = "text", target_text: str = "text", seed: int = 42,
) -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with ``least_words`` or more words, ``percent`` of a hundred with the highest scores are
    drawn, ties going to the smaller key; ``rank`` counts them from 1 and is null for all others. Null and
    empty texts have no features and weight 0. Without target texts rare features gain most. Equal rows are
    ranked one after the other, rows without a key share one noise, other columns are ignored, and an empty
    table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, target_text))
    rows = weighted_documents(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), gains, "key")
    rows = rows.withColumn("score", F.col("weight") + gumbel_noise(seed, "key")).withColumn("short", F.col("n_words") < least_words)
    # Written first, as finding the ranges reads all rows once more.
    ranked = with_sorted_rank(staged(rows, "weighted-documents"), [F.col("short"), F.col("score").desc(), F.col("key")])
    drawn = ranked.filter("NOT short").count() * percent // 100
    return ranked.select(F.col("key").alias(key), "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
