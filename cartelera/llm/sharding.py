"""Shards that each hold the whole corpus's mixture of sources.

Rows of a source are shuffled by a seeded hash and ranked; a row's rank over its source's size is its
fractional rank. Sorted by fractional rank, the sources interleave in proportion at every point, so equal
cuts of that order have the same mixture, whatever the sources' sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.llm.ranking import uniform, unit_bucket, with_rank
from cartelera.sources.tables import staged

#: Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 8


def interleaved_shards(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """``(key, source, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Shard sizes differ by one row at most, and slots count from 0 without gaps. Null sources are a source
    of their own, null texts are empty, and rows with equal or null keys are each placed. With fewer rows
    than shards some shards stay empty. Other columns are ignored.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"),
        (F.octet_length(body) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
    ).withColumn("dealt", uniform(seed, "key"))
    order = ["dealt", "key", "size", "text_crc32"]
    ranked = with_rank(staged(rows, "shard-rows"), ["source"], unit_bucket(F.col("dealt")), order)
    share = (F.col("rank") + 0.5) / F.col("group_rows")
    placed = staged(ranked.select(*rows.columns, share.alias("share")), "shard-shares")
    placed = with_rank(placed, [], unit_bucket(F.col("share")), ["share", *order, "source"])
    shard = F.expr(f"(rank * {shards}) div group_rows")
    first = F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "text_crc32",
        F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"),
    )
