"""Skew-safe gaps-and-islands over keyed, time-ordered rows.

A session (a merged chat request, an error incident, a throttle segment) is
a maximal run of a key's rows in which each row follows the previous one by
at most (or less than) a gap. The obvious plan, a window partitioned by the
key, sends all rows of a key to one task; one chat or one failing workflow
step can hold a tenth of all rows, so that plan does not scale.

Here the window is partitioned by (key, time bucket) instead. The only facts
that cross a bucket boundary are the previous bucket's last timestamp and
its last session start; both come from a per-(key, bucket) summary with one
row per bucket, whose per-key window is tiny. The summary is joined back on
(key, bucket), which spreads a hot key over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def sessionize(df: DataFrame, keys: list[str], order: list[str], gap_seconds: float,
               split_on_equal: bool, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``_start`` (bool) and ``_session`` (struct of the session's first row's order values).

    ``order[0]`` must be the timestamp; later columns break ties. A row starts a
    session when it is its key's first or its gap to the previous row exceeds
    ``gap_seconds`` (or equals it, when ``split_on_equal``).
    """
    ts = order[0]
    b = "_bkt"
    data = df.withColumn(b, _bucket(F.col(ts), bucket_seconds))
    wb = Window.partitionBy(*keys, b).orderBy(*order)
    data = data.withColumn("_prev_in", F.lag(ts).over(wb))

    per_key_buckets = Window.partitionBy(*keys).orderBy(b)
    tails = (
        data.groupBy(*keys, b).agg(F.max(ts).alias("_last"))
        .withColumn("_prev_bucket_last", F.lag("_last").over(per_key_buckets))
        .select(*keys, b, "_prev_bucket_last")
    )
    data = data.join(tails, [*keys, b])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket_last"))
    gap_us = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    limit = F.lit(int(gap_seconds * 1_000_000))
    starts = prev.isNull() | ((gap_us >= limit) if split_on_equal else (gap_us > limit))
    marker = F.when(F.col("_start"), F.struct(*[F.col(c) for c in order]))
    data = data.withColumn("_start", starts).withColumn("_mark", marker)

    # A RANGE frame includes tied peers: exact duplicates (equal in every
    # order column) share one session whatever order the sort gives them.
    upto_here = wb.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    data = data.withColumn("_in_bucket_start", F.max("_mark").over(upto_here))
    heads = (
        data.groupBy(*keys, b).agg(F.max("_mark").alias("_bucket_start"))
        .withColumn("_prior_start", F.max("_bucket_start").over(
            per_key_buckets.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*keys, b, "_prior_start")
    )
    data = data.join(heads, [*keys, b])
    return data.withColumn("_session", F.coalesce("_in_bucket_start", "_prior_start")).drop(
        b, "_prev_in", "_prev_bucket_last", "_mark", "_in_bucket_start", "_prior_start"
    )


def prior_rows(df: DataFrame, keys: list[str], order: list[str], fields: list[str], n: int,
               bucket_seconds: int = 3600) -> DataFrame:
    """Add ``_prior``: the key's previous ``n`` rows (oldest first) as structs of ``fields``.

    Within a (key, bucket) the previous rows come from a bounded row frame;
    the rows before a bucket come from the last ``n`` rows of the key's
    previous ``n`` non-empty buckets (each holds at least one row), kept in a
    per-bucket summary of at most ``n`` rows.
    """
    ts = order[0]
    b = "_bkt"
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(f) for f in fields])
    last = lambda rows: F.slice(rows, F.greatest(F.size(rows) - n + 1, F.lit(1)), n)
    # Rows are moved before their items are built, which repeat their fields.
    data = df.withColumn(b, _bucket(F.col(ts), bucket_seconds)).repartition(*keys, b).withColumn("_item", item)
    wb = Window.partitionBy(*keys, b).orderBy(*order)
    data = data.withColumn("_in", F.collect_list("_item").over(wb.rowsBetween(-n, -1)))
    tail_rank = F.row_number().over(Window.partitionBy(*keys, b).orderBy(*[F.col(c).desc() for c in order]))
    tails = (
        data.withColumn("_r", tail_rank).filter(F.col("_r") <= n)
        .groupBy(*keys, b).agg(F.collect_list("_item").alias("_tail"))
        .withColumn("_before", F.collect_list("_tail").over(
            Window.partitionBy(*keys).orderBy(b).rowsBetween(-n, -1)))
        .select(*keys, b, last(F.sort_array(F.flatten("_before"))).alias("_before"))
    )
    data = data.join(tails, [*keys, b])
    return data.withColumn("_prior", last(F.concat(F.col("_before"), F.col("_in")))).drop(b, "_item", "_in", "_before")


def numbered(df: DataFrame, keys: list[str], order: list[str], number: str, total: str | None = None,
             bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``number``, each row's place among its key's rows from 1, and their ``total`` if named.

    Rows are numbered within (key, time bucket); only one count per bucket is summed over a key.
    """
    b = "_bkt"
    data = df.withColumn(b, _bucket(F.col(order[0]), bucket_seconds))
    per_key = Window.partitionBy(*keys)
    counts = data.groupBy(*keys, b).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, b, F.coalesce(F.sum("_n").over(per_key.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(per_key).alias("_total"),
    )
    data = data.withColumn("_in", F.row_number().over(Window.partitionBy(*keys, b).orderBy(*order)))
    return data.join(counts, [*keys, b]).select(
        *df.columns, (F.col("_before") + F.col("_in")).alias(number), *([F.col("_total").alias(total)] if total else []))
