"""Exact ranks of very large groups without one task per group.

Rows fall into buckets that follow their order. Bucket counts, summed before they are shuffled, give the
rank at which each bucket starts; only rows of one bucket are then numbered together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartelera.sources.tables import staged

#: Buckets of one group. A group of ten billion rows leaves some two million rows to a bucket.
BUCKETS = 4096


def unit_bucket(place: Column) -> Column:
    """Bucket of a place between 0 and 1, ascending with it."""
    return F.least(F.floor(place * BUCKETS), F.lit(BUCKETS - 1)).cast("int")


def uniform(seed: int, *columns: str) -> Column:
    """A number in (0, 1) that only depends on the columns' values and the seed."""
    return (F.xxhash64(F.lit(seed), *columns).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, nulls being equal; the right side's keys are dropped."""
    renamed = {k: f"_right_{k}" for k in keys}
    condition = reduce(and_, (F.col(k).eqNullSafe(F.col(r)) for k, r in renamed.items()))
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(*renamed.values())


def with_rank(rows: DataFrame, group: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0 within ``group``, and ``group_rows``. ``order`` must agree with ``bucket``."""
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("group_rows")
    )
    keys = [*group, "_bucket"]
    numbered = rows.withColumn("_number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (
        join_null_safe(numbered, counts, keys)
        .select(*(c for c in rows.columns if c != "_bucket"), (F.col("_start") + F.col("_number") - 1).alias("rank"), "group_rows")
    )


def with_sorted_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Write ``rows`` sorted by ``order`` over many partitions, and add ``rank``, from 1 in that order.

    Rows are dealt into ranges and numbered within them; only one count for each range is summed up.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = staged(ranged.withColumn("_range", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id()), "sorted-rows")
    ranges = ranged.groupBy("_range").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("_range", (before - F.col("_first") + 1).alias("_shift"))
    return ranged.join(ranges, "_range").select(*rows.columns, (F.col("_place") + F.col("_shift")).alias("rank"))
