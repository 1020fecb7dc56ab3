"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word target from its weight. Whole epochs of a source are taken first; the fraction
that remains is sampled by Efraimidis and Spirakis: a document's key is an exponential variate over its
quality weight, and documents are taken in key order until their running size reaches the budget.

The running sum is taken over key buckets first, so only the one bucket in which a source's budget ends is
summed row by row. The gap that is left there is closed by the untaken document that comes nearest to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartelera.llm.ranking import join_null_safe, uniform, unit_bucket
from cartelera.sources.tables import staged

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most_epochs: float) -> DataFrame:
    """Add each source's ``target`` to ``(source, source_size)``, one row per source.

    Sources by name, null last, take the weights in turn. A target stops at ``most_epochs`` times its
    source's size, and what it leaves is shared by weight among the others. So every target is its weight
    times one common level, or its ceiling: with sources in the order in which they reach their ceiling,
    the level follows from sums over those before and after the first that stays below.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * float(most_epochs))
    everyone = Window.partitionBy()
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("ceiling").over(by_ceiling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_ceiling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everyone) * float(total_share) - full) / sharing
    rows = rows.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("ceiling"))
    common = F.max(F.when(F.col("open"), F.col("level"))).over(everyone)
    return rows.select("source", "source_size", F.least(F.col("weight") * common, "ceiling").alias("target"))


def mixed_documents(
    docs: DataFrame, quality: DataFrame | None = None, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_epochs: float = 2, seed: int = 23,
    row: str | None = None,
) -> DataFrame:
    """``(key, source, size, source_size, target, copies, taken)`` for every row of ``docs``.

    ``quality`` holds ``(key, quality)`` with positive weights, 1 where a document has none. ``copies`` is how often
    the mix takes the document and ``taken`` its words over all copies. Null and empty texts have no words
    and are taken in whole epochs only. Null sources form one source. Equal rows are drawn alike. Other
    columns are ignored.

    ``row`` names a column that is unique to each row. It is returned after the key and tells rows with
    equal or null keys apart, so that each is drawn for itself.
    """
    own = [] if row is None else ["row"]
    rows = docs.select(F.col(key).alias("key"), *(F.col(row).alias(c) for c in own), F.col(source).alias("source"), word_count(text).alias("size"))
    if quality is not None:
        known = quality.select(F.col(quality.columns[0]).alias("_key"), F.col(quality.columns[1]).cast("double").alias("quality"))
        known = known.filter("quality > 0").groupBy("_key").agg(F.max("quality").alias("quality"))
        rows = rows.join(known, rows["key"] == known["_key"], "left").drop("_key")
    else:
        rows = rows.withColumn("quality", F.lit(1.0))
    place = F.when(F.col("key").isNull(), uniform(seed, "row")).otherwise(uniform(seed, "key")) if own else uniform(seed, "key")
    rows = rows.withColumn("draw", -F.log(place) / F.coalesce("quality", F.lit(1.0)))
    rows = staged(rows.withColumn("bucket", unit_bucket(1 - F.exp(-F.col("draw")))).drop("quality"), "mix-rows")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, total_share, most_epochs)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = staged(plan.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-plan")

    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    running = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket"))
    buckets = buckets.withColumn("end", running)
    ends = join_null_safe(buckets, plan, ["source"]).select(
        "source", "bucket", (F.col("end") - F.col("bucket_size")).alias("begin"), "end", "budget", "epochs", "source_size", "target"
    )
    drawn = join_null_safe(rows, ends, ["source", "bucket"])
    # Only the bucket in which the budget ends needs sums by row.
    edge = (F.col("begin") < F.col("budget")) & (F.col("budget") < F.col("end"))
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "key", "size", *own).rowsBetween(Window.unboundedPreceding, 0)
    whole = drawn.filter(~edge).withColumn("chosen", F.col("end") <= F.col("budget"))
    cut = drawn.filter(edge).withColumn("chosen", F.col("begin") + F.sum("size").over(inside) <= F.col("budget"))
    drawn = staged(whole.unionByName(cut), "mix-drawn")

    gaps = drawn.groupBy("source").agg((F.first("budget") - F.coalesce(F.sum(F.when(F.col("chosen"), F.col("size"))), F.lit(0))).alias("gap"))
    rest = drawn.filter("NOT chosen AND size > 0 AND source_size > 0")
    rest = join_null_safe(rest, gaps, ["source"]).filter("size < 2 * gap")
    closing = rest.groupBy("source").agg(
        F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "draw", "key", *own)).alias("best")
    ).select("source", "best.draw", "best.key", *(f"best.{c}" for c in own), F.lit(1).alias("closes"))
    matched = join_null_safe(drawn, closing, ["source", "draw", "key", *own], "left")
    copies = F.col("epochs") + (F.col("chosen") & (F.col("size") > 0) | F.col("closes").isNotNull()).cast("long")
    return matched.select(
        F.col("key").alias(key), *(F.col(c).alias(row) for c in own), F.col("source").alias(source), "size", "source_size", "target", copies.cast("long").alias("copies"),
    ).withColumn("taken", F.col("size") * F.col("copies"))
