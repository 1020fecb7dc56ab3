"""Categories for listings that came without one, learned from the words of the catalog's events.

A naive Bayes classifier. Words are hashed into a fixed number of features, so the model is a table of bounded
size, whatever the vocabulary. Evidence is summed in whole thousandths: equal texts get equal labels wherever
and in whatever order their words are added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.functions.text import fold
from cartelera.schemas import CATEGORIAS

FEATURES = 1 << 16


def text_features(df: DataFrame, *kept: str) -> DataFrame:
    """``kept`` and one row per distinct ``feature`` of title and description; a row without words has feature NULL."""
    words = lambda c, mark: F.transform(F.filter(F.split(fold(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.pmod(F.xxhash64(F.lit(mark), w), F.lit(FEATURES)))
    found = F.array_distinct(F.concat(words("titulo", "titulo"), words("descripcion", "descripcion")))
    return df.select(*kept, F.explode_outer(found).alias("feature"))


def category_evidence(eventos: DataFrame) -> DataFrame:
    """``(feature, e0, e1, ...)``: what a feature says for each category, in thousandths of a log share.

    The row without a feature holds how common the categories are. At most ``FEATURES + 1`` rows.
    """
    examples = eventos.filter(F.col("categoria").isin(CATEGORIAS))
    per = [F.count(F.when(F.col("categoria") == c, 1)).alias(f"n{i}") for i, c in enumerate(CATEGORIAS)]
    totals = examples.agg(*per).first()
    seen = text_features(examples, "categoria").filter("feature IS NOT NULL").groupBy("feature").agg(*per)
    share = lambda i: F.round(1000 * F.log((F.col(f"n{i}") + 0.5) / (totals[i] + 1.0))).cast("long").alias(f"e{i}")
    base = seen.sparkSession.createDataFrame([(None, *(n for n in totals))], "feature long, " + ", ".join(f"n{i} long" for i in range(len(CATEGORIAS))))
    common = [F.round(1000 * F.log((F.col(f"n{i}") + 0.5) / (sum(totals) + 1.0))).cast("long").alias(f"e{i}") for i in range(len(CATEGORIAS))]
    return seen.select("feature", *map(share, range(len(CATEGORIAS)))).unionByName(base.select("feature", *common))


def categorize_listings(std: DataFrame, eventos: DataFrame) -> DataFrame:
    """``(id, categoria, confianza)`` for each standardized listing that has a title but no category."""
    open_rows = std.filter(F.col("categoria").isNull() & F.col("titulo").isNotNull()).select("id", "titulo", "descripcion").dropDuplicates(["id"])
    evidence = category_evidence(eventos)
    ids = text_features(open_rows, "id").unionByName(open_rows.select("id", F.lit(None).cast("long").alias("feature"))).distinct()
    scored = ids.join(F.broadcast(evidence), ids["feature"].eqNullSafe(evidence["feature"])).groupBy("id").agg(
        *(F.sum(f"e{i}").alias(f"e{i}") for i in range(len(CATEGORIAS))))
    each = F.array(*(F.struct(F.col(f"e{i}").alias("score"), F.lit(-i).alias("turn"), F.lit(c).alias("categoria")) for i, c in enumerate(CATEGORIAS)))
    scored = scored.withColumn("best", F.array_max(each))
    total = sum((F.exp((F.col(f"e{i}") - F.col("best.score")) / 1000.0) for i in range(len(CATEGORIAS))), F.lit(0.0))
    return scored.select("id", F.col("best.categoria").alias("categoria"), (1.0 / total).alias("confianza"))
