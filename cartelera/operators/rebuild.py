"""The catalog as all past runs would have left it, computed at once instead of run by run.

Applied one after another, each run updates the links that the catalog holds, inserts the others and purges
what is past. What becomes of a link depends only on its own listings and on when the runs began: it is gone
at a run if its last known date lay before the start of the run before. So every link is decided by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartelera.operators import catalog as cat
from cartelera.operators.sequences import prior_rows
from cartelera.sources.tables import staged

RUN_ORDER = ["started_at", "run_id"]
#: Runs are put in order month by month; only one row a month meets in one place.
RUN_BUCKET_SECONDS = 30 * 86_400


def runs_in_order(runs: DataFrame) -> DataFrame:
    """``(run_id, started_at, _before)``: each run with the start of the run before it, if any."""
    rows = runs.select("run_id", "started_at").distinct().withColumn("_all", F.lit(0))
    rows = prior_rows(rows, ["_all"], RUN_ORDER, ["started_at"], 1, RUN_BUCKET_SECONDS)
    return rows.select("run_id", "started_at", F.try_element_at("_prior", F.lit(1))["started_at"].alias("_before"))


def rebuild_catalog(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per link that the catalog holds after the last run, starting from an empty one.

    Each run takes its own listings, with its start as the present: groups of few rows are dropped, the rest
    is standardized, validated and reduced to one row per link. A link keeps the category and source of the
    listing that inserted it; one that was purged and comes back is inserted anew. Listings of unknown runs
    are left out. Without runs the catalog is empty.

    A link has at most one row per run by the time its rows are put in order.
    """
    last_start = runs.agg(F.max("started_at")).first()[0]
    known = cat.drop_low_yield(listings).join(runs_in_order(runs), "run_id")
    # Written once, so that the validity filters do not parse the dates a second time.
    std = staged(cat.standardize_listings(known, F.col("started_at"), ("started_at", "_before")), "listings-by-run")
    values = [*cat.UPDATED_ON_MATCH, "categoria", "fuente", "fuente_tipo"]
    best = cat.validate_listings(std, F.col("started_at")).groupBy("link", *RUN_ORDER, "_before").agg(
        F.max(F.struct("scraped_at", "id", *values)).alias("_best")
    ).select("link", *RUN_ORDER, "_before", *[F.col(f"_best.{c}").alias(c) for c in values])

    in_order = Window.partitionBy("link").orderBy(*RUN_ORDER)
    is_first = F.row_number().over(in_order) == 1
    was_purged = F.coalesce(F.lag("fecha_iso").over(in_order) < F.col("_before"), F.lit(False))
    latest = F.max(F.struct(*RUN_ORDER, *cat.UPDATED_ON_MATCH)).alias("_latest")
    inserted = F.max(F.when(F.col("_inserts"), F.struct(*RUN_ORDER, "categoria", "fuente", "fuente_tipo"))).alias("_inserted")
    links = best.withColumn("_inserts", is_first | was_purged).groupBy("link").agg(latest, inserted)
    catalog = links.select(
        cat.uuid_from(F.lit("evento"), F.col("link")).alias("id"), "link", "_latest.*",
        "_inserted.categoria", "_inserted.fuente", "_inserted.fuente_tipo",
    ).withColumnRenamed("started_at", "scraped_at")
    return cat.purge_past_events(catalog, last_start).select(*cat.EVENT_COLUMNS)
