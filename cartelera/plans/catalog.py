"""Catalog jobs: each query takes (spark, base folder of the tables).

Jobs that must leave a trace (snapshots, quarantines, warnings, outbox
messages) write into a fresh folder under the session's shared folder and
return what they wrote, read back. Each step replaces its own folder there
(``origen=<step>`` where several share one), so a rerun repeats nothing. A new catalog snapshot is always a new
folder, never the one being read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartelera.operators import catalog as cat
from cartelera.operators import categories, constraints, graph, history, rebuild, reply_links
from cartelera.operators.chat import validate_llm_output
from cartelera.operators.outbox import outbox_rows
from cartelera.sources.tables import new_output_dir, path_exists, read_table, shared_dir, staged

NOW = cat.DEFAULT_NOW


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _standardized(spark: SparkSession, base: str, now: dt.datetime) -> DataFrame:
    """Standardized listings, materialized once in the shared checkpoint folder.

    Validation filters on the parsed date; staging the parsed rows keeps the
    optimizer from pushing those filters below the parse (which would inline
    the whole parser into the filter and evaluate it twice).
    """
    shared_dir(spark)
    return cat.standardize_listings(_t(spark, base, "listings"), now).checkpoint()


def event_history(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    """Every version of each event's title, date and venue, and when it was valid."""
    std = cat.standardize_listings(_t(spark, base, "listings"), now)
    columns = ["id", "link", "titulo", "fecha_iso", "ubicacion", "scraped_at"]
    return history.event_history(staged(std.select(*columns).filter("link IS NOT NULL"), "listing-states"))


def send_notices(notices: DataFrame, now: dt.datetime, out: str) -> None:
    """Add a message per notice to the outbox under ``out``, unless one for the same chat, link and new date is there."""
    spark = notices.sparkSession
    messages = history.notice_messages(notices, now)
    if path_exists(spark, f"{out}/outbox"):
        sent = spark.read.schema(messages.schema).parquet(f"{out}/outbox").select("chat_id", "link", "fecha_nueva")
        messages = messages.join(sent, ["chat_id", "link", "fecha_nueva"], "left_anti").select(*messages.columns)
    messages.write.mode("append").parquet(f"{out}/outbox")


def reschedule_notices(spark: SparkSession, base: str, now: dt.datetime = NOW, out: str | None = None) -> DataFrame:
    """Chats that were shown an event whose date has moved since; each gets one message in the outbox."""
    shown = reply_links.reply_links(validate_llm_output(_t(spark, base, "model_replies")))
    versions = staged(event_history(spark, base, now), "event-history")
    notices = staged(history.reschedule_notices(versions, shown, now), "reschedule-notices")
    send_notices(notices, now, out or new_output_dir(spark, "reschedules"))
    return notices


def categorize_listings(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    """A category for each listing that has none, learned from the catalog."""
    return categories.categorize_listings(cat.standardize_listings(_t(spark, base, "listings"), now), _t(spark, base, "eventos"))


def parse_event_dates(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return cat.parse_event_dates(_t(spark, base, "listings"), now)


def standardize_listings(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return cat.standardize_listings(_t(spark, base, "listings"), now)


def validate_listings(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return cat.validate_listings(_standardized(spark, base, now), now)


def listing_rejects(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return cat.listing_rejects(_standardized(spark, base, now), now)


def dedup_listings(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return cat.dedup_listings(cat.validate_listings(_standardized(spark, base, now), now))


def eventos_futuros(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return cat.eventos_futuros(_t(spark, base, "eventos"), now)


def search_events(spark: SparkSession, base: str, categoria: str = "shows",
                  since: dt.datetime = NOW, limit: int = 10) -> DataFrame:
    return cat.search_events(_t(spark, base, "eventos"), categoria, since, limit)


def catalog_by_source(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return cat.catalog_by_source(_t(spark, base, "eventos"), _t(spark, base, "fuentes"), now)


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    return constraints.check_constraints(
        _t(spark, base, "eventos"), _t(spark, base, "queries_log"), _t(spark, base, "errors_log")
    )


def cross_source_event_links(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    """Links naming the same event on the same local day, grouped transitively."""
    valid = cat.validate_listings(_standardized(spark, base, now), now)
    edges = cat.event_link_edges(valid)
    labels = graph.connected_components(edges, "link", "key")
    return graph.with_component_size(labels, "link")


def unified_events(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    """Each real event once, with all links and sources that name it."""
    columns = ["id", "titulo", "fecha_iso", "categoria", "ubicacion", "link", "fuente", "descripcion", "scraped_at"]
    valid = staged(cat.validate_listings(_standardized(spark, base, now), now).select(*columns), "valid-listings")
    groups = graph.connected_components(cat.event_link_edges(valid), "link", "key")
    return cat.unified_events(cat.dedup_listings(valid), groups)


def low_yield_warnings_as_errors(warnings: DataFrame) -> DataFrame:
    """Low-yield warnings shaped as error-log rows."""
    return warnings.select(
        cat.uuid_from(F.lit("low_yield"), F.col("run_id"), F.col("fuente")).alias("id"),
        "ts", "level", F.lit("etl").alias("workflow"), F.col("fuente").alias("nodo"), "tipo",
        F.format_string("Fuente %s devolvio %d eventos en %s", "fuente", "cantidad", "run_id").alias("mensaje"),
        F.concat(F.lit("cantidad:"), F.col("cantidad").cast("string")).alias("detalle"),
    )


def low_yield_sources(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Low-yield (run, source) warnings, also appended to an error-log folder."""
    warnings = cat.low_yield_sources(
        _t(spark, base, "listings"), _t(spark, base, "fuentes"), _t(spark, base, "etl_runs")
    )
    out = out or new_output_dir(spark, "low_yield")
    low_yield_warnings_as_errors(warnings).write.mode("overwrite").parquet(f"{out}/errors_log/origen=fuentes")
    return warnings


def etl_run_report(spark: SparkSession, base: str, now: dt.datetime = NOW,
                   out: str | None = None) -> DataFrame:
    """Per run produced and valid listings; one status message per run to the outbox."""
    listings = _t(spark, base, "listings")
    valid = cat.validate_listings(_standardized(spark, base, now), now)
    report = cat.etl_run_report(_t(spark, base, "etl_runs"), listings, valid)
    out = out or new_output_dir(spark, "etl_run_report")
    report.write.mode("overwrite").parquet(f"{out}/report")
    written = spark.read.parquet(f"{out}/report")
    text = F.format_string("ETL %s: %s (%d listados, %d validos)", "run_id", "estado", "cantidad", "validos")
    outbox_rows(written, text, F.coalesce("finished_at", "started_at")).write.mode("overwrite").parquet(
        f"{out}/outbox/origen=corridas"
    )
    return written


def write_snapshot(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new snapshot folder under ``root`` and return its path."""
    path = f"{root.rstrip('/')}/snapshot-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    df.write.mode("errorifexists").parquet(path)
    return path


def catalog_upsert(spark: SparkSession, base: str, now: dt.datetime = NOW,
                   out: str | None = None) -> DataFrame:
    """Merge the deduplicated listings into the catalog; write it as a new snapshot."""
    batch = cat.dedup_listings(cat.validate_listings(_standardized(spark, base, now), now))
    merged = cat.upsert_catalog(_t(spark, base, "eventos"), batch, now).drop("_origen")
    out = out or new_output_dir(spark, "catalog")
    return spark.read.parquet(write_snapshot(merged, out))


def catalog_rebuild(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The catalog built anew from the listings of all past runs, as after a loss; written as a new snapshot."""
    rebuilt = rebuild.rebuild_catalog(_t(spark, base, "listings"), _t(spark, base, "etl_runs"))
    return spark.read.parquet(write_snapshot(rebuilt, out or new_output_dir(spark, "catalog")))


@dataclass
class PurgeResult:
    snapshot: str
    purged: int


def purge_catalog(events: DataFrame, now: dt.datetime, root: str) -> PurgeResult:
    """Write the kept rows as a new snapshot and count the purged ones in the same pass."""
    obs = Observation("purge")
    flagged = events.observe(obs, F.count(F.when(cat.purge_condition(now), 1)).alias("purgados"))
    path = write_snapshot(cat.purge_past_events(flagged, now), root)
    return PurgeResult(path, int(obs.get["purgados"]))


def catalog_purge(spark: SparkSession, base: str, now: dt.datetime = NOW,
                  out: str | None = None) -> DataFrame:
    """The catalog without past events; their count is written as ``purgados`` beside the snapshot."""
    out = out or new_output_dir(spark, "catalog")
    result = purge_catalog(_t(spark, base, "eventos"), now, out)
    spark.createDataFrame([(result.purged,)], "purgados long").write.parquet(f"{result.snapshot}-purgados")
    return spark.read.parquet(result.snapshot)


@dataclass
class RefreshResult:
    snapshot: str
    folder: str
    insertados: int
    actualizados: int
    purgados: int
    total_final: int


def refresh_catalog(spark: SparkSession, listings: DataFrame, eventos: DataFrame, fuentes: DataFrame,
                    runs: DataFrame, now: dt.datetime, out: str) -> RefreshResult:
    """One full catalog refresh, writing every trace under ``out``.

    1. Standardize all listings once and stage them with their rejection
       reasons and a low-yield flag (a written table, so later steps do not
       parse dates again).
    2. Low-yield warnings go to ``errors_log/``; rejected rows of the other
       groups go to ``quarantine/``; one status row per run goes to ``outbox/``.
    3. Valid rows of sufficient groups are deduplicated, upserted by link and
       purged; the result is written as a new snapshot under ``catalog/``,
       counting inserted, updated and purged links in the same pass.
    """
    # Yields count raw rows, so groups are matched by the raw source name, a missing one included.
    enough = cat.yield_counts(listings).select(
        F.col("run_id").alias("_run"), F.col("fuente").alias("_fuente"),
        (F.col("cantidad") >= cat.MIN_YIELD).alias("_suficiente"),
    )
    flagged = listings.join(
        enough, F.col("run_id").eqNullSafe(F.col("_run")) & F.col("fuente").eqNullSafe(F.col("_fuente"))
    ).drop("_run", "_fuente")
    std = cat.standardize_listings(flagged.filter("_suficiente").drop("_suficiente"), now).withColumn("_suficiente", F.lit(True))
    std = std.unionByName(
        cat.standardize_listings(flagged.filter("NOT _suficiente").drop("_suficiente"), now).withColumn("_suficiente", F.lit(False))
    )
    staged = std.withColumn("_razones", cat.rejection_reasons(now))
    staged.write.mode("overwrite").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")

    warnings = cat.low_yield_sources(listings, fuentes, runs)
    low_yield_warnings_as_errors(warnings).write.mode("overwrite").parquet(f"{out}/errors_log/origen=fuentes")

    staged.filter(F.col("_suficiente") & (F.size("_razones") > 0)).select(
        "id", "run_id", "link", "fuente", F.col("_razones").alias("razones")
    ).write.mode("overwrite").parquet(f"{out}/quarantine")

    valid_all = staged.filter(F.size("_razones") == 0)
    report = cat.etl_run_report(runs, listings, valid_all)
    outbox_rows(report, F.format_string("ETL %s: %s (%d listados, %d validos)", "run_id", "estado",
                                        "cantidad", "validos"),
                F.coalesce("finished_at", "started_at")).write.mode("overwrite").parquet(f"{out}/outbox/origen=corridas")

    batch = cat.dedup_listings(valid_all.filter("_suficiente").select(*cat.LISTING_COLUMNS))
    merged = cat.upsert_catalog(eventos, batch, now)
    obs = Observation("refresh")
    purged = cat.purge_condition(now)
    observed = merged.observe(
        obs,
        F.count(F.when(F.col("_origen") == "nuevo", 1)).alias("insertados"),
        F.count(F.when(F.col("_origen") == "actualizado", 1)).alias("actualizados"),
        F.count(F.when(purged, 1)).alias("purgados"),
        F.count(F.when(F.col("fecha_iso").isNull() | ~purged, 1)).alias("total_final"),
    )
    snapshot = write_snapshot(cat.purge_past_events(observed, now).drop("_origen"), f"{out}/catalog")
    m = obs.get
    result = RefreshResult(snapshot, out, int(m["insertados"]), int(m["actualizados"]),
                           int(m["purgados"]), int(m["total_final"]))
    summary = spark.createDataFrame(
        [(now, f"Catalogo actualizado: {result.insertados} nuevos, {result.actualizados} actualizados, "
               f"{result.purgados} purgados, {result.total_final} en total")],
        "ts timestamp, texto string",
    )
    outbox_rows(summary, F.col("texto"), F.col("ts")).write.mode("overwrite").parquet(f"{out}/outbox/origen=resumen")
    return result


def _refresh(spark: SparkSession, base: str, now: dt.datetime, out: str | None) -> RefreshResult:
    return refresh_catalog(
        spark, _t(spark, base, "listings"), _t(spark, base, "eventos"), _t(spark, base, "fuentes"),
        _t(spark, base, "etl_runs"), now, out or new_output_dir(spark, "refresh"),
    )


def catalog_refresh(spark: SparkSession, base: str, now: dt.datetime = NOW,
                    out: str | None = None) -> DataFrame:
    """The refreshed catalog, read back from its new snapshot."""
    return spark.read.parquet(_refresh(spark, base, now, out).snapshot)


def etl_change_summary(spark: SparkSession, base: str, now: dt.datetime = NOW,
                       out: str | None = None) -> DataFrame:
    """One row: links inserted, updated and purged by a refresh, and the final size."""
    r = _refresh(spark, base, now, out)
    return spark.createDataFrame(
        [(r.insertados, r.actualizados, r.purgados, r.total_final)],
        "insertados bigint, actualizados bigint, purgados bigint, total_final bigint",
    )
