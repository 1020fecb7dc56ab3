"""Catalog ETL operators: standardize, validate, deduplicate, upsert, purge.

The catalog (``eventos``) is unique on ``link``. Incoming listings are
conformed to its columns, checked, reduced to one row per link and merged
with the catalog's partial-update rule; past events are then purged.

Scale notes: every step is a narrow projection or one keyed shuffle. Dedup
is a single aggregate on ``link`` (``max`` of a struct, combined
map-side, so a link repeated across many runs never gathers its rows in one
task). The upsert is one full outer equi-join on ``link``; per-(run, source)
yield counts are aggregated first and joined back, small enough for AQE to
broadcast them at runtime after measuring the aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartelera.functions.dates import local_date, with_event_date
from cartelera.functions.text import blank_to_null, cut, fold, utrim
from cartelera.schemas import CATEGORIAS

DEFAULT_NOW = dt.datetime(2024, 3, 30, 12, tzinfo=dt.timezone.utc)

EVENT_COLUMNS = [
    "id", "titulo", "fecha_original", "fecha_iso", "categoria", "ubicacion",
    "link", "fuente", "descripcion", "scraped_at", "fuente_tipo",
]
LISTING_COLUMNS = ["id", "run_id"] + EVENT_COLUMNS[1:]

# Catalog text limits (characters).
MAX_TITULO = 200
MAX_UBICACION = 200
MAX_DESCRIPCION = 500

# Low-yield threshold: a (run, source) scrape with fewer rows is suspicious.
MIN_YIELD = 5


def uuid_from(*cols: Column) -> Column:
    """A UUID-shaped id derived from the natural key (md5), so reruns are stable."""
    h = F.md5(F.concat_ws("\u0001", *cols))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def parse_event_dates(listings: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each listing's free-text ``fecha_original`` as a UTC instant ``fecha_parsed``."""
    return with_event_date(
        listings.select("id", "fecha_original"), "fecha_original", "fecha_parsed", now
    )


def standardize_listings(listings: DataFrame, now: dt.datetime | Column = DEFAULT_NOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform raw listing rows to the catalog columns, one output row per input row.

    Text is trimmed (Unicode spaces too), empty becomes NULL, titles and venues
    are cut to 200 characters and descriptions to 500. The category is folded
    (case, padding, accents) and kept only if it is one of the five labels.
    A missing ``fecha_iso`` is parsed from ``fecha_original``. Columns in ``keep``
    are carried along; ``now`` may be one of them.
    """
    cat = fold(utrim(F.col("categoria")))
    df = listings.select(
        "id", "run_id",
        cut(blank_to_null(F.col("titulo")), MAX_TITULO).alias("titulo"),
        "fecha_original", "fecha_iso",
        F.when(cat.isin(*CATEGORIAS), cat).alias("categoria"),
        cut(blank_to_null(F.col("ubicacion")), MAX_UBICACION).alias("ubicacion"),
        blank_to_null(F.col("link")).alias("link"),
        blank_to_null(F.col("fuente")).alias("fuente"),
        cut(blank_to_null(F.col("descripcion")), MAX_DESCRIPCION).alias("descripcion"),
        "scraped_at", "fuente_tipo", *keep,
    )
    parsed = with_event_date(df, "fecha_original", "_parsed", now)
    return parsed.withColumn("fecha_iso", F.coalesce("fecha_iso", "_parsed")).select(*LISTING_COLUMNS, *keep)


def rejection_reasons(now: dt.datetime) -> Column:
    """Every validation rule a standardized listing breaks, in a fixed order."""
    return F.array_compact(F.array(
        F.when(F.col("titulo").isNull(), F.lit("titulo_nulo")),
        F.when(F.col("categoria").isNull(), F.lit("categoria_invalida")),
        F.when(F.col("link").isNull(), F.lit("link_nulo")),
        F.when(F.col("fuente").isNull(), F.lit("fuente_nula")),
        F.when(F.col("fecha_iso") < F.lit(now), F.lit("evento_pasado")),
    ))


def is_valid(now: dt.datetime | Column) -> Column:
    return (
        F.col("titulo").isNotNull() & F.col("categoria").isNotNull()
        & F.col("link").isNotNull() & F.col("fuente").isNotNull()
        & (F.col("fecha_iso").isNull() | (F.col("fecha_iso") >= F.lit(now)))
    )


def validate_listings(std: DataFrame, now: dt.datetime | Column = DEFAULT_NOW) -> DataFrame:
    """Standardized listings with the required fields and not already past."""
    return std.filter(is_valid(now))


def listing_rejects(std: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Standardized listings that fail validation, with every reason they fail."""
    return std.filter(~is_valid(now)).select(
        "id", "run_id", "link", "fuente", rejection_reasons(now).alias("razones")
    )


def dedup_listings(valid: DataFrame) -> DataFrame:
    """One row per link: the latest scrape, ties to the greatest id."""
    others = [c for c in valid.columns if c not in ("scraped_at", "id", "link")]
    best = F.max(F.struct("scraped_at", "id", *others)).alias("_b")
    return valid.groupBy("link").agg(best).select(
        *[F.col(f"_b.{c}").alias(c) if c != "link" else F.col("link") for c in valid.columns]
    )


def unified_events(listings: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per group of links ``(link, grupo)``, from one listing per link.

    Each value is that of the latest listing that has one, ties to the greatest id.
    """
    latest = lambda c: F.max(F.when(F.col(c).isNotNull(), F.struct("scraped_at", "id", c)))[c].alias(c)
    every = lambda c: F.sort_array(F.collect_set(c))
    return listings.join(groups, "link").groupBy("grupo").agg(
        *map(latest, ["titulo", "fecha_iso", "categoria", "ubicacion", "descripcion"]), every("link").alias("links"), every("fuente").alias("fuentes"))


UPDATED_ON_MATCH = ["titulo", "fecha_original", "fecha_iso", "ubicacion", "descripcion"]
KEPT_ON_MATCH = ["id", "categoria", "fuente", "fuente_tipo"]


def upsert_catalog(catalog: DataFrame, batch: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Merge a deduplicated batch into the catalog by exact ``link``.

    A matched link keeps its id, categoria, fuente and fuente_tipo and takes the
    batch's titulo, fecha_original, fecha_iso, ubicacion and descripcion even
    when NULL; its scraped_at becomes ``now``. A new link gets an id derived
    from the link, its own values and scraped_at = now. Unmatched catalog rows
    are unchanged. ``_origen`` tells which case produced the row.
    """
    c = catalog.select(*EVENT_COLUMNS).withColumn("_in_catalog", F.lit(True)).alias("c")
    b = batch.select(*EVENT_COLUMNS).withColumn("_in_batch", F.lit(True)).alias("b")
    j = c.join(b, F.col("c.link") == F.col("b.link"), "full_outer")
    in_c = F.col("c._in_catalog").isNotNull()
    in_b = F.col("b._in_batch").isNotNull()

    def pick(col: str) -> Column:
        if col == "link":
            return F.coalesce(F.col("c.link"), F.col("b.link"))
        if col == "scraped_at":
            return F.when(in_b, F.lit(now)).otherwise(F.col("c.scraped_at"))
        if col == "id":
            return F.when(in_c, F.col("c.id")).otherwise(uuid_from(F.lit("evento"), F.col("b.link")))
        if col in UPDATED_ON_MATCH:
            return F.when(in_b, F.col(f"b.{col}")).otherwise(F.col(f"c.{col}"))
        return F.when(in_c, F.col(f"c.{col}")).otherwise(F.col(f"b.{col}"))

    origen = (
        F.when(in_c & in_b, F.lit("actualizado")).when(in_b, F.lit("nuevo")).otherwise(F.lit("sin_cambio"))
    )
    return j.select(*[pick(col).cast(catalog.schema[col].dataType).alias(col) for col in EVENT_COLUMNS],
                    origen.alias("_origen"))


def purge_condition(now: dt.datetime) -> Column:
    """True for rows the purge deletes: dated strictly before ``now``."""
    return F.col("fecha_iso") < F.lit(now)


def purge_past_events(events: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Rows kept by the purge: undated, or dated at or after ``now``."""
    return events.filter(F.col("fecha_iso").isNull() | (F.col("fecha_iso") >= F.lit(now)))


def yield_counts(listings: DataFrame) -> DataFrame:
    """Raw listing rows per (run_id, fuente), duplicates counted."""
    return listings.groupBy("run_id", "fuente").agg(F.count(F.lit(1)).alias("cantidad"))


def drop_low_yield(listings: DataFrame, threshold: int = MIN_YIELD) -> DataFrame:
    """Raw rows of (run_id, fuente) groups that hold at least ``threshold`` rows."""
    enough = yield_counts(listings).filter(F.col("cantidad") >= threshold).select("run_id", "fuente")
    return listings.join(enough, ["run_id", "fuente"], "left_semi")


def low_yield_sources(listings: DataFrame, fuentes: DataFrame, runs: DataFrame,
                      threshold: int = MIN_YIELD) -> DataFrame:
    """Every (run, source) scrape that yielded fewer than ``threshold`` rows.

    Candidates are each run crossed with each active source (the expected
    scrapes, both dimension tables) plus every (run, source) pair present in
    the listings; a silent source thus shows up with cantidad 0.
    """
    counts = yield_counts(listings.filter(F.col("fuente").isNotNull()))
    expected = runs.select("run_id").crossJoin(
        fuentes.filter(F.col("activa") == F.lit(True)).select("fuente").distinct()
    )
    cand = expected.join(counts, ["run_id", "fuente"], "full_outer")
    started = runs.select("run_id", F.col("started_at").alias("ts"))
    return (
        cand.select("run_id", "fuente", F.coalesce("cantidad", F.lit(0)).cast("long").alias("cantidad"))
        .filter(F.col("cantidad") < threshold)
        .join(started, "run_id", "left")
        .select("run_id", "fuente", "cantidad", F.lit("WARN").alias("level"),
                F.lit("schema_change_sospechoso").alias("tipo"), "ts")
    )


def etl_run_report(runs: DataFrame, listings: DataFrame, valid: DataFrame) -> DataFrame:
    """Per ETL run: listings produced, valid ones, and completado / sin_eventos."""
    produced = listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("cantidad"))
    kept = valid.groupBy("run_id").agg(F.count(F.lit(1)).alias("validos"))
    validos = F.coalesce(F.col("validos"), F.lit(0)).cast("long")
    return (
        runs.select("run_id", "started_at", "finished_at")
        .join(produced, "run_id", "left").join(kept, "run_id", "left")
        .select(
            "run_id", "started_at", "finished_at",
            F.coalesce("cantidad", F.lit(0)).cast("long").alias("cantidad"),
            validos.alias("validos"),
            F.when(validos > 0, F.lit("completado")).otherwise(F.lit("sin_eventos")).alias("estado"),
        )
    )


def change_summary(upserted: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One row: links inserted, updated, purged and the final catalog size."""
    purged = purge_condition(now)
    return upserted.agg(
        F.count(F.when(F.col("_origen") == "nuevo", 1)).alias("insertados"),
        F.count(F.when(F.col("_origen") == "actualizado", 1)).alias("actualizados"),
        F.count(F.when(purged, 1)).alias("purgados"),
        F.count(F.when(~purged | F.col("fecha_iso").isNull(), 1)).alias("total_final"),
    )


def eventos_futuros(events: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Upcoming catalog events, earliest first, without scrape metadata."""
    return (
        events.filter(F.col("fecha_iso") >= F.lit(now))
        .select(*[c for c in EVENT_COLUMNS if c not in ("scraped_at", "fuente_tipo")])
        .orderBy("fecha_iso", "link")
    )


def search_events(events: DataFrame, categoria: str = "shows",
                  since: dt.datetime = DEFAULT_NOW, limit: int = 10) -> DataFrame:
    """The agent's catalog lookup: one category from ``since``, earliest first.

    Sort + limit plans as a top-k (TakeOrderedAndProject); the rank is
    numbered over those ``limit`` rows only.
    """
    from pyspark.sql import Window

    top = (
        events.filter((F.col("categoria") == F.lit(categoria)) & (F.col("fecha_iso") >= F.lit(since)))
        .orderBy("fecha_iso", "link").limit(limit)
    )
    return top.select(
        F.row_number().over(Window.orderBy("fecha_iso", "link")).cast("int").alias("rank"),
        "titulo", "fecha_original", "ubicacion", "link", "descripcion", "fecha_iso",
    )


def catalog_by_source(events: DataFrame, fuentes: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Catalog size and freshness per source, expected sources included."""
    per = events.groupBy("fuente").agg(
        F.count(F.lit(1)).alias("n_eventos"),
        F.count(F.when(F.col("fecha_iso") >= F.lit(now), 1)).alias("n_futuros"),
        F.count(F.when(F.col("fecha_iso").isNull(), 1)).alias("n_sin_fecha"),
        F.max("scraped_at").alias("ultimo_scrape"),
    )
    known = fuentes.select("fuente").distinct()
    return known.join(per, "fuente", "full_outer").select(
        "fuente",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_eventos", "n_futuros", "n_sin_fecha")],
        "ultimo_scrape",
    )


def title_key(c: Column) -> Column:
    """Folded title with every run of non-letters/digits as one space, trimmed."""
    return F.trim(F.regexp_replace(fold(c), r"[^\p{L}\p{N}]+", " "))


def event_link_edges(valid: DataFrame) -> DataFrame:
    """(link, key) pairs: links that share a title key and local date share a key.

    An undated row gives its link a key of its own, so the link is kept but joins nothing.
    """
    shared = F.concat_ws("\u0001", title_key(F.col("titulo")), local_date(F.col("fecha_iso")).cast("string"))
    own = F.concat(F.lit("\u0002"), F.col("link"))
    return (
        valid.filter(F.col("link").isNotNull())
        .select("link", F.when(F.col("fecha_iso").isNotNull(), shared).otherwise(own).alias("key"))
        .distinct()
    )


# Reference SQL (DuckDB) for the catalog queries that plain SQL can state,
# at the default now (2024-03-30 12:00 UTC).

EVENTOS_FUTUROS_SQL = """
SELECT id, titulo, fecha_original, fecha_iso, categoria, ubicacion, link, fuente, descripcion
FROM eventos WHERE fecha_iso >= TIMESTAMPTZ '2024-03-30 12:00:00+00'
"""

SEARCH_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fecha_iso, link) AS INTEGER) AS rank,
       titulo, fecha_original, ubicacion, link, descripcion, fecha_iso
FROM eventos WHERE categoria = 'shows' AND fecha_iso >= TIMESTAMPTZ '2024-03-30 12:00:00+00'
ORDER BY fecha_iso, link LIMIT 10
"""

CATALOG_BY_SOURCE_SQL = """
WITH p AS (
  SELECT fuente, count(*) AS n_eventos,
         count(*) FILTER (WHERE fecha_iso >= TIMESTAMPTZ '2024-03-30 12:00:00+00') AS n_futuros,
         count(*) FILTER (WHERE fecha_iso IS NULL) AS n_sin_fecha, max(scraped_at) AS ultimo_scrape
  FROM eventos GROUP BY 1
), n AS (SELECT DISTINCT fuente FROM fuentes)
SELECT coalesce(n.fuente, p.fuente) AS fuente, coalesce(n_eventos, 0) AS n_eventos,
       coalesce(n_futuros, 0) AS n_futuros, coalesce(n_sin_fecha, 0) AS n_sin_fecha, ultimo_scrape
FROM n FULL OUTER JOIN p ON n.fuente = p.fuente
"""

CATALOG_PURGE_SQL = """
SELECT * FROM eventos WHERE fecha_iso IS NULL OR fecha_iso >= TIMESTAMPTZ '2024-03-30 12:00:00+00'
"""

LOW_YIELD_SOURCES_SQL = """
WITH c AS (SELECT run_id, fuente, count(*) AS cantidad FROM listings WHERE fuente IS NOT NULL GROUP BY 1, 2),
e AS (SELECT r.run_id, f.fuente FROM etl_runs r, (SELECT DISTINCT fuente FROM fuentes WHERE activa) f),
k AS (SELECT run_id, fuente FROM e UNION SELECT run_id, fuente FROM c)
SELECT k.run_id, k.fuente, coalesce(c.cantidad, 0) AS cantidad, 'WARN' AS level,
       'schema_change_sospechoso' AS tipo, r.started_at AS ts
FROM k LEFT JOIN c ON c.run_id = k.run_id AND c.fuente = k.fuente
       LEFT JOIN etl_runs r ON r.run_id = k.run_id
WHERE coalesce(c.cantidad, 0) < 5
"""
