"""Versions of catalog events over time, and notices to chats that saw an outdated one.

The catalog keeps an event's latest state only. Its listings hold every state that was ever scraped: a run
of listings with the same title, date and venue is one version, valid until the next run begins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.functions.dates import utc_to_local
from cartelera.operators.catalog import DEFAULT_NOW
from cartelera.operators.sequences import numbered, prior_rows
from cartelera.sources.tables import staged

#: Listings of one link come days apart; a window holds those of one link and this many seconds.
BUCKET_SECONDS = 7 * 86_400
LISTING_ORDER = ["scraped_at", "id"]


def event_history(std: DataFrame) -> DataFrame:
    """One row per link and version, with the time it was valid and its number of listings.

    ``std`` are standardized listings. A version starts at a link's first listing and wherever the title
    (ignoring case), date or venue differs from the listing before; a value that comes back starts a new one.
    """
    rows = std.filter(F.col("link").isNotNull()).select("id", "link", "titulo", "fecha_iso", "ubicacion", "scraped_at").dropDuplicates(["id"])
    state = ["_titulo", "fecha_iso", "ubicacion"]
    rows = prior_rows(rows.withColumn("_titulo", F.lower("titulo")), ["link"], LISTING_ORDER, state, 1, BUCKET_SECONDS)
    before = F.try_element_at("_prior", F.lit(1))
    same = before.isNotNull()
    for c in state:
        same = same & before[c].eqNullSafe(F.col(c))
    rows = numbered(rows.withColumn("_starts", ~same).drop("_prior", "_titulo"), ["link"], LISTING_ORDER, "_at", "_listings", BUCKET_SECONDS)
    # Both steps read their input more than once.
    starts = staged(rows.filter("_starts"), "version-starts")
    starts = staged(numbered(starts, ["link"], LISTING_ORDER, "version", bucket_seconds=BUCKET_SECONDS), "versions")
    later = starts.select("link", (F.col("version") - 1).alias("version"), F.col("scraped_at").alias("hasta"), F.col("_at").alias("_next"))
    return starts.join(later, ["link", "version"], "left").select(
        "link", F.col("version").cast("int").alias("version"), F.col("scraped_at").alias("desde"), "hasta", "titulo", "fecha_iso", "ubicacion",
        (F.coalesce("_next", F.col("_listings") + 1) - F.col("_at")).alias("n_listings"),
    )


def reschedule_notices(history: DataFrame, shown: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One row per chat and link whose date has moved since the chat last saw it.

    ``shown`` is ``(chat_id, link, ts)``. The date seen is that of the version in force at that time; the new
    one must be known, different and not past.
    """
    seen = shown.filter(F.col("chat_id").isNotNull()).groupBy("chat_id", "link").agg(F.max("ts").alias("vista_ts"))
    last = history.filter(F.col("hasta").isNull() & (F.col("fecha_iso") >= F.lit(now))).select(
        "link", "titulo", F.col("fecha_iso").alias("fecha_nueva"))
    versions = history.select("link", "desde", "hasta", F.col("fecha_iso").alias("fecha_vista")).filter("fecha_vista IS NOT NULL")
    # Few versions are outdated, so those who saw a popular event meet few rows.
    outdated = versions.join(last, "link").filter("fecha_vista <> fecha_nueva")
    in_force = (F.col("desde") <= F.col("vista_ts")) & (F.col("hasta").isNull() | (F.col("hasta") > F.col("vista_ts")))
    return seen.join(outdated, "link").filter(in_force).select("chat_id", "link", "titulo", "vista_ts", "fecha_vista", "fecha_nueva")


def notice_messages(notices: DataFrame, now: dt.datetime) -> DataFrame:
    """One outbox message per notice, addressed to its chat."""
    day = lambda c: F.date_format(utc_to_local(F.col(c)), "dd/MM/yyyy HH:mm")
    text = F.format_string("📅 Cambió la fecha de [%s](%s): antes %s, ahora %s", F.coalesce("titulo", "link"), "link", day("fecha_vista"), day("fecha_nueva"))
    return notices.select(F.lit(now).alias("ts"), "chat_id", text.alias("text"), F.lit("Markdown").alias("parse_mode"), "link", "fecha_nueva")
