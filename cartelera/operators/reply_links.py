"""Event links in the model's replies, graded against the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartelera.functions.text import WS_CLASS, utrim

#: A Markdown link: a title without brackets or line breaks, a target without parentheses or white space.
LINK_RE = rf"\[([^\[\]\r\n]+)\]\(([^(){WS_CLASS}]+)\)"


def reply_links(checked: DataFrame) -> DataFrame:
    """``(message_id, chat_id, ts, titulo, link)`` for each link of the accepted replies, repeats included."""
    part = lambda group: F.regexp_extract_all("respuesta", F.lit(LINK_RE), group)
    pairs = F.arrays_zip(part(1).alias("titulo"), part(2).alias("link"))
    return checked.filter("valido").select("message_id", "chat_id", "ts", F.explode(pairs).alias("l")).select("message_id", "chat_id", "ts", "l.*")


def _alike(title: Column) -> Column:
    return F.lower(utrim(title))


def reply_link_audit(checked: DataFrame, eventos: DataFrame) -> DataFrame:
    """The state of every distinct link in a reply: invented, wrongly titled, past or current.

    A link is past if all events of that link and title lie before the reply; undated ones never do.
    """
    links = reply_links(checked).select("message_id", "ts", "titulo", "link").distinct()
    events = eventos.select("link", _alike(F.col("titulo")).alias("_titulo"), "fecha_iso")
    # Events of one link are one array, so a link in many replies meets one row.
    events = events.groupBy("link").agg(F.collect_list(F.struct("_titulo", "fecha_iso")).alias("_events"))
    same = F.filter("_events", lambda e: e["_titulo"] == _alike(F.col("titulo")))
    state = (
        F.when(F.col("_events").isNull(), F.lit("inventado"))
        .when(F.size("_same") == 0, F.lit("titulo_distinto"))
        .when(F.forall("_same", lambda e: F.coalesce(e["fecha_iso"] < F.col("ts"), F.lit(False))), F.lit("pasado"))
        .otherwise(F.lit("vigente"))
    )
    return links.join(events, "link", "left").withColumn("_same", same).select("message_id", "ts", "titulo", "link", state.alias("estado"))


REPLY_LINK_AUDIT_SQL = r"""
WITH r AS (SELECT message_id, ts, output FROM model_replies WHERE length(output) > 20),
m AS (SELECT message_id, ts, unnest(regexp_extract_all(output, '\[[^\[\]\r\n]+\]\([^()\s\x{00A0}]+\)')) AS m FROM r),
l AS (SELECT DISTINCT message_id, ts, regexp_extract(m, '^\[([^\]]+)\]', 1) AS titulo, regexp_extract(m, '\]\((.*)\)$', 1) AS link FROM m)
SELECT message_id, l.ts, l.titulo, l.link,
       CASE WHEN count(e.link) = 0 THEN 'inventado'
            WHEN count(*) FILTER (WHERE lower(trim(e.titulo)) = lower(trim(l.titulo))) = 0 THEN 'titulo_distinto'
            WHEN bool_and(coalesce(e.fecha_iso < l.ts, false)) FILTER (WHERE lower(trim(e.titulo)) = lower(trim(l.titulo))) THEN 'pasado'
            ELSE 'vigente' END AS estado
FROM l LEFT JOIN eventos e ON e.link = l.link
GROUP BY message_id, l.ts, l.titulo, l.link
"""
