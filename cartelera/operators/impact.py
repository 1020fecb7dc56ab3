"""What users noticed of error incidents, from the interaction log.

Intervals and interactions meet in time buckets. Whole days and hours inside an interval are read from sums
by bucket and chat; only its two ends are compared with single interactions. A bucket's interactions are dealt
over several parts, as there are only so many days and hours however busy they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartelera.functions.numeric import ratio_pct

HOUR = 3_600_000_000
#: An incident ends with an hour of quiet.
QUIET = "INTERVAL 1 HOUR"
#: Parts of a bucket's interactions; each meets all intervals of the bucket.
PARTS = 16


def _buckets(level: int, first: Column, end: Column) -> Column:
    """Buckets ``first`` to ``end``, excluded, of a level: 0 single rows by hour, 1 sums by hour, 2 sums by day."""
    piece = lambda i: F.struct(F.lit(level).alias("level"), i.cast("long").alias("bucket"))
    none = F.array().cast("array<struct<level:int,bucket:bigint>>")
    return F.when(end > first, F.transform(F.sequence(first, end - 1), piece)).otherwise(none)


def interactions_in_intervals(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """``intervals`` with one row per chat active in them: ``chat_id``, its interactions ``n`` and successes ``ok``.

    ``log`` is ``(ts, chat_id, ok)``, ``intervals`` has ``desde`` and ``hasta``, the end excluded. An interaction
    counts in every interval it falls in; rows without a time count nowhere.
    """
    at = F.unix_micros("ts")
    rows = log.filter(F.col("ts").isNotNull()).select(F.lit(0).alias("level"), F.floor(at / HOUR).alias("bucket"), at.alias("at"), "chat_id", F.col("ok").cast("long").alias("ok"), F.lit(1).cast("long").alias("n"))
    sums = lambda df, level, bucket: df.groupBy(bucket.alias("bucket"), "chat_id").agg(F.sum("ok").alias("ok"), F.sum("n").alias("n")).select(
        F.lit(level).alias("level"), "bucket", F.lit(None).cast("long").alias("at"), "chat_id", "ok", "n")
    hours = sums(rows, 1, F.col("bucket"))
    pieces = rows.unionByName(hours).unionByName(sums(hours, 2, F.floor(F.col("bucket") / 24))) \
        .withColumn("part", F.pmod(F.xxhash64("chat_id", "at"), F.lit(PARTS)).cast("int"))

    begin, end = F.unix_micros("desde"), F.unix_micros("hasta")
    first, last = F.ceil(begin / HOUR), F.floor(end / HOUR)
    day, days_end = F.ceil(begin / (24 * HOUR)), F.floor(end / (24 * HOUR))
    # Hours before and after the whole days; without whole days all of them come before.
    rest, resume = (F.when(days_end > day, d * 24).otherwise(last) for d in (day, days_end))
    ends = F.array_distinct(F.concat(_buckets(0, F.floor(begin / HOUR), first), _buckets(0, last, F.ceil(end / HOUR))))
    wanted = F.concat(_buckets(2, day, days_end), _buckets(1, first, rest), _buckets(1, resume, last), ends)
    spans = intervals.filter("hasta > desde").withColumn("_piece", F.explode(wanted)).select("*", "_piece.*").drop("_piece") \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    inside = (F.col("level") > 0) | ((F.col("at") >= F.unix_micros("desde")) & (F.col("at") < F.unix_micros("hasta")))
    return spans.join(pieces, ["level", "bucket", "part"]).filter(inside).groupBy(*intervals.columns, "chat_id").agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"))


def incident_impact(incidents: DataFrame, queries_log: DataFrame) -> DataFrame:
    """Interactions, chats and success rate during each incident and in the equally long time before it.

    Chats are told apart only during incidents; of the time before, sums are enough.
    """
    until = F.col("fin") + F.expr(QUIET)
    incidents = incidents.select("clave", "inicio", "fin")
    during = incidents.select("clave", "inicio", F.lit(True).alias("durante"), F.col("inicio").alias("desde"), until.alias("hasta"))
    before = incidents.select("clave", "inicio", F.lit(False).alias("durante"), (F.col("inicio") - (until - F.col("inicio"))).alias("desde"), F.col("inicio").alias("hasta"))
    log = queries_log.filter(F.col("es_comando") == F.lit(False)).select("ts", "chat_id", F.coalesce(F.col("eventos_devueltos") > 0, F.lit(False)).alias("ok"))
    chats = interactions_in_intervals(log, during).unionByName(
        interactions_in_intervals(log.withColumn("chat_id", F.lit(None).cast("string")), before))
    only = lambda side, c: F.sum(F.when(F.col("durante") == side, F.col(c)))
    felt = chats.groupBy("clave", "inicio").agg(
        only(True, "n").alias("n"), only(True, "ok").alias("ok"), F.count(F.when(F.col("durante"), F.col("chat_id"))).alias("chats"),
        only(False, "n").alias("n_previa"), only(False, "ok").alias("ok_previa"),
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return incidents.join(felt, ["clave", "inicio"], "left").select(
        "clave", "inicio", "fin", count("n").alias("interacciones"), count("chats").alias("chats"),
        ratio_pct("ok", "n").alias("tasa_exito_pct"), ratio_pct("ok_previa", "n_previa").alias("tasa_previa_pct"),
    )


INCIDENT_IMPACT_SQL = """
WITH q AS (SELECT ts, chat_id, coalesce(eventos_devueltos > 0, false) AS ok FROM queries_log WHERE NOT es_comando),
i AS (SELECT clave, inicio, fin, fin + INTERVAL 1 HOUR AS hasta, inicio - (fin + INTERVAL 1 HOUR - inicio) AS desde FROM incidents),
d AS (SELECT clave, inicio, count(*) AS n, count(DISTINCT chat_id) AS chats, count(*) FILTER (WHERE ok) AS ok
      FROM i JOIN q ON q.ts >= i.inicio AND q.ts < i.hasta GROUP BY clave, inicio),
p AS (SELECT clave, inicio, count(*) AS n, count(*) FILTER (WHERE ok) AS ok
      FROM i JOIN q ON q.ts >= i.desde AND q.ts < i.inicio GROUP BY clave, inicio)
SELECT i.clave, i.inicio, i.fin, coalesce(d.n, 0) AS interacciones, coalesce(d.chats, 0) AS chats,
       CAST((2000 * d.ok + d.n) // (2 * d.n) AS DOUBLE) / 10.0 AS tasa_exito_pct,
       CAST((2000 * p.ok + p.n) // (2 * p.n) AS DOUBLE) / 10.0 AS tasa_previa_pct
FROM i LEFT JOIN d USING (clave, inicio) LEFT JOIN p USING (clave, inicio)
"""
