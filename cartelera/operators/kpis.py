"""The dashboard KPIs over the interaction log and the error log.

Each function takes the log DataFrame(s) and returns the aggregate. They keep
the stored views' exact semantics: ``es_comando = false`` also drops NULL
flags, NULL counts fall in no bucket, a global KPI over no rows still
returns one row, means and percentages round half away from zero and
percentiles half to even. Calendar days are UTC days (the session zone).

Scale: every KPI is a single partial + final hash aggregate; exact distinct
counts use Spark's expand-based rewrite and exact percentiles keep a
value -> count map per group, so no group ever holds its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartelera.functions.numeric import ratio_pct, rounded_mean, round_even_long

DEFAULT_NOW = dt.datetime(2024, 3, 30, 12, tzinfo=dt.timezone.utc)


def non_commands(log: DataFrame) -> DataFrame:
    """Rows whose ``es_comando`` is false; a NULL flag is dropped too."""
    return log.filter(F.col("es_comando") == F.lit(False))


def trailing_window(df: DataFrame, now: dt.datetime, hours: int = 24) -> DataFrame:
    """Rows with ``ts >= now - hours``, inclusive and with no upper bound."""
    return df.filter(F.col("ts") >= F.lit(now) - F.expr(f"INTERVAL {hours} HOURS"))


def _day(col: str = "ts"):
    return F.to_date(F.col(col)).alias("dia")


def _count_if(cond) -> F.Column:
    """Conditional count that is NULL over no rows, like SUM(CASE ... 1 ELSE 0)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def kpi_queries_por_dia(log: DataFrame) -> DataFrame:
    """Daily non-command interactions and exact distinct chats, newest day first."""
    return (
        non_commands(log)
        .groupBy(_day())
        .agg(
            F.count(F.lit(1)).alias("total_queries"),
            F.countDistinct("chat_id").alias("usuarios_unicos"),
        )
        .orderBy(F.col("dia").desc_nulls_first())
    )


def kpi_top_categorias(log: DataFrame) -> DataFrame:
    """Share of non-command interactions per requested category, largest first."""
    counts = (
        non_commands(log)
        .groupBy(F.coalesce(F.col("intent_categoria"), F.lit("sin_categoria")).alias("categoria"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
    # One row per category: the grand total over them is a tiny window.
    return (
        counts.withColumn("_n", F.sum("total").over(Window.partitionBy()))
        .select("categoria", "total", ratio_pct("total", "_n", 1).alias("porcentaje"))
        .orderBy(F.col("total").desc(), "categoria")
    )


def _success_aggs():
    return [
        _count_if(F.col("eventos_devueltos") > 0).alias("con_resultados"),
        _count_if(F.col("eventos_devueltos") == 0).alias("sin_resultados"),
        F.count(F.lit(1)).alias("total"),
    ]


def kpi_tasa_resultados(log: DataFrame) -> DataFrame:
    """One row: interactions with events, without, the total and the success rate."""
    return (
        non_commands(log)
        .agg(*_success_aggs())
        .select("*", ratio_pct("con_resultados", "total", 1).alias("tasa_exito_pct"))
    )


def kpi_latencia(log: DataFrame) -> DataFrame:
    """Daily rounded mean, median and p95 reply latency of non-command rows."""
    rows = non_commands(log).filter(F.col("latencia_ms").isNotNull())
    agg = rows.groupBy(_day()).agg(
        F.sum(F.col("latencia_ms").cast("long")).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
        F.expr("percentile(latencia_ms, array(0.5, 0.95))").alias("_p"),
    )
    return agg.select(
        "dia",
        rounded_mean("_s", "_n").alias("latencia_promedio_ms"),
        round_even_long(F.col("_p")[0]).alias("latencia_p50_ms"),
        round_even_long(F.col("_p")[1]).alias("latencia_p95_ms"),
    ).orderBy(F.col("dia").desc_nulls_first())


def kpi_fuentes(log: DataFrame) -> DataFrame:
    """Per main source of an answer: appearances and events supplied."""
    return (
        non_commands(log)
        .filter(F.col("fuente_resuelta").isNotNull())
        .groupBy(F.col("fuente_resuelta").alias("fuente"))
        .agg(
            F.count(F.lit(1)).alias("apariciones"),
            F.sum(F.col("eventos_devueltos").cast("long")).alias("total_eventos_resueltos"),
        )
        .orderBy(F.col("total_eventos_resueltos").desc_nulls_first(), "fuente")
    )


def kpi_resumen(log: DataFrame) -> DataFrame:
    """One headline row over non-command interactions."""
    agg = non_commands(log).agg(
        F.count(F.lit(1)).alias("total_queries"),
        F.countDistinct("chat_id").alias("usuarios_unicos_total"),
        F.sum(F.col("latencia_ms").cast("long")).alias("_s"),
        F.count("latencia_ms").alias("_n"),
        _count_if(F.col("eventos_devueltos") > 0).alias("_con"),
        _count_if(F.col("intent_ambiguo") == F.lit(True)).alias("total_repregunas"),
    )
    return agg.select(
        "total_queries",
        "usuarios_unicos_total",
        rounded_mean("_s", "_n").alias("latencia_promedio_ms"),
        ratio_pct("_con", "total_queries", 1).alias("tasa_exito_pct"),
        "total_repregunas",
    )


def kpi_errores_24h(errors: DataFrame, log: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Errors of the trailing 24 h by level, interactions then, and their ratio.

    Both windows are scanned once as one tagged union and reduced by a single
    global aggregate; level counts are NULL when there are no error rows.
    """
    err = trailing_window(errors, now).select(F.lit(True).alias("_e"), "level")
    inter = trailing_window(non_commands(log), now).select(
        F.lit(False).alias("_e"), F.lit(None).cast("string").alias("level"))
    e = F.col("_e")
    agg = err.unionByName(inter).agg(
        F.count(F.when(e, 1)).alias("total_errores_24h"),
        F.sum(F.when(e, F.when(F.col("level") == "ERROR", 1).otherwise(0))).cast("long").alias("errores_criticos"),
        F.sum(F.when(e, F.when(F.col("level") == "WARN", 1).otherwise(0))).cast("long").alias("advertencias"),
        F.count(F.when(~e, 1)).alias("total_interacciones_24h"),
    )
    return agg.select(
        "total_errores_24h",
        "errores_criticos",
        "advertencias",
        "total_interacciones_24h",
        ratio_pct("total_errores_24h", "total_interacciones_24h", 2).alias("tasa_errores_pct"),
    )


def kpi_errores_por_tipo(errors: DataFrame) -> DataFrame:
    """Count and latest occurrence per stored (tipo, level), largest first."""
    return (
        errors.groupBy("tipo", "level")
        .agg(F.count(F.lit(1)).alias("total"), F.max("ts").alias("ultimo_ocurrido"))
        .select(
            F.coalesce(F.col("tipo"), F.lit("desconocido")).alias("tipo"),
            "level",
            "total",
            "ultimo_ocurrido",
        )
        .orderBy(F.col("total").desc(), "tipo", "level")
    )


def kpi_errores_por_dia(errors: DataFrame) -> DataFrame:
    """Daily error totals by level and by the three known error types."""
    return (
        errors.groupBy(_day())
        .agg(
            F.count(F.lit(1)).alias("total_errores"),
            _count_if(F.col("level") == "ERROR").alias("errores_criticos"),
            _count_if(F.col("level") == "WARN").alias("advertencias"),
            _count_if(F.col("tipo") == "schema_change_sospechoso").alias("schema_warnings"),
            _count_if(F.col("tipo") == "llm_respuesta_invalida").alias("llm_errors"),
            _count_if(F.col("tipo") == "workflow_error").alias("workflow_crashes"),
        )
        .orderBy(F.col("dia").desc_nulls_first())
    )


def kpi_errores_por_nodo(errors: DataFrame) -> DataFrame:
    """Count and latest occurrence per stored (nodo, workflow), largest first."""
    return (
        errors.groupBy("nodo", "workflow")
        .agg(F.count(F.lit(1)).alias("total_errores"), F.max("ts").alias("ultimo_ocurrido"))
        .select(
            F.coalesce(F.col("nodo"), F.lit("desconocido")).alias("nodo"),
            F.coalesce(F.col("workflow"), F.lit("desconocido")).alias("workflow"),
            "total_errores",
            "ultimo_ocurrido",
        )
        .orderBy(F.col("total_errores").desc(), "nodo", "workflow")
    )


def kpi_semanal(log: DataFrame) -> DataFrame:
    """Weekly (Monday-based, UTC) non-command interactions and distinct chats."""
    return (
        non_commands(log)
        .groupBy(F.to_date(F.date_trunc("week", "ts")).alias("semana"))
        .agg(
            F.count(F.lit(1)).alias("total_queries"),
            F.countDistinct("chat_id").alias("usuarios_unicos"),
        )
        .orderBy(F.col("semana").desc_nulls_first())
    )


# Reference SQL (DuckDB) for the KPIs above, over tables registered under
# their own names. Days are taken in UTC explicitly.

KPI_QUERIES_POR_DIA_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dia, count(*) AS total_queries,
       count(DISTINCT chat_id) AS usuarios_unicos
FROM queries_log WHERE es_comando = false GROUP BY 1
"""

KPI_TOP_CATEGORIAS_SQL = """
WITH c AS (
  SELECT coalesce(intent_categoria, 'sin_categoria') AS categoria, count(*) AS total
  FROM queries_log WHERE es_comando = false GROUP BY 1
)
SELECT categoria, total,
       CAST((2000 * total + sum(total) OVER ()) // (2 * sum(total) OVER ()) AS DOUBLE) / 10.0 AS porcentaje
FROM c
"""

KPI_TASA_RESULTADOS_SQL = """
SELECT CAST(sum(CASE WHEN eventos_devueltos > 0 THEN 1 ELSE 0 END) AS BIGINT) AS con_resultados,
       CAST(sum(CASE WHEN eventos_devueltos = 0 THEN 1 ELSE 0 END) AS BIGINT) AS sin_resultados,
       count(*) AS total,
       CASE WHEN count(*) > 0 THEN CAST((2000 * sum(CASE WHEN eventos_devueltos > 0 THEN 1 ELSE 0 END)
            + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS tasa_exito_pct
FROM queries_log WHERE es_comando = false
"""

KPI_LATENCIA_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dia,
       CAST(sign(sum(latencia_ms)) * ((2 * abs(sum(latencia_ms)) + count(*)) // (2 * count(*))) AS BIGINT)
         AS latencia_promedio_ms,
       CAST(round_even(round(quantile_cont(latencia_ms, 0.5), 6), 0) AS BIGINT) AS latencia_p50_ms,
       CAST(round_even(round(quantile_cont(latencia_ms, 0.95), 6), 0) AS BIGINT) AS latencia_p95_ms
FROM queries_log WHERE es_comando = false AND latencia_ms IS NOT NULL GROUP BY 1
"""

KPI_FUENTES_SQL = """
SELECT fuente_resuelta AS fuente, count(*) AS apariciones,
       CAST(sum(eventos_devueltos) AS BIGINT) AS total_eventos_resueltos
FROM queries_log WHERE es_comando = false AND fuente_resuelta IS NOT NULL GROUP BY 1
"""

KPI_RESUMEN_SQL = """
SELECT count(*) AS total_queries, count(DISTINCT chat_id) AS usuarios_unicos_total,
       CASE WHEN count(latencia_ms) > 0 THEN CAST(sign(sum(latencia_ms)) *
            ((2 * abs(sum(latencia_ms)) + count(latencia_ms)) // (2 * count(latencia_ms))) AS BIGINT) END
         AS latencia_promedio_ms,
       CASE WHEN count(*) > 0 THEN CAST((2000 * sum(CASE WHEN eventos_devueltos > 0 THEN 1 ELSE 0 END)
            + count(*)) // (2 * count(*)) AS DOUBLE) / 10.0 END AS tasa_exito_pct,
       CAST(sum(CASE WHEN intent_ambiguo THEN 1 ELSE 0 END) AS BIGINT) AS total_repregunas
FROM queries_log WHERE es_comando = false
"""

KPI_ERRORES_24H_SQL = """
WITH e AS (
  SELECT count(*) AS total_errores_24h,
         CAST(sum(CASE WHEN level = 'ERROR' THEN 1 ELSE 0 END) AS BIGINT) AS errores_criticos,
         CAST(sum(CASE WHEN level = 'WARN' THEN 1 ELSE 0 END) AS BIGINT) AS advertencias
  FROM errors_log WHERE ts >= TIMESTAMPTZ '2024-03-29 12:00:00+00'
), q AS (
  SELECT count(*) AS total_interacciones_24h FROM queries_log
  WHERE ts >= TIMESTAMPTZ '2024-03-29 12:00:00+00' AND es_comando = false
)
SELECT total_errores_24h, errores_criticos, advertencias, total_interacciones_24h,
       CASE WHEN total_interacciones_24h > 0 THEN CAST((20000 * total_errores_24h + total_interacciones_24h)
            // (2 * total_interacciones_24h) AS DOUBLE) / 100.0 END AS tasa_errores_pct
FROM e, q
"""

KPI_ERRORES_POR_TIPO_SQL = """
SELECT coalesce(tipo, 'desconocido') AS tipo, level, count(*) AS total, max(ts) AS ultimo_ocurrido
FROM errors_log GROUP BY errors_log.tipo, level
"""

KPI_ERRORES_POR_DIA_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS dia, count(*) AS total_errores,
       CAST(sum(CASE WHEN level = 'ERROR' THEN 1 ELSE 0 END) AS BIGINT) AS errores_criticos,
       CAST(sum(CASE WHEN level = 'WARN' THEN 1 ELSE 0 END) AS BIGINT) AS advertencias,
       CAST(sum(CASE WHEN tipo = 'schema_change_sospechoso' THEN 1 ELSE 0 END) AS BIGINT) AS schema_warnings,
       CAST(sum(CASE WHEN tipo = 'llm_respuesta_invalida' THEN 1 ELSE 0 END) AS BIGINT) AS llm_errors,
       CAST(sum(CASE WHEN tipo = 'workflow_error' THEN 1 ELSE 0 END) AS BIGINT) AS workflow_crashes
FROM errors_log GROUP BY 1
"""

KPI_ERRORES_POR_NODO_SQL = """
SELECT coalesce(nodo, 'desconocido') AS nodo, coalesce(workflow, 'desconocido') AS workflow,
       count(*) AS total_errores, max(ts) AS ultimo_ocurrido
FROM errors_log GROUP BY errors_log.nodo, errors_log.workflow
"""

KPI_SEMANAL_SQL = """
SELECT CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS semana, count(*) AS total_queries,
       count(DISTINCT chat_id) AS usuarios_unicos
FROM queries_log WHERE es_comando = false GROUP BY 1
"""
