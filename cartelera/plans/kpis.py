"""KPI queries over the stored logs: each takes (spark, base folder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartelera.operators import kpis
from cartelera.sources.tables import read_table

NOW = kpis.DEFAULT_NOW


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "queries_log")


def _errors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "errors_log")


def kpi_queries_por_dia(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_queries_por_dia(_log(spark, base))


def kpi_top_categorias(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_top_categorias(_log(spark, base))


def kpi_tasa_resultados(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_tasa_resultados(_log(spark, base))


def kpi_latencia(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_latencia(_log(spark, base))


def kpi_fuentes(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_fuentes(_log(spark, base))


def kpi_resumen(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_resumen(_log(spark, base))


def kpi_errores_24h(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return kpis.kpi_errores_24h(_errors(spark, base), _log(spark, base), now)


def kpi_errores_por_tipo(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_errores_por_tipo(_errors(spark, base))


def kpi_errores_por_dia(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_errores_por_dia(_errors(spark, base))


def kpi_errores_por_nodo(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_errores_por_nodo(_errors(spark, base))


def kpi_semanal(spark: SparkSession, base: str) -> DataFrame:
    return kpis.kpi_semanal(_log(spark, base))
