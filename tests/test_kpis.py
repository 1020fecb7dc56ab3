"""The dashboard KPIs equal their reference SQL, and keep the views' edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from cartelera import schemas
from cartelera.operators import kpis


def _log(spark, rows):
    """Made-up interaction log rows for the test."""
    cols = [f.name for f in schemas.QUERIES_LOG.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.QUERIES_LOG)


T0 = dt.datetime(2024, 1, 2, 1, 0)


def test_null_command_flag_is_excluded(spark):
    log = _log(spark, [
        {"id": "1", "chat_id": "a", "ts": T0, "es_comando": False},
        {"id": "2", "chat_id": "a", "ts": T0, "es_comando": True},
        {"id": "3", "chat_id": "a", "ts": T0, "es_comando": None},
    ])
    row = kpis.kpi_queries_por_dia(log).collect()
    assert [(r.dia, r.total_queries) for r in row] == [(dt.date(2024, 1, 2), 1)]


def test_success_rate_buckets_and_empty_input(spark):
    log = _log(spark, [
        {"id": str(i), "chat_id": "a", "ts": T0, "es_comando": False, "eventos_devueltos": v}
        for i, v in enumerate([3, 0, None])
    ])
    r = kpis.kpi_tasa_resultados(log).collect()[0]
    assert (r.con_resultados, r.sin_resultados, r.total, r.tasa_exito_pct) == (1, 1, 3, 33.3)
    empty = kpis.kpi_tasa_resultados(log.limit(0)).collect()[0]
    assert tuple(empty) == (None, None, 0, None)
    res = kpis.kpi_resumen(log.limit(0)).collect()[0]
    assert tuple(res) == (0, 0, None, None, None)


def test_latency_rounding_modes(spark):
    log = _log(spark, [
        {"id": str(i), "chat_id": "a", "ts": T0, "es_comando": False, "latencia_ms": v}
        for i, v in enumerate([2, 3])
    ])
    r = kpis.kpi_latencia(log).collect()[0]
    assert (r.latencia_promedio_ms, r.latencia_p50_ms, r.latencia_p95_ms) == (3, 2, 3)


def test_share_rounds_half_up(spark):
    rows = [{"id": str(i), "chat_id": "a", "ts": T0, "es_comando": False,
             "intent_categoria": "shows" if i == 0 else "cultura"} for i in range(16)]
    got = {r.categoria: r.porcentaje for r in kpis.kpi_top_categorias(_log(spark, rows)).collect()}
    assert got["shows"] == 6.3


def test_null_category_merges_with_literal(spark):
    rows = [{"id": "1", "chat_id": "a", "ts": T0, "es_comando": False, "intent_categoria": None},
            {"id": "2", "chat_id": "a", "ts": T0, "es_comando": False, "intent_categoria": "sin_categoria"}]
    got = kpis.kpi_top_categorias(_log(spark, rows)).collect()
    assert [(r.categoria, r.total) for r in got] == [("sin_categoria", 2)]


def test_error_rate_window(spark):
    now = dt.datetime(2024, 3, 30, 12)
    errs = spark.createDataFrame(
        [(str(i), now - dt.timedelta(hours=h), lvl, None, None, None, None, None)
         for i, (lvl, h) in enumerate([("ERROR", 1), ("WARN", 24), ("INFO", 2), ("ERROR", 25)])],
        schemas.ERRORS_LOG,
    )
    log = _log(spark, [{"id": str(i), "chat_id": "a", "ts": now, "es_comando": False} for i in range(2)])
    r = kpis.kpi_errores_24h(errs, log, now).collect()[0]
    assert tuple(r) == (3, 1, 1, 2, 150.0)
