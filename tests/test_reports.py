"""Listings from raw payloads, run reports and published dashboards, against values worked out by hand.

All bodies and rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from cartelera import schemas
from cartelera.operators import catalog as cat
from cartelera.plans import chat as chat_plans
from cartelera.plans import jobs
from tests.conftest import canon

AT = dt.datetime(2024, 3, 30, 11)
PAGE = """<ul><li class="item evento"><h2>Gala <b>de tango</b></h2><span class="fecha">5 de mayo</span><span class="lugar"> Teatro
 Sur </span><p>Una noche</p><a href="/gala">ver</a></li><li class="otro"><h2>Aviso</h2></li><li class="evento"><time>6 de mayo</time></li></ul>"""
FEED = "<rss><channel><item><title>Feria</title><link>l1</link><description>Libros</description></item></channel></rss>"
ITEMS = '{"data": [{"nombre": "Cata", "fecha": "2024-05-01T20:00:00Z", "lugar": "Bodega", "url": "l2", "resumen": "Vinos"}]}'


def test_run_report_counts_and_states(spark):
    runs = spark.createDataFrame([("full", AT, AT, "cron"), ("invalid", AT, None, "cron"), ("silent", AT, AT, "manual")], schemas.ETL_RUNS)
    listings = spark.createDataFrame([("full",), ("full",), ("full",), ("invalid",), ("unknown",)], "run_id string")
    valid = spark.createDataFrame([("full",), ("full",), ("unknown",)], "run_id string")
    assert canon(cat.etl_run_report(runs, listings, valid).collect()) == canon([
        ("full", AT, AT, 3, 2, "completado"), ("invalid", AT, None, 1, 0, "sin_eventos"), ("silent", AT, AT, 0, 0, "sin_eventos")])


def _log(spark):
    rows = [("1", "a", False, 100, 2, False), ("2", "a", False, 200, 0, True), ("3", "b", False, None, 1, False), ("4", "c", True, 9, None, None)]
    return spark.createDataFrame(
        [{"id": i, "chat_id": c, "ts": AT, "es_comando": command, "latencia_ms": ms, "eventos_devueltos": n, "intent_ambiguo": unclear}
         for i, c, command, ms, n, unclear in rows], schemas.QUERIES_LOG)


def test_digest_holds_the_headline_numbers(spark, tmp_path):
    _log(spark).write.parquet(f"{tmp_path}/queries_log.parquet")
    row = chat_plans.metrics_digest(spark, str(tmp_path)).collect()[0]
    assert row.texto == "📊 Consultas: 3 | Usuarios: 2 | Latencia media: 150 ms | Éxito: 66.7% | Repreguntas: 1"


def test_published_folders_hold_aggregates_only(spark, tmp_path):
    errors = spark.createDataFrame([("e", AT, "ERROR", "w", "n", "t", "m", None)], schemas.ERRORS_LOG)
    done = {r.vista: r for r in jobs.publish_kpis(spark, _log(spark), errors, cat.DEFAULT_NOW, str(tmp_path)).collect()}
    assert sorted(done) == sorted(jobs.DASHBOARD_VIEWS) == sorted(p.name for p in tmp_path.iterdir())
    daily = spark.read.parquet(done["kpi_queries_por_dia"].ruta)
    assert [tuple(r) for r in daily.collect()] == [(AT.date(), 3, 2)] and done["kpi_queries_por_dia"].filas == 1
    private = {"chat_id", "mensaje_raw", "mensaje", "detalle"}
    assert not any(private & set(spark.read.parquet(r.ruta).columns) for r in done.values())
