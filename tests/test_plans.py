"""Physical plans: filters and column pruning reach the scans; no pairwise joins in hot paths."""

from __future__ import annotations

from cartelera.operators import chat
from cartelera.plans import catalog, chat as chat_plans, kpis
from cartelera.sources.tables import read_table
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_window_filter_is_pushed_to_the_scan(spark):
    plan = _plan(kpis.kpi_errores_24h(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_kpi_scan_reads_only_needed_columns(spark):
    plan = _plan(kpis.kpi_latencia(spark, data_dir()))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "latencia_ms" in scan and "mensaje_raw" not in scan and "chat_id" not in scan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_upcoming_events_filter_is_pushed(spark):
    plan = _plan(catalog.eventos_futuros(spark, data_dir()))
    assert "GreaterThanOrEqual(fecha_iso," in plan


def test_matching_uses_equi_joins_only(spark):
    ctx = chat_plans._context(spark, data_dir())
    m = chat.match_events(ctx, chat.resolve_date_range(ctx), read_table(spark, data_dir(), "eventos"))
    plan = _plan(m)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
