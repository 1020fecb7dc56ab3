"""Chat queries: each takes (spark, base folder of the tables)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartelera.operators import chat, kpis, reply_links, traces
from cartelera.sources.tables import new_output_dir, read_table, staged

NOW = kpis.DEFAULT_NOW


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def valid_messages(spark: SparkSession, base: str) -> DataFrame:
    return chat.valid_messages(_t(spark, base, "chat_messages"))


def debounce_messages(spark: SparkSession, base: str) -> DataFrame:
    return chat.debounce_messages(valid_messages(spark, base))


def _requests(spark: SparkSession, base: str) -> DataFrame:
    """Merged requests, staged once: every later chat step reads them."""
    return staged(debounce_messages(spark, base), "requests")


def route_commands(spark: SparkSession, base: str) -> DataFrame:
    return chat.route_commands(debounce_messages(spark, base))


def classify_intent(spark: SparkSession, base: str) -> DataFrame:
    return chat.classify_intent(_requests(spark, base), _t(spark, base, "eventos"))


def _context(spark: SparkSession, base: str) -> DataFrame:
    return staged(chat.conversation_context(classify_intent(spark, base)), "context")


def conversation_context(spark: SparkSession, base: str) -> DataFrame:
    return chat.conversation_context(classify_intent(spark, base))


def resolve_date_range(spark: SparkSession, base: str) -> DataFrame:
    return chat.resolve_date_range(conversation_context(spark, base))


def _matches(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    ctx = _context(spark, base)
    windows = chat.resolve_date_range(ctx)
    return ctx, chat.match_events(ctx, windows, _t(spark, base, "eventos"))


def match_events(spark: SparkSession, base: str) -> DataFrame:
    return _matches(spark, base)[1]


def render_replies(spark: SparkSession, base: str) -> DataFrame:
    ctx, m = _matches(spark, base)
    return chat.render_replies(staged(m, "matches"), ctx, _t(spark, base, "eventos"))


def validate_llm_output(spark: SparkSession, base: str, marca: str | None = None, out: str | None = None) -> DataFrame:
    """Each model reply or its fallback text; rejected outputs also go to ``errors_log`` under ``out``."""
    checked = chat.validate_llm_output(_t(spark, base, "model_replies"), marca)
    out = out or new_output_dir(spark, "reply_checks")
    chat.invalid_reply_log_rows(checked).write.mode("overwrite").parquet(f"{out}/errors_log/origen=respuestas")
    return checked.drop("output")


def reply_link_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every event link the model sent, checked against the catalog."""
    return reply_links.reply_link_audit(chat.validate_llm_output(_t(spark, base, "model_replies")), _t(spark, base, "eventos"))


def llm_failure_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    return chat.llm_failure_rate_daily(chat.validate_llm_output(_t(spark, base, "model_replies")))


def reply_latency_daily(spark: SparkSession, base: str) -> DataFrame:
    return chat.reply_latency_daily(valid_messages(spark, base), _t(spark, base, "model_replies"))


def chat_rate_limit(spark: SparkSession, base: str, n_max: int = chat.RATE_LIMIT) -> DataFrame:
    return chat.chat_rate_limit(valid_messages(spark, base), n_max)


def weekly_recommendations(spark: SparkSession, base: str, now: dt.datetime = NOW) -> DataFrame:
    return chat.weekly_recommendations(_t(spark, base, "queries_log"), _t(spark, base, "eventos"), now)


def metrics_digest(spark: SparkSession, base: str) -> DataFrame:
    """The /metrics summary: kpi_resumen numbers and a one-message text."""
    r = kpis.kpi_resumen(_t(spark, base, "queries_log"))
    texto = F.format_string(
        "📊 Consultas: %s | Usuarios: %s | Latencia media: %s ms | Éxito: %s%% | Repreguntas: %s",
        *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in
          ("total_queries", "usuarios_unicos_total", "latencia_promedio_ms", "tasa_exito_pct", "total_repregunas")],
    )
    return r.withColumn("texto", texto)


def request_trace(spark: SparkSession, base: str) -> DataFrame:
    """Every request's messages, model calls and replies in order, to explain an odd or slow reply."""
    return traces.request_trace(_t(spark, base, "chat_messages"), _t(spark, base, "model_usage"), _t(spark, base, "model_replies"))
