"""End-to-end batch jobs: the chat reply flow and KPI publishing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartelera.operators import chat, kpis, replies
from cartelera.operators.defaults import with_table_columns
from cartelera.sources.tables import new_output_dir, read_table, staged


@dataclass
class ChatFlow:
    requests: DataFrame
    routed: DataFrame
    context: DataFrame
    matches: DataFrame
    generated: DataFrame
    log: DataFrame
    outgoing: DataFrame
    errors: DataFrame


def chat_flow(spark: SparkSession, requests: DataFrame, eventos: DataFrame, model_replies: DataFrame,
              generator=None) -> ChatFlow:
    """Wire the chat operators over merged requests; the sinks are left to the caller.

    The classified context and the matches are written once: they feed
    rendering, generation and the log.
    """
    routed = chat.route_commands(requests)
    context = staged(chat.conversation_context(chat.classify_intent(requests, eventos)), "context")
    windows = chat.resolve_date_range(context)
    matches = staged(chat.match_events(context, windows, eventos), "matches")
    memo = replies.memory(context, requests)
    # Written once: the replies sent, the log and the errors must see the same answer of the model.
    generated = staged(replies.generate_replies(context, matches, eventos, memo, model_replies, generator), "generated")
    sources = replies.main_source(matches, eventos)
    log = replies.interaction_rows(requests, routed, context, generated, sources)
    outgoing = replies.outgoing_replies(routed, context, generated)
    checked = chat.validate_llm_output(generated.filter(F.col("origen") == "modelo"))
    errors = chat.invalid_reply_log_rows(checked.withColumn("ts", F.coalesce("ts", F.current_timestamp())))
    return ChatFlow(requests, routed, context, matches, generated, log, outgoing, errors)


def _requests(spark: SparkSession, base: str) -> DataFrame:
    msgs = read_table(spark, base, "chat_messages")
    return staged(chat.debounce_messages(chat.valid_messages(msgs)), "requests")


def run_chat_replies(spark: SparkSession, flow: ChatFlow, out: str, batch_id: str = "batch") -> DataFrame:
    """Write replies, interaction log rows and model-error rows for one batch."""
    flow.outgoing.write.mode("overwrite").parquet(f"{out}/replies/batch={batch_id}")
    flow.log.drop("estado").write.mode("overwrite").parquet(f"{out}/queries_log/batch={batch_id}")
    flow.errors.write.mode("overwrite").parquet(f"{out}/errors_log/batch={batch_id}")
    return spark.read.parquet(f"{out}/queries_log/batch={batch_id}")


def chat_reply_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The whole request flow in batch; returns the interaction log rows written."""
    flow = chat_flow(spark, _requests(spark, base), read_table(spark, base, "eventos"),
                     read_table(spark, base, "model_replies"))
    return run_chat_replies(spark, flow, out or new_output_dir(spark, "chat_replies"))


def log_interactions(spark: SparkSession, base: str) -> DataFrame:
    """One interaction log row per request, with its state."""
    return chat_flow(spark, _requests(spark, base), read_table(spark, base, "eventos"),
                     read_table(spark, base, "model_replies")).log


def generate_replies(spark: SparkSession, base: str, generator=None) -> DataFrame:
    """The reply written for each clear request, and where it came from."""
    return chat_flow(spark, _requests(spark, base), read_table(spark, base, "eventos"),
                     read_table(spark, base, "model_replies"), generator).generated


DASHBOARD_VIEWS = [
    "kpi_queries_por_dia", "kpi_top_categorias", "kpi_tasa_resultados", "kpi_latencia", "kpi_fuentes",
    "kpi_resumen", "kpi_errores_24h", "kpi_errores_por_tipo", "kpi_errores_por_dia", "kpi_errores_por_nodo",
]


def publish_kpis(spark: SparkSession, log: DataFrame, errors: DataFrame, now, out: str) -> DataFrame:
    """Write the ten dashboard aggregates, one folder each; the raw logs are never written.

    Each view scans only its own columns. Returns (vista, filas, ruta).
    """
    views = {
        name: (getattr(kpis, name)(errors, log, now) if name == "kpi_errores_24h"
               else getattr(kpis, name)(errors if "errores" in name else log))
        for name in DASHBOARD_VIEWS
    }
    rows = []
    for name, df in views.items():
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(rows, "vista string, filas bigint, ruta string")


def kpi_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    return publish_kpis(spark, read_table(spark, base, "queries_log"), read_table(spark, base, "errors_log"),
                        kpis.DEFAULT_NOW, out or new_output_dir(spark, "kpis"))


def import_interactions(export: DataFrame) -> DataFrame:
    """Write an older, narrower interaction log as rows of the full log table and return them.

    They are written before they are used, so that each row keeps the id it was given.
    """
    return staged(with_table_columns(export, "queries_log"), "imported-interactions")
