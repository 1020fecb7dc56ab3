"""Error-workflow queries: each takes (spark, base folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartelera.operators import alerts, impact
from cartelera.sources.tables import new_output_dir, read_table, staged


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return alerts.parse_error_events(read_table(spark, base, "error_events"))


def parse_error_events(spark: SparkSession, base: str) -> DataFrame:
    return _parsed(spark, base)


def redact_secrets(spark: SparkSession, base: str) -> DataFrame:
    return alerts.redact_secrets(_parsed(spark, base))


def throttle_alerts(spark: SparkSession, base: str) -> DataFrame:
    return alerts.throttle_alerts(alerts.redact_secrets(_parsed(spark, base)))


def format_alert(spark: SparkSession, base: str) -> DataFrame:
    return alerts.format_alert(throttle_alerts(spark, base))


def alert_outbox(spark: SparkSession, base: str) -> DataFrame:
    return alerts.alert_outbox(format_alert(spark, base))


def error_incidents(spark: SparkSession, base: str) -> DataFrame:
    return alerts.error_incidents(throttle_alerts(spark, base))


def incident_impact(spark: SparkSession, base: str) -> DataFrame:
    """What users noticed of each error incident, against the time just before it."""
    return impact.incident_impact(staged(error_incidents(spark, base), "incidents"), read_table(spark, base, "queries_log"))


def run_error_alerts(spark: SparkSession, raw: DataFrame, out: str, batch_id: str = "batch") -> DataFrame:
    """The error workflow over one batch of raw events, writing both sinks.

    The throttled batch is written once and both sinks are derived from that
    copy, so they carry the same alerts. Each sink overwrites its own
    ``batch=<id>`` folder, so a retried batch replaces its output instead of
    appending it twice. Only redacted messages are ever written.
    """
    staged_path = f"{out}/throttled/batch={batch_id}"
    alerts.throttle_alerts(alerts.redact_secrets(alerts.parse_error_events(raw))) \
        .write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    log_rows = alerts.alert_log_rows(staged)
    log_rows.write.mode("overwrite").parquet(f"{out}/errors_log/batch={batch_id}")
    alerts.alert_outbox(alerts.format_alert(staged)).write.mode("overwrite").parquet(
        f"{out}/outbox/batch={batch_id}"
    )
    return spark.read.parquet(f"{out}/errors_log/batch={batch_id}")


def error_alert_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Error-log rows of the emitted alerts over all raw error events."""
    out = out or new_output_dir(spark, "error_alerts")
    return run_error_alerts(spark, read_table(spark, base, "error_events"), out)
