"""The error workflow: flatten, redact, throttle, format and route alerts.

Raw error events are nested structs. They are flattened with fallback labels,
secrets are masked, and alerts are throttled to one per workflow-and-node key
per hour, timed from the last alert emitted. Emitted alerts go to the error
log and the administrator outbox; silenced ones go nowhere.

The throttle is worked out hour by hour, see :mod:`cartelera.operators.throttle`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartelera.functions.text import WS_CLASS, cut
from cartelera.operators.catalog import uuid_from
from cartelera.operators.outbox import DEFAULT_CHAT_ADMIN, outbox_rows
from cartelera.operators.sequences import sessionize
from cartelera.operators.throttle import HOUR, hourly_alerts

COOLDOWN_SECONDS = 3600
MAX_MENSAJE = 300
SIN_MENSAJE = "sin mensaje"
DESCONOCIDO = "desconocido"
DEFAULT_ENCABEZADO = "⚠️ *Error en workflow*"

# Secret names masked in error messages, in the order the passes run.
SECRET_NAMES = ["token", "key", "password", "apikey"]


def _label(c: Column, fallback: str) -> Column:
    return F.coalesce(F.when(c != "", c), F.lit(fallback))


def parse_error_events(raw: DataFrame) -> DataFrame:
    """Flatten nested error events; NULL or empty values get fallback labels."""
    return raw.select(
        "ts",
        _label(F.col("workflow.name"), DESCONOCIDO).alias("workflow"),
        _label(F.col("execution.error.node.name"), DESCONOCIDO).alias("nodo"),
        _label(F.col("execution.error.message"), SIN_MENSAJE).alias("mensaje"),
        _label(F.col("execution.id"), DESCONOCIDO).alias("execution_id"),
    )


def redact(c: Column) -> Column:
    """Mask ``name=value`` secrets (value up to '&' or white space), then cut to 300."""
    for name in SECRET_NAMES:
        c = F.regexp_replace(c, f"(?i){name}=[^&{WS_CLASS}]*", f"{name}=***")
    return cut(c, MAX_MENSAJE)


def redact_secrets(parsed: DataFrame) -> DataFrame:
    return parsed.select("ts", "execution_id", "workflow", "nodo", redact(F.col("mensaje")).alias("mensaje_limpio"))


def throttle_key(workflow: Column, nodo: Column) -> Column:
    """``workflow::nodo`` with every white-space character replaced by '_'."""
    return F.regexp_replace(F.concat_ws("::", workflow, nodo), f"[{WS_CLASS}]", "_")


THROTTLE_ORDER = ["ts", "execution_id", "mensaje_limpio"]


def throttle_alerts(redacted: DataFrame) -> DataFrame:
    """Mark rows silenced unless an hour has passed since the key's last emitted alert."""
    keyed = redacted.withColumn("clave", throttle_key(F.col("workflow"), F.col("nodo")))
    return throttle_from_keys(keyed)


def throttle_from_keys(keyed: DataFrame) -> DataFrame:
    """The throttle over rows that already carry their ``clave``.

    Each row looks up its hour's last alert and the one before; of rows equal in time the first in order
    is the alert. Rows without a time silence nothing and are never silenced.
    """
    t = F.unix_micros("ts")
    rows = keyed.withColumn("block", F.floor(t / HOUR))
    hours = hourly_alerts(keyed.select("clave", t.alias("t")))
    in_hour = Window.partitionBy("clave", "block").orderBy(*THROTTLE_ORDER)
    first = ~F.lag("ts").over(in_hour).eqNullSafe(F.col("ts"))
    alert = F.coalesce((t == F.col("after")) & first, F.lit(True))
    since = t - F.when(t >= F.col("after"), F.col("after")).otherwise(F.col("before"))
    return rows.join(hours, ["clave", "block"], "left").select(
        "ts", "execution_id", "workflow", "nodo", "mensaje_limpio", "clave", (~alert).alias("silenciado"),
        F.when(~alert, F.floor((HOUR - since) / 60_000_000 + 0.5).cast("int")).alias("minutos_restantes"))


def format_alert(throttled: DataFrame, encabezado: str = DEFAULT_ENCABEZADO) -> DataFrame:
    """Markdown alert text for each emitted row."""
    emitted = throttled.filter(F.col("silenciado") == F.lit(False))
    stamp = F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    texto = F.concat_ws(
        "\n",
        F.lit(encabezado), F.lit(""),
        F.concat(F.lit("📋 *Workflow:* "), F.col("workflow")),
        F.concat(F.lit("🔴 *Nodo:* "), F.col("nodo")),
        F.concat(F.lit("💬 *Mensaje:* "), F.col("mensaje_limpio")),
        F.concat(F.lit("🕐 *Timestamp:* "), stamp),
        F.concat(F.lit("🆔 *Execution ID:* "), F.col("execution_id")),
    )
    return emitted.select("ts", "clave", texto.alias("texto"))


def alert_outbox(formatted: DataFrame, chat_admin: str = DEFAULT_CHAT_ADMIN) -> DataFrame:
    """One outbox message per emitted alert."""
    return outbox_rows(formatted, F.col("texto"), F.col("ts"), chat_admin)


def alert_log_rows(throttled: DataFrame) -> DataFrame:
    """Emitted alerts as error-log rows; ids are derived from the alert, so retries rewrite them."""
    emitted = throttled.filter(F.col("silenciado") == F.lit(False))
    return emitted.select(
        uuid_from(F.lit("alerta"), F.col("clave"), F.col("ts").cast("string"),
                  F.col("execution_id"), F.col("mensaje_limpio")).alias("id"),
        "ts", F.lit("ERROR").alias("level"), "workflow", "nodo",
        F.lit("workflow_error").alias("tipo"), F.col("mensaje_limpio").alias("mensaje"),
        F.concat(F.lit("execution_id:"), F.col("execution_id")).alias("detalle"),
    )


def error_incidents(throttled: DataFrame) -> DataFrame:
    """Per key, runs of failures separated by an hour of quiet, with alerts sent."""
    s = sessionize(throttled, ["clave"], THROTTLE_ORDER, COOLDOWN_SECONDS, split_on_equal=True,
                   bucket_seconds=6 * 3600)
    return s.groupBy("clave", F.col("_session.ts").alias("inicio")).agg(
        F.max("ts").alias("fin"),
        F.count(F.lit(1)).alias("n_eventos"),
        F.count(F.when(F.col("silenciado") == F.lit(False), 1)).alias("n_alertas"),
    )


# Reference SQL (DuckDB) for the flattening and the redaction.

PARSE_ERROR_EVENTS_SQL = """
SELECT ts,
  coalesce(nullif(workflow.name, ''), 'desconocido') AS workflow,
  coalesce(nullif(execution.error.node.name, ''), 'desconocido') AS nodo,
  coalesce(nullif(execution.error.message, ''), 'sin mensaje') AS mensaje,
  coalesce(nullif(execution.id, ''), 'desconocido') AS execution_id
FROM error_events
"""

REDACT_SECRETS_SQL = r"""
WITH p AS (
  SELECT ts,
    coalesce(nullif(workflow.name, ''), 'desconocido') AS workflow,
    coalesce(nullif(execution.error.node.name, ''), 'desconocido') AS nodo,
    coalesce(nullif(execution.error.message, ''), 'sin mensaje') AS mensaje,
    coalesce(nullif(execution.id, ''), 'desconocido') AS execution_id
  FROM error_events
)
SELECT ts, execution_id, workflow, nodo,
  substring(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(mensaje,
      'token=[^&\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*', 'token=***', 'gi'),
      'key=[^&\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*', 'key=***', 'gi'),
      'password=[^&\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*', 'password=***', 'gi'),
      'apikey=[^&\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*', 'apikey=***', 'gi'),
    1, 300) AS mensaje_limpio
FROM p
"""

# The throttle as a recursive walk over each key's rows in order.
THROTTLE_ALERTS_SQL = r"""
WITH RECURSIVE r AS (""" + REDACT_SECRETS_SQL + r"""),
k AS (
  SELECT *, regexp_replace(workflow || '::' || nodo,
    '[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]', '_', 'g') AS clave
  FROM r
),
o AS (SELECT *, row_number() OVER (PARTITION BY clave ORDER BY ts, execution_id, mensaje_limpio) AS rn FROM k),
t AS (
  SELECT clave, rn, false AS silenciado, ts AS last, CAST(NULL AS INTEGER) AS minutos_restantes FROM o WHERE rn = 1
  UNION ALL
  SELECT o.clave, o.rn,
         epoch_us(o.ts) - epoch_us(t.last) < 3600000000,
         CASE WHEN epoch_us(o.ts) - epoch_us(t.last) < 3600000000 THEN t.last ELSE o.ts END,
         CASE WHEN epoch_us(o.ts) - epoch_us(t.last) < 3600000000
              THEN CAST(floor((3600000000 - (epoch_us(o.ts) - epoch_us(t.last))) / 60000000.0 + 0.5) AS INTEGER) END
  FROM t JOIN o ON o.clave = t.clave AND o.rn = t.rn + 1
)
SELECT o.ts, o.execution_id, o.workflow, o.nodo, o.mensaje_limpio, o.clave, t.silenciado, t.minutos_restantes
FROM o JOIN t ON o.clave = t.clave AND o.rn = t.rn
"""

FORMAT_ALERT_SQL = r"""
WITH th AS (""" + THROTTLE_ALERTS_SQL + r""")
SELECT ts, clave,
  '⚠️ *Error en workflow*' || chr(10) || chr(10) ||
  '📋 *Workflow:* ' || workflow || chr(10) ||
  '🔴 *Nodo:* ' || nodo || chr(10) ||
  '💬 *Mensaje:* ' || mensaje_limpio || chr(10) ||
  '🕐 *Timestamp:* ' || strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') || chr(10) ||
  '🆔 *Execution ID:* ' || execution_id AS texto
FROM th WHERE NOT silenciado
"""

ALERT_OUTBOX_SQL = r"""
WITH f AS (""" + FORMAT_ALERT_SQL + r""")
SELECT ts, 'admin' AS chat_id, texto AS text, 'Markdown' AS parse_mode FROM f
"""

ERROR_INCIDENTS_SQL = r"""
WITH th AS (""" + THROTTLE_ALERTS_SQL + r"""),
g AS (SELECT *, lag(ts) OVER (PARTITION BY clave ORDER BY ts, execution_id, mensaje_limpio) AS prev FROM th),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) >= 3600000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY clave ORDER BY ts, execution_id, mensaje_limpio ROWS UNBOUNDED PRECEDING) AS inc FROM g)
SELECT clave, min(ts) AS inicio, max(ts) AS fin, count(*) AS n_eventos,
       count(*) FILTER (WHERE NOT silenciado) AS n_alertas
FROM s GROUP BY clave, inc
"""
