"""Fixed schemas of the stored tables and of the raw inputs.

Column names follow the service's own Spanish schema. Every read goes
through one of these schemas, so nothing is inferred and a drifting source
fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
}


def _schema(columns: str) -> T.StructType:
    """A flat schema from ``"name TYPE, name TYPE, ..."`` with the types above."""
    fields = []
    for part in columns.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


EVENTOS = _schema(
    "id STRING, titulo STRING, fecha_original STRING, fecha_iso TIMESTAMP, "
    "categoria STRING, ubicacion STRING, link STRING, fuente STRING, "
    "descripcion STRING, scraped_at TIMESTAMP, fuente_tipo STRING"
)

LISTINGS = _schema(
    "id STRING, run_id STRING, titulo STRING, fecha_original STRING, fecha_iso TIMESTAMP, "
    "categoria STRING, ubicacion STRING, link STRING, fuente STRING, "
    "descripcion STRING, scraped_at TIMESTAMP, fuente_tipo STRING"
)

QUERIES_LOG = _schema(
    "id STRING, ts TIMESTAMP, chat_id STRING, mensaje_raw STRING, intent_categoria STRING, "
    "intent_fecha STRING, intent_zona STRING, intent_ambiguo BOOLEAN, eventos_devueltos INT, "
    "latencia_ms INT, fuente_resuelta STRING, resultado_count INT, tokens_in INT, "
    "tokens_out INT, es_comando BOOLEAN, comando STRING"
)

ERRORS_LOG = _schema(
    "id STRING, ts TIMESTAMP, level STRING, workflow STRING, nodo STRING, tipo STRING, "
    "mensaje STRING, detalle STRING"
)

ERROR_EVENTS = T.StructType([
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("workflow", T.StructType([T.StructField("name", T.StringType(), True)]), True),
    T.StructField("execution", T.StructType([
        T.StructField("id", T.StringType(), True),
        T.StructField("error", T.StructType([
            T.StructField("message", T.StringType(), True),
            T.StructField("node", T.StructType([T.StructField("name", T.StringType(), True)]), True),
        ]), True),
    ]), True),
])

CHAT_MESSAGES = _schema(
    "message_id BIGINT, chat_id STRING, ts TIMESTAMP, text STRING, received_at TIMESTAMP"
)

MODEL_REPLIES = _schema("message_id BIGINT, chat_id STRING, ts TIMESTAMP, output STRING")

PAYLOADS = _schema(
    "payload_id BIGINT, run_id STRING, fuente STRING, fuente_tipo STRING, url STRING, "
    "http_status INT, body STRING, fetched_at TIMESTAMP"
)

FUENTES = _schema(
    "fuente STRING, fuente_tipo STRING, url STRING, activa BOOLEAN, categoria_hint STRING, "
    "min_esperado INT, alta_ts TIMESTAMP"
)

ETL_RUNS = _schema(
    "run_id STRING, started_at TIMESTAMP, finished_at TIMESTAMP, trigger STRING"
)

MODEL_USAGE = _schema("usage_id BIGINT, message_id BIGINT, ts TIMESTAMP, tokens_in INT, tokens_out INT")

TABLES = {
    "eventos": EVENTOS,
    "listings": LISTINGS,
    "queries_log": QUERIES_LOG,
    "errors_log": ERRORS_LOG,
    "error_events": ERROR_EVENTS,
    "chat_messages": CHAT_MESSAGES,
    "model_replies": MODEL_REPLIES,
    "model_usage": MODEL_USAGE,
    "payloads": PAYLOADS,
    "fuentes": FUENTES,
    "etl_runs": ETL_RUNS,
}

# Column defaults of the stored tables; they fill absent columns only.
DEFAULTS = {
    "queries_log": {
        "intent_ambiguo": False,
        "eventos_devueltos": 0,
        "resultado_count": 0,
        "es_comando": False,
    },
    "eventos": {"fuente_tipo": "http"},
}

# The five catalog categories.
CATEGORIAS = ["shows", "electronica", "cultura", "gastronomia", "deportes"]

# Values allowed in errors_log.level.
LEVELS = ["INFO", "WARN", "ERROR"]
