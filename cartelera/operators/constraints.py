"""Constraint checks of the stored tables: NOT NULL, CHECK, primary key, unique.

The stores reject a violating write; here violating rows are tagged so they
can be quarantined and the rest written. Repeated keys are found with a
hash aggregate (combined map-side) and joined back, never with a window
over the key, so one hot key cannot pin a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartelera.schemas import LEVELS


def _repeated(df: DataFrame, col: str, flag: str) -> DataFrame:
    dup = (
        df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1).select(col, F.lit(True).alias(flag))
    )
    return df.join(dup, col, "left")


def _tag(df: DataFrame, tabla: str, rules: list[tuple[str, Column]]) -> DataFrame:
    v = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (
        df.select(F.lit(tabla).alias("tabla"), F.col("id"), v.alias("violaciones"))
        .filter(F.size("violaciones") > 0)
    )


def _is(flag: str) -> Column:
    return F.col(flag).isNotNull()


def eventos_violations(eventos: DataFrame) -> DataFrame:
    df = _repeated(_repeated(eventos, "id", "_id_rep"), "link", "_link_rep")
    return _tag(df, "eventos", [
        ("id_nulo", F.col("id").isNull()),
        ("id_repetido", _is("_id_rep")),
        ("titulo_nulo", F.col("titulo").isNull()),
        ("categoria_nula", F.col("categoria").isNull()),
        ("link_nulo", F.col("link").isNull()),
        ("link_repetido", _is("_link_rep")),
        ("fuente_nula", F.col("fuente").isNull()),
    ])


def queries_log_violations(log: DataFrame) -> DataFrame:
    df = _repeated(log, "id", "_id_rep")
    return _tag(df, "queries_log", [
        ("id_nulo", F.col("id").isNull()),
        ("id_repetido", _is("_id_rep")),
        ("chat_id_nulo", F.col("chat_id").isNull()),
    ])


def errors_log_violations(errors: DataFrame) -> DataFrame:
    df = _repeated(errors, "id", "_id_rep")
    return _tag(df, "errors_log", [
        ("id_nulo", F.col("id").isNull()),
        ("id_repetido", _is("_id_rep")),
        ("level_nulo", F.col("level").isNull()),
        ("level_invalido", F.col("level").isNotNull() & ~F.col("level").isin(*LEVELS)),
    ])


def check_constraints(eventos: DataFrame, log: DataFrame, errors: DataFrame) -> DataFrame:
    """Rows of the three tables that break a rule, with every rule broken."""
    return eventos_violations(eventos).unionByName(queries_log_violations(log)).unionByName(
        errors_log_violations(errors)
    )


CHECK_CONSTRAINTS_SQL = """
WITH e AS (
  SELECT id, titulo, categoria, link, fuente,
         id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS id_rep,
         link IS NOT NULL AND count(*) OVER (PARTITION BY link) > 1 AS link_rep
  FROM eventos
), q AS (
  SELECT id, chat_id, id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS id_rep FROM queries_log
), r AS (
  SELECT id, level, id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1 AS id_rep FROM errors_log
), tagged AS (
  SELECT 'eventos' AS tabla, id, list_filter([
    CASE WHEN id IS NULL THEN 'id_nulo' END, CASE WHEN id_rep THEN 'id_repetido' END,
    CASE WHEN titulo IS NULL THEN 'titulo_nulo' END, CASE WHEN categoria IS NULL THEN 'categoria_nula' END,
    CASE WHEN link IS NULL THEN 'link_nulo' END, CASE WHEN link_rep THEN 'link_repetido' END,
    CASE WHEN fuente IS NULL THEN 'fuente_nula' END], lambda x: x IS NOT NULL) AS violaciones FROM e
  UNION ALL
  SELECT 'queries_log', id, list_filter([
    CASE WHEN id IS NULL THEN 'id_nulo' END, CASE WHEN id_rep THEN 'id_repetido' END,
    CASE WHEN chat_id IS NULL THEN 'chat_id_nulo' END], lambda x: x IS NOT NULL) FROM q
  UNION ALL
  SELECT 'errors_log', id, list_filter([
    CASE WHEN id IS NULL THEN 'id_nulo' END, CASE WHEN id_rep THEN 'id_repetido' END,
    CASE WHEN level IS NULL THEN 'level_nulo' END,
    CASE WHEN level IS NOT NULL AND level NOT IN ('INFO', 'WARN', 'ERROR') THEN 'level_invalido' END],
    lambda x: x IS NOT NULL) FROM r
)
SELECT tabla, id, violaciones FROM tagged WHERE len(violaciones) > 0
"""
