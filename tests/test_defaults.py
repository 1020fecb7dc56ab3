"""Defaults fill absent columns only; explicit NULLs stay. Rows are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from cartelera.functions.dates import with_event_date
from cartelera.operators.catalog import DEFAULT_NOW
from cartelera.operators.defaults import with_table_columns


def test_only_absent_columns_take_defaults(spark):
    rows = with_table_columns(spark.createDataFrame([("c", None), ("c", None)], "chat_id string, es_comando boolean"), "queries_log").collect()
    assert len({r.id for r in rows} - {None}) == 2
    assert {(r.es_comando, r.intent_ambiguo, r.resultado_count, r.eventos_devueltos, r.comando, r.ts) for r in rows} == {(None, False, 0, 0, None, None)}


def test_fractions_of_a_second_stay_and_other_time_words_are_refused(spark):
    texts = ["2024-03-30T10:00:00.750Z", "2024-03-30T10:00:00,5-03:00", "Sábado 16 de Noviembre, 21.00 horas", "Sábado 16 de Noviembre, 21:00 hs"]
    df = with_event_date(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "found", DEFAULT_NOW)
    assert [r[0] for r in df.select(F.date_format("found", "dd HH:mm:ss.SSS")).collect()] == ["30 10:00:00.750", "30 13:00:00.500", None, "17 00:00:00.000"]
