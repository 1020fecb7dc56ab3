"""The chat request flow: intake, buffering, intents, windows, matching, replies."""

from __future__ import annotations

import datetime as dt

import pytest

from cartelera import schemas
from cartelera.operators import chat
from cartelera.plans import chat as plans
from tests.conftest import assert_same, data_dir

CASES = [
    ("valid_messages", chat.VALID_MESSAGES_SQL),
    ("debounce_messages", chat.DEBOUNCE_MESSAGES_SQL),
    ("chat_rate_limit", chat.CHAT_RATE_LIMIT_SQL),
    ("reply_latency_daily", chat.REPLY_LATENCY_DAILY_SQL),
    ("validate_llm_output", chat.VALIDATE_LLM_OUTPUT_SQL),
    ("llm_failure_rate_daily", chat.LLM_FAILURE_RATE_DAILY_SQL),
    ("weekly_recommendations", chat.WEEKLY_RECOMMENDATIONS_SQL),
    ("route_commands", chat.ROUTE_COMMANDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_chat_query_matches_sql(spark, duck, name, sql):
    assert_same(getattr(plans, name)(spark, data_dir()), duck, sql)


T0 = dt.datetime(2024, 1, 15, 15, 0)  # a Monday, 12:00 local


def _messages(spark, rows):
    return spark.createDataFrame(
        [(mid, chat_id, T0 + dt.timedelta(seconds=s), text, T0) for mid, chat_id, s, text in rows],
        schemas.CHAT_MESSAGES,
    )


def test_buffer_keeps_exactly_five_seconds_together(spark):
    # Chat messages here and below are made up for the test.
    msgs = _messages(spark, [(1, "c", 0, "hola"), (2, "c", 5, "quiero"), (3, "c", 11, "teatro"),
                             (4, "c", 11, "hoy"), (5, "d", 0, " /help")])
    out = chat.debounce_messages(chat.valid_messages(msgs)).orderBy("chat_id", "ts").collect()
    assert [(r.texto, r.n_mensajes, r.message_id, r.es_comando) for r in out] == [
        ("hola quiero", 2, 2, False), ("teatro hoy", 2, 4, False), (" /help", 1, 5, True)]


def test_blank_and_duplicate_messages_dropped(spark):
    msgs = _messages(spark, [(1, "c", 0, "hola"), (1, "c", 0, "hola"), (2, "c", 1, "  \t"),
                             (3, None, 2, "x"), (4, "c", 3, "🎉")])
    assert sorted(r.message_id for r in chat.valid_messages(msgs).collect()) == [1, 4]


def _requests(spark, texts):
    return spark.createDataFrame(
        [(i, "c", T0 + dt.timedelta(minutes=i), T0, t, 1, t.strip().startswith("/"))
         for i, t in enumerate(texts)],
        "message_id bigint, chat_id string, ts timestamp, primer_ts timestamp, texto string, "
        "n_mensajes int, es_comando boolean",
    )


def _catalog(spark, rows):
    cols = [f.name for f in schemas.EVENTOS.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.EVENTOS)


def test_commands_route_with_suffix_and_case(spark):
    req = _requests(spark, ["/HELP", "/metrics@bot hola", "/foo", "hola"])
    got = sorted((r.message_id, r.comando) for r in chat.route_commands(req).collect())
    assert got == [(0, "/help"), (1, "/metrics")]


def test_intent_rules(spark):
    ev = _catalog(spark, [{"id": "1", "ubicacion": "Sala, Centro", "link": "a"},
                          {"id": "2", "ubicacion": "Bar, Nueva Córdoba", "link": "b"}])
    req = _requests(spark, ["música electrónica este finde", "teatro hoy",
                            "algo gratis cerca del centro", "un Recital el 2 de febrero en Nueva Córdoba",
                            "teatro musical"])
    got = {r.message_id: (r.categoria, r.fecha, r.zona, r.ambiguo)
           for r in chat.classify_intent(req, ev).collect()}
    assert got[0] == ("electronica", "finde", None, False)
    assert got[1] == ("cultura", "hoy", None, False)
    assert got[2] == (None, None, "centro", True)
    assert got[3] == ("shows", "puntual", "nueva cordoba", False)
    assert got[4] == ("cultura", None, None, False)


def test_context_inherits_from_two_previous(spark):
    intents = spark.createDataFrame(
        [(1, "c", T0, "a", "shows", None, None, False),
         (2, "c", T0 + dt.timedelta(minutes=1), "b", None, "hoy", None, False),
         (3, "c", T0 + dt.timedelta(minutes=2), "c", None, None, "centro", True),
         (4, "c", T0 + dt.timedelta(minutes=3), "d", None, None, None, True)],
        "message_id bigint, chat_id string, ts timestamp, texto string, categoria string, fecha string, "
        "zona string, ambiguo boolean",
    )
    got = {r.message_id: (r.categoria, r.fecha, r.zona, r.ambiguo, r.heredado)
           for r in chat.conversation_context(intents).collect()}
    assert got[3] == ("shows", "hoy", "centro", False, True)
    assert got[4] == (None, "hoy", "centro", False, True)


def test_date_windows(spark):
    ctx = spark.createDataFrame(
        [(1, "c", T0, "x", "shows", "hoy", None, False, False),
         (2, "c", T0, "x", "shows", "finde", None, False, False),
         (3, "c", T0, "x", "shows", "semana", None, False, False),
         (4, "c", T0, "el 2 de febrero", "shows", "puntual", None, False, False),
         (5, "c", T0, "x", "shows", None, None, False, False)],
        "message_id bigint, chat_id string, ts timestamp, texto string, categoria string, fecha string, "
        "zona string, ambiguo boolean, heredado boolean",
    )
    got = {r.message_id: (r.desde, r.hasta) for r in chat.resolve_date_range(ctx).collect()}
    assert got[1] == (T0, dt.datetime(2024, 1, 16, 3))
    assert got[2] == (dt.datetime(2024, 1, 19, 3), dt.datetime(2024, 1, 22, 3))
    assert got[3] == (T0, dt.datetime(2024, 1, 22, 3))
    assert got[4] == (dt.datetime(2024, 2, 2, 3), dt.datetime(2024, 2, 3, 3))
    assert got[5] == (T0, None)


def test_match_and_render(spark):
    ev = _catalog(spark, [
        {"id": str(i), "titulo": f"E{i}", "categoria": "shows", "link": f"l{i:02d}",
         "ubicacion": "Sala, Centro", "fecha_iso": T0 + dt.timedelta(hours=i)} for i in range(1, 12)
    ] + [{"id": "x", "titulo": "Otro", "categoria": "cultura", "link": "z", "ubicacion": "Sala, Sur",
          "fecha_iso": T0 + dt.timedelta(hours=1)}])
    ctx = spark.createDataFrame(
        [(1, "c", T0, "x", "shows", None, None, False, False),
         (2, "c", T0, "x", "deportes", None, None, False, False),
         (3, "c", T0, "x", None, None, "sur", False, False)],
        "message_id bigint, chat_id string, ts timestamp, texto string, categoria string, fecha string, "
        "zona string, ambiguo boolean, heredado boolean",
    )
    m = chat.match_events(ctx, chat.resolve_date_range(ctx), ev)
    got = {r.message_id: (r.n, r.links) for r in m.collect()}
    assert got[1] == (10, [f"l{i:02d}" for i in range(1, 11)])
    assert got[2] == (0, [])
    assert got[3] == (1, ["z"])
    texts = {r.message_id: r.texto for r in chat.render_replies(m, ctx, ev).collect()}
    assert texts[2] == chat.NO_RESULTS
    assert texts[1].startswith("🎉 *Eventos de shows*\n\n1. [E1](l01)\n   📅 Ver en el link\n   📍 Sala, Centro")
    assert texts[1].endswith("_Y hay 2 eventos más. ¿Querés que te muestre más?_")
    assert texts[3].startswith("🎉 *Eventos de todas las categorías*") and not texts[3].endswith("\n")


def test_reply_validation_boundaries(spark):
    # Made-up model replies for the test.
    rows = [(1, "c", T0, None), (2, "c", T0, ""), (3, "c", T0, "x" * 20), (4, "c", T0, "y" * 21)]
    df = spark.createDataFrame(rows, schemas.MODEL_REPLIES)
    got = {r.message_id: r.valido for r in chat.validate_llm_output(df).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True}


def test_match_equals_brute_force(spark):
    """Day-window search equals pairing every request with every event (DuckDB)."""
    import duckdb

    from cartelera.plans import chat as chat_plans
    from cartelera.sources.tables import read_table

    ctx = chat_plans._context(spark, data_dir())
    win = chat.resolve_date_range(ctx)
    ev = read_table(spark, data_dir(), "eventos")
    got = {r.message_id: list(r.links) for r in chat.match_events(ctx, win, ev).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    req = ctx.filter("NOT ambiguo").join(win, "message_id").select(
        "message_id", "categoria", "zona", "desde", "hasta").toPandas()
    events = ev.select("link", "fecha_iso", "categoria",
                       chat.fold(ev.ubicacion).alias("ubic")).toPandas()
    con.register("req", req)
    con.register("ev", events)
    rows = con.execute("""
        WITH c AS (
          SELECT r.message_id, e.link, e.fecha_iso,
                 row_number() OVER (PARTITION BY r.message_id ORDER BY e.fecha_iso, e.link) AS rn
          FROM req r JOIN ev e
            ON (r.categoria IS NULL OR e.categoria = r.categoria)
           AND e.fecha_iso >= r.desde AND (r.hasta IS NULL OR e.fecha_iso < r.hasta)
           AND (r.zona IS NULL OR contains(e.ubic, r.zona))
        )
        SELECT r.message_id, coalesce(list(c.link ORDER BY c.rn) FILTER (WHERE c.link IS NOT NULL), [])
        FROM req r LEFT JOIN c ON c.message_id = r.message_id AND c.rn <= 10 GROUP BY r.message_id
    """).fetchall()
    expected = {mid: list(links) for mid, links in rows}
    assert got == expected


def test_requests_of_the_same_events_share_one_text(spark):
    matches = spark.createDataFrame([(i, ["a", "b"], 2) for i in range(50)] + [(50, ["b"], 1), (51, [], 0)],
                                    "message_id bigint, links array<string>, n int")
    assert sorted((r._pos, r.link) for r in chat.shown_events(matches).collect()) == [(0, "a"), (0, "b"), (1, "b")]


def test_buffer_goes_on_over_hours_without_joins(spark):
    # Made-up messages: one request from before one hour to after the next, then one of its own.
    seconds = [*range(3590, 7210, 5), 7300]
    valid = chat.valid_messages(_messages(spark, [(i, "c", s, str(i)) for i, s in enumerate(seconds)]))
    out = chat.debounce_messages(valid)
    assert [(r.message_id, r.n_mensajes) for r in out.orderBy("ts").collect()] == [(723, 724), (724, 1)]
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()
