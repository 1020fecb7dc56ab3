"""Event versions, reschedule notices, outages, dead letters, reply links, incident impact and categories.

Expected values are worked out by hand or by plain loops; all rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from cartelera import schemas
from cartelera.operators import categories, history, impact, reply_links
from cartelera.operators.catalog import standardize_listings
from cartelera.plans import alerts as alert_plans
from cartelera.plans import catalog as plans
from cartelera.plans import chat as chat_plans
from tests.conftest import assert_same, canon, data_dir

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 12)


def _states(spark, rows):
    return spark.createDataFrame(
        [(i, link, titulo, START + f * DAY if f is not None else None, "Sala", START + day * DAY) for i, link, titulo, f, day in rows],
        "id string, link string, titulo string, fecha_iso timestamp, ubicacion string, scraped_at timestamp")


def test_versions_by_hand(spark):
    found = history.event_history(_states(spark, [
        ("a", "x", "Feria", 50, 0), ("b", "x", "FERIA", 50, 1), ("b", "x", "FERIA", 50, 1), ("c", "x", "Feria", 51, 2),
        ("d", "x", "Feria", None, 20), ("e", "x", "Feria", 50, 40), ("f", "x", "Feria", 50, 40), ("g", "y", None, None, 3), ("h", None, "z", 1, 1),
    ]))
    got = [(r.link, r.version, r.desde, r.hasta, r.titulo, r.fecha_iso, r.n_listings) for r in found.orderBy("link", "version").collect()]
    at = lambda n: START + n * DAY
    assert got == [
        ("x", 1, at(0), at(2), "Feria", at(50), 2), ("x", 2, at(2), at(20), "Feria", at(51), 1), ("x", 3, at(20), at(40), "Feria", None, 1),
        ("x", 4, at(40), None, "Feria", at(50), 2), ("y", 1, at(3), None, None, None, 1),
    ]


def test_versions_of_real_listings_equal_a_loop(spark):
    std = standardize_listings(spark.read.schema(schemas.LISTINGS).parquet(f"{data_dir()}/listings.parquet"))
    rows = {r.id: r for r in std.filter("link IS NOT NULL").collect()}
    expected, last = [], {}
    for r in sorted(rows.values(), key=lambda r: (r.scraped_at, r.id)):
        state = ((r.titulo or "\0").lower(), r.fecha_iso, r.ubicacion)
        old = last.get(r.link)
        if old and old[0] == state:
            old[1][7] += 1
            continue
        row = [r.link, old[1][1] + 1 if old else 1, r.scraped_at, None, r.titulo, r.fecha_iso, r.ubicacion, 1]
        if old:
            old[1][3] = r.scraped_at
        last[r.link] = (state, row)
        expected.append(row)
    assert canon(plans.event_history(spark, data_dir()).collect()) == canon(expected)


def test_notices_go_to_those_who_saw_the_old_date_and_only_once(spark, tmp_path):
    versions = history.event_history(_states(spark, [
        ("a", "moved", "Feria", 90, 0), ("b", "moved", "Feria", 95, 10), ("c", "same", "Cata", 90, 0), ("d", "back", "Gala", 90, 0),
        ("e", "back", "Gala", 91, 5), ("f", "back", "Gala", 90, 9), ("g", "past", "Show", 9, 0), ("h", "past", "Show", 8, 10),
    ]))
    seen = [("1", "moved", 3), ("1", "moved", 4), ("2", "moved", 4), ("2", "moved", 11), ("3", "back", 6), ("4", "back", 4), ("5", "past", 4), ("6", "same", 4), ("7", "moved", -1), ("8", "none", 4)]
    shown = spark.createDataFrame([(c, link, START + d * DAY) for c, link, d in seen], "chat_id string, link string, ts timestamp")
    notices = history.reschedule_notices(versions, shown, START + 20 * DAY)
    at = lambda n: START + n * DAY
    assert canon(notices.collect()) == canon([("1", "moved", "Feria", at(4), at(90), at(95)), ("3", "back", "Gala", at(6), at(91), at(90))])
    for _ in range(2):
        plans.send_notices(notices, START, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/outbox").count() == 2


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(n, "run", "s", kind, url, status, body, START + n * DAY) for n, (kind, url, status, body) in enumerate(rows)], schemas.PAYLOADS)


FEED = "<rss><channel><item><title>Feria</title></item></channel></rss>"


def test_one_link_of_each_grade(spark):
    output = "[Feria](http://a) [ feria ](http://a) [Otra](http://a) [Vieja](http://b) [Nada](http://c) [Sin fecha](http://d) [x] (http://a) [a\nb](http://a)"
    checked = spark.createDataFrame([(1, "c", START, True, output), (2, "c", START, False, output), (3, "c", START, True, "no links here at all")], "message_id long, chat_id string, ts timestamp, valido boolean, respuesta string")
    events = spark.createDataFrame([("http://a", "FERIA", START), ("http://b", "Vieja", START - DAY), ("http://d", "Sin fecha", None)], "link string, titulo string, fecha_iso timestamp")
    found = {(r.titulo, r.link[-1]): r.estado for r in reply_links.reply_link_audit(checked, events).collect()}
    assert found == {("Feria", "a"): "vigente", (" feria ", "a"): "vigente", ("Otra", "a"): "titulo_distinto", ("Vieja", "b"): "pasado", ("Nada", "c"): "inventado", ("Sin fecha", "d"): "vigente"}


def test_link_audit_matches_sql(spark, duck):
    assert_same(chat_plans.reply_link_audit(spark, data_dir()), duck, reply_links.REPLY_LINK_AUDIT_SQL)


def test_impact_matches_sql_for_short_and_long_incidents(spark, duck):
    rng = random.Random(6)
    begin = dt.datetime(2024, 1, 20)
    spans = [(f"k{n}", begin + dt.timedelta(seconds=rng.randrange(30 * 86_400)), rng.choice((0, 1800, 3600, 90_000, 900_000))) for n in range(60)]
    spans += [("exact", begin, 3600), ("day", begin, 23 * 3600), ("same", begin, 3600), ("never", dt.datetime(2020, 1, 1), 0)]
    incidents = spark.createDataFrame([(k, a, a + dt.timedelta(seconds=s)) for k, a, s in spans], "clave string, inicio timestamp, fin timestamp")
    duck.execute("CREATE OR REPLACE TEMP TABLE incidents (clave VARCHAR, inicio TIMESTAMPTZ, fin TIMESTAMPTZ)")
    duck.executemany("INSERT INTO incidents VALUES (?, ?, ?)", [(k, f"{a}+00", f"{a + dt.timedelta(seconds=s)}+00") for k, a, s in spans])
    log = spark.read.schema(schemas.QUERIES_LOG).parquet(f"{data_dir()}/queries_log.parquet")
    assert_same(impact.incident_impact(incidents, log), duck, impact.INCIDENT_IMPACT_SQL)


def test_impact_covers_every_incident(spark):
    found = alert_plans.incident_impact(spark, data_dir())
    assert canon(found.select("clave", "inicio", "fin").collect()) == canon(alert_plans.error_incidents(spark, data_dir()).select("clave", "inicio", "fin").collect())


def test_most_listings_get_the_catalogs_category(spark):
    found = plans.categorize_listings(spark, data_dir())
    known = spark.read.parquet(f"{data_dir()}/eventos.parquet").select("link", F.col("categoria").alias("true")).filter(F.col("true").isin(schemas.CATEGORIAS))
    std = plans.standardize_listings(spark, data_dir()).select("id", "link").distinct()
    judged = found.join(std, "id").join(known, "link").select((F.col("categoria") == F.col("true")).cast("int").alias("right")).collect()
    assert len(judged) >= 200 and sum(r.right for r in judged) >= 0.85 * len(judged)


def test_equal_texts_get_equal_categories(spark):
    events = spark.createDataFrame([("shows", "Recital de rock", None), ("deportes", "Torneo de fútbol", "gran torneo")] * 5, "categoria string, titulo string, descripcion string")
    rows = [("a", "RECITAL", None), ("b", "recital", None), ("c", "futbol", ""), ("d", "!", None), ("e", None, "x"), ("a", "RECITAL", None)]
    std = spark.createDataFrame([(i, None, t, d) for i, t, d in rows], "id string, categoria string, titulo string, descripcion string")
    found = {r.id: (r.categoria, r.confianza) for r in categories.categorize_listings(std, events).collect()}
    assert set(found) == set("abcd") and found["a"] == found["b"] and found["a"][0] == "shows" and found["c"][0] == "deportes"
    assert all(0 <= score <= 1 for _, score in found.values())


def test_unified_events_equal_a_loop_over_groups(spark):
    group = {r.link: r.grupo for r in plans.cross_source_event_links(spark, data_dir()).collect()}
    members = {}
    for r in plans.dedup_listings(spark, data_dir()).collect():
        members.setdefault(group[r.link], []).append(r)
    expected = []
    for name, rows in members.items():
        rows.sort(key=lambda r: (r.scraped_at, r.id), reverse=True)
        first = [next((r[c] for r in rows if r[c] is not None), None) for c in ("titulo", "fecha_iso", "categoria", "ubicacion", "descripcion")]
        expected.append((name, *first, sorted(r.link for r in rows), sorted({r.fuente for r in rows})))
    found = plans.unified_events(spark, data_dir()).collect()
    assert canon(found) == canon(expected) and any(len(r.links) > 1 for r in found)


def test_a_rerun_repeats_no_warning(spark, tmp_path):
    for _ in range(2):
        found = plans.low_yield_sources(spark, data_dir(), str(tmp_path)).count()
        assert spark.read.parquet(f"{tmp_path}/errors_log").count() == found
