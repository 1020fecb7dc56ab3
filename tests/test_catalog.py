"""Catalog ETL: dates, standardization, validation, dedup, upsert, purge, refresh."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from cartelera import schemas
from cartelera.functions.dates import with_event_date
from cartelera.operators import catalog as cat
from cartelera.operators import constraints, graph
from cartelera.plans import catalog as plans
from tests.conftest import assert_same, canon, data_dir

NOW = cat.DEFAULT_NOW


@pytest.mark.parametrize("name,sql", [
    ("eventos_futuros", cat.EVENTOS_FUTUROS_SQL),
    ("search_events", cat.SEARCH_EVENTS_SQL),
    ("catalog_by_source", cat.CATALOG_BY_SOURCE_SQL),
    ("catalog_purge", cat.CATALOG_PURGE_SQL),
    ("low_yield_sources", cat.LOW_YIELD_SOURCES_SQL),
])
def test_catalog_query_matches_sql(spark, duck, name, sql):
    assert_same(getattr(plans, name)(spark, data_dir()), duck, sql)


def test_constraints_match_sql(spark, duck):
    assert_same(plans.check_constraints(spark, data_dir()), duck, constraints.CHECK_CONSTRAINTS_SQL)


def test_date_formats(spark):
    now = dt.datetime(2024, 1, 15, 12)
    cases = {
        "Sábado 16 de Noviembre, 21:00 hs": dt.datetime(2024, 11, 17, 0, 0),
        "16 de marzo de 2024": dt.datetime(2024, 3, 16, 3, 0),
        "26/02/2024 19:00": dt.datetime(2024, 2, 26, 22, 0),
        "2024-02-22T19:00:00-03:00": dt.datetime(2024, 2, 22, 22, 0),
        "2024-02-22T19:00:00": dt.datetime(2024, 2, 22, 22, 0),
        "Wed, 21 Feb 2024 16:30:00 -0300": dt.datetime(2024, 2, 21, 19, 30),
        "  MARTES 30 DE ENERO ": dt.datetime(2024, 1, 30, 3, 0),
        "1 de enero": dt.datetime(2025, 1, 1, 3, 0),
        "30 de Febrero, 21:00 hs": None,
        "a confirmar": None,
        "Todos los sábados": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    got = {r.f: r.p for r in with_event_date(df, "f", "p", now).collect()}
    assert got == cases


def _listings(spark, rows):
    cols = [f.name for f in schemas.LISTINGS.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.LISTINGS)


def test_standardize_validate_and_reject(spark):
    t = NOW + dt.timedelta(days=1)
    rows = [
        {"id": "1", "run_id": "r", "titulo": "  Show ", "categoria": " SHOWS ", "link": "l", "fuente": "f",
         "scraped_at": NOW, "fecha_iso": t},
        {"id": "2", "run_id": "r", "titulo": " ", "categoria": "teatro", "link": "l2", "fuente": None,
         "scraped_at": NOW, "fecha_original": "1 de enero de 2024"},
        {"id": "3", "run_id": "r", "titulo": "x" * 300, "categoria": "Electrónica", "link": "l3", "fuente": "f",
         "scraped_at": NOW},
    ]
    std = cat.standardize_listings(_listings(spark, rows), NOW)
    got = {r.id: r for r in std.collect()}
    assert (got["1"].titulo, got["1"].categoria) == ("Show", "shows")
    assert got["2"].titulo is None and got["2"].categoria is None
    assert len(got["3"].titulo) == 200 and got["3"].categoria == "electronica"
    valid = {r.id for r in cat.validate_listings(std, NOW).collect()}
    rejects = {r.id: r.razones for r in cat.listing_rejects(std, NOW).collect()}
    assert valid == {"1", "3"}
    assert rejects == {"2": ["titulo_nulo", "categoria_invalida", "fuente_nula", "evento_pasado"]}


def _events(spark, rows):
    cols = [f.name for f in schemas.EVENTOS.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.EVENTOS)


def test_upsert_is_partial_and_idempotent(spark):
    old = dt.datetime(2024, 1, 1)
    catalog = _events(spark, [
        {"id": "a", "titulo": "Old", "categoria": "shows", "link": "k", "fuente": "f", "ubicacion": "Sala",
         "scraped_at": old, "fuente_tipo": "rss"},
        {"id": "b", "titulo": "Keep", "categoria": "cultura", "link": "z", "fuente": "f", "scraped_at": old},
    ])
    batch = _listings(spark, [
        {"id": "n1", "run_id": "r", "titulo": "New", "categoria": "deportes", "link": "k", "fuente": "g",
         "ubicacion": None, "scraped_at": NOW},
        {"id": "n2", "run_id": "r", "titulo": "Fresh", "categoria": "deportes", "link": "q", "fuente": "g",
         "scraped_at": NOW},
    ])
    out = {r.link: r for r in cat.upsert_catalog(catalog, batch, NOW).collect()}
    k = out["k"]
    assert (k.id, k.titulo, k.categoria, k.fuente, k.ubicacion, k.scraped_at, k.fuente_tipo) == (
        "a", "New", "shows", "f", None, NOW.replace(tzinfo=None), "rss")
    assert out["z"].scraped_at == old and out["q"].scraped_at == NOW.replace(tzinfo=None)
    again = {r.link: r.id for r in cat.upsert_catalog(catalog, batch, NOW).collect()}
    assert again == {link: r.id for link, r in out.items()}


def test_purge_boundaries(spark):
    ev = _events(spark, [
        {"id": "1", "link": "a", "fecha_iso": NOW - dt.timedelta(seconds=1)},
        {"id": "2", "link": "b", "fecha_iso": NOW},
        {"id": "3", "link": "c", "fecha_iso": None},
    ])
    assert sorted(r.id for r in cat.purge_past_events(ev, NOW).collect()) == ["2", "3"]
    assert [r.id for r in cat.eventos_futuros(ev, NOW).collect()] == ["2"]


def test_purge_job_counts(spark, tmp_path):
    ev = plans._t(spark, data_dir(), "eventos")
    res = plans.purge_catalog(ev, NOW, str(tmp_path))
    kept = spark.read.parquet(res.snapshot).count()
    assert kept + res.purged == ev.count()


def test_dedup_latest_scrape_then_greatest_id(spark):
    rows = [{"id": i, "run_id": "r", "link": "l", "scraped_at": NOW - dt.timedelta(hours=h)}
            for i, h in (("1", 1), ("3", 0), ("2", 0))]
    out = cat.dedup_listings(_listings(spark, rows)).collect()
    assert [r.id for r in out] == ["3"]


def test_low_yield_includes_silent_sources(spark):
    runs = spark.createDataFrame([("r1", NOW, NOW, "schedule")], schemas.ETL_RUNS)
    fuentes = spark.createDataFrame(
        [(f, "rss", "u", True, None, 5, NOW) for f in ("a", "b", "c")], schemas.FUENTES)
    rows = [{"id": f"{f}{i}", "run_id": "r1", "fuente": f, "scraped_at": NOW}
            for f, n in (("b", 4), ("c", 5)) for i in range(n)]
    got = sorted((r.fuente, r.cantidad) for r in cat.low_yield_sources(_listings(spark, rows), fuentes, runs).collect())
    assert got == [("a", 0), ("b", 4)]


def test_components_equal_union_find(spark):
    valid = plans.validate_listings(spark, data_dir())
    edges = cat.event_link_edges(valid).toPandas()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for key, grp in edges.groupby("key"):
        links = list(grp["link"])
        for other in links[1:]:
            a, b = find(links[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for link in edges["link"]:
        members.setdefault(find(link), []).append(link)
    expected = {}
    for root, ls in members.items():
        ls = sorted(set(ls))
        for link in ls:
            expected[link] = (ls[0], len(ls))
    got = {r.link: (r.grupo, r.tamano) for r in plans.cross_source_event_links(spark, data_dir()).collect()}
    assert got == expected


def test_refresh_summary_is_consistent(spark, tmp_path):
    r = plans._refresh(spark, data_dir(), NOW, str(tmp_path))
    final = spark.read.parquet(r.snapshot)
    assert final.count() == r.total_final
    assert final.select("link").distinct().count() == r.total_final
    base = plans._t(spark, data_dir(), "eventos").count()
    assert r.total_final == base + r.insertados - r.purgados
    assert final.filter(F.col("fecha_iso") < F.lit(NOW)).count() == 0


def test_undated_link_is_its_own_group(spark):
    rows = [
        {"link": "a", "titulo": "Gala", "fecha_iso": NOW}, {"link": "b", "titulo": "GALA!", "fecha_iso": NOW},
        {"link": "c", "titulo": "Gala", "fecha_iso": None},
    ]
    labels = graph.with_component_size(graph.connected_components(cat.event_link_edges(_listings(spark, rows)), "link", "key"), "link")
    assert canon(labels.collect()) == [("a", "a", 2), ("b", "a", 2), ("c", "c", 1)]


def test_refresh_keeps_padded_sources_and_quarantines_missing_ones(spark, tmp_path):
    later = "2024-06-01T20:00:00-03:00"
    rows = [
        {"id": f"{f}{i}", "run_id": "r", "fuente": f, "titulo": f"T{i}", "link": f"{f}/{i}", "categoria": "shows",
         "fecha_original": later, "ubicacion": "Sala", "scraped_at": NOW}
        for f in (" pad ", None) for i in range(6)
    ]
    runs = spark.createDataFrame([("r", NOW, NOW, "manual")], schemas.ETL_RUNS)
    found = plans.refresh_catalog(
        spark, _listings(spark, rows), spark.createDataFrame([], schemas.EVENTOS), spark.createDataFrame([], schemas.FUENTES), runs, NOW, str(tmp_path)
    )
    assert found.insertados == 6
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 6
