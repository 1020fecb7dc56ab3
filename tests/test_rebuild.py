"""The catalog rebuilt at once equals one that is refreshed run by run. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from cartelera import schemas
from cartelera.operators import catalog as cat
from cartelera.operators.rebuild import rebuild_catalog
from cartelera.plans import catalog as plans
from cartelera.sources.tables import staged
from tests.conftest import canon, data_dir

UTC = dt.timezone.utc
COMPARED = [c for c in cat.EVENT_COLUMNS if c != "id"]


def _run_by_run(listings, runs):
    """A plain loop over the runs; only texts and dates are standardized by the library."""
    catalog = {}
    for run in sorted(runs.collect(), key=lambda r: (r.started_at, r.run_id)):
        now = run.started_at
        own = cat.standardize_listings(listings.filter(listings.run_id == run.run_id), now.replace(tzinfo=UTC)).collect()
        sizes = Counter(r.fuente for r in own)
        for r in sorted(own, key=lambda r: (r.scraped_at, r.id)):
            if sizes[r.fuente] >= 5 and r.titulo and r.categoria and r.link and r.fuente and not (r.fecha_iso and r.fecha_iso < now):
                old = catalog.get(r.link)
                new = r.asDict() | {"scraped_at": now}
                # Of one run's rows for a link, only the last counts.
                if old and old["_before"] is not None and old["_run"] == run.run_id:
                    old = old["_before"] or None
                kept = {c: old[c] for c in ("categoria", "fuente", "fuente_tipo")} if old else {}
                catalog[r.link] = new | kept | {"_run": run.run_id, "_before": old or {}}
        catalog = {k: v for k, v in catalog.items() if not (v["fecha_iso"] and v["fecha_iso"] < now)}
    return [tuple(v[c] for c in COMPARED) for v in catalog.values()]


def test_rebuild_equals_runs_one_after_another(spark):
    rng = random.Random(5)
    starts = [dt.datetime(2023, 11, 20, 3) + dt.timedelta(days=9 * n) for n in range(9)]
    runs = [(f"r{n}", at, None, "cron") for n, at in enumerate(starts)] + [("tie", starts[4], None, "cron"), ("idle", starts[-1] + dt.timedelta(days=1), None, "cron")]
    dates = ["28 de noviembre", "5 de enero, 21:00 hs", "29 de febrero", "sin fecha", None, "10/12/2023", "15/01/2024 20:00"]
    rows = []
    for n in range(500):
        run = rng.choice([*range(9), "tie", "unknown"])
        run_id = f"r{run}" if isinstance(run, int) else run
        fixed = starts[0] + dt.timedelta(days=rng.randrange(120)) if rng.random() < 0.4 else None
        rows.append((
            f"id{n:03d}", run_id, rng.choice(["Feria", "Gala", None]), rng.choice(dates), fixed, rng.choice(["shows", " Cultura", "teatro"]),
            rng.choice(["Sala", None]), rng.choice(["a", "b", "c", "d", "e", "f", "g", "h", None]), rng.choice(["x", "x", "x", "y", None]), None,
            starts[0] + dt.timedelta(hours=rng.randrange(9)), rng.choice(["rss", "html"])))
    listings = staged(spark.createDataFrame(rows + rows[:40], schemas.LISTINGS), "made-up-listings")
    run_rows = spark.createDataFrame(runs, schemas.ETL_RUNS)
    expected = _run_by_run(listings, run_rows)
    assert len(expected) > 3
    assert canon(rebuild_catalog(listings, run_rows).select(*COMPARED).collect()) == canon(expected)


def test_without_runs_or_listings_the_catalog_is_empty(spark):
    none, no_runs = spark.createDataFrame([], schemas.LISTINGS), spark.createDataFrame([], schemas.ETL_RUNS)
    assert rebuild_catalog(none, no_runs).count() == 0
    some = spark.createDataFrame([("r", dt.datetime(2024, 1, 1), None, "cron")], schemas.ETL_RUNS)
    assert rebuild_catalog(none, some).count() == 0


def test_rebuild_is_written_as_a_new_snapshot(spark, tmp_path):
    first = plans.catalog_rebuild(spark, data_dir(), str(tmp_path))
    again = plans.catalog_rebuild(spark, data_dir(), str(tmp_path))
    assert len(list(tmp_path.glob("snapshot-*"))) == 2
    assert first.columns == cat.EVENT_COLUMNS and first.count() == first.select("link").distinct().count() > 0
    assert canon(first.collect()) == canon(again.collect())
