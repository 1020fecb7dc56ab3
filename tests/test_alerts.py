"""The error workflow: flattening, redaction and the hourly throttle."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from cartelera import schemas
from cartelera.operators import alerts
from cartelera.plans import alerts as plans
from tests.conftest import assert_same, data_dir


def test_parse_matches_sql(spark, duck):
    assert_same(plans.parse_error_events(spark, data_dir()), duck, alerts.PARSE_ERROR_EVENTS_SQL)


def test_redact_matches_sql(spark, duck):
    assert_same(plans.redact_secrets(spark, data_dir()), duck, alerts.REDACT_SECRETS_SQL)


@pytest.mark.parametrize("name,sql", [
    ("throttle_alerts", alerts.THROTTLE_ALERTS_SQL),
    ("format_alert", alerts.FORMAT_ALERT_SQL),
    ("alert_outbox", alerts.ALERT_OUTBOX_SQL),
    ("error_incidents", alerts.ERROR_INCIDENTS_SQL),
])
def test_alert_query_matches_recursive_sql(spark, duck, name, sql):
    assert_same(getattr(plans, name)(spark, data_dir()), duck, sql)


def test_redaction_example(spark):
    # Made-up secrets for the test.
    df = spark.createDataFrame([("ApiKey=abc&monkey=1 TOKEN= x Bearer zz",)], "m string")
    got = df.select(alerts.redact(df.m).alias("r")).first().r
    assert got == "apikey=***&monkey=*** token=*** x Bearer zz"


def test_empty_names_fall_back(spark):
    raw = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), {"name": ""}, None)], schemas.ERROR_EVENTS
    )
    r = alerts.parse_error_events(raw).first()
    assert (r.workflow, r.nodo, r.execution_id, r.mensaje) == (
        "desconocido", "desconocido", "desconocido", "sin mensaje")


def _events(spark, rows):
    """Made-up error events for the test."""
    data = [(ts, {"name": wf}, {"id": eid, "error": {"message": "m", "node": {"name": node}}})
            for ts, wf, node, eid in rows]
    return spark.createDataFrame(data, schemas.ERROR_EVENTS)


def test_throttle_hour_rule(spark):
    t0 = dt.datetime(2024, 1, 1)
    secs = [0, 1800, 3599, 3600, 5400, 7200]
    raw = _events(spark, [(t0 + dt.timedelta(seconds=s), "w", "n", str(i)) for i, s in enumerate(secs)])
    out = alerts.throttle_alerts(alerts.redact_secrets(alerts.parse_error_events(raw)))
    got = sorted((r.ts, r.silenciado, r.minutos_restantes) for r in out.collect())
    assert [(s, m) for _, s, m in got] == [
        (False, None), (True, 30), (True, 0), (False, None), (True, 30), (False, None)]


def test_throttle_keys_collide_on_white_space(spark):
    t0 = dt.datetime(2024, 1, 1)
    raw = _events(spark, [(t0, "a b", "n", "1"), (t0 + dt.timedelta(seconds=1), "a_b", "n", "2")])
    out = alerts.throttle_alerts(alerts.redact_secrets(alerts.parse_error_events(raw))).collect()
    assert sorted(r.silenciado for r in out) == [False, True]


def _brute_force(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.sort_values(["clave", "ts", "execution_id", "mensaje_limpio"])
    out, last = [], {}
    for r in pdf.itertuples():
        prev = last.get(r.clave)
        if prev is None or (r.ts - prev) >= pd.Timedelta(hours=1):
            last[r.clave] = r.ts
            out.append((r.clave, r.ts, r.execution_id, r.mensaje_limpio, False, None))
        else:
            left = (pd.Timedelta(hours=1) - (r.ts - prev)).total_seconds() / 60
            out.append((r.clave, r.ts, r.execution_id, r.mensaje_limpio, True, int(left + 0.5)))
    return sorted(out, key=repr)


def test_throttle_equals_sequential_fold(spark):
    red = plans.redact_secrets(spark, data_dir())
    keyed = red.withColumn("clave", alerts.throttle_key(red.workflow, red.nodo)).toPandas()
    expected = _brute_force(keyed)
    got = plans.throttle_alerts(spark, data_dir()).toPandas()
    got_rows = sorted(
        ((r.clave, r.ts, r.execution_id, r.mensaje_limpio, r.silenciado,
          None if pd.isna(r.minutos_restantes) else int(r.minutos_restantes))
         for r in got.itertuples()), key=repr)
    assert got_rows == expected


def test_incidents_split_on_an_hour(spark):
    t0 = dt.datetime(2024, 1, 1)
    secs = [0, 1800, 5400, 9000]  # 0 and 1800 join; 1800 -> 5400 is exactly an hour
    raw = _events(spark, [(t0 + dt.timedelta(seconds=s), "w", "n", str(i)) for i, s in enumerate(secs)])
    thr = alerts.throttle_alerts(alerts.redact_secrets(alerts.parse_error_events(raw)))
    got = sorted((r.inicio, r.n_eventos, r.n_alertas) for r in alerts.error_incidents(thr).collect())
    assert [(n, a) for _, n, a in got] == [(2, 1), (1, 1), (1, 1)]


def test_exact_copies_share_a_segment_even_when_cached(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(minutes=m), "w", "n", "1") for m in (0, 0, 30, 90, 90)]
    red = alerts.redact_secrets(alerts.parse_error_events(_events(spark, rows))).persist()
    out = alerts.throttle_alerts(red).collect()
    assert sorted((r.ts, r.silenciado) for r in out) == [
        (t0, False), (t0, True), (t0 + dt.timedelta(minutes=30), True),
        (t0 + dt.timedelta(minutes=90), False), (t0 + dt.timedelta(minutes=90), True)]


def test_throttle_of_a_hot_key_equals_the_sequential_fold(spark):
    """Keys that hardly ever pause an hour, over some weeks; others that pause for days, months and years; times before 1970."""
    import random

    rnd = random.Random(7)
    t0 = dt.datetime(2024, 1, 1)
    secs, s = [], 0
    for _ in range(600):
        s += rnd.choice([1, 60, 600, 1800, 3599, 3600, 0])
        secs.append(s)
    rows = [(t0 + dt.timedelta(seconds=x), "w", "n", str(i % 50)) for i, x in enumerate(secs)]
    rows += [(t0 + dt.timedelta(seconds=x), "other", "n", "1") for x in secs[::7]]
    rows += [(t0 + dt.timedelta(seconds=3599 * i), "steady", "n", "1") for i in range(1500)]
    s = 0
    for _ in range(300):
        s += rnd.choice([1, 1800, 3600, 5000, 90_000, 3_000_000, 40_000_000])
        rows.append((dt.datetime(1969, 6, 1) + dt.timedelta(seconds=s), "rare", "n", "1"))
    red = alerts.redact_secrets(alerts.parse_error_events(_events(spark, rows)))
    keyed = red.withColumn("clave", alerts.throttle_key(red.workflow, red.nodo))
    got = alerts.throttle_from_keys(keyed).toPandas()
    expected = _brute_force(keyed.toPandas())
    got_rows = sorted(
        ((r.clave, r.ts, r.execution_id, r.mensaje_limpio, r.silenciado,
          None if pd.isna(r.minutos_restantes) else int(r.minutos_restantes))
         for r in got.itertuples()), key=repr)
    assert got_rows == expected


def test_throttle_when_joins_change_their_plan_at_run_time(spark):
    """Joins planned by sorting that turn out small leave rows where they were read; hours must stay whole all the same."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [(t0 + dt.timedelta(seconds=700 * i), f"w{i % 3}", "n", "1") for i in range(3000)]
    red = alerts.redact_secrets(alerts.parse_error_events(_events(spark, rows))).repartition(8)
    keyed = red.withColumn("clave", alerts.throttle_key(red.workflow, red.nodo))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = alerts.throttle_from_keys(keyed).toPandas()
    finally:
        for name in settings:
            spark.conf.unset(name)
    alerted = {(r.clave, r.ts) for r in got.itertuples() if not r.silenciado}
    assert len(got) == len(rows)
    assert alerted == {(clave, ts) for clave, ts, _, _, silenced, _ in _brute_force(keyed.toPandas()) if not silenced}
