"""The Spark date parser equals a plain-Python reading of every listing date text."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cartelera.functions.dates import with_event_date
from cartelera.sources.tables import read_table
from tests.conftest import data_dir

NOW = dt.datetime(2024, 3, 30, 12)
LOCAL = dt.timedelta(hours=-3)
MONTHS_ES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto", "septiembre",
             "octubre", "noviembre", "diciembre"]
MONTHS_EN = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
DAYS_ES = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _wall(d, h=0, mi=0, s=0):
    try:
        return dt.datetime(d.year, d.month, d.day, h, mi, s)
    except (ValueError, AttributeError):
        return None


def _offset(tz):
    if not tz:
        return LOCAL
    if tz in ("z", "gmt", "ut", "utc"):
        return dt.timedelta(0)
    sign = -1 if tz[0] == "-" else 1
    digits = re.sub(r"\D", "", tz)
    return sign * dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))


def python_parse(text):
    if text is None:
        return None
    s = text.strip().lower().translate(str.maketrans("áéíóúü", "aeiouu"))
    s = re.sub(r"\s+", " ", s)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[t ](\d{2}):(\d{2})(?::(\d{2})(?:[.,]\d+)?)?"
                     r"(z|[+-]\d{2}(?::?\d{2})?)?", s)
    if m:
        w = _wall(_date(int(m[1]), int(m[2]), int(m[3])), int(m[4]), int(m[5]), int(m[6] or 0))
        return w and w - _offset(m[7])
    m = re.fullmatch(r"(?:[a-z]{3,9},? )?(\d{1,2}) ([a-z]{3})[a-z]* (\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?"
                     r"(?: ?(z|gmt|ut|utc|[+-]\d{4}))?", s)
    if m:
        if m[2] not in MONTHS_EN:
            return None
        w = _wall(_date(int(m[3]), MONTHS_EN.index(m[2]) + 1, int(m[1])), int(m[4]), int(m[5]), int(m[6] or 0))
        return w and w - _offset(m[7])
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})(?: ?,? ?(\d{1,2}):(\d{2})(?: ?hs)?)?", s)
    if m:
        w = _wall(_date(int(m[3]), int(m[2]), int(m[1])), int(m[4] or 0), int(m[5] or 0))
        return w and w - LOCAL
    days = "|".join(DAYS_ES)
    months = "|".join(MONTHS_ES + ["setiembre"])
    m = re.fullmatch(rf"(?:(?:{days}),? )?(\d{{1,2}}) de ({months})(?: (?:de|del) (\d{{4}}))?"
                     r"(?: ?,? ?(\d{1,2})[:.](\d{2}) ?(?:hs|h|horas)?\.?)?", s)
    if m:
        month = 9 if m[2] == "setiembre" else MONTHS_ES.index(m[2]) + 1
        day = int(m[1])
        if m[3]:
            d = _date(int(m[3]), month, day)
        else:
            today = (NOW + LOCAL).date()
            d = next((c for c in (_date(y, month, day) for y in range(today.year, today.year + 9))
                      if c is not None and c >= today), None)
        w = _wall(d, int(m[4] or 0), int(m[5] or 0))
        return w and w - LOCAL
    return None



@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_parser_equals_python_reading(spark, sf):
    texts = read_table(spark, data_dir(sf), "listings").select("fecha_original").distinct()
    got = {r.fecha_original: r.p for r in with_event_date(texts, "fecha_original", "p", NOW).collect()}
    expected = {t: python_parse(t) for t in got}
    assert got == expected
    assert sum(v is not None for v in got.values()) > 0.8 * len(got)
