"""Event-date parsing and local-time helpers as Spark column expressions.

The listed city keeps UTC-3 all year, so local wall-clock time is converted
with a fixed offset; the session zone is UTC. Wall-clock values are built
with ``try_make_timestamp`` (read in UTC) and shifted, so an impossible date
such as 30 de febrero gives NULL instead of an error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartelera.functions.text import fold, utrim

LOCAL_OFFSET_HOURS = -3

# Spanish month names, January to December, without accents ("setiembre" is
# an accepted spelling of September and is mapped separately).
MESES = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# English month abbreviations used by RSS (RFC 822) dates, January to December.
MONTHS_RFC822 = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Spanish weekday names without accents, Monday to Sunday.
DIAS_SEMANA = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]

_MES_RE = "|".join(MESES + ["setiembre"])
_DIA_RE = "|".join(DIAS_SEMANA)

ISO_RE = (
    r"^(\d{4})-(\d{2})-(\d{2})[t ](\d{2}):(\d{2})(?::(\d{2}(?:[.,]\d+)?))?"
    r"(z|[+-]\d{2}(?::?\d{2})?)?$"
)
RSS_RE = (
    r"^(?:[a-z]{3,9},?\s+)?(\d{1,2})\s+([a-z]{3})[a-z]*\s+(\d{4})\s+(\d{1,2}):(\d{2})(?::(\d{2}))?"
    r"(?:\s*(z|gmt|ut|utc|[+-]\d{4}))?$"
)
NUMERIC_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?:\s*,?\s*(\d{1,2}):(\d{2})(?:\s*hs)?)?$"
SPANISH_RE = (
    rf"^(?:(?:{_DIA_RE}),?\s+)?(\d{{1,2}})\s+de\s+({_MES_RE})(?:\s+(?:de|del)\s+(\d{{4}}))?"
    r"(?:\s*,?\s*(\d{1,2}):(\d{2})\s*hs)?$"
)


def local_to_utc(wall: Column) -> Column:
    """A local wall-clock timestamp (built in UTC) as the UTC instant."""
    return wall - F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def utc_to_local(ts: Column) -> Column:
    """The local wall-clock time of an instant, as a UTC-session timestamp."""
    return ts + F.expr(f"INTERVAL {LOCAL_OFFSET_HOURS} HOURS")


def local_date(ts: Column) -> Column:
    """Local calendar date of an instant."""
    return F.to_date(utc_to_local(ts))


def _days_in_month(month: Column) -> Column:
    """Days of a month in a leap year."""
    return F.when(month == 2, F.lit(29)).when(month.isin(4, 6, 9, 11), F.lit(30)).otherwise(F.lit(31))


def resolve_year(month: Column, day: Column, from_date: Column) -> Column:
    """Year of the first valid (month, day) on or after ``from_date``; 29 February waits for a leap year."""
    passed = month * 100 + day < F.month(from_date) * 100 + F.dayofmonth(from_date)
    first = F.year(from_date) + passed.cast("int")
    fourth = first + F.pmod(-first, F.lit(4))
    common_century = (fourth % 100 == 0) & (fourth % 400 != 0)
    leap = fourth + F.when(common_century, F.lit(4)).otherwise(F.lit(0))
    valid = month.between(1, 12) & (day >= 1) & (day <= _days_in_month(month))
    return F.when(valid, F.when((month == 2) & (day == 29), leap).otherwise(first))


# Anchored patterns of the accepted formats (input already trimmed, folded to
# lower case without accents, with white-space runs as one space), and their
# rewrite into 'year|month|day|hour|minute|second|offset'.
DATE_FORMATS = [
    (ISO_RE, "$1|$2|$3|$4|$5|$6|$7"),
    (RSS_RE, "$3|$2|$1|$4|$5|$6|$7"),
    (NUMERIC_RE, "$3|$2|$1|$4|$5||"),
    (SPANISH_RE, "$3|$2|$1|$4|$5||"),
]


def _offset_minutes(tz: Column) -> Column:
    """Minutes east of UTC for 'z', 'gmt', '+hh', '+hh:mm', '+hhmm'; NULL when absent."""
    sign = F.when(tz.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(tz, "[^0-9]", "")
    hh = F.substring(digits, 1, 2).cast("int")
    mm = F.when(F.length(digits) >= 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    return F.when(tz.isin("z", "gmt", "ut", "utc"), F.lit(0)).when(tz != "", sign * (hh * 60 + mm))


def with_event_date(df: DataFrame, text_col: str, out_col: str, now: dt.datetime | Column) -> DataFrame:
    """Add ``out_col``: the free-text date in ``text_col`` as a UTC instant, or NULL.

    Accepts ISO 8601 date-times (with offset: that instant; without: local),
    RSS dates ('Sat, 16 Mar 2024 21:00:00 -0300'), dd/mm/yyyy [HH:MM] and
    '[weekday] D de <mes> [de YYYY][, HH:MM hs]' in local time, ignoring case,
    accents and surrounding white space. A missing year resolves to the next
    occurrence on or after the local date of ``now``, one instant or a column of
    ``df``; a missing time is local midnight. Impossible dates and any other text give NULL.

    Each row runs one anchored rewrite (of the first format that matches)
    into a fixed field layout, then builds the instant with a single
    ``try_make_timestamp``; intermediate columns are staged so the optimizer
    computes them once.
    """
    s = F.regexp_replace(fold(utrim(F.col(text_col))), r"\s+", " ")
    staged = df.withColumn("_fecha_s", s)
    fs = F.col("_fecha_s")
    kind = None
    for i, (rx, _) in enumerate(DATE_FORMATS, start=1):
        kind = (F.when if kind is None else kind.when)(fs.rlike(rx), F.lit(i))
    staged = staged.withColumn("_fecha_k", kind)
    fields = None
    for i, (rx, template) in enumerate(DATE_FORMATS, start=1):
        rewrite = F.regexp_replace(fs, rx, template)
        fields = (F.when if fields is None else fields.when)(F.col("_fecha_k") == i, rewrite)
    staged = staged.withColumn("_fecha_p", F.split(fields, r"\|", -1))
    k, p = F.col("_fecha_k"), F.col("_fecha_p")

    def num(i: int) -> Column:
        return F.when(p[i] != "", p[i].cast("int"))

    month = (
        F.when(k == 2, F.array_position(F.array(*[F.lit(m) for m in MONTHS_RFC822]), p[1]).cast("int"))
        .when((k == 4) & (p[1] == "setiembre"), F.lit(9))
        .when(k == 4, F.array_position(F.array(*[F.lit(m) for m in MESES]), p[1]).cast("int"))
        .otherwise(num(1))
    )
    staged = staged.withColumn("_fecha_m", month).withColumn("_fecha_d", num(2))
    m, d = F.col("_fecha_m"), F.col("_fecha_d")
    year = F.coalesce(num(0), F.when(k == 4, resolve_year(m, d, local_date(F.lit(now)))))
    zero = F.lit(0)
    wall = F.call_function(
        "try_make_timestamp", year, m, d, F.coalesce(num(3), zero), F.coalesce(num(4), zero),
        F.coalesce(F.when(p[5] != "", F.substring(F.translate(p[5], ",", "."), 1, 9).cast("decimal(16,6)")), zero),
    )
    offset = F.coalesce(_offset_minutes(p[6]), F.lit(LOCAL_OFFSET_HOURS * 60))
    instant = wall - F.make_dt_interval(zero, zero, offset, zero)
    return staged.withColumn(out_col, instant).drop(
        "_fecha_s", "_fecha_k", "_fecha_p", "_fecha_m", "_fecha_d"
    )
