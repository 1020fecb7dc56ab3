"""Which error events raise an alert, when each alert silences its key for an hour.

Every decision depends on the key's last alert, which no window or aggregate expresses. A task that walks
all rows of a key would be exact, but one failing workflow step can hold a tenth of all errors. So time is
split. A key has at most one alert in a clock hour, and all that an hour needs to know of the past is the
last alert before it. That leaves few ways to enter an hour, and a small table says where each one leads.
The tables of neighbouring hours are joined to those of days, months and the key's whole history; then, on
the way back, every hour learns the last alert before it.

Only distinct times take part in this. A task holds one key's times of a day, or of the first hour of each
day or month that it joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.sources.tables import staged

HOUR = 3_600_000_000  # microseconds
#: How many hours make a day, and how many days a month: the blocks of time joined in one task.
BLOCKS_JOINED = (24, 30)
NEVER = -(2**62)
ANY_TIME = 2**63 - 1

# A row of a block's table: if the key may alert again by ``until`` (and not by the row before), its last
# alert in the block is at ``alert``, or NEVER if the block has none.
TABLE = "clave string, block long, until long, alert long"
#: The last alert before a block and the last one once it is over.
STATES = "clave string, block long, before long, after long"


def _runs(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    """Each run of sorted rows equal in ``clave`` and ``outer``, with its arrays of ``columns``; runs may span batches."""
    run, held = None, []
    for pdf in batches:
        clave, outer = pdf["clave"].to_numpy(), pdf["outer"].to_numpy()
        values = [pdf[c].to_numpy() for c in columns]
        starts = np.flatnonzero((clave[1:] != clave[:-1]) | (outer[1:] != outer[:-1])) + 1
        for a, z in pairwise([0, *starts, len(pdf)] if len(pdf) else []):
            if held and run != (clave[a], outer[a]):
                yield *run, *map(np.concatenate, zip(*held))
                held = []
            run = clave[a], outer[a]
            held.append([v[a:z] for v in values])
    if held:
        yield *run, *map(np.concatenate, zip(*held))


def _tables(block: np.ndarray, until: np.ndarray, alert: np.ndarray) -> Iterator[tuple]:
    """Each block's table, in order of time."""
    starts = np.flatnonzero(np.diff(block)) + 1
    return ((block[a], until[a:z], alert[a:z]) for a, z in pairwise([0, *starts, len(block)]))


def _last_after(last: np.ndarray, until: np.ndarray, alert: np.ndarray) -> np.ndarray:
    """The last alerts after a block that is entered with the last alerts ``last``."""
    row = np.searchsorted(until, last + HOUR)
    return np.where(row < len(until), np.maximum(last, alert[np.minimum(row, len(until) - 1)]), last)


def _joined(outer: int, block: np.ndarray, until: np.ndarray, alert: np.ndarray) -> tuple:
    """The table of the block ``outer`` from those of its parts; it is entered where its first part is."""
    (_, until, last), *later = _tables(block, until, alert)
    if until[-1] != ANY_TIME:
        until, last = np.append(until, ANY_TIME), np.append(last, NEVER)
    for _, *table in later:
        last = _last_after(last, *table)
    differs = np.append(last[1:] != last[:-1], True)
    return np.full(differs.sum(), outer), until[differs], last[differs]


def _walked(outer: int, block: np.ndarray, until: np.ndarray, alert: np.ndarray, before: np.ndarray) -> tuple:
    """The last alert before and after each part of the block ``outer``, entered with the last alert ``before``."""
    last, parts = [before[:1]], []
    for part, *table in _tables(block, until, alert):
        parts.append(part)
        last.append(_last_after(last[-1], *table))
    last = np.concatenate(last)
    return np.array(parts), last[:-1], last[1:]


def _per_block(rows: DataFrame, work: Callable, columns: list[str], schema: str) -> DataFrame:
    """``work`` on the rows of each ``clave`` and ``outer`` in order of time."""
    names = [field.split()[0] for field in schema.split(", ")]

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, size = [], 0
        for clave, outer, *values in _runs(batches, columns):
            result = work(outer, *values)
            done.append((np.full(len(result[0]), clave, dtype=object), *result))
            size += len(result[0])
            if size >= 10_000:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*done)))))
                done, size = [], 0
        if done:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*done)))))

    # Hashed here, since Spark drops a repartition by the very columns of a join before it, and may then split a block.
    return rows.repartition(F.xxhash64("clave", "outer")).sortWithinPartitions("clave", "outer", "block", "until").mapInPandas(over, schema)


def hourly_alerts(times: DataFrame) -> DataFrame:
    """For each ``clave`` and hour (``block``, counted from 1970) with errors: its last alert ``before`` and ``after`` that hour.

    ``times`` has ``clave`` and ``t``, the microseconds of its errors. The two are equal if the hour has no
    alert; else ``after`` is the time of its only one.
    """
    hours = times.filter("t IS NOT NULL").distinct().select(
        "clave", F.floor(F.col("t") / HOUR).alias("block"), F.col("t").alias("until"), F.col("t").alias("alert"))
    tables = [staged(hours, "error-hours")]
    for parts in BLOCKS_JOINED:
        inner = tables[-1].withColumn("outer", F.floor(F.col("block") / parts))
        tables.append(_per_block(inner, _joined, ["block", "until", "alert"], TABLE))
    whole = tables.pop().withColumn("outer", F.lit(0).cast("long")).withColumn("before", F.lit(NEVER))
    known = _per_block(whole, _walked, ["block", "until", "alert", "before"], STATES)
    for table, parts in zip(reversed(tables), reversed(BLOCKS_JOINED)):
        states = known.select("clave", F.col("block").alias("outer"), "before")
        entered = table.withColumn("outer", F.floor(F.col("block") / parts)).join(states, ["clave", "outer"])
        known = _per_block(entered, _walked, ["block", "until", "alert", "before"], STATES)
    return known
