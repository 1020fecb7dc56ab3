"""Bounded samples of labelled texts on which small models are fitted."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartelera.llm.ranking import uniform
from cartelera.llm.texts import text_slices

#: Windows that one sampled text gives, drawn from all over it.
WINDOWS_PER_TEXT = 16


def held_out(key: str) -> Column:
    """A quarter of all documents, by their key, whose labels no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def sampled_rows(docs: DataFrame, label: str, rows: int, even: bool, key: str = "doc_id", text: str = "text", seed: int = 5) -> DataFrame | None:
    """About ``rows`` rows of ``docs`` with a text and a label, chosen by a hash of their key; None if there is none.

    ``even`` takes as many of each label where there are enough; otherwise labels keep their shares.
    """
    known = docs.filter(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return None
    if even:
        shares = {name: min(1.0, rows / len(counts) / n) for name, n in sorted(counts.items())}
        share = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col(label))
    else:
        share = F.lit(min(1.0, rows / sum(counts.values())))
    return known.filter(uniform(seed, key) < share)


def sampled_windows(docs: DataFrame, label: str, rows: int, size: int, key: str = "doc_id", text: str = "text", seed: int = 5) -> list[tuple[bytes, object]]:
    """``(window, label)`` from about ``rows`` texts, as many of each label where there are enough, in a fixed order.

    Tasks cut whole texts into windows of ``size`` bytes and draw up to :data:`WINDOWS_PER_TEXT` of each, so
    ``rows`` bounds what reaches the driver. Null texts, null labels and empty texts give none.
    """
    chosen = sampled_rows(docs, label, rows, True, key, text, seed)
    if chosen is None:
        return []
    chosen = chosen.select(F.xxhash64(key, text).alias("order"), F.col(label).alias("label"), F.col(text).alias("text"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            owner, found = [], []
            for at, (order, body) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).cast(pa.binary()).to_pylist())):
                places = range(0, len(body), size)
                picked = sorted(random.Random(order).sample(places, min(len(places), WINDOWS_PER_TEXT)))
                owner += [at] * len(picked)
                found += [body[start : start + size] for start in picked]
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), pa.array(found, pa.binary())], ["order", "label", "part"])

    kind = chosen.schema["label"].dataType.simpleString()
    drawn = chosen.mapInArrow(draw, f"order long, label {kind}, part binary").collect()
    return [(bytes(r.part), r.label) for r in sorted(drawn, key=lambda r: (r.order, r.part, str(r.label)))]
