"""Toxicity scores of whole texts, by boosted trees over dense features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.llm.boosting import BoostedTrees
from cartelera.llm.texts import text_slices
from cartelera.llm.toxicity_features import features, learn_lexicon
from cartelera.llm.training_rows import sampled_rows
from cartelera.sources.tables import staged


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float]
    trees: BoostedTrees | None
    base_rate: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        if self.trees is None:
            return np.full(len(texts), self.base_rate)
        return self.trees.predict(features(texts, self.lexicon))


def learn_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 10_000) -> ToxicityModel:
    """Fit on about ``rows`` labelled texts, 1 being toxic; a quarter of them calibrates.

    Labels keep their shares, so scores are probabilities for texts like these. Without both labels every
    text scores the known label, or 0 if there is none. A label may rest on one place of a long text, so
    words and features are taken from whole texts inside tasks, and only features are collected.
    """
    chosen = sampled_rows(labelled, label, rows, False, key, text)
    if chosen is None:
        return ToxicityModel({}, None, 0.0)
    chosen = chosen.filter(F.length(text) > 0)
    sample = staged(chosen.select(F.col(text).alias("text"), F.col(label).cast("double").alias("toxic"), F.xxhash64(key, text).alias("order")), "toxicity-sample")
    known = sorted((r.order, r.toxic) for r in sample.select("order", "toxic").collect())
    toxic = np.array([t for _, t in known])
    if len(set(toxic)) < 2:
        return ToxicityModel({}, None, float(toxic.max(initial=0)))
    calibrating = known[3 * len(known) // 4][0]
    n_toxic, n_fitted = sum(t for o, t in known if o < calibrating), sum(o < calibrating for o, _ in known)
    lexicon = learn_lexicon(sample.filter(F.col("order") < calibrating), n_toxic, n_fitted - n_toxic)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            seen = pa.array(features(batch.column(0), lexicon).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(2), batch.column(1), seen], ["order", "toxic", "seen"])

    found = sorted(sample.mapInArrow(run, "order long, toxic double, seen array<double>").collect())
    seen, toxic, fitted = np.array([r.seen for r in found]), np.array([r.toxic for r in found]), np.array([r.order < calibrating for r in found])
    trees = BoostedTrees().fit(seen[fitted], toxic[fitted]).calibrate(seen[~fitted], toxic[~fitted])
    return ToxicityModel(lexicon, trees, float(toxic.mean()))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` for every row of ``docs``; null and empty texts get the score of a text without words.

    Repeated rows and null keys keep their rows; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            scores = pa.array(model.predict(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
