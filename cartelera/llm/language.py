"""Language of whole texts, by a recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cartelera.llm.byte_network import WINDOW, ByteNetwork, pooled, windows
from cartelera.llm.texts import text_slices
from cartelera.llm.training_rows import sampled_windows

UNKNOWN = "und"
#: Bytes of text judged at once: cutting them into windows takes some twenty times as much memory.
JUDGED_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and mean probability of each text; ``und`` and 0 without a letter."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if self.network is None:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bodies = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
        share = pooled(self.network, bodies)
        best = share.argmax(axis=1)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, lettered)], np.where(lettered, share.max(axis=1), 0.0)


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", rows: int = 3200, hidden: int = 8) -> LanguageModel:
    """Fit a network on windows of about ``rows`` whole texts, evenly from all languages; no labelled text gives ``und`` only."""
    sample = sampled_windows(labelled, label, rows, WINDOW, key, text)
    languages = tuple(sorted({name for _, name in sample}))
    if not languages:
        return LanguageModel((), None)
    network = ByteNetwork(len(languages), hidden)
    body, owner, length = windows([part for part, _ in sample])
    labels = np.array([languages.index(name) for _, name in sample])[owner]
    network.fit(body, labels, (np.arange(WINDOW)[:, None] < length).astype(np.float32))
    return LanguageModel(languages, network)


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    Every byte of a text is labelled, and the mean probabilities decide. Null, empty and letterless texts
    are ``und`` with score 0. Only the text is looked at; repeated rows are judged alike.
    """
    docs = docs.select(*(c for c in docs.columns if c not in ("lang_pred", "score")))
    at, names = docs.columns.index(text), [*docs.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at, JUDGED_BYTES):
            found, scores = model.predict(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())], names)

    more = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *more]))
