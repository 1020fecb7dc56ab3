"""Near-duplicate texts by SimHash: fingerprints that differ in at most three bits are linked.

Equal fingerprints are first reduced to one node. A fingerprint is cut into four 16-bit segments. Three
differing bits leave at least one segment equal whose next segment differs in one bit at most, so linked
fingerprints always share a key made of an equal segment and a codeword index near its neighbour (see
:mod:`cartelera.llm.golay`). One side of the join brings all nearby indices, the other its own index.
Candidates are verified inside the join by counting differing bits, and only real links leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartelera.llm.fingerprints import with_fingerprint
from cartelera.llm.golay import key_table
from cartelera.operators.graph import star_components
from cartelera.sources.tables import staged

#: The keys guarantee every link up to this distance.
MAX_DISTANCE = 3
SEGMENTS, SEGMENT_BITS, INDEX_BITS = 4, 16, 12


_segment_table = cache(partial(key_table, SEGMENT_BITS))


def segment_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, by segment and nearby index; its own index comes first, -1 is no key."""
    words = fingerprints.astype(np.int64).view(np.uint64)[:, None] >> np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
    words = (words & np.uint64(0xFFFF)).astype(np.int64)
    near = _segment_table()[np.roll(words, -1, axis=1)]
    exact = (np.arange(SEGMENTS) << SEGMENT_BITS | words)[:, :, None]
    return np.where(near < 0, -1, exact << INDEX_BITS | near)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = segment_keys(batch.column("fp").to_numpy())
        near = keys.reshape(len(keys), SEGMENTS * keys.shape[2])
        ends = np.append(0, np.cumsum((near >= 0).sum(axis=1)))
        own = pa.FixedSizeListArray.from_arrays(pa.array(keys[:, :, 0].ravel()), SEGMENTS).cast(pa.list_(pa.int64()))
        near = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(near[near >= 0]))
        yield pa.RecordBatch.from_arrays([*batch.columns, own, near], [*batch.schema.names, "own", "near"])


def fingerprint_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(a, b)``: nodes ``(node, fp)`` whose fingerprints differ in 1 to ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    keyed = nodes.select("node", "fp")
    schema = T.StructType([*keyed.schema.fields, *(T.StructField(c, T.ArrayType(T.LongType())) for c in ("own", "near"))])
    keyed = staged(keyed.mapInArrow(_with_keys, schema), "fingerprint-keys")
    own = keyed.select(F.col("node").alias("a"), F.col("fp").alias("fp_a"), F.explode("own").alias("key"))
    near = keyed.select(F.col("node").alias("b"), F.col("fp").alias("fp_b"), F.explode("near").alias("key"))
    differing = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b")))
    return own.join(near, (own["key"] == near["key"]) & (own["fp_a"] < near["fp_b"]) & (differing <= max_distance)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(key, fingerprint, component_id)``: one row per row of ``docs``.

    ``component_id`` is the smallest key reachable over links, a text's own key if nothing links to it.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Repeated rows keep one
    row each. Rows with a null key get a component of texts like theirs if there is one, else null.
    Other columns are ignored; an empty table gives an empty result.
    """
    prints = staged(with_fingerprint(docs, key, text, width), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("key").alias("node"))
    known = nodes.filter("node IS NOT NULL")
    groups = star_components(fingerprint_links(known, max_distance))
    nodes = nodes.join(groups, "node", "left").select("fp", F.coalesce("grupo", "node").alias("component_id"))
    return prints.join(nodes, "fp").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
