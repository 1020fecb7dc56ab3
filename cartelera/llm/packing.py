"""Hierarchical packing of tokenized documents into training sequences of several context sizes.

A document's tokens are cut into full windows of the longest context, and the rest is routed to the
smallest context that holds it. Each context size is then packed, longest first: the largest waiting rests
open a window, and its gap is filled with rests of the shorter sizes, whole ones where they fit and a cut
one to close it. So all windows but the last of a pool are full. The tail of a pool closes with windows of
the smaller sizes, and only its very last one is padded. Sequences are dealt into step groups that hold
one context size and the same number of tokens each.

Packing runs inside the tasks that tokenize, over pools of bounded size in input order: nothing is
shuffled, and a lost task rebuilds its own sequences. Sequence ids carry the task's number.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartelera.llm.texts import text_slices
from cartelera.llm.tokens import shared_encoder

#: Sequence and step ids: the task's number above these bits, a count within the task below.
TASK_SHIFT = 36


@dataclass(frozen=True)
class PackingPlan:
    """Context sizes in tokens, ascending powers of two, and the tokens of one training step."""

    contexts: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 16_384
    end_id: int = 1


def pack_pool(sizes: np.ndarray, plan: PackingPlan = PackingPlan()) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows ``(context, pieces)`` for documents of these sizes; a piece is ``(document, start, length)``."""
    longest = plan.contexts[-1]
    windows, rests = [], []
    for doc, size in enumerate(sizes.tolist()):
        full = size - size % longest
        windows += [(longest, [(doc, start, longest)]) for start in range(0, full, longest)]
        if size > full:
            rests.append((size - full, doc, full))
    rests.sort()
    waiting = sum(r[0] for r in rests)
    for at in reversed(range(len(plan.contexts))):
        context, shorter = plan.contexts[at], plan.contexts[at - 1] if at else 0
        # A size keeps its own rests; what is left over at the end goes to the shorter sizes.
        while rests and (waiting >= context and rests[-1][0] > shorter or at == 0):
            pieces, gap = [], context
            while gap and rests:
                fits = bisect_right(rests, (gap, len(sizes), 0))
                length, doc, start = rests.pop(fits - 1 if fits else 0)
                if length > gap:
                    insort(rests, (length - gap, doc, start + gap))
                    length = gap
                pieces.append((doc, start, length))
                gap -= length
            waiting -= context - gap
            windows.append((context, pieces))
        if rests and rests[-1][0] > shorter:
            # Too few tokens are left to fill this size: cut the long rests for the next one.
            cut = [(length - k if k + shorter > length else shorter, doc, start + k) for length, doc, start in rests for k in range(0, length, shorter)]
            rests = sorted(cut)
    return windows


def packed_sequences(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", plan: PackingPlan = PackingPlan(), with_ids: bool = False) -> DataFrame:
    """One row per piece: its document, place in it, and place in its sequence.

    Each document is the ids of its whole text and ``end_id``; null and empty texts are that id alone.
    Every id lies in exactly one piece. ``context`` is the sequence's size, to which its last piece is
    padded if short; ``step_group`` names the training step. ``with_ids`` adds the piece's ids. Repeated
    rows are packed as separate documents, null keys are kept, and other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
    schema = f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in numbers) + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << TASK_SHIFT
        sequence = step = first
        open_steps: dict[int, tuple[int, int]] = {}
        for batch in text_slices(batches, 1):
            ids, sizes = shared_encoder(vocabulary).encode(batch.column(1))
            ends = np.cumsum(sizes)
            ids, sizes = np.insert(ids, ends, plan.end_id).astype("<u4"), sizes + 1
            begins = np.cumsum(sizes) - sizes
            rows = []
            for context, pieces in pack_pool(sizes, plan):
                group, left = open_steps.get(context, (0, 0))
                if not left:
                    group, left, step = step, plan.step_tokens // context, step + 1
                open_steps[context] = group, left - 1
                offset = 0
                for doc, start, length in pieces:
                    at = begins[doc] + start
                    rows.append((doc, start, length, crc32(ids[at : at + length]), sizes[doc], sequence, offset, context, group))
                    offset += length
                sequence += 1
            table = np.array(rows, np.int64).reshape(-1, 9)
            columns = [batch.column(0).take(pa.array(table[:, 0])), *(pa.array(c) for c in table.T[1:])]
            if with_ids:
                columns.append(pa.array([ids[begins[d] + s :][:n].astype(np.int32) for d, s, n in table[:, :3]], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, [key, *numbers] + ["ids"] * with_ids)

    return docs.select(key, text).mapInArrow(run, schema)
