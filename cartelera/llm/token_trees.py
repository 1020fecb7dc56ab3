"""Token counts that follow edits without encoding whole texts again.

A text is cut after white space into leaves of some hundred characters. Two segment trees over the leaves
hold sums of characters and of tokens; the roots are the text's totals. An edit finds its leaves by
descending the character sums. Only those leaves are encoded again, with the next one where the edit
joined their words, and the sums above them are updated.

A tree is stored as an array: node 1 is the root, and node ``i`` has the children ``2i`` and ``2i + 1``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartelera.llm.texts import text_slices
from cartelera.llm.tokens import shared_encoder

LEAF = re.compile(r"(?s).{256}[^\x20\x09-\x0D]*[\x20\x09-\x0D]*|.+")
_SPACE_END = re.compile(r"[\x20\x09-\x0D]\Z")


def tree_of(leaves: list[int]) -> list[int]:
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def set_leaf(sums: list[int], leaf: int, value: int) -> None:
    node = leaf + len(sums) // 2
    change = value - sums[node]
    while node:
        sums[node] += change
        node //= 2


def leaf_at(sums: list[int], place: int) -> tuple[int, int]:
    """The leaf that holds character ``place``, and the leaf's first character."""
    node, before, width = 1, 0, len(sums) // 2
    while node < width:
        node *= 2
        if place >= before + sums[node] and sums[node + 1]:
            before += sums[node]
            node += 1
    return node - width, before


def edit_text(text: str, chars: list[int], edits: list[tuple[int, int, str]]) -> tuple[str, list[tuple[int, str]]]:
    """Apply edits and update ``chars``; returns the new text and the leaves to encode again.

    Edits ``(start, end, new text)`` refer to the old text and are taken from its end to its start; places
    beyond the text's ends are moved to them, and an edit that reaches into a later one ends there.
    """
    touched: dict[int, None] = {}
    limit = len(text)
    for start, end, new in sorted(edits, key=lambda e: (e[0], e[1]), reverse=True):
        start = min(max(start, 0), limit)
        end = min(max(end, start), limit)
        limit = start
        text = text[:start] + new + text[end:]
        first, begin = leaf_at(chars, start)
        last, last_begin = leaf_at(chars, max(end - 1, start))
        size = last_begin + chars[last + len(chars) // 2] - begin + len(new) - (end - start)
        while last + 1 < len(chars) // 2 and not _SPACE_END.search(text, max(begin + size - 1, 0), begin + size):
            last += 1
            size += chars[last + len(chars) // 2]
        for leaf in range(first + 1, last + 1):
            set_leaf(chars, leaf, 0)
            touched[leaf] = None
        set_leaf(chars, first, size)
        touched[first] = None
    parts, width = [], len(chars) // 2
    for leaf in touched:
        begin, node = 0, leaf + width
        while node > 1:
            begin += chars[node - 1] if node % 2 else 0
            node //= 2
        parts.append((leaf, text[begin : begin + chars[leaf + width]]))
    return text, parts


def _lists(values: list[list[int]]) -> pa.Array:
    return pa.array(values, pa.list_(pa.int32()))


def with_token_trees(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and the trees ``char_sums`` and ``token_sums``; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at):
            leaves = [LEAF.findall(t or "") for t in batch.column(at).to_pylist()]
            counts = shared_encoder(vocabulary).count(pa.array([leaf for own in leaves for leaf in own], pa.string())).tolist()
            ends = np.cumsum([len(own) for own in leaves]).tolist()
            chars = [tree_of([len(leaf) for leaf in own]) for own in leaves]
            tokens = [tree_of(counts[end - len(own) : end]) for own, end in zip(leaves, ends)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t[1] for t in tokens], pa.int64()), _lists(chars), _lists(tokens)], names
            )

    at = docs.columns.index(text)
    names = [*docs.columns, "n_tokens", "char_sums", "token_sums"]
    return docs.mapInArrow(run, _schema(docs, "n_tokens long, char_sums array<int>, token_sums array<int>"))


def with_edits_applied(trees: DataFrame, vocabulary: str, edits: str = "edits", text: str = "text") -> DataFrame:
    """Apply each row's ``edits`` to its text, trees and ``n_tokens``, and add ``encoded_chars``.

    ``edits`` is an array of ``(start, end, insert)`` in code points of the row's text; null means none, and
    a null ``insert`` is empty. ``encoded_chars`` counts the characters that had to be encoded again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, columns.index(text)):
            rows = batch.select([text, edits, "char_sums", "token_sums"]).to_pydict()
            texts, parts = [], []
            for body, changes, chars in zip(rows[text], rows[edits], rows["char_sums"]):
                changes = [(e["start"], e["end"], e["insert"] or "") for e in changes or []]
                new, again = edit_text(body or "", chars, changes) if changes else (body, [])
                texts.append(new)
                parts.append(again)
            counts = iter(shared_encoder(vocabulary).count(pa.array([p for own in parts for _, p in own], pa.string())).tolist())
            for own, tokens in zip(parts, rows["token_sums"]):
                for leaf, _ in own:
                    set_leaf(tokens, leaf, next(counts))
            new = {
                text: pa.array(texts, pa.string()), "char_sums": _lists(rows["char_sums"]), "token_sums": _lists(rows["token_sums"]),
                "n_tokens": pa.array([t[1] for t in rows["token_sums"]], pa.int64()),
            }
            encoded = pa.array([sum(len(p) for _, p in own) for own in parts], pa.int64())
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in columns] + [encoded], [*columns, "encoded_chars"])

    columns = trees.columns
    return trees.mapInArrow(run, _schema(trees, "encoded_chars long"))


def _schema(df: DataFrame, more: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema) + ", " + more
