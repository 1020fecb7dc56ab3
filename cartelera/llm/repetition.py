"""Repetition rules over whole texts, from suffix arrays of their words.

Every text's suffixes (from each word to the text's end) are sorted; neighbours in that order share the
longest common prefixes, so a suffix's deepest longest-common-prefix interval gives the longest passage
that starts there and occurs again in the text. Passages of ``window`` words and more are maximal repeats;
their spans are merged, and a text is kept while the covered share and the longest repeat stay in bounds.

Texts of one slice are sorted together: the first sort key holds the text's number, so suffixes of
different texts never compare equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.llm.texts import code_points, encode_words, per_row, split_words, text_slices

SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a text worth training on, in words and percent."""

    min_words: int = 20
    window: int = 8
    max_repeated_percent: int = 30
    max_longest_repeat: int = 50


def sorted_suffixes(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix array by prefix doubling, and the ranks by the first 1, 2, 4, ... words.

    A rank is the place at which the suffix's group starts in sorted order; only suffixes in groups of
    two and more are sorted again with twice the words.
    """
    n = len(codes)
    rank = np.full(n + 1, -1, np.int64)
    key = rows.astype(np.int64) * (codes.max(initial=0) + 1) + codes
    order = np.argsort(key)
    place = np.arange(n)
    first = np.diff(key[order], prepend=-1) != 0
    rank[order] = np.maximum.accumulate(np.where(first, place, 0))
    levels = [rank.copy()]
    last = np.diff(np.append(rows, -1)) != 0
    end = np.append(n - 1 - np.maximum.accumulate(np.where(last[::-1], place, 0))[::-1] + 1, n)
    active, step = order[~(first & np.append(first[1:], True))], 1
    while len(active):
        ahead = active + step
        key = rank[active] * (n + 1) + np.where(ahead < end[active], rank[np.minimum(ahead, n)] + 1, 0)
        by = np.argsort(key)
        active, key = active[by], key[by]
        group = rank[active]
        start = np.flatnonzero(np.diff(group, prepend=-1))
        within = np.arange(len(active)) - np.repeat(start, np.diff(np.append(start, len(active))))
        first = np.diff(key, prepend=-1) != 0
        rank[active] = np.maximum.accumulate(np.where(first, group + within, 0))
        levels.append(rank.copy())
        active, step = active[~(first & np.append(first[1:], True))], 2 * step
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = place
    return suffixes, levels


def longest_repeats(codes: np.ndarray, rows: np.ndarray, least: int) -> np.ndarray:
    """For each word, the length of the longest passage from it that occurs again in its text.

    Lengths below ``least`` are given as 0.
    """
    found = np.zeros(len(codes), np.int64)
    suffixes, levels = sorted_suffixes(codes, rows)
    known = 1 << (min(least.bit_length(), len(levels)) - 1)
    ranks = levels[known.bit_length() - 1]
    pairs = np.flatnonzero(ranks[suffixes[:-1]] == ranks[suffixes[1:]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        common += np.where(ranks[np.minimum(a + common, len(codes))] == ranks[np.minimum(b + common, len(codes))], 1 << level, 0)
    common[common < least] = 0
    np.maximum.at(found, a, common)
    np.maximum.at(found, b, common)
    return found


def covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in the union of the spans that start at each word with these lengths."""
    ends = np.where(lengths > 0, np.arange(len(lengths)) + lengths, 0)
    return np.maximum.accumulate(ends) > np.arange(len(lengths))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, counted per text."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, rows = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    codes, _ = encode_words(lines.filter(real))
    rows = rows.filter(real).to_numpy().astype(np.int64)
    distinct = np.unique(rows * (codes.max(initial=0) + 1) + codes)
    return per_row(rows, len(texts)) - per_row(distinct // (codes.max(initial=0) + 1), len(texts))


def measure(texts: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of each text."""
    n = len(texts)
    words, rows = split_words(texts)
    codes, _ = encode_words(words)
    lengths = longest_repeats(codes, rows, window)
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, rows, lengths)
    return {
        "n_words": per_row(rows, n),
        "word_chars": per_row(rows, n, code_points(words)),
        "n_symbols": pc.fill_null(pc.count_substring_regex(texts, SYMBOLS), 0).to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": per_row(rows, n, covered(lengths)),
        "longest_repeat": longest,
    }


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """One row per row of ``docs`` with its counts and the verdict ``kept``.

    ``n_repeat_words`` counts the words inside repeats of ``window`` words or more, the first occurrence
    included; ``longest_repeat`` is the longest repeat in words. ``base_failed`` marks texts that are too
    short or repeat too much; ``kept`` also asks that no single repeat is too long. Null and empty texts
    have no words and fail. Repeated rows are judged one by one; other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            found = measure(batch.column(1), rules.window)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[c]) for c in counts)], [key, *counts])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in counts)
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    return (
        docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("longest_repeat") <= rules.max_longest_repeat))
    )
