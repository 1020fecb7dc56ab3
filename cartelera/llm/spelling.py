"""Spelling variants: words one edit apart, each led to the common form it most likely stands for.

Near words are found by pivotal grams. All bigrams have one order, rarest first, and a word's prefix holds
its three rarest. Dynamic programming picks two disjoint bigrams of the prefix as pivots. One edit leaves a
pivot whole, and the word of a near pair whose prefix ends earlier in the order has a pivot in the other's
prefix. An edit right of the first pivot also leaves everything up to that pivot in place, and any other edit
leaves everything from the second pivot on. So the pivots with those parts of the word are the keys that
are looked up among the prefixes of all words, for each length that one edit can give. Every candidate is
verified by its edit distance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartelera.llm.texts import text_slices
from cartelera.sources.tables import staged

#: Latin letters; ASCII ones are lower-cased before.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Bigrams of a prefix: one edit touches two at most.
PREFIX = 3
SHORTEST = 4
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 200_000


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 1) -> DataFrame:
    """``(word, n)``: words of ``least_length`` or more letters and their occurrences in all texts."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in text_slices(batches, 0):
            bodies = batch.column(0).cast(pa.binary()).drop_null().to_pylist()
            counts.update(w for w in WORD.findall(b"\n".join(bodies).lower().decode()) if len(w) >= least_length)
            if len(counts) > HELD_WORDS:
                yield batch_of(counts)
                counts.clear()
        yield batch_of(counts)

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """Occurrences of each bigram in the distinct words; their number is bounded by the alphabet squared."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.filter(F.length("word") > 1).select(F.explode(F.transform(places, lambda i: F.substring(F.col("word"), i, F.lit(2)))).alias("gram"))
    return {r.gram: r.n for r in grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).collect()}


class PivotKeys:
    """Keys under which a word is found and looked up, by the bigram counts of all words."""

    def __init__(self, counts: dict[str, int]):
        self.order = {gram: at for at, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}
        total = sum(counts.values())
        self.share = {gram: math.log(n / total) for gram, n in counts.items()}

    def prefix(self, grams: list[str]) -> list[int]:
        """Places of the rarest bigrams; all that tie with the last one are in."""
        ranks = [self.order[g] for g in grams]
        last = sorted(ranks)[:PREFIX][-1]
        return [at for at, rank in enumerate(ranks) if rank <= last]

    def pivots(self, grams: list[str], prefix: list[int]) -> tuple[int, int]:
        """The disjoint places of a prefix whose keys the fewest words are likely to share.

        ``upto[i]`` estimates the log share of words that agree up to the end of bigram ``i``, ``onward[i]`` of
        those that agree from its start. The best first pivot up to each place is carried along the word.
        """
        n = len(grams)
        upto, onward = [0.0] * n, [0.0] * (n + 2)
        for i, gram in enumerate(grams):
            upto[i] = self.share[gram] + (upto[i - 2] if i > 1 else 0)
            onward[n - 1 - i] = self.share[grams[n - 1 - i]] + onward[n + 1 - i]
        best, first, at = (math.inf, 0, 0), (math.inf, 0), 0
        for second in prefix:
            while prefix[at] <= second - 2:
                first = min(first, (math.exp(upto[prefix[at]]), prefix[at]))
                at += 1
            best = min(best, (first[0] + math.exp(onward[second]), first[1], second))
        return best[1:]

    def keys(self, word: str) -> tuple[list[int], list[int]]:
        """``(keys under which the word is found, keys to look up)``."""
        size = len(word)
        grams = [word[i : i + 2] for i in range(size - 1)]
        prefix = self.prefix(grams)
        one, two = self.pivots(grams, prefix)
        own = [side for i in prefix for side in ("<" + word[: i + 2], ">" + word[i:])]
        near = ["<" + word[: one + 2], ">" + word[two:]]
        return [_key(side, size) for side in own], [_key(side, size + d) for side in near for d in (-1, 0, 1)]


def _key(side: str, size: int) -> int:
    return xxh64_intdigest(side, size) >> 1


def letters_mask(word: str) -> int:
    """A bit for each letter that occurs an odd number of times; one edit flips two at most."""
    mask = 0
    for letter in word:
        mask ^= 1 << ord(letter) % 63
    return mask


def near_words(words: DataFrame) -> DataFrame:
    """``(a, n_a, b, n_b)``, a < b: all pairs of ``(word, n)`` that one inserted, deleted or replaced letter tells apart.

    Words are distinct and have :data:`SHORTEST` letters at least, as two pivots need four.
    """
    keys = PivotKeys(gram_counts(words))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            own, near = zip(*map(keys.keys, found)) if found else ((), ())
            more = [pa.array(np.fromiter(map(letters_mask, found), np.int64, len(found))), *(pa.array(k, pa.list_(pa.int64())) for k in (own, near))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "mask", "own", "near"])

    keyed = words.select("word", "n").mapInArrow(add_keys, "word string, n long, mask long, own array<long>, near array<long>")
    keyed = staged(keyed, "spelling-keys")
    own = keyed.select(F.explode("own").alias("key"), F.col("word").alias("a"), F.col("n").alias("n_a"), F.col("mask").alias("mask_a"))
    near = keyed.select(F.explode("near").alias("key"), F.col("word").alias("b"), F.col("n").alias("n_b"), F.col("mask").alias("mask_b"))
    alike = F.bit_count(F.col("mask_a").bitwiseXOR(F.col("mask_b"))) <= 2
    pairs = own.join(near, (own["key"] == near["key"]) & alike & (F.levenshtein("a", "b", 1) == 1))
    first = F.col("a") < F.col("b")
    side = lambda name, here, there: F.when(first, F.col(here)).otherwise(F.col(there)).alias(name)
    return pairs.select(side("a", "a", "b"), side("n_a", "n_a", "n_b"), side("b", "b", "a"), side("n_b", "n_b", "n_a")).distinct()


def followed(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word that the links ``(word, form)`` lead to. Links must not run in circles."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        if roots.join(later, "root", "left_semi").isEmpty():
            return roots
        roots = staged(roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``least_length`` letters that occurs ``least_count`` times.

    ``form`` is the most frequent word one edit away, ties going to the smallest by code points, if it occurs at
    least ``times`` as often as the word, else null. ``root`` follows forms to the last and is the word itself without
    a form. Null and empty texts hold no words, and an empty table gives an empty result. Repeated rows count
    each time; other columns are ignored.
    """
    if times <= 1 or least_length < SHORTEST:
        raise ValueError(f"times must be over 1 and least_length {SHORTEST} or more")
    words = staged(word_counts(docs, text, least_length).filter(F.col("n") >= least_count), "spelling-words")
    pairs = staged(near_words(words), "spelling-pairs")
    ends = pairs.select("a", "b", "n_b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_a").alias("n_b")))
    best = ends.groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("rarity"), "b")).alias("best"))
    formed = F.col("n") * times <= -F.col("best.rarity")
    found = words.join(best, "word", "left").select(
        "word", F.when(formed, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, -F.col("best.rarity")).alias("form_n"),
    )
    found = staged(found, "spelling-forms")
    return found.join(followed(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
