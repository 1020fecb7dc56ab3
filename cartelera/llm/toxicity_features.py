"""Dense features of abusive language, from the words of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.llm.texts import code_points, encode_words, per_row, split_words, text_slices

#: Common insults; more are learned from labelled texts.
INSULTS = ("idiot", "moron", "loser", "stupid", "scum", "trash", "pathetic", "worthless", "disgusting", "dumb", "clown", "fool")
SECOND_PERSON = (
    "you", "your", "yours", "you're", "youre", "u", "ur", "tu", "tú", "usted", "ti", "te", "toi", "vous", "ton", "du", "dich", "dir", "dein",
)
#: Characters written for letters in masked words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", r"\$": "s", "!": "i", r"\*": ""}
#: Letters of the word stems that the lexicon may hold.
STEMS = (4, 5, 6)
NEAR_WORDS = 5
FEATURES = ("hits_log", "hit_density", "weight_density", "near_you", "you_density", "capitals", "shouted", "exclamations", "punctuation", "obfuscated", "words_log")


def plain_words(words: pa.Array) -> pa.Array:
    """Lower-cased words without punctuation at their ends."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\pL\pN@$*]+|[^\pL\pN@$*]+$", "")


def unmasked(words: pa.Array) -> pa.Array:
    for disguise, letter in DISGUISES.items():
        words = pc.replace_substring_regex(words, disguise, letter)
    return words


def word_forms(plain: pa.Array) -> list[pa.Array]:
    """Each word itself, and its stems of :data:`STEMS` letters marked by ``*``; null where it is shorter."""
    size = pc.utf8_length(plain)
    stems = (pc.binary_join_element_wise(pc.utf8_slice_codeunits(plain, 0, n), "*", "") for n in STEMS)
    return [plain, *(pc.if_else(pc.greater(size, n), stem, None) for n, stem in zip(STEMS, stems))]


def form_counts(texts: pa.Array, toxic: np.ndarray) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
    """For words and each length of stems: its number, the forms, and how many toxic and other texts hold each."""
    words, rows = split_words(texts)
    codes, distinct = encode_words(words)
    for number, forms in enumerate(word_forms(plain_words(distinct))):
        form, names = encode_words(pc.fill_null(forms, ""))
        pairs = np.unique(rows.astype(np.int64) * (len(names) + 1) + form[codes])
        row, form = pairs // (len(names) + 1), pairs % (len(names) + 1)
        yield number, names, np.bincount(form, toxic[row], len(names)), np.bincount(form, 1 - toxic[row], len(names))


def learn_lexicon(labelled: DataFrame, n_toxic: float, n_other: float, least_texts: int = 8, least_odds: float = 10.0) -> dict[str, float]:
    """Words and stems that occur in far more toxic than other texts of ``(text, toxic)``, with their log odds.

    Stems catch insults that are inflected or joined to other words. :data:`INSULTS` are always included.
    Texts are counted whole, where they lie; only the words found are collected.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            for number, names, bad, good in form_counts(batch.column(0), batch.column(1).to_numpy()):
                columns = [pa.array(np.full(len(names), number, np.int32)), names, pa.array(bad, pa.float64()), pa.array(good, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["number", "form", "bad", "good"])

    counts = labelled.select("text", "toxic").mapInArrow(run, "number int, form string, bad double, good double")
    counts = counts.filter("form != ''").groupBy("number", "form").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (n_toxic + 1)) - F.log((F.col("good") + 0.5) / (n_other + 1))
    learned = counts.filter(F.col("bad") >= least_texts).select("number", "form", odds.alias("odds")).filter(F.col("odds") >= float(np.log(least_odds)))
    return dict.fromkeys(INSULTS, 1.0) | {r.form: r.odds for r in sorted(learned.collect())}


def features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """One row of :data:`FEATURES` per text; all 0 for texts without words."""
    n = len(texts)
    words, rows = split_words(texts)
    codes, distinct = encode_words(words)
    plain = plain_words(distinct)
    mixed = pc.match_substring_regex(plain, r"\pL[0-9@$*!]+\pL").to_numpy(zero_copy_only=False)
    spelled = pc.if_else(pa.array(mixed), unmasked(plain), plain)
    names, weights = pa.array(list(lexicon), pa.string()), np.append(np.array(list(lexicon.values())), 0.0)
    places = [pc.fill_null(pc.index_in(forms, names), -1).to_numpy(zero_copy_only=False) for forms in word_forms(spelled)]
    weight = np.max([weights[place] for place in places], axis=0)
    you = pc.is_in(plain, pa.array(SECOND_PERSON)).to_numpy(zero_copy_only=False)
    shouted = pc.match_substring_regex(distinct, r"^\P{L}*\p{Lu}{3,}\P{L}*$").to_numpy(zero_copy_only=False)

    hit, yours = (weight > 0)[codes], np.flatnonzero(you[codes])
    at = np.flatnonzero(hit)
    near = np.zeros(len(at), bool)
    if len(yours):
        after = np.searchsorted(yours, at)
        for other in (yours[np.minimum(after, len(yours) - 1)], yours[np.maximum(after - 1, 0)]):
            near |= (np.abs(other - at) <= NEAR_WORDS) & (rows[other] == rows[at])
    count = lambda pattern: pc.fill_null(pc.count_substring_regex(texts, pattern), 0).to_numpy(zero_copy_only=False)
    size, total = np.maximum(code_points(texts), 1), per_row(rows, n)
    share = lambda x: x / np.maximum(total, 1)
    hits = per_row(rows[at], n)
    found = np.stack([
        np.log1p(hits), share(hits), share(np.bincount(rows, weight[codes], n)), np.bincount(rows[at], near, n) / np.maximum(hits, 1),
        share(per_row(rows[yours], n)), count(r"\p{Lu}") / size, share(np.bincount(rows, shouted[codes], n)), count("!") / size,
        count(r"[[:punct:]]") / size, share(np.bincount(rows, mixed[codes], n)), np.log1p(total),
    ], axis=1)
    return np.where(total[:, None] > 0, found, 0.0)
