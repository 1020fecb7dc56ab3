"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cartelera.llm.spelling import near_words, spelling_variants


def _edits(a, b):
    """Edit distance by the plain table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _some_words(alphabet, lengths, n, seed):
    rng = random.Random(seed)
    words = {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)}
    for word in sorted(words)[: n // 2]:
        at = rng.randrange(len(word) + 1)
        words.add(word[:at] + rng.choice(alphabet) + word[at:])
        words.add(word[:at] + rng.choice(alphabet) + word[at + 1 :])
    return sorted(w for w in words if len(w) >= 4)


@pytest.mark.parametrize("alphabet,lengths", [("ab", (4, 5, 6, 7)), ("abcdeé", (4, 5, 8)), ("aß", (9, 30))])
def test_near_words_equal_all_comparisons(spark, alphabet, lengths):
    words = _some_words(alphabet, lengths, 150, len(alphabet))
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long"))
    expected = sorted((a, i, b, j) for i, a in enumerate(words) for j, b in enumerate(words) if a < b and _edits(a, b) == 1)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_forms_lead_to_the_most_common_spelling(spark):
    counts = Counter({"necesario": 1000, "necesaria": 90, "necesari": 9, "nocesari": 2, "separate": 30, "seperate": 3, "separata": 3, "zzzzzzzz": 2, "onlyonce": 1, "short": 50})
    rows = [(" ".join([w] * n), "clash") for w, n in counts.items()] + [(None, "x"), ("", "x"), ("NECESARIA,9 É", "x")]
    found = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "text string, word string")).collect()}
    assert found == {
        "necesario": (None, "necesario", 1000, 2, None),
        "necesaria": ("necesario", "necesario", 91, 2, 1000),
        "necesari": ("necesario", "necesario", 9, 3, 1000),
        "nocesari": (None, "nocesari", 2, 1, None),
        "separate": (None, "separate", 30, 2, None),
        "seperate": ("separate", "separate", 3, 1, 30),
        "separata": ("separate", "separate", 3, 1, 30),
        "zzzzzzzz": (None, "zzzzzzzz", 2, 0, None),
    }


def test_chains_of_forms_end_at_the_last(spark):
    chain = [("abcdefgh"[:7] + "x" * k, 10 ** (4 - k)) for k in range(1, 4)]
    chain = [(w, n + 2) for w, n in chain if n] + [("abcdefg", 20_000)]
    rows = [((w + " ") * n,) for w, n in chain]
    found = {r.word: r.root for r in spelling_variants(spark.createDataFrame(rows, "text string"), times=2).collect()}
    assert set(found.values()) == {"abcdefg"}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "text string"), times=1)
