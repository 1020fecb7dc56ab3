"""Importance resampling against a plain version of its definition."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from cartelera.llm.importance import resampled_documents


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def _expected(rows, target, percent, least_words):
    found = [(key, *_features(text)) for key, text in rows]
    corpus, aimed = (Counter(b for f in fs for b in f) for fs in ([f for _, f, _ in found], [_features(t)[0] for t in target]))
    s, t = sum(corpus.values()), sum(aimed.values())
    gain = {b: math.floor(1000 * math.log((aimed[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in corpus}
    scored = []
    for key, features, words in found:
        drawn = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features)
        scored.append((key, words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    long = sorted((r for r in scored if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(long[: percent * len(long) // 100], 1)}
    return sorted((*r, rank.get(r[0])) for r in scored)


def test_equals_a_plain_version(spark):
    rng = random.Random(4)
    words = ["Über", "naïve", "co-op", "x1", "THE", "end.", "日本", "\x00a", "tab\tbed", "İz"]
    texts = [" ".join(rng.choices(words, k=rng.choice((0, 1, 2, 25, 60)))) for _ in range(80)] + [None, "", "!!", "\n"]
    rows = list(enumerate(texts))
    target = ["the end. the end", "x1 X1 x1", None, ""]
    docs = spark.createDataFrame([(k, t, "clash", 7) for k, t in rows], "doc_id long, text string, rank string, n int").repartition(5)
    found = resampled_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows, target, 30, 20)


def test_long_text_repeated_rows_and_missing_keys(spark):
    long = "one two three four " * 200_000
    docs = spark.createDataFrame([(None, long), (3, "a b"), (3, "a b")], "doc_id long, text string")
    found = resampled_documents(docs, docs, percent=100, least_words=2).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3]
    assert max(r.n_features for r in found) == 3 * 800_000 - 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampled_documents(none, none).collect() == []
    one = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [tuple(r)[:3] for r in resampled_documents(one, none).collect()] == [(1, 3, 6)]
