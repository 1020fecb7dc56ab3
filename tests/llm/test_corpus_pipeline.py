"""Corpus stages on documents with missing or repeated ids and without known languages."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from cartelera.llm.mixing import mixed_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in rows], SCHEMA)


def _texts(n):
    # Made-up words, for this test only.
    rng = random.Random(3)
    return [" ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(40)) for _ in range(n)]


def test_mix_repeats_rows_with_missing_and_repeated_ids_as_planned(spark, tmp_path):
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    texts = _texts(60)
    ids = [None] * 20 + [7] * 20 + list(range(100, 120))
    docs = _documents(spark, [(i, t, "aa", "ab"[n % 2]) for n, (i, t) in enumerate(zip(ids, texts))])
    found = Counter(r.text for r in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect())
    source = {t: "ab"[n % 2] for n, t in enumerate(texts)}
    target = {r.source: r.target for r in mixed_documents(docs).collect()}
    for name in "ab":
        assert abs(sum(40 * n for t, n in found.items() if source[t] == name) - target[name]) <= 20
    assert max(found.values()) <= 2
    assert all(found[t] for t in texts[:40:2])


def test_without_known_languages_only_letterless_texts_go(spark):
    docs = _documents(spark, [(1, "some words", None, "a"), (2, "12 34 !", None, "a"), (3, None, None, "a"), (None, "żółw", None, "a")])
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.text for r in found.collect()} == {"some words", "żółw"}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three, four = _texts(4)
    docs = _documents(spark, [
        (5, one, "aa", "a"), (5, two, "aa", "a"), (5, two, "aa", "a"), (None, three, "aa", "a"), (None, three, "aa", "b"),
        (None, four, "aa", "a"), (9, four, "aa", "a"), (8, four, "aa", "a"),
    ])
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter([(5, one), (5, two), (None, three), (8, four)])


def test_own_score_column_survives_the_language_stage(spark):
    rows = [(n, text, lang, 7.5, "mine") for n, (text, lang) in enumerate([("aba baab abba " * 9, "aa"), ("zyx xyz zzyx " * 9, "zz")] * 20)]
    docs = spark.createDataFrame(rows + [(99, "12 !", "aa", 7.5, "mine")], "doc_id long, text string, lang string, score double, lang_pred string")
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(tuple(r) for r in found.collect()) == rows


def test_secrets_are_masked_and_odd_texts_stay(spark):
    # Made-up secrets, for this test only.
    key = "AKIA" + "Q" * 16
    texts = ["plain", None, "", f"a {key} b token={'f' * 30}, é", f"{key}", f"x{key}\n{key}x"]
    found = corpus_pipeline.mask_secrets(spark, _documents(spark, [(n, t, "aa", "a") for n, t in enumerate(texts)]), "")
    assert [r.text for r in found.orderBy("doc_id").collect()] == ["plain", None, "", "a [secret] b [secret], é", "[secret]", "x[secret]\n[secret]x"]


def test_all_stages_run_from_documents_to_sequences(spark, tmp_path):
    spark.createDataFrame([(0, 1)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    texts = _texts(30)
    rows = [(n, t, "aa", "ab"[n % 2]) for n, t in enumerate([*texts, texts[0], None, ""])]
    _documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.select("doc_id").distinct().collect()} <= set(range(30))
    assert found.filter("size(ids) <> length").isEmpty() and found.count() > 0
