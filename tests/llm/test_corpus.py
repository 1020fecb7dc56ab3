"""Near-duplicates, mixing, shards and models against brute force and held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from cartelera.llm import vector_links
from cartelera.llm.byte_network import ByteNetwork
from cartelera.llm.fingerprints import fingerprint
from cartelera.llm.language import learn_languages, with_languages
from cartelera.llm.mixing import mixed_documents, source_targets
from cartelera.llm.sharding import interleaved_shards
from cartelera.llm.simhash import near_duplicates, segment_keys
from cartelera.llm.toxicity import learn_toxicity, toxicity_scores


def components(nodes, linked):
    groups = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((groups[a], groups[b]))
        groups = {n: low if g == high else g for n, g in groups.items()}
    return groups


def test_fingerprints_within_three_bits_share_a_key():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**63, 20_000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a), dtype=np.uint64)
    own, near = segment_keys(a.view(np.int64))[:, :, 0], segment_keys(b.view(np.int64)).reshape(len(b), -1)
    assert (own[:, :, None] == near[:, None, :]).any(axis=(1, 2)).all()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefghijkl") * rng.randint(1, 3) for _ in range(300)) for _ in range(6)]
    texts = [None, "", "  ", "two words", "TWO words"]
    for text in base:
        for _ in range(8):
            words = text.split()
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, texts[5], 0)], "doc_id long, text string, fp int")
    prints = {i: fingerprint(t) & (2**64 - 1) for i, t in enumerate(texts)}
    expected = components(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1 and {r.doc_id: r.component_id for r in rows} == expected
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows)
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [7, 2048])
def test_vector_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_links, "TILE", tile)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 40))
    vectors = [(centres[i % 5] + 0.25 * rng.normal(size=40)).astype(np.float32).tolist() for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(60, vectors[0], 0), (61, vectors[0], None), (62, None, 1), (63, [0.0] * 40, 1), (64, [math.nan] * 40, 1), (65, [None] * 40, 1)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 0.93).collect()
    unit = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v, _ in rows[:61]}
    linked = [(a, b) for a in unit for b in unit if a < b and rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93]
    count, groups = Counter(n for pair in linked for n in pair), components(range(66), linked)
    assert linked and {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (count[i], groups[i]) for i in range(66)}


def test_vectors_of_another_length_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [1.0], 0), (4, [1.0, 0.0, 0.0], 0)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]


def test_far_tiles_are_not_compared(spark):
    rng = np.random.default_rng(3)
    centres = np.eye(4)
    lead = [(n, (centres[n % 4] + 0.01 * rng.normal(size=4)).tolist(), n % 4) for n in range(80)]
    tiles = spark.createDataFrame(lead, "node long, lead array<double>, tile long").selectExpr("1 AS label", "node", "lead", "tile")
    assert sorted(tuple(r) for r in vector_links.near_tiles(tiles, 0.93).collect()) == [(1, n, n) for n in range(4)]


def reshared(sizes, weights, total, most):
    full = set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_targets_equal_resharing_until_none_is_above(spark):
    rng = random.Random(1)
    for _ in range(4):
        names = [f"s{i:02}" for i in range(rng.randint(1, 9))] + [None]
        sizes = {n: rng.choice([0, 1, 1000, rng.randint(1, 10**6)]) for n in names}
        sizes[None] = 5
        expected = reshared(sizes, {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {r.source: r.target for r in source_targets(table, (5, 2, 1), 1.5, 2).collect()} == pytest.approx(expected)


def _documents(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    return spark.createDataFrame([*rows, (900, None, "b"), (900, None, "b")], "doc_id long, text string, source string")


def test_mix_comes_near_its_targets(spark):
    rows = mixed_documents(_documents(spark)).collect()
    assert len(rows) == 902 and all(r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
        assert own[0].source_size == sum(r.size for r in own)


def test_shards_have_one_mixture(spark):
    rows = interleaved_shards(_documents(spark), 24).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == 902 and len(counts) == 24 and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in counts.items())
    by_source = Counter((r.source, r.shard) for r in rows)
    for source in ("a", "b", "c", None):
        own = [by_source[source, s] for s in range(24)]
        assert max(own) - min(own) <= 3


def test_network_gradients_equal_differences():
    network, rng = ByteNetwork(3, 4, seed=2), np.random.default_rng(0)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    text, labels, valid = rng.integers(0, 256, (7, 5)).astype(np.uint8), rng.integers(0, 3, 5), np.ones((7, 5))
    _, found = network.gradients(text, labels, valid)
    for name in ("head", "forward_state", "backward_state"):
        place, around = (1, 2), []
        for step in (1e-3, -2e-3):
            network.weights[name][place] += step
            around.append(network.gradients(text, labels, valid)[0])
        network.weights[name][place] += 1e-3
        assert found[name][place] == pytest.approx((around[0] - around[1]) / 2e-3, abs=1e-5)


def test_languages_and_toxicity_on_held_out_texts(spark):
    # Made-up words and insults, for this test only.
    rng = random.Random(6)
    words = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["krz", "wschod", "zimny"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) for _ in range(rng.randint(5, 60)))
    rows = [(i, text(("aa", "bb")[i % 2]), ("aa", "bb")[i % 2], int(i % 5 == 0)) for i in range(900)]
    rows = [(i, t + " you idiot" if toxic else t, lang, toxic) for i, t, lang, toxic in rows]
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "12 34", None, None), (902, "", "aa", 0)], "doc_id long, text string, lang string, toxic int")
    train, test = docs.filter("doc_id < 600"), docs.filter("doc_id >= 600")
    found = {r.doc_id: r for r in with_languages(test, learn_languages(train)).collect()}
    assert np.mean([r.lang_pred == r.lang for i, r in found.items() if i < 900]) > 0.97
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    scores = {r.doc_id: r.score for r in toxicity_scores(test, learn_toxicity(train)).collect()}
    assert len(scores) == 303 and all((scores[i] >= 0.3) == bool(rows[i][3]) for i in range(600, 900)) and scores[900] < 0.3
    assert learn_languages(docs.limit(0)).network is None and learn_toxicity(docs.limit(0)).trees is None


def test_toxicity_is_learned_from_one_place_of_long_texts(spark):
    # Made-up words and a made-up insult, for this test only.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [rng.choice(["lorem", "ipsum", "dolor", "amet"]) for _ in range(6000)]
        words[rng.randrange(6000)] = "snorfelig" if i % 4 == 0 else "sit"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.filter("doc_id < 300"))
    assert "snorfelig" in model.lexicon
    scores = {r.doc_id: r.score for r in toxicity_scores(docs.filter("doc_id >= 300"), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
