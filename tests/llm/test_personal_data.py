"""Personal data: strict shapes against plain regular expressions, and identifiers found by their context.

All names, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import random
import re

from cartelera.llm.personal_data import KINDS, passes_luhn, personal_data, seeds


def _digits(text):
    return re.sub("[^0-9]", "", text)


SHAPES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and passes_luhn(_digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
]


def test_seeds_equal_plain_expressions():
    rng = random.Random(8)
    parts = ["1", "23", "255", "256", "000", "4539578763621486", ".", "-", " ", "+", "@", "a", "b.c", "_", "(", ")", "é", "\n", "@x.y", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        found = sorted((m.start(), at, m.end()) for at, (shape, holds) in enumerate(SHAPES) for m in re.finditer(shape, text) if holds(m[0]))
        assert seeds(text) == found, text


def test_luhn():
    assert passes_luhn("4539578763621486") and not passes_luhn("4539578763621487")


def _spans(row, text):
    return [(KINDS[s.kind], text[s.start : s.end]) for s in row]


def test_trusted_patterns_find_identifiers_of_other_shapes(spark):
    texts = [f"Please call me at +1 (555) 010-{n:04} tonight." for n in range(9)]
    texts += [f"Write to the desk, mail desk{n}@example.org now." for n in range(9)]
    odd = "Please call me at 555 010 7777 tonight."
    other = "The order 555 010 8888 was shipped, and the desk, mail ana(at)example now."
    rows = [(n, t, "clash", 1) for n, t in enumerate([*texts, odd, other, None, "", odd])] + [(None, odd, "clash", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known string, row int").repartition(3)
    found = personal_data(docs).collect()
    assert len(found) == len(rows)
    by_key = {r.doc_id: r for r in found}
    assert _spans(by_key[18].discovered, odd) == [("phone", "555 010 7777")] and by_key[18].known == []
    assert _spans(by_key[19].discovered, other) == [("email", "ana(at)example")]
    assert by_key[22].discovered == by_key[None].discovered == by_key[18].discovered
    assert by_key[20].known == by_key[20].discovered == by_key[21].known == []
    assert all(len(by_key[n].known) == 1 and not by_key[n].discovered for n in range(18))


def test_contexts_shared_with_other_numbers_find_nothing(spark):
    texts = [f"see the number +1 (555) 010-{n:04} here" for n in range(9)] + [f"see the number 555 010 {n:04} here" for n in range(9)]
    found = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert not any(r.discovered for r in found)


def test_long_runs_take_linear_time_and_empty_tables_work(spark):
    text = "7" * 300_000 + " " + "a" * 300_000 + " +" + "1 " * 100_000 + "b@c.de"
    assert [s[1] for s in seeds(text)] == [0]
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
