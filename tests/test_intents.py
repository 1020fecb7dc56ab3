"""The intent classifier equals a plain-Python reading of the same rules over every request."""

from __future__ import annotations

import re

from cartelera.operators import chat
from cartelera.plans import chat as plans
from cartelera.sources.tables import read_table
from tests.conftest import data_dir

FOLD = str.maketrans("áéíóúü", "aeiouu")
MONTHS = "|".join(chat.MESES + ["setiembre"])
DAYS = "|".join(chat.DIAS_SEMANA)


def norm(text: str) -> str:
    return text.lower().translate(FOLD)


def starts_word(text: str, word: str) -> bool:
    i = text.find(word)
    while i >= 0:
        if i == 0 or not text[i - 1].isalnum():
            return True
        i = text.find(word, i + 1)
    return False


def first_rule(text, rules):
    for label, words in rules:
        if any(starts_word(text, w) for w in words):
            return label
    return None


def puntual(text):
    for rx in (rf"(\d{{1,2}}) de ({MONTHS})", rf"(?:{DAYS}) (\d{{1,2}})"):
        for m in re.finditer(rx, text):
            if m.start() == 0 or not text[m.start() - 1].isalnum():
                return True
    return False


def tokens(text):
    return re.findall(r"[^\W_]+", text)


def zona(text, districts):
    words = tokens(text)
    best = None
    for z in districts:
        zw = tokens(z)
        for p in range(len(words) - len(zw) + 1):
            if words[p:p + len(zw)] == zw:
                cand = (p, -len(z), z)
                best = cand if best is None or cand < best else best
                break
    return best[2] if best else None


def test_classifier_equals_python_rules(spark):
    requests = plans._requests(spark, data_dir())
    ev = read_table(spark, data_dir(), "eventos")
    got = {r.message_id: (r.categoria, r.fecha, r.zona, r.ambiguo)
           for r in chat.classify_intent(requests, ev).collect()}
    districts = {norm(u.rsplit(",", 1)[-1]).strip() for (u,) in ev.select("ubicacion").collect() if u}
    districts = {d for d in districts if tokens(d)}
    expected = {}
    for r in chat.unrouted(requests).collect():
        t = norm(r.texto)
        cat = first_rule(t, chat.CATEGORY_RULES)
        fecha = first_rule(t, chat.DATE_RULES) or ("puntual" if puntual(t) else None)
        expected[r.message_id] = (cat, fecha, zona(t, districts), cat is None and fecha is None)
    assert got == expected
