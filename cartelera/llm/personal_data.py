"""Personal data in texts: identifiers of known shape, and others found by the words around them.

E-mail addresses, network addresses, card and phone numbers of a strict shape are the seeds. Other runs of
digits and ``@`` signs are candidates: they may be identifiers in a spelling that no shape allows for.
The words before and after seeds and candidates are lexical patterns. Patterns and identifiers form a graph that
Spark scores in rounds: a pattern is trusted when nearly all identifiers seen with it are known ones of one
kind, and identifiers seen with a trusted pattern become known. Candidates beside a trusted pattern are
reported in addition to the seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera.llm.texts import text_slices
from cartelera.sources.tables import staged

#: Kinds in the order in which they are listed.
KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT = re.compile(r"@|[(\[]at[)\]]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HOST = re.compile(r"(?:@|[(\[]at[)\]])[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")
#: A match never starts inside a run of digits: if it could, it would start with the run.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Six or more digits in groups.
_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}")
_NO_DIGITS = re.compile(r"[^0-9]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Characters on each side in which the words of a pattern are looked for.
REACH = 48


def passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def addresses(text: str, hosts: re.Pattern, begin: int = 0) -> Iterator[tuple[int, int]]:
    """Spans of a run of address characters and a match of ``hosts``, left to right without overlaps."""
    for match in hosts.finditer(text):
        before = text[begin : match.start()]
        name = len(before) - len(before.rstrip(_LOCAL))
        if name:
            yield match.start() - name, match.end()
            begin = match.end()
        else:
            begin = match.start()


def seeds(text: str) -> list[tuple[int, int, int]]:
    """``(start, rank of the kind, end)`` of all identifiers of strict shape, sorted."""
    found = [(a, 0, b) for a, b in addresses(text, _DOMAIN)] if "@" in text else []
    for match in _IP.finditer(text):
        if all(int(part[-9:]) <= 255 and not part[:-9].strip("0") for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NO_DIGITS.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NO_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans that may be identifiers and touch no known one, sorted."""
    found = [m.span() for m in _NUMBER.finditer(text)]
    if _AT.search(text):
        found += addresses(text, _HOST)
    free, at, reached = [], 0, 0
    for start, end in sorted(found):
        while at < len(known) and known[at][0] < end:
            reached, at = max(reached, known[at][2]), at + 1
        if start >= reached:
            free.append((start, end))
            reached = end
    return free


def patterns(text: str, start: int, end: int) -> list[str]:
    """The words beside a span: two before it, and one on each side. No word may be cut off."""
    shape = "@" if _AT.search(text, start, end) else "#"
    left, right = text[max(0, start - REACH) : start], text[end : end + REACH]
    before = [m for m in _WORD.finditer(left) if m.start() or start <= REACH]
    after = next((m[0] for m in _WORD.finditer(right) if m.end() < REACH), "")
    before = [m[0].lower() for m in before[-2:]]
    if not before:
        return []
    return [" ".join([*before, shape])] * (len(before) == 2) + [f"{before[-1]} {shape} {after.lower()}"] * bool(after)


def identity(text: str) -> str:
    """What spellings of one identifier have in common: its digits, or the address in lower case."""
    return _AT.sub("@", text.lower()) if _AT.search(text) else _NO_DIGITS.sub("", text)


_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
_SIGHTINGS = "array<struct<start:bigint,end:bigint,kind:int,instance:string,patterns:array<string>>>"


def sightings(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, known, seen)``: each text's seeds, and seeds and candidates with the patterns around them."""
    kind = docs.schema[key].dataType.simpleString()
    spans = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    seen = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("instance", pa.string()), ("patterns", pa.list_(pa.string()))]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1):
            known, around = [], []
            for body in batch.column(1).to_pylist():
                body = body or ""
                found = seeds(body)
                every = [(a, b, k) for a, k, b in found] + [(a, b, None) for a, b in candidates(body, found)]
                known.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                around.append([{"start": a, "end": b, "kind": k, "instance": identity(body[a:b]), "patterns": patterns(body, a, b)} for a, b, k in every])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, spans), pa.array(around, seen)], ["key", "known", "seen"])

    return docs.select(key, text).mapInArrow(look, f"key {kind}, known {_SPANS}, seen {_SIGHTINGS}")


def trusted_patterns(seen: DataFrame, least_trust: float = 0.8, most_rounds: int = 5) -> DataFrame:
    """``(pattern, kind, trust)`` from sightings ``(instance, kind, patterns)``; kind is null for candidates.

    Trust is the summed score of a pattern's identifiers of one kind over their number and one. Seeds score 1,
    identifiers found by trusted patterns the trust of the best of these. Rounds end when no more are found.
    """
    known = staged(seen.filter("kind IS NOT NULL").select("instance", "kind", F.lit(1.0).alias("score")).distinct(), "identifier-seeds")
    edges = staged(seen.select("instance", F.explode("patterns").alias("pattern")).distinct(), "identifier-patterns")
    # With fewer identifiers than this a pattern cannot reach the least trust.
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") >= least_trust * (F.col("size") + 1))
    edges = staged(edges.join(sizes, "pattern"), "identifier-graph")
    scores, reached = known, 0
    for _ in range(most_rounds):
        trust = F.sum("score") / (F.first("size") + 1)
        trusted = edges.join(scores, "instance").groupBy("pattern", "kind").agg(trust.alias("trust")).filter(F.col("trust") >= least_trust)
        trusted = staged(trusted, "trusted-patterns")
        found = edges.join(trusted, "pattern").groupBy("instance", "kind").agg(F.max("trust").alias("score"))
        found = staged(found.join(known, "instance", "left_anti"), "found-identifiers")
        n = found.count()
        if n <= reached:
            break
        scores, reached = known.unionByName(found), n
    return trusted


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", least_trust: float = 0.8) -> DataFrame:
    """``(key, known, discovered)`` for every row of ``docs``.

    Both are arrays of ``(start, kind, end)`` sorted by start, in code points with the end exclusive; ``kind`` is
    a place in :data:`KINDS`. ``known`` holds identifiers of strict shape, ``discovered`` those found by trusted
    patterns, which overlap no known one. Null and empty texts have neither. Repeated rows and rows without a
    key each keep their row; other columns are ignored.
    """
    rows = staged(sightings(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "sightings")
    each = rows.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    trusted = trusted_patterns(each.select("instance", "kind", "patterns"), least_trust)
    open_spans = each.filter("kind IS NULL").select("row", "start", "end", F.explode("patterns").alias("pattern"))
    best = F.min(F.struct((-F.col("trust")).alias("doubt"), "kind"))["kind"]
    found = open_spans.join(trusted, "pattern").groupBy("row", "start", "end").agg(best.alias("kind"))
    found = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("discovered"))
    none = F.array().cast(_SPANS)
    return rows.select("row", F.col("key").alias(key), "known").join(staged(found, "discovered"), "row", "left").select(
        key, "known", F.coalesce("discovered", none).alias("discovered")
    )
