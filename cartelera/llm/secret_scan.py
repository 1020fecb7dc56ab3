"""Incremental secret scans: each distinct text is scanned once per version of a rule.

Texts are addressed by their SHA-256. A ledger lists the pairs of text and rule version that were scanned
before; a run scans only pairs that it lacks and returns the new pairs and findings to append. Findings
belong to texts and are joined back to every document, path or revision that holds the text.

All steps are DataFrame expressions. A regular expression gives a text's matches and the gaps between
them; running sums over both give each match's place in code points.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartelera.sources.tables import path_exists, staged


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a match of ``pattern`` counts if its ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)


def text_address(text: str) -> Column:
    """SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _places(rule: SecretRule, at: int) -> Column:
    """For each match: rule, number, length of the gap before it, its length, and whether it counts."""
    matches, gaps = F.col(f"_matches{at}"), F.split("text", rule.pattern, -1)

    def place(x: Column, i: Column) -> Column:
        counts = F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.least
        return F.struct(F.lit(at).alias("rule"), i.alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("length"), counts.alias("counts"))

    zipped = F.arrays_zip(matches.alias("match"), gaps.alias("gap"))
    return F.when(F.size(matches) > 0, F.slice(F.transform(zipped, place), F.lit(1), F.size(matches)))


def scan_texts(versions: DataFrame, text: str = "text", rules: Sequence[SecretRule] = RULES, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(findings, scanned)``: new findings and new ledger rows.

    Findings are ``(address, rule, start, end)`` in code points, end exclusive; the ledger is
    ``(address, rule)``. Matches of one rule never overlap, those of different rules may. Null and empty
    texts are scanned as the empty text. Repeated texts are scanned once; other columns are ignored.
    """
    names = F.array(*(F.lit(r.name) for r in rules))
    texts = versions.select(text_address(text).alias("address"), F.coalesce(F.col(text), F.lit("")).alias("text")).dropDuplicates(["address"])
    if ledger is None:
        texts = texts.withColumn("pending", names)
    else:
        known = ledger.groupBy("address").agg(F.collect_set("rule").alias("known"))
        pending = F.array_except(names, F.coalesce("known", F.array().cast("array<string>")))
        texts = texts.join(known, "address", "left").select("address", "text", pending.alias("pending")).filter(F.size("pending") > 0)
    scanned = texts.select("address", F.explode("pending").alias("rule"))
    found = texts.select("address", "text", *(
        F.when(F.array_contains("pending", r.name), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(f"_matches{i}")
        for i, r in enumerate(rules)
    ))
    none = F.array().cast("array<struct<rule:int,number:int,gap:int,length:int,counts:boolean>>")
    places = F.concat(*(F.coalesce(_places(r, i), none) for i, r in enumerate(rules)))
    found = found.select("address", F.explode(places).alias("place")).select("address", "place.*")
    order = Window.partitionBy("address", "rule").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(order)
    found = found.withColumn("end", end).filter("counts")
    return found.select("address", F.element_at(names, F.col("rule") + 1).alias("rule"), (F.col("end") - F.col("length")).alias("start"), "end"), scanned


def scan_with_ledger(versions: DataFrame, folder: str, text: str = "text", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """All findings of earlier scans and of the texts of ``versions`` that they lack, as by :func:`scan_texts`.

    ``folder`` keeps each scan's findings and ledger rows for the next one. Findings are written first, so a
    scan that is cut short is made again in full.
    """
    spark = versions.sparkSession
    kinds = {"findings": "address string, rule string, start bigint, end bigint", "scanned": "address string, rule string"}
    stored = lambda kind: spark.read.schema(kinds[kind]).option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).parquet(f"{folder}/{kind}")
    ledger = stored("scanned") if path_exists(spark, f"{folder}/scanned") else None
    findings, scanned = scan_texts(versions, text, rules, ledger)
    scan = uuid.uuid4().hex
    findings.write.parquet(f"{folder}/findings/{scan}")
    scanned.write.parquet(f"{folder}/scanned/{scan}")
    current = F.col("rule").isin([r.name for r in rules])
    return stored("findings").filter(current).distinct()


def findings_by_document(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``(key, findings)`` for every row of ``docs``: its text's findings by start, then in the rules' order.

    ``findings`` is an array of ``(start, rank, kind, end)``, empty for clean texts. It is joined back by
    address, so all copies of a text get the same. Rows with equal or null keys each keep their row.
    """
    rank = F.array_position(F.array(*(F.lit(r.name) for r in rules)), F.col("rule")).cast("int")
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), rank)
    one = F.struct("start", rank.alias("rank"), kind.alias("kind"), "end")
    # Written first, so that the join exchanges both sides itself and can split a text with very many copies.
    by_text = staged(findings.groupBy("address").agg(F.sort_array(F.collect_list(one)).alias("findings")), "findings-by-text")
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return docs.select(F.col(key), text_address(text).alias("address")).join(by_text, "address", "left").select(
        F.col(key), F.coalesce("findings", none).alias("findings")
    )


def redacted_texts(docs: DataFrame, findings: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span in ``text`` replaced by ``mask``; overlapping spans are masked as one.

    Null and empty texts and those without findings stay as they are.
    """
    # A span opens a mask if it starts after all earlier ones have ended.
    order = Window.partitionBy("_address").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = findings.withColumnRenamed("address", "_address").withColumn("reached", F.coalesce(reached, F.lit(-1)))
    spans = spans.withColumn("mask", F.sum((F.col("start") > F.col("reached")).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("_address", "mask").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    by_text = staged(spans.groupBy("_address").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")), "spans-by-text")
    kept_from = F.concat(F.array(F.lit(0).cast("long")), F.col("_spans.end"))
    kept_to = F.concat(F.col("_spans.start"), F.array(F.length(text).cast("long")))
    piece = lambda k: F.substring(F.col(text), (k["a"] + 1).cast("int"), (k["b"] - k["a"]).cast("int"))
    clean = F.array_join(F.transform(F.arrays_zip(kept_from.alias("a"), kept_to.alias("b")), piece), mask)
    joined = docs.withColumn("_address", text_address(text)).join(by_text, "_address", "left")
    return joined.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(clean)).select(*docs.columns)
