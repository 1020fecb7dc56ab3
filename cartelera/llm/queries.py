"""The corpus operators over the stored tables, each as ``(spark, base folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartelera.llm.importance import resampled_documents
from cartelera.llm.language import learn_languages, with_languages
from cartelera.llm.mixing import mixed_documents
from cartelera.llm.packing import packed_sequences
from cartelera.llm.personal_data import KINDS, personal_data
from cartelera.llm.repetition import repetition_report
from cartelera.llm.secret_scan import findings_by_document, scan_with_ledger
from cartelera.llm.sharding import interleaved_shards
from cartelera.llm.simhash import near_duplicates
from cartelera.llm.tokens import tokenizer_path
from cartelera.llm.toxicity import learn_toxicity, toxicity_scores
from cartelera.llm.training_rows import held_out
from cartelera.llm.vector_links import linked_vectors
from cartelera.sources.tables import shared_dir, table_path

SHARDS = 24
LEAST_COSINE = 0.93
TOXIC_FROM = 0.3
#: Sampling weights of documents marked good (1) and poor (0); unmarked ones have 1.
QUALITY_WEIGHTS = {1: 2.0, 0: 0.5}


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def secret_ledger(spark: SparkSession) -> str:
    """The folder of all secret scans that share a cluster folder."""
    return f"{shared_dir(spark).rstrip('/')}/secret-ledger"


def secret_findings(spark: SparkSession, base: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans as ``kind:start:end``.

    Texts that the ledger's earlier scans have seen are not scanned again.
    """
    docs = _table(spark, base, "documents")
    findings = scan_with_ledger(docs, ledger or secret_ledger(spark))
    found = findings_by_document(docs, findings)
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    span = lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))
    spans = F.array_join(F.transform("findings", span), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def repetition_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Repetition counts of every document, and whether it is worth keeping."""
    found = repetition_report(_table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat")


def training_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens packed into sequences of up to 2,048."""
    return packed_sequences(_table(spark, base, "documents"), tokenizer_path())


def quality_weights(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, quality)``: the sampling weight of each document with a quality mark."""
    weight = F.when(F.col("quality") == 1, QUALITY_WEIGHTS[1]).when(F.col("quality") == 0, QUALITY_WEIGHTS[0])
    return _table(spark, base, "labels").select("doc_id", weight.alias("quality"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixed_documents(_table(spark, base, "documents"), quality_weights(spark, base))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the embeddings, one vector of each kept."""
    found = linked_vectors(_table(spark, base, "embeddings"), LEAST_COSINE)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = _table(spark, base, "documents")
    model = learn_languages(docs.filter(~held_out("doc_id")).select("doc_id", "text", "lang"))
    found = with_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def fingerprint_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the documents by SimHash: three-word shingles, up to three bits apart."""
    return near_duplicates(_table(spark, base, "documents"), width=3, max_distance=3)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    labels = _table(spark, base, "labels").filter(~held_out("doc_id")).select("doc_id", "toxic")
    scores = toxicity_scores(docs, learn_toxicity(docs.join(labels, "doc_id")))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard and slot; all shards have the corpus's mixture of sources."""
    placed = interleaved_shards(_table(spark, base, "documents"), SHARDS)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "source")


def personal_findings(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as ``kind:start:end``."""
    found = personal_data(_table(spark, base, "documents"))
    count = lambda at, kind: F.size(F.filter("known", lambda s: s["kind"] == at)).cast("long").alias(f"n_{kind}")
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *(count(at, kind) for at, kind in enumerate(KINDS)), F.sha2(listed("known"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "discovered"))).alias("spans"), F.size("discovered").cast("long").alias("n_discovered"),
    )


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; the twentieth part that is drawn by it has a rank."""
    found = resampled_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
