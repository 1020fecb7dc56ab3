"""From raw documents to training sequences, in five stages.

Each stage gets the documents that the one before kept and returns documents again; the last returns
packed sequences. ``run`` writes every stage's result as Parquet in the shared folder and reads it back,
so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartelera.llm.language import UNKNOWN, learn_languages, with_languages
from cartelera.llm.mixing import mixed_documents
from cartelera.llm.packing import packed_sequences
from cartelera.llm.queries import quality_weights, secret_ledger
from cartelera.llm.secret_scan import redacted_texts, scan_with_ledger
from cartelera.llm.simhash import near_duplicates
from cartelera.llm.tokens import tokenizer_path
from cartelera.sources.tables import staged, table_path

#: Mean probability under which a text is taken for no known language.
LEAST_LANGUAGE_SCORE = 0.35


def _with_row_key(docs: DataFrame, label: str) -> DataFrame:
    """``docs`` with ``_row``, each row's place in its file, which every later scan finds again.

    Rows that do not come straight from Parquet files are written first.
    """
    place = F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_path")), F.col("_metadata.row_index"))
    try:
        return docs.withColumn("_row", place)
    except AnalysisException:
        return staged(docs, label).withColumn("_row", place)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents without letters, null and empty ones too, and those that resemble no language of the corpus.

    Where no document names its language there is nothing to compare with, and all with a letter stay.
    """
    model = learn_languages(docs)
    if model.network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    found = with_languages(docs.withColumnsRenamed(own), model).filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return found.select(*(F.col(own.get(c, c)).alias(c) for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, one without an id only if none has any."""
    rows = _with_row_key(docs, "near-duplicate-rows")
    groups = near_duplicates(rows, key="_row", width=3, max_distance=3)
    named = groups.join(rows.select("_row", "doc_id"), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace every secret by a mask; all documents stay, null and empty texts as they are."""
    findings = scan_with_ledger(docs, secret_ledger(spark))
    return redacted_texts(docs, findings).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights."""
    rows = _with_row_key(docs, "mixing-rows")
    copies = mixed_documents(rows, quality_weights(spark, base), row="_row").filter("copies > 0").select("_row", "copies")
    return rows.join(copies, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of all documents in sequences of up to 2,048; null and empty texts give their end mark alone."""
    return packed_sequences(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``; returns the packed sequences."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base), name)
    return docs
