"""Queries over a folder of corpus tables, one per operator.

Each reads whole tables (``documents``, ``pages``, ``benchmark``), applies one
operator of this package and derives compact columns from its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantao.llm.decontaminate import benchmark_hits
from plantao.llm.html_text import extract_text
from plantao.llm.language import fit_language_model, identify_language
from plantao.llm.licenses import scan_licences
from plantao.llm.mixing import mix_sources
from plantao.llm.personal_data import PATTERNS, find_personal_data
from plantao.llm.quality import judge_quality
from plantao.llm.repeats import remove_repeats
from plantao.llm.secrets import PATTERNS as SECRET_PATTERNS
from plantao.llm.secrets import find_secrets
from plantao.llm.simhash import near_duplicates
from plantao.llm.url_filter import judge_urls

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents never trains the model."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(documents.filter(~held_out))
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its template."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    found = find_personal_data(_table(spark, folder, "documents"))
    checked = F.filter("spans", lambda s: s["checked"])
    def count(kind: str) -> Column:
        return F.size(F.filter(checked, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(checked), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, estimated quality and verdict of every document."""
    return judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    starts = F.transform("phrases", lambda p: p["start"])
    base = F.transform("phrases", lambda p: p["label"])
    also = F.transform("spans", lambda s: s["label"])
    best = F.array_max(F.transform("spans", lambda s: s["score"]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licences(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, also)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without text that stands earlier in the corpus."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The training stream that mixes all sources to target weights."""
    return mix_sources(_table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    found = find_secrets(_table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*SECRET_PATTERNS))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in SECRET_PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
