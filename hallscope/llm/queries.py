"""Corpus jobs of ``(spark, base_dir)``: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallscope.llm.bpe import decode_tokens, encode_texts, tokenizer_text
from hallscope.llm.decontaminate import find_contamination
from hallscope.llm.importance import draw_best, importance_scores
from hallscope.llm.language import fit_languages, score_languages
from hallscope.llm.lines import drop_repeated_lines
from hallscope.llm.main_text import extract_main_text
from hallscope.llm.mixing import mix_sources, taken_words
from hallscope.llm.quality import judge_quality
from hallscope.llm.repeats import remove_repeats
from hallscope.llm.simhash import near_duplicate_groups
from hallscope.llm.urls import judge_urls, page_aliases
from hallscope.sources.tables import table_path

#: Host, path and verdict of the URL rules.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def kept_digest(text: str = "text"):
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("kept_sha256")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality counts and verdict of every document."""
    return judge_quality(read(spark, base_dir, "documents")).select("doc_id", "quality.*")


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from every document because an earlier document holds them."""
    docs = drop_repeated_lines(read(spark, base_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", kept_digest())


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix of sources takes of every document."""
    plan = taken_words(*mix_sources(read(spark, base_dir, "documents")))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read(spark, base_dir, "documents"), shingle=3, distance=2)
    return groups.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages inside every document."""
    docs = find_contamination(read(spark, base_dir, "documents").select("doc_id", "text"), read(spark, base_dir, "benchmark"))
    return docs.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"), "hits.contaminated")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages the URL rules, or their aliases, allow."""
    pages = read(spark, base_dir, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(pages.select("page_id", "url"), rules, page_aliases(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = read(spark, base_dir, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    models, limits = fit_languages(docs.where("NOT held_out"))
    found = score_languages(docs.select("doc_id", "held_out", "text"), models, limits)
    return found.select("doc_id", "held_out", F.coalesce("language.lang", F.lit("und")).alias("lang_pred"),
                        "language.score", "language.rejected")


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_main_text(read(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    docs = remove_repeats(read(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "repeats.*", F.sha2("text", 256).alias("kept_sha256"))


def importance_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth that a draw by it takes."""
    scores = importance_scores(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return draw_best(scores).select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as tokens and back."""
    tokenizer = tokenizer_text()
    tokens = encode_texts(read(spark, base_dir, "documents").select("doc_id", "text"), tokenizer).select("doc_id", "token_ids")
    return decode_tokens(tokens, tokenizer).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
