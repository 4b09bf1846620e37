"""Predefined jobs over a corpus directory, each called as `job(spark, corpus_dir)`.

The directory contains these tables as `<name>.parquet`: `documents` (doc_id, text, lang, source,
n_chars), `pages` (page_id, url, html), `benchmark` (item_id, text) and `labels` (doc_id, quality).
Each job runs one operator with its production settings and returns a result for every row. Long
values are returned as SHA-256 digests.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm.decontamination import mark_contamination
from feedtally.llm.html import MainTextExtractor, self_labelled
from feedtally.llm.language_id import LanguageModel
from feedtally.llm.mixing import MixPlan, plan_mix
from feedtally.llm.quality_classifier import QualityClassifier
from feedtally.llm.quality_rules import COUNT_COLUMNS, mark_outliers
from feedtally.llm.repeats import remove_duplicate_spans
from feedtally.llm.rows import text_or_empty
from feedtally.llm.simhash import mark_near_duplicates
from feedtally.llm.url_filter import ALLOW, BLOCK, extract_html_aliases, classify_urls

# Minimum score for a document to be classified as good quality.
MIN_QUALITY = 0.3

# Default URL rules as (host, path, action).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Weights assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_texts(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a table for text processing, repartitioning it if it has too few splits."""
    return repartition_if_few_splits(read_table(spark, corpus_dir, table_name))


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition a table if it has so few input splits that most cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_ids = df.select(F.spark_partition_id()).distinct()
    has_few_splits = (
        2 * len(df.inputFiles()) < parallelism
        and 2 * partition_ids.count() < parallelism
    )
    return df.repartition(parallelism) if has_few_splits else df


def get_reference_sql(job_name: str) -> str:
    """Return the reference DuckDB SQL that specifies the named job's output."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching items."""
    docs = read_texts(spark, corpus_dir, "documents")
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return mark_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_texts(spark, corpus_dir, "pages")
    extracted = MainTextExtractor.fit(self_labelled(pages)).extract(pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def compute_quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_texts(spark, corpus_dir, "documents")
    scored = fit_quality_classifier(
        docs, read_table(spark, corpus_dir, "labels")
    ).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train the quality classifier on the labels outside the holdout fold."""
    training_labels = labels.where(~_in_fold(0, of=5)).select(
        "doc_id", F.col("quality").alias("label")
    )
    return QualityClassifier.fit(docs, training_labels)


def deduplicate_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and summarize the result per document."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_spans(read_texts(spark, corpus_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def detect_quality_outliers(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that fail the fixed rules or are outliers for their language and source."""
    flagged = mark_outliers(read_texts(spark, corpus_dir, "documents"))
    return flagged.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def classify_page_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check whether each page's URL is blocked, by a rule or as an alias of a blocked URL."""
    pages = read_table(spark, corpus_dir, "pages")
    classified = classify_urls(
        pages, build_url_rules(spark), extract_html_aliases(pages)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_via"
    )


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return `URL_RULES` as a DataFrame."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    return (
        spark.range(0, 1, 1, 1).select(F.inline(rules)).toDF("host", "path", "action")
    )


def find_near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    grouped = mark_near_duplicates(read_texts(spark, corpus_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def compute_source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the tokens that the standard mix samples from each document."""
    usage = plan_standard_mix(read_texts(spark, corpus_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a corpus-sized mix weighted by `SOURCE_WEIGHTS`, with up to three epochs per source."""
    return plan_mix(
        docs, lambda _, n: F.get(F.lit(list(SOURCE_WEIGHTS)), n % len(SOURCE_WEIGHTS))
    )


def detect_document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_texts(spark, corpus_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.fit(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document belongs to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
