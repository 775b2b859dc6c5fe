"""Predefined queries that run each operator on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from rollbook.llm.compression import evaluate_quality
from rollbook.llm.decontamination import build_contamination_report
from rollbook.llm.documents import in_fold, literal_table, read_corpus_table
from rollbook.llm.known_licences import known_licences
from rollbook.llm.languages import identify_languages, train_language_model
from rollbook.llm.licences import scan_licences
from rollbook.llm.mixing import MixSettings, measure_documents, compute_mix_counts
from rollbook.llm.quality_model import score_quality, train_quality
from rollbook.llm.simhash import SimHashSettings, find_near_duplicate_groups
from rollbook.llm.toxicity import score_toxicity, train_toxicity
from rollbook.llm.urls import evaluate_urls, build_pattern_rules, build_site_rules

NEAR_DUPLICATE_SETTINGS = SimHashSettings(shingle_words=4, radius=4)
SOURCE_MIX = MixSettings(weights=(3, 1, 2), budget=1.5, max_epochs=2)

# Site rules for the crawl: (host, path prefix, verdict).
SITES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Blocklist for URLs matching no site rule: adult, gambling, pharma spam, ads, logins, downloads.
BLOCKED_PATTERNS = (
    "||adult^",
    "^casino^",
    "^free-bets^",
    "^cheap-pills^",
    "||ads^",
    "/ads/",
    "/wp-login.php",
    "/cart/*checkout",
    "^sessionid=",
    ".exe|",
)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = train_toxicity(
        docs, train_labels.select("doc_id", col("toxic").alias("label"))
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratio and quality filter result."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the deciding rule for each page's URL."""
    sites = literal_table(spark, SITES, "host string, path string, verdict string")
    pattern_rows = [(pattern, "block") for pattern in BLOCKED_PATTERNS]
    patterns = literal_table(spark, pattern_rows, "pattern string, verdict string")
    rules = build_site_rules(sites).union(build_pattern_rules(patterns))
    return evaluate_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and where it occurs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_contamination_report(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    model = train_quality(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    return score_quality(docs, model, threshold=0.5).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for known licence texts and notices."""
    return scan_licences(
        read_corpus_table(spark, data_dir, "documents"), known_licences(spark)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return compute_mix_counts(measure_documents(docs), SOURCE_MIX)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's languages, holding out a third of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages")
