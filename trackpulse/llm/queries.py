"""Queries that run each operator on the full tables in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackpulse.llm import url_filter
from trackpulse.llm.capture_index import index_captures
from trackpulse.llm.chat import format_conversations, with_text_parts
from trackpulse.llm.corpus import (
    held_out,
    fit_language_model,
    fit_quality_model,
    read_corpus_table,
)
from trackpulse.llm.decontamination import with_contamination
from trackpulse.llm.language import with_language
from trackpulse.llm.merkle import merkle_outline
from trackpulse.llm.packing import plan_layout
from trackpulse.llm.quality import with_quality, with_statistics
from trackpulse.llm.simhash import as_hex, group_near_duplicates
from trackpulse.llm.token_counts import with_token_counts
from trackpulse.llm.url_filter import ALLOW, BLOCK, Rule
from trackpulse.llm.vocabulary import load_vocabulary
from trackpulse.llm.warc import list_archive_files, read_warc, write_warc
from trackpulse.session import materialize_table, scratch_location

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, using a lexicon from the documents and labels from the rules."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    lexicon = url_filter.fit_lexicon(read_corpus_table(spark, data_dir, "documents"))
    model = url_filter.fit_url_model(
        url_filter.with_rule_verdicts(pages, URL_RULES), lexicon
    )
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over 1024 tokens."""
    counts_df = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary()
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "n_pre_tokens", "n_whole_tokens"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as chat-formatted text with its loss mask and token count."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(with_text_parts(turns), load_vocabulary())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    features_df = materialize_table(
        with_statistics(docs).select("doc_id", "statistics")
    )
    model = fit_quality_model(features_df, read_corpus_table(spark, data_dir, "labels"))
    scored_df = with_quality(features_df, model)
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment when packed into 1024-token sequences."""
    return plan_layout(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary()
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions_df = with_language(docs, fit_language_model(docs))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to a scratch location, read them back and index the captures."""
    location = scratch_location(spark, "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), location)
    index_df = index_captures(
        read_warc(list_archive_files(spark, location), payloads=False)
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_df.select(
        *record_cols, "url_key", "timestamp", "index_part", "index_line"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each document's paragraph-level Merkle tree, with the root hash as its fingerprint."""
    docs = read_corpus_table(spark, data_dir, "documents")
    trees_df = docs.select("doc_id", merkle_outline(F.col("text")).alias("tree"))
    return trees_df.select("doc_id", F.col("tree.hash").alias("fingerprint"), "tree")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linked by Hamming distance <= 4."""
    groups_df = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", as_hex("fingerprint"))
