"""Jobs that run the corpus operators on a folder of tables with production settings.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.llm import (
    edit_duplicates,
    html_text,
    mixing,
    page_archive,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    url_filter,
)
from tallywheel.llm.boosted_trees import FlatTreeEnsemble
from tallywheel.llm.tokenization import Tokenizer
from tallywheel.operators.frames import create_small_df
from tallywheel.session import new_run_folder

SHARDS = 16
URL_RULES = (
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
)
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET, MAX_EPOCHS = 1.5, 2
NUM_FOLDS = 5
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def shard_documents(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 16 shards and return a manifest, including each document's shard if scaled to 17."""
    docs_df = read_table(spark, folder, "documents")
    sharded_df = sharding.write_shards(
        docs_df,
        "doc_id",
        sharding.equal_shard_weights(SHARDS),
        output_dir or new_run_folder(spark),
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.rendezvous_shard(
            F.col("doc_id"), sharding.equal_shard_weights(SHARDS + 1)
        ).alias("grown_shard"),
    )


def edit_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by character edit distance."""
    return edit_duplicates.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    )


def tokenize_documents(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs and check that it round-trips through decoding."""
    tokenized_df = load_tokenizer(spark, model_path).tokenize(
        read_table(spark, folder, "documents")
    )
    return tokenized_df.select("doc_id", "token_ids", "n_tokens", "round_trip")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule. Unmatched URLs are allowed."""
    rules_df = create_small_df(spark, URL_RULES, url_filter.RULES_SCHEMA)
    return url_filter.apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a weighted mixture of the sources and report the number of words sampled from each document."""
    docs_df = read_table(spark, folder, "documents")
    return mixing.sample_mixture(docs_df, build_default_mixture(docs_df)).usage()


def archive_pages(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, with revisit records for duplicates, and list the archived pages."""
    path = output_dir or new_run_folder(spark)
    page_archive.write_pages(read_table(spark, folder, "pages"), path)
    return page_archive.list_pages(spark, path)


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train the quality classifier on an 80% split of the labels and score every document."""
    scored_df = quality_classifier.with_scores(
        read_table(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's statistics and evaluate them against thresholds fitted to its language and source."""
    stats_df = quality_rules.with_statistics(read_table(spark, folder, "documents"))
    result_df = quality_rules.evaluate_rules(
        stats_df.select("doc_id", "lang", "source", *quality_rules.STATISTIC_COLUMNS)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return result_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text from every page."""
    extracted_df = html_text.with_main_text(read_table(spark, folder, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash and find the connected components at a Hamming distance of at most 4."""
    components_df = simhash.near_duplicate_components(
        read_table(spark, folder, "documents")
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def load_tokenizer(spark: SparkSession, model_path: str | None = None) -> Tokenizer:
    """Load the tokenizer from ``model_path``, defaulting to the standard model in the local ``TOKENIZER_DIR``."""
    return Tokenizer(
        spark,
        model_path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_MODEL_FILE).absolute()}",
    )


def build_default_mixture(docs_df: DataFrame) -> mixing.MixtureConfig:
    """Assign the default weights to the distinct sources, sorted by name with nulls last."""
    # Fetch one more than the limit so that too many sources are rejected rather than silently truncated.
    rows = (
        docs_df.select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .take(mixing.MAX_SOURCES + 1)
    )
    return mixing.MixtureConfig(
        dict(zip((row.source for row in rows), cycle(SOURCE_WEIGHTS))),
        MIX_BUDGET,
        MAX_EPOCHS,
    )


def train_quality_model(spark: SparkSession, folder: str) -> FlatTreeEnsemble:
    """Train a classifier on the labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, folder, "labels").filter(~_is_held_out())
    return quality_classifier.train(
        read_table(spark, folder, "documents"), train_labels_df
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
