"""Build a tokenized training mix from raw documents: quality filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. Stages can also run
standalone: they process texts without truncation, return an empty result for empty input and, except for the last
stage, preserve the input columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.llm import jobs, mixing, quality_classifier, quality_rules, simhash
from tallywheel.sources.workspace import Workspace


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short. A null language or source forms its own group. Duplicate rows are kept or
    dropped together.
    """
    return quality_rules.filter_passing_documents(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    The classifier is trained on the unfiltered table, which still contains low-quality examples. Scores depend only on
    the text (null is treated as empty), so duplicate rows are kept or dropped together. If there are no usable labels,
    all documents are kept.
    """
    return quality_classifier.filter_by_score(
        docs, jobs.train_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null and empty texts form one cluster. Ties keep a single row; a null ID is chosen only if there is no non-null ID.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so that each source reaches its target share of words.

    Returns one row per document and epoch. Duplicate rows count as one document, a null source is weighted last, and
    null and empty texts are never sampled.
    """
    mixed_df = mixing.sample_mixture(docs, jobs.build_default_mixture(docs)).passages(
        docs
    )
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs and flag whether they decode back to the original text.

    All rows are kept, including duplicates. Null and empty texts produce no tokens.
    """
    tokenized_df = jobs.load_tokenizer(spark).tokenize(docs)
    return tokenized_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a Parquet table that the next stage reads.

    Null and empty texts are dropped in the first stage and duplicate rows in the third. A null language or source forms
    its own group. Extra columns are passed through until the last stage. Empty input produces an empty result.
    """
    workspace = Workspace(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs
