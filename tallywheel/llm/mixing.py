"""Sample a data mixture according to target source weights.

Each source's documents are concatenated in a seeded order and split into fixed-length blocks of words.
``mix_schedule`` assigns a block to each slot of each output shard, and a join on source and block number maps slots
to documents. Only lengths and positions are shuffled until the text is requested. Because the block size is fixed,
a dominant source or a very long document does not cause task skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.llm.columns import (
    INPUT_ROW_COL,
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    deduplicate_by_identity,
    pack_input_columns,
    sanitize_text,
    unpack_input_columns,
    split_words,
)
from tallywheel.llm.hot_keys import get_shuffle_partitions, with_offset
from tallywheel.llm.mix_schedule import (
    SLOT_SCHEMA,
    SamplingSchedule,
    allocate_capped_budget,
)
from tallywheel.operators.frames import join_null_safe, create_small_df
from tallywheel.session import materialize_as_table

# Limit the source count because tables with one row per weighted source are collected and broadcast.
MAX_SOURCES = 100_000


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. The target size is ``budget`` times the weighted sources' word count, allocated by weight.

    Each source, and therefore each document, is used at most ``max_epochs`` times; any shortfall is reallocated to
    the other sources. Use ``None`` as the ``weights`` key for a null source. Sources without a weight are excluded.
    """

    weights: Mapping[str | None, float]
    budget: float = 1.0
    max_epochs: int = 2
    block_size: int = 1024
    blocks_per_shard: int = 1024
    seed: int = 0

    def __post_init__(self):
        if len(self.weights) > MAX_SOURCES or not all(
            0 <= weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError(
                f"A mixture takes finite, non-negative weights for at most {MAX_SOURCES} sources."
            )
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_size, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and epochs and sizes must be 1 or more."
            )


@dataclass(frozen=True)
class SampledMixture:
    """Result of sampling a mixture.

    ``sources`` has each weighted source's ``source_size`` and ``target``; ``documents`` has each document's ``size``.
    ``spans`` maps document ranges to each ``shard`` and ``slot``: ``n_tokens`` words, starting at the document's
    zero-based word index ``first_token``, are placed at ``position`` in the block.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, and words sampled (``taken``), including repeats."""
        sampled_words = self.spans.groupBy("identity").agg(
            F.sum("n_tokens").alias("taken")
        )
        usage_df = self.documents.join(sampled_words, "identity", "left").join(
            F.broadcast(self.sources), "source_no"
        )
        sampled_words = F.coalesce("taken", F.lit(0)).alias("taken")
        return usage_df.select(
            "identity.doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def blocks(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return training blocks with ``shard``, ``slot``, ``source``, ``epoch`` and the words as ``tokens``."""
        span = F.struct(
            "shard", "slot", "source_no", "epoch", "position", "first_token", "n_tokens"
        )
        words_df = self._beside_text(docs, text, span).withColumn(
            "words", split_words(F.col("text"))
        )
        token_spans = F.transform(
            "spans", lambda span: span.withField("tokens", _cut(F.col("words"), span))
        )
        tokens = F.flatten(
            F.sort_array(F.collect_list(F.struct("position", "tokens")))["tokens"]
        ).alias("tokens")
        blocks_df = (
            words_df.select(F.inline(token_spans))
            .groupBy("shard", "slot", "source_no", "epoch")
            .agg(tokens)
        )
        return blocks_df.join(F.broadcast(self.sources), "source_no").select(
            "shard", "slot", "source", "epoch", "tokens"
        )

    def passages(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Return one row per sampled document and epoch, preserving the input columns.

        Fully sampled documents keep their text. Others are reduced to the sampled words, preserving whitespace.
        """
        sampled_df = self._beside_text(
            docs, text, F.struct("epoch", "first_token", "n_tokens", "size")
        )
        epochs_df = sampled_df.withColumn(
            "epoch", F.explode(F.array_distinct("spans.epoch"))
        )
        epochs_df = epochs_df.withColumn(
            "spans", F.filter("spans", lambda span: span["epoch"] == F.col("epoch"))
        )

        def concat_spans(spaced_words: Column) -> Column:
            return F.array_join(
                F.flatten(F.transform("spans", lambda span: _cut(spaced_words, span))),
                "",
            )

        sampled_words = F.aggregate(
            "spans.n_tokens", F.lit(0).cast("long"), lambda total, count: total + count
        )
        # Bind the split text to a lambda variable via a one-element array, so it is split once rather than per span.
        excerpt = F.transform(
            F.array(
                F.regexp_extract_all(
                    "text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
                )
            ),
            concat_spans,
        )[0]
        passage = F.when(
            sampled_words == F.col("spans")[0]["size"], F.col("text")
        ).otherwise(excerpt)
        return unpack_input_columns(
            epochs_df.withColumn(
                INPUT_ROW_COL, F.col(INPUT_ROW_COL).withField(text, passage)
            )
        )

    def _beside_text(self, docs: DataFrame, text: str, span: Column) -> DataFrame:
        """Return one row per sampled document with its text and spans (roughly one span per block and epoch)."""
        spans_df = self.spans.groupBy("identity").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        joined_df = deduplicate_by_identity(
            pack_input_columns(docs, identity=_document_key_with_source(text))
        ).join(spans_df, "identity")
        return joined_df.withColumn("text", sanitize_text(f"{INPUT_ROW_COL}.{text}"))


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, text: str = "text"
) -> SampledMixture:
    """Sample a mixture in which each source contributes its target word count, rounded to an integer.

    The result is deterministic for given rows and seed, regardless of row order or partitioning. Rows are deduplicated
    on ``doc_id``, ``source`` and text. Documents with null or empty text have no words and are never sampled.
    """
    spark = docs.sparkSession
    block_size = config.block_size
    source_names = sorted(config.weights, key=lambda name: (name is None, name))
    source_ids_df = create_small_df(
        spark, list(enumerate(source_names)), "source_no long, source string"
    )
    word_count = F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes_df = docs.select(
        _document_key_with_source(text).alias("identity"),
        "source",
        word_count.alias("size"),
    )
    documents_df = materialize_as_table(
        join_null_safe(doc_sizes_df, F.broadcast(source_ids_df), ["source"])
        .drop("source")
        .distinct()
    )

    size_by_source = dict(
        documents_df.groupBy("source_no").agg(F.sum("size")).collect()
    )
    sizes = [size_by_source.get(source_no, 0) for source_no in range(len(source_names))]
    weights = [config.weights[name] for name in source_names]
    targets = allocate_capped_budget(
        sizes, weights, config.budget * sum(sizes), config.max_epochs
    )
    rows = list(zip(range(len(source_names)), source_names, sizes, targets))
    sources_df = create_small_df(
        spark, rows, "source_no long, source string, source_size long, target double"
    )

    token_counts = np.array(list(map(round, targets)), np.int64)
    schedule = SamplingSchedule(
        np.array(sizes, np.int64),
        token_counts,
        block_size,
        config.blocks_per_shard,
        config.seed,
    )

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            schedule.slots(run) for batch in batches for run in batch["id"].to_pylist()
        )

    runs_df = spark.range(
        schedule.runs,
        numPartitions=max(min(schedule.runs, get_shuffle_partitions(docs)), 1),
    )
    # Force a sort-merge join: Spark estimates slots_df from the size of runs_df and would broadcast it at any size.
    slots_df = runs_df.mapInArrow(generate_slots, SLOT_SCHEMA).hint("merge")
    joined_df = slots_df.join(
        _pack_into_blocks(documents_df, block_size, config.seed), ["source_no", "block"]
    )
    trimmed_df = joined_df.withColumn(
        "n_tokens", F.least("n_tokens", F.col("block_tokens") - F.col("position"))
    )
    return SampledMixture(
        sources_df,
        documents_df,
        trimmed_df.filter(F.col("n_tokens") > 0).drop("block_tokens"),
    )


def _pack_into_blocks(documents_df: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Pack each source's documents into fixed-size blocks, returning one span per document and overlapping block."""
    hashed_df = documents_df.filter(F.col("size") > 0).withColumn(
        "place", F.xxhash64("identity", F.lit(seed))
    )
    offsets_df = with_offset(
        hashed_df, "source_no", ["place", "identity"], F.col("size")
    )
    block_ids = F.sequence(
        F.expr(f"offset DIV {block_size}"),
        F.expr(f"(offset + size - 1) DIV {block_size}"),
    )
    block_start = F.col("block") * block_size
    start = F.greatest("offset", block_start)
    end = F.least(F.col("offset") + F.col("size"), block_start + block_size)
    span_cols = {
        "position": start - block_start,
        "first_token": start - F.col("offset"),
        "n_tokens": end - start,
    }
    return (
        offsets_df.withColumn("block", F.explode(block_ids))
        .withColumns(span_cols)
        .drop("place", "offset")
    )


def _document_key_with_source(text: str) -> Column:
    return document_key(text).withField("source", F.col("source"))


def _cut(words: Column, span: Column) -> Column:
    return F.slice(
        words, (span["first_token"] + 1).cast("int"), span["n_tokens"].cast("int")
    )
