"""Finding texts that are a few edits apart: bands propose pairs, and edit distance decides.

No pair is linked without that check. Whether a pair is proposed is a matter of chance. The bands of the fingerprints
find nine in ten only while the edits number about a fifth of the square root of the length, so the search of a corpus
adds bands of anchors, which are laid out for the similarity asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.llm.columns import sanitize_text
from tallywheel.llm.components import connected_components
from tallywheel.llm.edit_anchors import AnchorBands
from tallywheel.llm.edit_embedding import EditEmbedding
from tallywheel.llm.edit_limits import within_edit_distance
from tallywheel.llm.hot_keys import salted_left_join
from tallywheel.llm.levenshtein import edit_distance
from tallywheel.session import materialize_as_table

MIN_SIMILARITY = 0.8
PIVOT_GROWTH = 4
# These set the cost and never the result.
BANDS_PER_TASK = 1 << 20
CHARS_PER_BATCH = 1 << 23
TILE_SIDE = 64


def with_fingerprint(
    docs: DataFrame, embedding: EditEmbedding = EditEmbedding(), text: str = "text"
) -> DataFrame:
    """Add each text's ``fingerprint``, without a shuffle. Equal texts get equal ones, and repeated rows stay."""
    return docs.withColumn("fingerprint", embedding.fingerprints(F.col(text))[0])


def compare_text_pairs(
    pairs: DataFrame, left: str, right: str, embedding: EditEmbedding = EditEmbedding()
) -> DataFrame:
    """Take the two texts of each row through embedding, banding and the check, without a shuffle.

    Adds ``left_fingerprint``, ``right_fingerprint``, their ``likeness``, the number of ``shared_bands``, and for a pair
    that shares one its ``edit_similarity``, which is otherwise null.
    """
    # Until the results replace it, this column holds both fingerprints.
    embedded = pairs.withColumn(
        "left_fingerprint", embedding.fingerprints(F.col(left), F.col(right))
    )
    first = F.col("left_fingerprint")[0]
    second = F.col("left_fingerprint")[1]
    equal_bands = F.zip_with(
        embedding.bands(first), embedding.bands(second), lambda a, b: a == b
    )
    results = {
        "left_fingerprint": first,
        "right_fingerprint": second,
        "likeness": embedding.likeness(first, second),
        "shared_bands": F.size(F.array_remove(equal_bands, False)),
    }
    proposed = F.col("shared_bands") > 0
    # A Python function runs on every row, so the other pairs are hidden from it.
    checked = edit_similarity(
        F.when(proposed, sanitize_text(left)), F.when(proposed, sanitize_text(right))
    )
    return embedded.withColumns(results).withColumn(
        "edit_similarity", F.when(proposed, checked)
    )


def edit_similarity(left: Column, right: Column) -> Column:
    """One less the Levenshtein distance as a share of the longer text; 1 for two empty or null texts."""

    @F.arrow_udf("double")
    def similarity(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        pairs = ((a.as_py() or "", b.as_py() or "") for a, b in zip(lefts, rights))
        return pa.array(
            [1 - edit_distance(a, b) / max(len(a), len(b), 1) for a, b in pairs],
            pa.float64(),
        )

    return similarity(left, right)


def meets_similarity_threshold(
    pairs: Sequence[tuple[str, str]], min_similarity: float
) -> np.ndarray:
    """Whether ``edit_similarity`` is at least ``min_similarity``, which costs far less to tell than its value."""
    lengths = np.array([max(len(a), len(b), 1) for a, b in pairs], np.int64)
    limits = np.rint((1 - min_similarity) * lengths).astype(np.int64)
    limits -= 1 - limits / lengths < min_similarity
    return within_edit_distance(pairs, limits)


def cluster_near_duplicates(
    docs: DataFrame,
    embedding: EditEmbedding = EditEmbedding(),
    min_similarity: float = MIN_SIMILARITY,
    text: str = "text",
) -> DataFrame:
    """For every row: ``doc_id``, ``fingerprint`` and ``class_id``, the least ``doc_id`` that links lead to.

    Two texts are linked if they are equal, or share a band of either kind and reach ``min_similarity``. Null and empty
    texts are one class. Repeated rows stay, and rows that share an id each go by their own text.
    """
    texts = docs.select("doc_id", sanitize_text(text).alias("text")).withColumn(
        "digest", F.unhex(F.md5("text"))
    )
    anchored = AnchorBands.for_similarity(min_similarity).buckets(F.col("text"))
    described = with_fingerprint(texts, embedding).withColumns(
        {"length": F.length("text"), "anchored": anchored}
    )
    copies = described.groupBy("digest", "length", "fingerprint", "anchored").agg(
        F.min("doc_id").alias("least_id")
    )
    # A text is named once for each of its bands, and a number takes a fraction of the room of its digest.
    distinct = materialize_as_table(
        copies.withColumn("node", F.monotonically_increasing_id())
    )

    walked = F.transform(
        embedding.bands(F.col("fingerprint")), lambda bits, band: F.xxhash64(band, bits)
    )
    members = _filter_shared_buckets(
        distinct.select("node", "length", F.concat(walked, "anchored").alias("buckets"))
    )
    wanted = materialize_as_table(
        distinct.select("node", "digest").join(
            members.select("node").distinct(), "node"
        )
    )
    candidates = (
        texts.select("digest", "text").join(wanted, "digest").dropDuplicates(["digest"])
    )
    classes = _build_verified_clusters(
        members, materialize_as_table(candidates.select("node", "text")), min_similarity
    )

    grouped = materialize_as_table(
        _with_component(distinct.select("node", "least_id"), classes)
    )
    least_ids = grouped.groupBy("component").agg(F.min("least_id").alias("class_id"))
    named = (
        salted_left_join(grouped, least_ids, "component", spread_by="node")
        .select("node", "class_id")
        .join(distinct, "node")
    )
    rows = materialize_as_table(texts.drop("text"))
    return salted_left_join(rows, named, "digest", spread_by="doc_id").select(
        "doc_id", "fingerprint", "class_id"
    )


def _filter_shared_buckets(banded: DataFrame) -> DataFrame:
    """A row for each text and each of its ``buckets`` that another text is in. The bands are shuffled only once."""
    bands = banded.agg(F.sum(F.size("buckets"))).first()[0] or 0
    members = banded.select("node", "length", F.explode("buckets").alias("bucket"))
    gathered = members.repartition(
        _num_partitions(banded, bands, BANDS_PER_TASK), "bucket"
    )
    sized = gathered.withColumn(
        "bucket_size", F.count("*").over(Window.partitionBy("bucket"))
    )
    return materialize_as_table(sized.filter("bucket_size > 1").drop("bucket_size"))


def _build_verified_clusters(
    members: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """The components of all pairs that share a bucket and pass the check, without listing those pairs.

    Each pass checks a few pivots of a bucket against the members not yet in their class, and retires the pivots. A
    bucket closes once it holds a single class, so one of true near copies takes one pass with one pivot. The pivots
    grow in number, which settles any other bucket exactly, in logarithmically many passes.
    """
    links = members.select(
        F.col("node").alias("left"), F.col("node").alias("right")
    ).filter(F.lit(False))
    classes = links.toDF("node", "component")
    members = _filter_unresolved_buckets(members, classes)

    pivots_per_bucket = 1
    while not members.isEmpty():
        is_pivot = (F.col("node") == F.col("first_node")) | (
            F.pmod(F.xxhash64("node", F.lit(pivots_per_bucket)), F.col("bucket_size"))
            < pivots_per_bucket - 1
        )
        pivots = members.filter(is_pivot).selectExpr(
            "bucket", "node AS left", "component AS own", "length AS own_chars"
        )
        best_case = 1 - F.abs(F.col("length") - F.col("own_chars")) / F.greatest(
            "length", "own_chars", F.lit(1)
        )
        proposed = (
            members.join(pivots, "bucket")
            .filter("component != own")
            .filter(best_case >= min_similarity)
        )
        pairs = _batch_candidate_pairs(
            proposed.withColumnRenamed("node", "right"), pivots_per_bucket
        )
        links = links.union(
            materialize_as_table(_filter_similar_pairs(pairs, texts, min_similarity))
        )
        classes = materialize_as_table(connected_components(links))
        members = _filter_unresolved_buckets(members.filter(~is_pivot), classes)
        pivots_per_bucket *= PIVOT_GROWTH
    return classes


def _batch_candidate_pairs(proposed: DataFrame, pivots_per_bucket: int) -> DataFrame:
    """Each pair once, with a ``batch`` in which it meets the other pairs that need the same texts.

    A pair goes with the largest bucket that proposes it. The pairs of a bucket are cut into tiles of about
    ``TILE_SIDE`` pivots and as many members, so a huge bucket spreads out, and whole tiles are dealt into batches.
    """
    size_then_name = F.shiftleft("bucket_size", 32).bitwiseOR(
        F.shiftrightunsigned("bucket", 32)
    )
    pairs = materialize_as_table(
        proposed.groupBy("left", "right", "length").agg(
            F.max(size_then_name).alias("home")
        )
    )
    batches = _num_partitions(
        pairs, pairs.agg(F.sum("length")).first()[0] or 0, CHARS_PER_BATCH
    )

    def strip(side: str, texts: Column) -> Column:
        return F.pmod(F.xxhash64(side), F.ceil(texts / TILE_SIDE))

    size = F.shiftright("home", 32)
    tile = F.xxhash64(
        "home",
        strip("left", F.least(size, F.lit(pivots_per_bucket))),
        strip("right", size),
    )
    return pairs.select(F.pmod(tile, F.lit(batches)).alias("batch"), "left", "right")


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, min_similarity: float
) -> DataFrame:
    """The pairs that pass the check. A text is sent once to each batch that needs it, not once for each pair."""
    needed = materialize_as_table(
        pairs.select(
            "batch", F.explode(F.array("left", "right")).alias("node")
        ).distinct()
    )
    # A batch is much work in few bytes, so adaptive execution must not merge the partitions.
    tasks = 1 + (needed.agg(F.max("batch")).first()[0] or 0)

    def check(own_pairs: pa.Table, own_texts: pa.Table) -> pa.Table:
        text = dict(zip(own_texts["node"].to_pylist(), own_texts["text"].to_pylist()))
        ends = zip(own_pairs["left"].to_pylist(), own_pairs["right"].to_pylist())
        passed = meets_similarity_threshold(
            [(text[left], text[right]) for left, right in ends], min_similarity
        )
        return own_pairs.select(["left", "right"]).filter(pa.array(passed))

    asked, sent = (
        rows.repartition(tasks, "batch").groupBy("batch")
        for rows in (pairs, needed.join(texts, "node"))
    )
    return asked.cogroup(sent).applyInArrow(check, "left long, right long")


def _num_partitions(rows: DataFrame, amount: int, per_task: int) -> int:
    return max(
        rows.sparkSession.sparkContext.defaultParallelism, 1 + amount // per_task
    )


def _filter_unresolved_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that still hold more than one class."""
    members = _with_component(members.select("node", "length", "bucket"), classes)
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("bucket_size"),
        F.min("node").alias("first_node"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    return materialize_as_table(
        members.join(materialize_as_table(buckets.filter("is_open")), "bucket")
    )


def _with_component(rows: DataFrame, classes: DataFrame) -> DataFrame:
    return rows.join(classes, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
