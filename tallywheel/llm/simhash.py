"""Near-duplicate detection with SimHash.

Each text is read once and reduced to a 64-bit fingerprint. Fingerprints are deduplicated before the search, so any
number of copies takes one index entry, and only ids and fingerprints are shuffled until documents are dropped.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywheel.llm.columns import (
    document_key,
    deduplicate_by_identity,
    pack_input_columns,
    sanitize_text,
    unpack_input_columns,
)
from tallywheel.llm.components import connected_components
from tallywheel.llm.gray_index import GrayIndex
from tallywheel.llm.hot_keys import salted_left_join
from tallywheel.session import materialize_as_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHINGLES_PER_BATCH = 1 << 16


def simhash(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's fingerprint as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than ``shingle_words`` is
    treated as a single shingle; text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return compute_fingerprints(sanitize_text(text_col).cast("binary"))


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    index: GrayIndex = GrayIndex(MAX_DISTANCE),
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if the index links their fingerprints; ``component_id`` is the minimum ``doc_id`` in the
    document's connected component. Texts without words all share a component. Duplicate rows are preserved, and rows
    that share an id are each assigned by their own text. A component's id is null only if all its document ids are.
    """
    return _assign_components(docs, shingle_words, index, text_col).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    index: GrayIndex = GrayIndex(MAX_DISTANCE),
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, choosing one with the minimum ``doc_id``. Input columns are preserved."""
    min_id_docs = _assign_components(docs, shingle_words, index, text_col).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    representatives = min_id_docs.groupBy("component").agg(
        F.min("identity").alias("identity")
    )
    return unpack_input_columns(
        deduplicate_by_identity(
            pack_input_columns(docs, identity=document_key(text_col))
        ).join(representatives, "identity", "semi")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, index: GrayIndex, text_col: str
) -> DataFrame:
    hash_exprs = [
        document_key(text_col).alias("identity"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    ]
    hashed_df = materialize_as_table(docs.select("doc_id", *hash_exprs))
    distinct_fingerprints = materialize_as_table(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )

    components = connected_components(
        index.links(distinct_fingerprints)
    ).withColumnRenamed("node", "fingerprint")
    assignments = distinct_fingerprints.join(components, "fingerprint", "left")
    assignments = materialize_as_table(
        assignments.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    component_lookup = salted_left_join(
        assignments.drop("least_id"),
        component_ids,
        "component",
        spread_by="fingerprint",
    )
    return salted_left_join(
        hashed_df, component_lookup, "fingerprint", spread_by="doc_id"
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )
