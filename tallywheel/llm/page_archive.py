"""Read and write web pages as WARC files, deduplicating large payloads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.llm.hot_keys import salted_left_join, with_group_max
from tallywheel.llm.warc_source import read_warc, write_warc
from tallywheel.session import materialize_as_table

# Below this payload size, a revisit record saves negligible space.
MIN_SHARED_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "page-id"


def write_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_shared_bytes: int = MIN_SHARED_BYTES,
) -> None:
    """Write each row's ``page_id``, ``url`` and ``html`` as a WARC record dated ``captured_at`` (default: now).

    Payloads of at least ``min_shared_bytes`` are deduplicated: the page with the largest id is a ``response`` and the
    others are ``revisit`` records that refer to it. Rows tied for that id are all responses. Null HTML is written as
    an empty payload, and the header for a null id or URL is omitted.
    """
    payloads_df = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    digests_df = with_group_max(
        payloads_df.withColumn("digest", F.sha1("payload")),
        "digest",
        "page_id",
        "original_id",
    )
    is_revisit = (F.length("payload") >= min_shared_bytes) & ~F.col(
        "page_id"
    ).eqNullSafe(F.col("original_id"))
    timestamp = (captured_at or datetime.now()).astimezone(timezone.utc)
    record_cols = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id("page_id"),
        "date": F.lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"),
        "target_uri": F.col("url"),
        "refers_to": F.when(is_revisit, _record_id("original_id")),
        "profile": F.when(is_revisit, REVISIT_PROFILE),
        "payload_digest": F.concat(F.lit("sha1:"), "digest"),
        "other_headers": F.create_map(
            F.lit(PAGE_ID_HEADER), F.col("page_id").cast("string")
        ),
        "http_status": F.lit(200),
        "http_content_type": F.lit("text/html; charset=utf-8"),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    write_warc(digests_df.withColumns(record_cols), path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """List ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` per record.

    Size and SHA-1 are computed from the stored payload, not read from headers. A revisit inherits both from the
    referenced response, and ``refers_to`` holds that response's page id. All three are null if the response is missing.
    """
    stat_cols = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ]
    responses_df = (
        _read_records(spark, path, "response", "payload")
        .select("*", *stat_cols)
        .drop("payload")
    )
    resolved_df = _union_resolved_revisits(
        spark,
        path,
        materialize_as_table(responses_df),
        ["payload_bytes", "payload_digest"],
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html``, resolving each revisit to the referenced response's payload."""
    resolved_df = _union_resolved_revisits(
        spark, path, _read_records(spark, path, "response", "payload"), ["payload"]
    )
    return resolved_df.select(
        "page_id", "url", F.col("payload").cast("string").alias("html")
    )


def _read_records(
    spark: SparkSession, path: str, record_type: str, extra_col: str
) -> DataFrame:
    columns = ["record_type", "record_id", "target_uri", "other_headers", extra_col]
    df = read_warc(spark, path, columns, where=F.col("record_type") == record_type)
    page_id = F.col("other_headers")[PAGE_ID_HEADER].try_cast("long")
    return df.select(
        page_id.alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        "record_id",
        extra_col,
    )


def _union_resolved_revisits(
    spark: SparkSession, path: str, responses_df: DataFrame, inherited_cols: list[str]
) -> DataFrame:
    revisits_df = materialize_as_table(
        _read_records(spark, path, "revisit", "refers_to")
    )
    revisits_df = revisits_df.withColumnRenamed("refers_to", "original")
    originals_df = responses_df.select(
        F.col("record_id").alias("original"),
        F.col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    resolved_df = salted_left_join(
        revisits_df,
        originals_df.dropDuplicates(["original"]),
        "original",
        spread_by="record_id",
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    md5_hex = F.md5(F.concat_ws(" ", page_id_col, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
