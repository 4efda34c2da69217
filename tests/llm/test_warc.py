import gzip
import io
import random
from functools import reduce
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywheel.llm import jobs
from tallywheel.llm.page_archive import list_pages, read_pages, write_pages
from tallywheel.llm.warc_records import (
    MalformedArchiveError,
    gzip_record,
    serialize_headers,
    iter_records,
)
from tallywheel.llm.warc_source import WarcReader, WarcWriter, read_warc
from tallywheel.operators.frames import create_small_df
from tests.llm.corpus import run_statement, with_conflicting_columns
from tests.support import assert_same_table, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(0).randbytes(300_000)

# Synthetic records that mimic third-party crawler output: (record type, content type, block).
HTTP_CONTENT_TYPE = "application/http; msgtype=response"
EXTERNAL_RECORDS = [
    ("warcinfo", "application/warc-fields", b"software: test\r\n\r\nWARC/1.0\r\n"),
    (
        "response",
        HTTP_CONTENT_TYPE,
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
    ),
    (
        "response",
        HTTP_CONTENT_TYPE,
        b"HTTP/1.0 404 No\nContent-Type: image/png;\n x=1\n\n" + RANDOM_BYTES,
    ),
    ("revisit", HTTP_CONTENT_TYPE, b""),
]
CONDITIONS = [
    "http_status != 200",
    "http_status IS NULL AND record_type LIKE 're%'",
    "record_type IN ('warcinfo', 'response') AND NOT http_content_type <=> 'image/png; x=1'",
    "http_status = 404 OR length(record_type) = 7",
]


def build_uncompressed_record(record_type, content_type, block):
    headers = {
        "warc-type": record_type,
        "Content-Type": content_type,
        "Content-Length": len(block),
    }
    return serialize_headers("WARC/1.0", headers) + block + b"\r\n\r\n"


UNCOMPRESSED_RECORDS = [
    build_uncompressed_record(*record) for record in EXTERNAL_RECORDS
]
LAYOUTS = {
    "plain": b"".join(UNCOMPRESSED_RECORDS),
    "member per record": b"".join(map(gzip.compress, UNCOMPRESSED_RECORDS)),
    "one member": gzip.compress(b"".join(UNCOMPRESSED_RECORDS)),
    "skip lengths": b"".join(
        gzip_record({"WARC-Type": t, "Content-Type": c}, block, 6)
        for t, c, block in EXTERNAL_RECORDS
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_payloads_can_be_read_or_skipped_in_every_layout(layout):
    parsed = [
        (record.http()[0], record.read_payload())
        for record in iter_records(io.BytesIO(LAYOUTS[layout]))
    ]
    assert parsed == [
        (None, EXTERNAL_RECORDS[0][2]),
        (200, b"abc"),
        (404, RANDOM_BYTES),
        (None, b""),
    ]
    record_types = [
        record.headers["warc-type"]
        for record in iter_records(io.BytesIO(LAYOUTS[layout]))
    ]
    assert record_types == [record[0] for record in EXTERNAL_RECORDS]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_rejects_truncated_file(layout):
    with pytest.raises(MalformedArchiveError):
        list(iter_records(io.BytesIO(LAYOUTS[layout][:100_000])))


def test_gzip_record_writes_standard_gzip_and_prevents_header_injection():
    record = gzip.decompress(
        gzip_record({"WARC-Target-URI": "a\r\nWARC-Type: x", "Absent": None}, b"hi", 6)
    )
    assert (
        record
        == b"WARC/1.1\r\nWARC-Target-URI: a%0D%0AWARC-Type: x\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # The large payload is corrupted on purpose, so decompressing it would fail.
    content = bytearray(LAYOUTS["skip lengths"])
    content[100_000:200_000] = bytes(100_000)
    (tmp_path / "a.warc.gz").write_bytes(content)
    filtered_df = read_warc(
        spark,
        str(tmp_path),
        where=F.expr("record_type = 'response' AND http_status < 400"),
    )
    assert [row.payload for row in filtered_df.collect()] == [b"abc"]
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 4
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pushed", [None, *CONDITIONS])
def test_filters_follow_sql_semantics_when_dataframe_is_reused(spark, tmp_path, pushed):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain"])
    columns = ["record_type", "http_status", "http_content_type"]
    records_df = read_warc(
        spark, f"file://{tmp_path}", columns, where=pushed and F.expr(pushed)
    )
    rows = [
        ("warcinfo", None, None),
        ("response", 200, None),
        ("response", 404, "image/png; x=1"),
        ("revisit",),
    ]
    expected_df = create_small_df(spark, rows, records_df.schema.toDDL()).filter(
        pushed or "true"
    )

    def collect_rows_by_condition(df):
        filtered_dfs = (
            df.filter(condition).withColumn("by", F.lit(condition))
            for condition in CONDITIONS
        )
        return collect_sorted_rows(reduce(DataFrame.union, filtered_dfs))

    assert collect_rows_by_condition(records_df) == collect_rows_by_condition(
        expected_df
    )
    assert collect_sorted_rows(records_df) == collect_sorted_rows(expected_df)


def test_only_committed_attempts_are_visible_and_files_are_partitioned_by_size(
    tmp_path,
):
    writer = WarcWriter(str(tmp_path), file_bytes=1, level=1, job="job")
    batch = pa.record_batch(
        {"record_type": ["resource"] * 6, "payload": [RANDOM_BYTES[:1000]] * 6}
    )
    writer.write(iter([batch]))
    reader = WarcReader(str(tmp_path), StructType(), partition_bytes=2500)
    assert [partition.value for partition in reader.partitions()] == [[]]
    writer.commit([writer.write(iter([batch]))])
    assert len(list(Path(tmp_path).rglob("*"))) == 6
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]


def test_edge_case_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, output_dir, many_partitions
):
    shared_html = "é" * 500
    small_html = "x" * 999
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00" * 50_000
    html_by_id = {
        1: shared_html,
        9: shared_html,
        5: shared_html,
        None: shared_html,
        2: small_html,
        3: small_html,
        4: None,
        6: "",
        7: embedded_warc,
    }
    rows = [
        (n, None if n == 4 else f"http://example.org/{n}", html)
        for n, html in html_by_id.items()
    ]
    pages_df = create_small_df(spark, rows + rows[:2], PAGES_SCHEMA)
    write_pages(with_conflicting_columns(pages_df, "payload", "digest"), output_dir)
    assert collect_sorted_rows(read_pages(spark, output_dir)) == collect_sorted_rows(
        pages_df.fillna("", "html")
    )
    revisits_df = list_pages(spark, output_dir).filter("record_type = 'revisit'")
    assert collect_sorted_rows(
        revisits_df.select("page_id", "payload_bytes", "refers_to")
    ) == [(n, 1000, 9) for n in (None, 1, 1, 5)]


def test_empty_input_produces_empty_archive(spark, output_dir):
    write_pages(create_small_df(spark, [], PAGES_SCHEMA), output_dir)
    assert list_pages(spark, output_dir).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_table(
        jobs.archive_pages(spark, medium_dir),
        run_statement(medium_dir, "archived_pages"),
    )
