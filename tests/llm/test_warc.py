"""Tests for reading and writing WARC files. All pages and archives, including the corrupted ones, are synthetic."""

import gzip
import io
import random

import pytest
from pyspark.errors import PythonException

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, duckdb_over, rows
from yieldlens.frames import create_literal_df
from yieldlens.llm import queries
from yieldlens.llm.warc_records import compress_record, read_records
from yieldlens.llm.web_archive import archive_pages, read_warc, restore_pages
from yieldlens.storage.scratch import materialize

PAGES_SCHEMA = "page_id long, url string, html string"


def build_uncompressed_record(
    record_type: str, block: bytes, *extra_headers: str
) -> bytes:
    header = "\r\n".join(
        [
            "WARC/1.0",
            f"warc-type: {record_type}",
            *extra_headers,
            f"Content-Length: {len(block)}",
        ]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


NESTED_RECORD = build_uncompressed_record("response", b"only a payload")
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"
THIRD_PARTY_RECORDS = [
    build_uncompressed_record(
        "warcinfo", b"software: other", "X-Note: folded\r\n  line", "X-Note: again"
    ),
    build_uncompressed_record(
        "response",
        b"HTTP/1.1 200 OK\r\n\r\n" + NESTED_RECORD,
        HTTP_CONTENT_TYPE_HEADER,
        "WARC-Target-URI: http://a.test/x",
    ),
    build_uncompressed_record(
        "resource", b"", "WARC-Target-URI: http://b.test/", "WARC-IP-Address: 192.0.2.1"
    ),
]


def test_archived_pages_match_reference_sql(spark, data_dir):
    expected = duckdb_over(data_dir).sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(queries.archived_pages(spark, data_dir), expected)


def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path):
    html_100_bytes = "é" * 50
    html_99_bytes = "x" * 99
    large_html = random.Random(0).randbytes(3_000_000).hex()
    expected = [
        (5, "http://a.test/", html_100_bytes, "revisit", 2),
        (2, "http://b.test/", html_100_bytes, "response", None),
        (2, "http://b.test/", html_100_bytes, "response", None),
        (None, "http://c.test/", html_100_bytes, "response", None),
        (3, "http://d.test/", html_99_bytes, "response", None),
        (4, "http://e.test/", html_99_bytes, "response", None),
        (6, None, None, "response", None),
        (
            7,
            "http://f.test/\r\nWARC-Type: fake",
            "\r\n\r\n" + NESTED_RECORD.decode(),
            "response",
            None,
        ),
        (8, "http://g.test/" + "y" * 5000, large_html, "response", None),
        (9, "http://h.test/", large_html, "revisit", 8),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [row[:3] for row in expected], PAGES_SCHEMA),
        "payload",
        "digest",
    )
    archive_pages(pages_df.coalesce(2), str(tmp_path))
    sanitized_urls = {
        None: "about:blank",
        expected[7][1]: "http://f.test/%0D%0AWARC-Type: fake",
    }
    assert_same_rows(
        restore_pages(spark, f"file:{tmp_path}"),
        [
            (
                page_id,
                sanitized_urls.get(url, url),
                record_type,
                original_id,
                (html or "").encode(),
            )
            for page_id, url, html, record_type, original_id in expected
        ],
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert (
        decompressed.startswith(b"WARC/1.1\r\nWARC-Type: ")
        and decompressed.count(large_html.encode()) == 1
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert rows(restore_pages(spark, str(tmp_path / "new"))) == []


def test_reads_third_party_files_and_filter_pushdown_matches_spark_semantics(
    spark, tmp_path
):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "_notes").write_text("hidden")

    def read_filtered(predicate: str = "true"):
        return read_warc(
            spark,
            str(tmp_path),
            predicate,
            headerColumns="ip=WARC-IP-Address",
            partitionBytes=2 << 20,
        )

    materialized_df = materialize(read_filtered())
    assert len(materialized_df.inputFiles()) == 2
    assert rows(
        materialized_df.selectExpr("record_type", "ip", "headers['x-note']", "payload")
    ) == [
        *[("resource", "192.0.2.1", None, b"")] * 3,
        *[("response", None, None, NESTED_RECORD)] * 3,
        *[("warcinfo", None, "folded line, again", b"software: other")] * 3,
    ]
    for condition in [
        "record_type IN ('response', 'resource') AND content_length > 0",
        "NOT startswith(target_uri, 'http://a') AND ip IS NOT NULL",
        "NOT ip <=> '192.0.2.1' AND target_uri IS NULL AND length(payload) < 20",
        "ip LIKE '%.1' OR record_type = 'warcinfo'",
    ]:
        assert (
            rows(read_filtered(condition), "record_type")
            == rows(materialized_df.filter(condition), "record_type")
            != []
        )


def test_skipped_payloads_are_not_decoded(spark, tmp_path):
    corrupted_record = bytearray(
        compress_record(
            [("WARC-Type", "resource")], random.Random(1).randbytes(50_000), level=1
        )
    )
    corrupted_record[30_000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted_record
        + compress_record([("WARC-Type", "metadata")], b"sound", level=1)
    )
    assert rows(
        read_warc(spark, str(tmp_path), "record_type = 'metadata'"), "payload"
    ) == [(b"sound",)]
    assert read_warc(spark, str(tmp_path), payload=False).count() == 2
    with pytest.raises(PythonException, match="a.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_filter_does_not_leak_into_later_queries(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path))
    assert [
        records_df.filter("record_type = 'resource'").count(),
        records_df.count(),
    ] == [1, 3]
    assert (
        records_df.filter("record_type = 'resource'")
        .union(records_df.filter("content_length > 0"))
        .count()
        == 3
    )


def test_writer_rolls_over_files_and_rejects_overwrite_mode(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = read_warc(spark, str(tmp_path / "plain.warc"))
    records_df.write.save(
        str(tmp_path / "copy"), format="warc", mode="append", fileBytes=1
    )
    assert len(list((tmp_path / "copy").iterdir())) == 3
    columns = ("record_type", "target_uri", "http_head", "payload")
    assert rows(read_warc(spark, str(tmp_path / "copy")), *columns) == rows(
        records_df, *columns
    )
    with pytest.raises(Exception, match="only added"):
        records_df.write.save(str(tmp_path / "copy"), format="warc", mode="overwrite")


@pytest.mark.parametrize(
    "data",
    [
        NESTED_RECORD[:20],
        NESTED_RECORD[:-8],
        b"<html>\n\n",
        compress_record([], b"block", 1)[:-3],
    ],
)
def test_truncated_or_non_warc_file_raises_even_if_no_block_is_read(data):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(data)))
