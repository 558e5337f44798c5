"""Test WARC round trips, and the capture index against an in-memory sort. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from rankmill.llm import queries, warc
from rankmill.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from tests.llm.support import (
    assert_rows_equal,
    get_data_dir,
    create_df,
    prose,
    read_sample_rows,
    add_conflicting_columns,
)

METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def create_pages_df(spark, rows):
    column_types = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "seen": pa.timestamp("us", "UTC"),
    }
    return add_conflicting_columns(create_df(spark, rows, **column_types))


def compute_expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, html in rows]
    payloads_with_ids = sorted(
        (row for row in payloads if row[0] is not None), reverse=True
    )
    min_id_by_payload = {payload: page_id for page_id, payload in payloads_with_ids}
    for page_id, payload in payloads:
        original_id = (
            min_id_by_payload.get(payload, page_id) if len(payload) >= 100 else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_reference


def make_edge_case_pages():
    def make_timestamp(day_offset):
        return datetime(2024, 1, 1 + day_offset % 9, tzinfo=UTC)

    rows = [
        (500 - n, "http://www.hot.test/?b=1&a=2", prose(n % 3, 40), make_timestamp(n))
        for n in range(120)
    ]
    rows += [
        (n, f"https://site{n % 7}.test/{n % 5}", prose(n, n), make_timestamp(n))
        for n in range(60)
    ]
    rows += [
        (600 + n, "http://a.test/", html, make_timestamp(0))
        for n, html in enumerate(["x" * 99, "é" * 50, None, ""] * 2)
    ]
    header_injection_payload = "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\0"
    rows += [
        (-(2**63), "http://a.test/ x\r\nWARC-Type: y", header_injection_payload, None),
        (2**63 - 1, None, prose(1, 200_000), None),
    ]
    return [
        *rows,
        (None, "", "é" * 50, None),
        (None, "no url: é", prose(77, 50), None),
        rows[0],
        rows[119],
    ]


def test_archives_round_trip_and_index_is_sorted(spark, as_if_large, tmp_path):
    rows = make_edge_case_pages()
    output_dir = str(tmp_path / "a folder")
    manifest = warc.write_archives(
        create_pages_df(spark, rows), output_dir, captured_at="seen", archive_records=9
    ).collect()
    assert max(archive.n_records for archive in manifest) == 9
    index_df = build_capture_index(spark, output_dir, captures_per_range=15)
    assert_rows_equal(
        index_df.select(METADATA_COLUMNS),
        compute_expected_records([(page_id, html) for page_id, _, html, _ in rows]),
    )

    captures = sorted(index_df.collect(), key=lambda capture: capture.position)
    assert [capture.position for capture in captures] == list(range(1, len(rows) + 1))
    sort_keys = [
        (row.url_key, row.timestamp, row.page_id is not None, row.page_id)
        for row in captures
    ]
    assert sort_keys == sorted(sort_keys)
    visit_counts = Counter()
    html_by_page_id = {row[0]: row[2] or "" for row in rows}
    archive_dir = warc.get_archive_folder(spark, output_dir)
    for capture in captures:
        visit_counts[capture.url_key] += 1
        assert capture.visit == visit_counts[capture.url_key]
        if capture.record_type == "response":
            stored_record = next(
                warc.read_captures(archive_dir, capture.archive, capture.offset)
            )
            assert stored_record["payload"].decode() == html_by_page_id[capture.page_id]
    assert visit_counts["test,hot)/?a=2&b=1"] == 122


def test_records_follow_warc_spec_and_truncation_is_detected(spark, tmp_path):
    warc.write_archives(
        create_pages_df(spark, [(1, "http://a.test/", "hé", None)]), str(tmp_path)
    )
    [archive] = (tmp_path / "archives").iterdir()
    header, _, block = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 1970-01-01T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        "\r\n\r\nhé\r\n\r\n".encode()
    )
    archive.write_bytes(archive.read_bytes()[:-9])
    with pytest.raises(Exception, match="ends inside a record"):
        build_capture_index(spark, str(tmp_path))


@pytest.mark.parametrize("count", range(12))
def test_loser_tree_merges_sorted_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(30), k=rng.randrange(8))) for _ in range(count)]
    assert list(loser_tree_merge(runs)) == sorted(sum(runs, []))


def test_url_key_canonicalizes_urls():
    assert url_key("http://www.Example.org/A?y&x#top") == "org,example)/a?x&y"
    assert url_key("https://user@a.b.test:443") == "test,b,a)/"
    assert url_key("https://a.test:8080?") == "test,a:8080)/"
    assert url_key("about:blank") == "about:blank"


def test_empty_input(spark, tmp_path):
    assert warc.write_archives(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert build_capture_index(spark, str(tmp_path)).count() == 0


def test_query_matches_reference(spark):
    expected = compute_expected_records(read_sample_rows("pages", "page_id", "html"))
    assert_rows_equal(
        queries.archived_pages(spark, get_data_dir()).select(METADATA_COLUMNS), expected
    )
