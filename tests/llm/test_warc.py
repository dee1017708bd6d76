"""Round-trip tests for WARC archives, covering full scans and random access to individual records."""

import hashlib
import io
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import plans
from tablewright.llm.plans_sql import ARCHIVED_PAGES
from tablewright.llm.seekable import SeekableReader, SeekableWriter
from tablewright.llm.warc import WarcArchive, resolve_revisits
from tests.llm.corpus import create_documents_df, generate_text, select
from tests.support import assert_rows, rows_of

PAGE_SCHEMA = "page_id long, url string, html string"


def compress_records(records, frame_bytes):
    sink = io.BytesIO()
    writer = SeekableWriter(sink, frame_bytes)
    locations = [writer.append(record) for record in records]
    writer.finish()
    return sink.getvalue(), locations


def decompress_zstd(compressed):
    return (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )


@given(st.lists(st.binary(min_size=1, max_size=40)), st.integers(1, 100))
def test_records_round_trip_with_seekable_reader_and_standard_decoder(
    records, frame_bytes
):
    compressed, locations = compress_records(records, frame_bytes)
    reader = SeekableReader(pa.BufferReader(compressed))
    for record, (frame_index, offset) in zip(records, locations, strict=True):
        assert reader.frame(frame_index)[offset : offset + len(record)] == record
    assert decompress_zstd(compressed) == b"".join(records)


def test_reader_detects_corruption():
    # Both files are corrupted on purpose.
    compressed, _ = compress_records([b"stored as it is"], 10)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(compressed[:-1]))
    with pytest.raises(ValueError, match="frame 0"):
        SeekableReader(pa.BufferReader(compressed.replace(b"stored", b"spoilt"))).frame(
            0
        )


def test_archived_pages_plan_matches_sql(spark, sample_data):
    records_df = plans.archived_pages(spark, sample_data.path)
    assert_rows(
        records_df.drop("record_id", "url"), select(sample_data.path, ARCHIVED_PAGES)
    )


def test_edge_case_pages_and_heavily_duplicated_payload_round_trip(
    spark, tmp_path, at_any_size
):
    short_html = "é" * 49 + "x"
    long_html = "é" * 50
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        *(
            (page_id, f"http://example.invalid/{page_id}", long_html)
            for page_id in range(-3, 200)
        ),
        *[
            (300, None, None),
            (301, None, ""),
            (302, "a", short_html),
            (303, "a", short_html),
            (None, "b", long_html),
        ],
        *[
            (304, "c", warc_like_html * 5),
            (304, "c", warc_like_html * 5),
            (305, "d", generate_text(0, 200_000)),
        ],
    ]
    archive = WarcArchive(spark, str(tmp_path / "an archive"))
    archive.write(
        create_documents_df(spark, pages, PAGE_SCHEMA),
        frame_bytes=2000,
        bundle_bytes=3000,
    )
    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        is_revisit = html == long_html and page_id not in (-3, None)
        type_and_reference = ("revisit", -3) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                url,
                *type_and_reference,
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    assert_rows(
        resolve_revisits(archive.records(), "payload").drop(
            "record_id", "refers_to_record"
        ),
        expected,
    )
    assert archive.index().select("bundle").distinct().count() > 4


def test_record_lookup_reads_only_its_own_frame(spark, tmp_path):
    pages = [
        (
            page_id,
            f"http://example.invalid/ü {page_id}\r\nX: y",
            generate_text(page_id, 50),
        )
        for page_id in range(9)
    ]
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        create_documents_df(spark, pages, PAGE_SCHEMA).coalesce(1),
        datetime(2025, 3, 1, tzinfo=UTC),
        frame_bytes=1,
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    headers = (
        decompress_zstd(bundle.read_bytes())
        .partition(b"\r\n\r\n")[0]
        .decode()
        .split("\r\n")
    )
    assert (
        headers[:2] == ["WARC/1.1", "WARC-Type: response"]
        and "WARC-Date: 2025-03-01T00:00:00Z" in headers
    )

    # Corrupt the first frame and simulate a partial bundle left by a failed task.
    bundle.write_bytes(bytes(50) + bundle.read_bytes()[50:])
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"half")
    records_df = archive.records(archive.index().where("page_id = 5")).select(
        "url", "payload"
    )
    assert rows_of(records_df) == [
        ("http://example.invalid/%C3%BC%205%0D%0AX:%20y", pages[5][2].encode())
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    records_df = (
        WarcArchive(spark, str(tmp_path))
        .write(create_documents_df(spark, [], PAGE_SCHEMA))
        .records()
    )
    assert_rows(resolve_revisits(records_df, "payload"), [])
