import io
import re

import pytest
import zstandard

from hazeworks.llm import warc
from hazeworks.llm.seekable import SeekableReader, SeekableWriter
from hazeworks.llm.tables import PAGES
from hazeworks.llm.warc_records import build_page_record, parse_record
from tests.llm import corpus
from tests.support import get_file_mtimes, sorted_tuples, tuples, utc


def archive(spark, archive_dir, rows, **options):
    pages_df = corpus.with_conflicting_columns(corpus.table(spark, rows, PAGES.ddl))
    warc.write_archive(pages_df, str(archive_dir), **options)
    return warc.resolve_revisits(warc.read_records(spark, str(archive_dir)), "payload")


def test_seekable_file_supports_random_access_and_standard_decompression():
    buffer = io.BytesIO()
    records = [bytes([n]) * 40 for n in range(9)] + [b"large" * 99]
    writer = SeekableWriter(buffer, frame_bytes=100)
    positions = [writer.append(record) for record in records]
    writer.finish()
    data = buffer.getvalue()
    assert positions == [(n // 2, n % 2 * 40) for n in range(9)] + [(5, 0)]
    assert data[-9:] == bytes.fromhex("06000000 00 b1ea928f")
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(records)

    # Deliberately corrupt the first frame.
    reader = SeekableReader(io.BytesIO(bytes(8) + data[8:]))
    assert reader.read(*positions[7], 40) == records[7]
    with pytest.raises(zstandard.ZstdError):
        reader.read(0, 0, 40)
    with pytest.raises(ValueError, match="no seek table"):
        SeekableReader(io.BytesIO(data[:-1]))


def test_record_follows_warc_format():
    _, data = build_page_record(
        7, "http://example.org/a b\r\nX: é", b"abc", None, "2024-01-01T00:00:00Z"
    )
    assert data.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Payload-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n" in data
    assert parse_record(data)[1:] == (
        "response",
        7,
        "http://example.org/a%20b%0D%0AX:%20%C3%A9",
        None,
        b"abc",
    )
    with pytest.raises(ValueError, match="whole WARC record"):
        parse_record(data[:-5])


def test_duplicates_at_size_threshold_become_revisits_of_max_page_id(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (
            n,
            f"http://example.org/{n}",
            (large_html, small_html, f"{large_html}{n}")[n % 3],
        )
        for n in range(300)
    ]
    records_df = archive(
        spark, tmp_path / "an archive", rows, frame_bytes=4000, bundle_bytes=5000
    )
    revisit_ids = range(0, 297, 3)
    assert sorted_tuples(
        records_df, "page_id", "url", "payload", "record_type", "refers_to"
    ) == [
        (
            n,
            url,
            html.encode(),
            *(("revisit", 297) if n in revisit_ids else ("response", None)),
        )
        for n, url, html in rows
    ]
    assert len(get_file_mtimes(tmp_path, ".warc.zst")) > 3


def test_reads_records_by_id_and_ignores_unindexed_bundles(spark, tmp_path):
    rows = [(n, None, f"page {n}") for n in range(100)]
    archive(spark, tmp_path, rows, frame_bytes=2000, captured_at=utc("2024-05-06"))
    bundle = next(iter(get_file_mtimes(tmp_path, ".warc.zst"))).read_bytes()
    (tmp_path / "bundles" / "of-a-lost-task.warc.zst").write_bytes(bundle[:100])

    index_df = warc.read_index(spark, str(tmp_path)).filter("page_id IN (3, 77)")
    records_df = warc.read_records(spark, str(tmp_path), index_df.union(index_df))
    assert sorted_tuples(records_df, "payload") == [(b"page 3",), (b"page 77",)]
    assert len(tuples(warc.read_records(spark, str(tmp_path)))) == 100
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(bundle, read_across_frames=True)
        .read()
    )
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
    assert set(re.findall(rb"WARC-Date: (\S+)", decompressed)) == {
        b"2024-05-06T00:00:00Z"
    }


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [*corpus.EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"]
    large_html = "y" * 1000
    rows = [(n, "", text) for n, text in enumerate(texts)] + [
        (n, None, large_html) for n in (None, 50, 60, 60)
    ]
    actual = sorted_tuples(
        archive(spark, tmp_path, rows), "page_id", "payload", "refers_to"
    )
    response_rows = [(n, (text or "").encode(), None) for n, text in enumerate(texts)]
    payload = large_html.encode()
    assert actual == [
        (None, payload, 60),
        *response_rows,
        (50, payload, 60),
        *[(60, payload, None)] * 2,
    ]
