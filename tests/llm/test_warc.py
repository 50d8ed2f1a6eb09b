"""Tests for lossless WARC round trips and archive file layout. All pages are synthetic."""

import hashlib
import struct
from collections import Counter

import pytest
import zstandard

from sitetally.llm.warc import read_warc, resolve_revisits, write_warc
from tests.compare import collect_multiset
from tests.llm.corpora import make_documents_df, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_TEMPLATE = f"<html><nav>{generate_text('menu', 150)}</nav><p>{{}}</p></html>"


def decompress_frames(archive):
    """Decompress each record's frame independently and yield its compressed size and content."""
    magic, dict_size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + dict_size])
    )
    remaining = archive[8 + dict_size :]
    while remaining.startswith(zstandard.FRAME_HEADER):
        assert (
            zstandard.get_frame_parameters(remaining).dict_id
            == dictionary.dict_id()
            != 0
        )
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(remaining)
        yield len(remaining) - len(decompressor.unused_data), record
        remaining = decompressor.unused_data
    assert remaining == struct.pack("<II", 0x184D2A50, 0)


def test_round_trip_preserves_payloads(spark, tmp_path, no_broadcast):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    long_text = generate_text("long", 600_000)
    cases = [
        *((page_id, at_threshold, 9) for page_id in (-3, 0, 1, 1, None)),
        *2 * [(9, at_threshold, None)],
        *((page_id, below_threshold, None) for page_id in (10, 11)),
        (12, None, None),
        (13, "", None),
        (14, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00🙂", None),
        (15, long_text, 16),
        (16, long_text, None),
    ]
    urls = {12: None, 13: "http://example.org/a b/é\r\nWARC-Type: revisit"}
    rows = [
        (page_id, urls.get(page_id, "http://example.org/"), html)
        for page_id, html, _ in cases
    ]
    output_dir = str(tmp_path / "archives [1]")
    write_warc(make_documents_df(spark, rows, PAGES_SCHEMA), output_dir)

    records_df = resolve_revisits(read_warc(spark, output_dir))
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ]
    assert collect_multiset(records_df.select(columns)) == Counter(
        (
            page_id,
            record_type,
            refers_to,
            payload,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        for page_id, html, refers_to in cases
        for record_type, payload in [
            ("revisit" if refers_to else "response", (html or "").encode())
        ]
    )
    assert dict(
        records_df.filter("page_id IN (12, 13)").select("page_id", "url").collect()
    ) == {
        12: "about:blank",
        13: "http://example.org/a%20b/%C3%A9%0D%0AWARC-Type:%20revisit",
    }


def test_writes_one_dictionary_compressed_frame_per_record(spark, tmp_path):
    rows = [
        (i, f"http://example.org/{i}", HTML_TEMPLATE.format(generate_text(i, 20)))
        for i in range(1500)
    ]
    write_warc(
        make_documents_df(spark, rows, PAGES_SCHEMA),
        str(tmp_path / "out"),
        archive_bytes=100_000,
    )
    archives = list((tmp_path / "out").glob("*.warc.zst"))
    sizes, records = zip(
        *(frame for path in archives for frame in decompress_frames(path.read_bytes()))
    )
    assert len(archives) > 3 and len(records) == len(rows)
    assert all(
        record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") for record in records
    )
    assert sum(sizes) < 0.5 * sum(len(zstandard.compress(record)) for record in records)


def test_read_fails_on_truncated_record(spark, tmp_path):
    # This archive is intentionally corrupt.
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 99\r\n\r\nshort"
    (tmp_path / "cut.warc.zst").write_bytes(zstandard.compress(record))
    with pytest.raises(Exception, match="is broken"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    pages_df = make_documents_df(spark, [], PAGES_SCHEMA)
    output_dir = str(tmp_path / "out")
    write_warc(pages_df, output_dir)
    assert read_warc(spark, output_dir).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_warc(pages_df, output_dir)
