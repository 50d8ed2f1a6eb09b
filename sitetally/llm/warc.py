"""Read and write Zstandard-compressed WARC 1.1 web archives (`.warc.zst`).

Each archive starts with a skippable frame containing a dictionary trained on its first records.
Each record is a separate frame, so it can be read independently and still compresses well.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitetally.llm.arrays import split_batch_by_bytes
from sitetally.llm.corpus import Batches, to_keyed_texts, map_batches, stored_steps
from sitetally.operators.joins import skew_aware_join
from sitetally.sources.files import Location, literal_path

SUFFIX = ".warc.zst"

# Frame magic numbers and revisit profile defined by the Zstandard and WARC specifications.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_EXTENSION_FRAME_MAGIC = 0x184D2A50
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_FRAME_HEADER_FORMAT = "<II"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_TRAINING_BYTES = 2**21
_TRAINING_SAMPLE_BYTES = 2**13
_MIN_TRAINING_SAMPLES = 16
_BATCH_BYTES = 2**22
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, archive string"
)


def _sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialize_record(page: dict, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {digest}').urn}>"

    payload = page["text"]
    original_page_id = page["refers_to"]
    digest = _sha1(payload)
    is_revisit = original_page_id is not None
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_headers}Content-Length: {len(payload)}\r\n\r\n".encode() + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["doc_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", _URI_CHARACTERS),
        "WARC-Page-ID": page["doc_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_page_id) if is_revisit else None,
        "WARC-Refers-To-Page-ID": original_page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha1(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _take_by_size(items: Iterator[bytes], remaining_bytes: int) -> list[bytes]:
    """Consume items until their total size reaches `remaining_bytes` or the iterator ends."""
    batch = []
    while remaining_bytes > 0 and (item := next(items, None)) is not None:
        batch.append(item)
        remaining_bytes -= len(item)
    return batch


def _train_dictionary(
    records: list[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a dictionary of at most `max_bytes`, repeating samples if the trainer needs more."""
    chunk_size = _TRAINING_SAMPLE_BYTES
    chunks = (
        record[i : i + chunk_size]
        for record in records
        for i in range(0, len(record), chunk_size)
    )
    samples = _take_by_size(chunks, _TRAINING_BYTES)
    target_bytes = max(sum(map(len, samples)) // 32, 1024)
    samples *= -(-_MIN_TRAINING_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        min(max_bytes, target_bytes), samples, k=256, d=8, f=18, level=level
    )


def _build_archives(
    date: str, archive_bytes: int, dictionary_bytes: int, level: int, batches: Batches
) -> Batches:
    chunks = (
        chunk
        for batch in batches
        for chunk in split_batch_by_bytes(batch, "text", _BATCH_BYTES)
    )
    records = (
        _serialize_record(page, date) for chunk in chunks for page in chunk.to_pylist()
    )
    while training_records := _take_by_size(
        records, min(_TRAINING_BYTES, archive_bytes)
    ):
        dictionary = _train_dictionary(training_records, dictionary_bytes, level)
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        compress = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        ).compress
        frames = [
            struct.pack(
                _FRAME_HEADER_FORMAT, _DICTIONARY_FRAME_MAGIC, len(compressed_dict)
            ),
            compressed_dict,
        ]
        frames += map(compress, training_records)
        frames += _take_by_size(
            map(compress, records), archive_bytes - sum(map(len, frames))
        )
        yield pa.record_batch([pa.array([b"".join(frames)])], ["archive"])


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**25,
    dictionary_bytes: int = 2**16,
    level: int = 3,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to archives in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated across archives: the page
    with the largest ID becomes the response record and the others become revisits that refer to it.

    Null HTML is written as an empty payload, and payloads are never truncated. A null URL becomes
    `about:blank`, and invalid URI characters are percent-encoded. Pages with a null ID are never
    referenced. Pages that tie for the largest ID, such as duplicate rows, are all responses.
    Other columns are ignored. Empty input produces a directory with no archives.

    Args:
        captured_at: Capture timestamp of the records. Defaults to the current time.
        archive_bytes: Size at which to start a new archive. Each task buffers one in memory.
    """
    spark = pages.sparkSession
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    url = F.col("url").cast("string").cast("binary").alias("url")
    hashed_pages = to_keyed_texts(pages, "page_id", "html", url).withColumn(
        "content", F.unhex(F.sha2("text", 256))
    )
    with stored_steps(spark) as intermediates:
        duplicate_payloads = intermediates.store(
            hashed_pages.filter(F.octet_length("text") >= min_revisit_bytes)
            .groupBy("content")
            .agg(F.max("doc_id").alias("response"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        refers_to = F.nullif(F.col("response"), F.col("doc_id")).alias("refers_to")
        joined_df = skew_aware_join(
            hashed_pages, duplicate_payloads, ["content"], "left", spread_by=["doc_id"]
        )
        archives = joined_df.select("doc_id", "url", "text", refers_to).mapInArrow(
            partial(_build_archives, date, archive_bytes, dictionary_bytes, level),
            "archive binary",
        )
        # Spark's text writer preserves raw bytes, supports every file system and commits each task
        # once. It requires a line separator, so use an empty skippable frame, which readers ignore.
        line_separator = struct.pack(
            _FRAME_HEADER_FORMAT, _EXTENSION_FRAME_MAGIC, 0
        ).decode()
        writer = archives.select(F.col("archive").cast("string")).write
        writer.option("maxRecordsPerFile", 1).text(
            output_dir, compression="none", lineSep=line_separator
        )

    output_path = Location(spark, output_dir)
    for file in output_path.data_files():
        if file.size:
            output_path.at(file.path).move_to(
                output_path.at(file.path.removesuffix(".txt") + SUFFIX)
            )


def _open_archive(archive: bytes) -> BinaryIO:
    magic, frame_size = struct.unpack_from(_FRAME_HEADER_FORMAT, archive)
    dictionary = None
    if magic == _DICTIONARY_FRAME_MAGIC:
        header_size = struct.calcsize(_FRAME_HEADER_FORMAT)
        frame_data = archive[header_size : header_size + frame_size]
        is_compressed = frame_data.startswith(zstandard.FRAME_HEADER)
        dict_data = zstandard.decompress(frame_data) if is_compressed else frame_data
        dictionary = zstandard.ZstdCompressionDict(dict_data)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    return io.BufferedReader(reader)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line into a dict keyed by lowercase name."""
    lines = iter(lambda: stream.readline().decode(errors="replace").strip(), "")
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_records(path: str, archive: bytes) -> Iterator[dict]:
    def parse_optional_int(value: str | None) -> int | None:
        return None if value is None else int(value)

    stream = _open_archive(archive)
    while version := stream.readline():
        fields = _read_header_fields(stream)
        block = io.BytesIO(stream.read(int(fields.get("content-length", 0))))
        if not version.startswith(b"WARC/") or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"A record of {path} is broken")
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_headers = _read_header_fields(block)
        if fields["warc-type"] == "response":
            payload = block.read()
            payload_bytes = len(payload)
            digest = hashlib.sha1(payload).digest()
        else:
            payload = None
            payload_bytes = parse_optional_int(http_headers.get("content-length"))
            digest = base64.b32decode(
                fields["warc-payload-digest"].removeprefix("sha1:")
            )
        yield {
            "page_id": parse_optional_int(fields.get("warc-page-id")),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": parse_optional_int(fields.get("warc-refers-to-page-id")),
            "payload_bytes": payload_bytes,
            "payload_digest": digest.hex(),
            "payload": payload,
            "archive": path,
        }


def _read_record_batches(files: pa.RecordBatch) -> Iterator[dict]:
    archives = zip(files["path"], files["content"])
    records = chain.from_iterable(
        _parse_records(path.as_py(), data.as_py()) for path, data in archives
    )
    for first_record in records:
        batch, batch_bytes = [first_record], len(first_record["payload"] or b"")
        while batch_bytes < _BATCH_BYTES and (record := next(records, None)):
            batch.append(record)
            batch_bytes += len(record["payload"] or b"") + len(record["archive"])
        yield {name: [record[name] for record in batch] for name in first_record}


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from a directory of archives.

    Each row has `page_id`, `url`, `record_type`, `record_id` and `archive`, plus the
    `payload_bytes` and hex SHA-1 `payload_digest` of the full payload. Responses include `payload`,
    and revisits include the referenced page ID in `refers_to`. A malformed record fails the job.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}")
    files = reader.load(literal_path(input_dir)).select("path", "content")
    return map_batches(files, _read_record_batches, _RECORD_SCHEMA, iter)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its referenced response in the output of `read_warc`."""
    join_keys = ["refers_to", "payload_digest"]
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    payloads = responses.select(
        F.col("page_id").alias("refers_to"), "payload_digest", "payload"
    )
    resolved_df = skew_aware_join(
        revisits,
        payloads.dropDuplicates(join_keys),
        join_keys,
        "left",
        spread_by=["page_id"],
    )
    return responses.unionByName(resolved_df)
