"""Read and write WARC archives as seekable Zstandard bundles.

An archive is a directory. `bundles/` holds `.warc.zst` files whose records are grouped into independent frames, with a
seek table at the end. `index/` is a Parquet table that maps each record id to its bundle, its frame and its offset in
that frame. Readers use the index, which Spark commits last, so they never see partial output from failed tasks.

Tasks open bundles through Arrow's file systems: HDFS, the common object stores, or a mount shared by all executors.
"""

import hashlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length, unhex

from shiftledger.llm.frames import (
    CHUNK_BYTES,
    broadcast_if_small,
    iter_chunks,
    map_batches,
    null_to_empty,
    repartition_if_small,
)
from shiftledger.llm.seekable import SeekableReader, SeekableWriter
from shiftledger.operators.joins import lookup_join
from shiftledger.sources.filesystem import qualify_path
from shiftledger.sources.staging import WriteResult, stage, staging_scope

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Number of consecutive frames assigned to the same task when reading an archive.
_FRAMES_PER_RUN = 4


class _WarcRecord(NamedTuple):
    record_id: str
    page_id: int | None
    content: bytes


@staging_scope()
def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_from_bytes: int = 0,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
    level: int = 3,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new archive.

    Payloads of at least `revisit_from_bytes` are deduplicated: the page with the smallest id is written as a response,
    and the others as revisit records that reference it and have no payload. A frame is closed once it has
    `frame_bytes` of records, and a bundle once it has `bundle_bytes` of frames.

    Null html becomes an empty payload, and payloads are never split across frames. A null or empty URL is written as
    `about:blank`; whitespace, control and non-ASCII characters in other URLs are percent-encoded. Rows with the same id
    and payload produce duplicate records. A row with a null id is always a response and is never referenced by a
    revisit. Empty input produces an empty index, and other columns are ignored.
    """
    bundles_uri = qualify_path(pages.sparkSession, f"{folder}/bundles")
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        records = (
            _build_record(warc_date, **page)
            for chunk in iter_chunks(batches, "payload")
            for page in chunk.to_pylist()
        )
        frames = _batch_by_size(records, frame_bytes)
        fs, directory = FileSystem.from_uri(quote(bundles_uri, safe=":/@"))
        for first_frame in frames:
            bundle_name = f"{uuid4().hex}.warc.zst"
            index_rows = []
            fs.create_dir(directory)
            with fs.open_output_stream(
                f"{directory}/{bundle_name}", compression=None
            ) as file:
                writer = SeekableWriter(file, level)
                for frame in chain([first_frame], frames):
                    frame_id, offset = (
                        writer.write_frame(
                            b"".join(record.content for record in frame)
                        ),
                        0,
                    )
                    for record in frame:
                        index_rows.append(
                            (
                                record.record_id,
                                record.page_id,
                                bundle_name,
                                frame_id,
                                offset,
                                len(record.content),
                            )
                        )
                        offset += len(record.content)
                    if file.tell() >= bundle_bytes:
                        break
                writer.write_table()
            yield map(list, zip(*index_rows))

    payload = null_to_empty(col("html")).cast("binary").alias("payload")
    payloads = repartition_if_small(
        pages.select(col("page_id").cast("long"), "url", payload), "page_id"
    )
    hashed_pages = payloads.withColumn("sha1", unhex(F.sha1("payload")))
    revisits = _find_revisits(
        hashed_pages.where(octet_length("payload") >= revisit_from_bytes)
    )
    pages_with_refs = hashed_pages.join(
        broadcast_if_small(revisits), ["page_id", "sha1"], "left"
    )
    map_batches(pages_with_refs, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: each record's `record_id`, `page_id`, `bundle`, `frame`, `offset` and `length`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by some or all rows of `read_index`. Only the required frames are read, once each.

    Returns `record_id`, `page_id`, `url`, `record_type`, the page that a revisit `refers_to`, `payload_bytes` and
    `payload_digest` of the full payload, and the `payload` of a response. A corrupt bundle fails the read.
    """
    bundles_uri = qualify_path(index.sparkSession, f"{folder}/bundles")

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, directory = FileSystem.from_uri(quote(bundles_uri, safe=":/@"))
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with fs.open_input_file(f"{directory}/{bundle_name}") as file:
                reader = SeekableReader(file)
                for frame_id, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.read_frame(frame_id)
                    yield from (
                        _parse_record(
                            frame[entry["offset"] : entry["offset"] + entry["length"]]
                        )
                        for entry in frame_entries
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        return (
            map(list, zip(*rows))
            for rows in _batch_by_size(iter_records(batches), CHUNK_BYTES)
        )

    # Index rows are far smaller than their records, so adaptive query execution must not coalesce these partitions.
    num_partitions = max(
        len(index.inputFiles()), index.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_index = index.repartition(
        num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_RUN)
    )
    return map_batches(
        partitioned_index.sortWithinPartitions("bundle", "frame", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _find_revisits(pages: DataFrame) -> WriteResult:
    digests = stage(pages.select("page_id", "sha1").where("page_id IS NOT NULL")).rows
    id_ranges = digests.groupBy("sha1").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicate_digests = stage(id_ranges.where("refers_to < last").drop("last")).rows
    return stage(
        lookup_join(digests, duplicate_digests, ["sha1"])
        .where("page_id > refers_to")
        .distinct()
    )


def _batch_by_size(rows: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Yield batches of about `target_bytes`. Each row's last field is assumed to hold most of its data."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[0]) + len(row[-1] or b"")
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _make_record_id(page_id: int | None, digest: str) -> str:
    return uuid5(NAMESPACE_URL, f"{page_id}/{digest}").urn


def _build_record(
    warc_date: str,
    page_id: int | None,
    sha1: bytes,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
):
    digest = b32encode(sha1).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    record_id = _make_record_id(page_id, digest)
    warc_headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        warc_headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        warc_headers["WARC-Refers-To"] = f"<{_make_record_id(refers_to, digest)}>"
        warc_headers["Refers-To-Page-ID"] = refers_to
    return _WarcRecord(
        record_id,
        page_id,
        _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE,
    )


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _LINE_END.join(lines).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    *header_blocks, payload = record[: -len(_BLANK_LINE)].split(_BLANK_LINE, 2)
    warc, http = (
        dict(line.split(": ", 1) for line in block.decode().split(_LINE_END)[1:])
        for block in header_blocks
    )
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = warc["WARC-Type"] == "response"
    if is_response and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(
            f"the payload of record {warc['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(warc[name]) if name in warc else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        warc["WARC-Record-ID"].strip("<>"),
        page_id,
        warc["WARC-Target-URI"],
        warc["WARC-Type"],
        refers_to,
        int(http["Content-Length"]),
        digest,
        payload if is_response else None,
    )
