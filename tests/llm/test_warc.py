import hashlib
import random
from base64 import b32encode
from collections import Counter
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import PythonException

from shiftledger.llm import queries
from shiftledger.llm.warc import read_index, read_records, write_archive
from tests.llm.support import collect_row_counts, pages, read_table_rows

CAPTURED_AT = datetime(2024, 3, 14, 12, tzinfo=UTC)
# Synthetic pages. Some contain text that mimics WARC record headers.
ROWS = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://b.example/ü ber\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, "http://b.example/", "<p>same</p>"),
    (5, "http://a.example/", "another text under the same id"),
    (None, "http://c.example/", "<p>same</p>"),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://d.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n漢\0\r\n\r\n",
    ),
    (10, "http://e.example/", "long " * 1_000_000),
]


def expected_records(rows, revisit_from_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, *_, html in rows]
    record_counts = Counter()
    for page_id, payload in payloads:
        canonical_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = (
            page_id not in (None, canonical_id) and len(payload) >= revisit_from_bytes
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        record_counts[
            page_id,
            len(payload),
            digest,
            *(("revisit", canonical_id) if is_revisit else ("response", None)),
        ] += 1
    return record_counts


def round_trip_warc(spark, archive_dir, rows, **write_options):
    write_archive(pages(spark, rows), str(archive_dir), CAPTURED_AT, **write_options)
    return read_records(read_index(spark, str(archive_dir)), str(archive_dir))


@pytest.mark.parametrize("revisit_from_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, revisit_from_bytes):
    records_df = round_trip_warc(
        spark, tmp_path / "an archive", ROWS, revisit_from_bytes=revisit_from_bytes
    )
    record_counts = collect_row_counts(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert record_counts == expected_records(ROWS, revisit_from_bytes)
    records = records_df.collect()
    payloads_by_digest = {
        record.payload_digest: record.payload.decode()
        for record in records
        if record.payload is not None
    }
    restored_pages = Counter(
        (record.page_id, payloads_by_digest[record.payload_digest])
        for record in records
    )
    assert restored_pages == Counter((page_id, html or "") for page_id, _, html in ROWS)
    assert {
        "about:blank",
        "http://b.example/%C3%BC%20ber%0D%0AWARC-Type:%20revisit",
    } < {record.url for record in records}


def test_reading_record_decompresses_only_its_frame(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (page_id, f"http://example.com/{page_id}", rng.randbytes(500).hex())
        for page_id in range(200)
    ]
    records_df = round_trip_warc(
        spark, tmp_path, rows, frame_bytes=5000, bundle_bytes=30_000
    )
    bundles = sorted(
        (tmp_path / "bundles").iterdir(), key=lambda file: -file.stat().st_size
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(b"".join(file.read_bytes() for file in bundles))
        .readall()
    )
    assert (
        len(bundles) > 2
        and decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 200
    )

    # Deliberately corrupt the first frame of one bundle.
    bundles[0].write_bytes(bytes(100) + bundles[0].read_bytes()[100:])
    intact_index_df = read_index(spark, str(tmp_path)).where(
        f"bundle = '{bundles[0].name}' AND frame = 2 AND offset > 0"
    )
    intact_records = read_records(intact_index_df, str(tmp_path)).collect()
    assert intact_records and all(
        record.payload.decode() == rows[record.page_id][2] for record in intact_records
    )
    assert {record.record_id for record in intact_records} == {
        entry.record_id for entry in intact_index_df.collect()
    }
    with pytest.raises(PythonException):
        records_df.collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path, []).count() == 0


def test_archived_sample_pages_match_expected_records(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assert collect_row_counts(
        queries.archived_pages(spark, str(sample_dir))
    ) == expected_records(read_table_rows(sample_dir, "pages", "page_id", "html"))
