import random
import zlib
from collections import Counter, defaultdict

import pytest

from shiftledger.llm import queries
from shiftledger.llm.sharding import (
    assign_shards,
    load_slot_map,
    rebalance,
    compute_document_sizes,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    read_table_rows,
)


def make_variable_length_rows(num_rows):
    rng = random.Random(1)
    return [(doc_id, f"{doc_id} " * rng.randint(1, 40)) for doc_id in range(num_rows)]


def imbalance(records, position="position"):
    """Return the ratio of largest to smallest shard size, after asserting that each shard's positions are contiguous."""
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    for record in records:
        shard_sizes[record.shard] += record.size
        positions_by_shard[record.shard].append(record[position])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    return max(shard_sizes.values()) / min(shard_sizes.values())


def test_adding_shard_moves_minimal_data_and_retains_old_map_versions(spark, tmp_path):
    sizes_df = compute_document_sizes(
        make_documents(spark, make_variable_length_rows(4000))
    )
    map_dir = str(tmp_path)
    initial_map, rerun_map, grown_map, shrunk_map = (
        rebalance(sizes_df, map_dir, num_shards) for num_shards in (4, 4, 5, 3)
    )
    assert (load_slot_map(spark, map_dir, 1), load_slot_map(spark, map_dir)) == (
        initial_map,
        shrunk_map,
    )
    assert (shrunk_map.version, rerun_map.shard_of_slot) == (
        4,
        initial_map.shard_of_slot,
    )

    initial_rows, grown_rows, shrunk_rows = (
        sorted(assign_shards(sizes_df, slot_map).collect())
        for slot_map in (initial_map, grown_map, shrunk_map)
    )
    assert max(map(imbalance, (initial_rows, grown_rows, shrunk_rows))) < 1.01
    assert {record.shard for record in shrunk_rows} == {0, 1, 2}
    moved_bytes = sum(
        old.size for old, new in zip(initial_rows, grown_rows) if old.shard != new.shard
    )
    assert moved_bytes < 0.21 * sum(record.size for record in initial_rows)


def test_duplicates_are_colocated_unless_they_cause_skew(spark, tmp_path):
    duplicate_rows = [
        (10_000 + i, "few" if i < 20 else "very many " * 10) for i in range(2000)
    ]
    sizes_df = compute_document_sizes(
        make_documents(spark, make_variable_length_rows(3000) + duplicate_rows)
    )
    assignments = assign_shards(
        sizes_df, rebalance(sizes_df, str(tmp_path), 8)
    ).collect()
    assert imbalance(assignments) < 1.01
    assert (
        len(
            {record.shard for record in assignments if 10_000 <= record.doc_id < 10_020}
        )
        == 1
    )


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 200_000)]
    docs_df = make_documents(spark, rows)
    slot_map = rebalance(compute_document_sizes(docs_df), str(tmp_path / "maps"), 3)
    assignments_df = assign_shards(compute_document_sizes(docs_df), slot_map)
    assert collect_row_counts(assignments_df, "doc_id", "size") == Counter(
        (doc_id, len((text or "").encode()) + 8) for doc_id, text in rows
    )
    assert imbalance(assignments_df.collect()) > 1

    write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_row_counts(written_df, "doc_id", "text") == Counter(rows)
    assert collect_row_counts(written_df, "doc_id", "shard") == collect_row_counts(
        assignments_df, "doc_id", "shard"
    )


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    sizes_df = compute_document_sizes(make_documents(spark, []))
    slot_map = rebalance(sizes_df, str(tmp_path), 4)
    assert Counter(slot_map.shard_of_slot) == dict.fromkeys(range(4), 2048)
    assert assign_shards(sizes_df, slot_map).count() == 0
    with pytest.raises(ValueError):
        rebalance(sizes_df, str(tmp_path), 0)


def test_sample_corpus_is_sharded_evenly(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    assignments = queries.shard_assignments(spark, str(sample_dir)).collect()
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:3] for row in assignments) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
    assert {row.shard for row in assignments} == set(range(24))
    assert imbalance(assignments, "slot") < 1.01
