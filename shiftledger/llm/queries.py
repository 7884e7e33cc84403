"""Queries that run the corpus operators with production settings, given a SparkSession and a folder of Parquet tables.

Each query returns a summary of the operator's output that is small enough to store and compare across runs.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from shiftledger.llm import sharding, warc
from shiftledger.llm.decontamination import find_contamination
from shiftledger.llm.frames import null_to_empty
from shiftledger.llm.html_text import extract_text
from shiftledger.llm.jaccard import jaccard_components
from shiftledger.llm.language_model import train_and_score
from shiftledger.llm.packing import pack_documents
from shiftledger.llm.pii import find_pii, fit_pii_model
from shiftledger.llm.quality import evaluate_quality
from shiftledger.llm.token_counts import count_tokens
from shiftledger.sources.staging import create_scratch_folder, stage

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 24


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    components_df = jaccard_components(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def visible_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and rendered text of each page."""
    return extract_text(read_table(spark, sf_dir, "pages"))


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token ids and their CRC-32."""
    segments_df = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_with_checksums(read_table(spark, sf_dir, "documents")).drop("token_ids")


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards, with its position in the shard as `slot`.

    `law` is the metric the shards are balanced on. `grown_shard` is null because a document's assignment after
    adding a shard also depends on the other documents.
    """
    checksum = crc32(null_to_empty(col("text")).cast("binary"))
    records = stage(
        sharding.compute_document_sizes(
            read_table(spark, sf_dir, "documents"), text_crc32=checksum
        )
    ).rows
    slot_map = sharding.rebalance(
        records, create_scratch_folder(spark, "slot-maps").path, NUM_SHARDS
    )
    return sharding.assign_shards(records, slot_map).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed a 4,096-token context window."""
    return count_tokens(
        read_table(spark, sf_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER),
        limit=4096,
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-likelihood under a language model trained on 6/7 of the corpus."""
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    _, scores_df = train_and_score(read_table(spark, sf_dir, "documents"), is_holdout)
    return scores_df


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return the record metadata."""
    folder = create_scratch_folder(spark, "archive").path
    warc.write_archive(
        read_table(spark, sf_dir, "pages"), folder, captured_at=datetime.now(UTC)
    )
    records = warc.read_records(warc.read_index(spark, folder), folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    quality_df = evaluate_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a hash of the spans that pass validation.

    Spans accepted only by the classifier have their kind prefixed with `likely_`.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = when(span["valid"], span["kind"]).otherwise(
                concat(lit("likely_"), span["kind"])
            )
            return concat_ws(":", kind, span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    def count_valid_spans(kind: str) -> Column:
        return (
            size(F.filter(valid_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, sf_dir, "documents")
    valid_spans = F.filter("spans", lambda span: span["valid"])
    return find_pii(docs, fit_pii_model(docs)).select(
        "doc_id",
        *map(count_valid_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(valid_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    matches_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
