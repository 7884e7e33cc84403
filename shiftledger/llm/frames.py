"""DataFrame helpers for the corpus operators: input preparation, Arrow batch processing and joins to documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftledger.operators.sizing import estimate_size_bytes
from shiftledger.sources.staging import WriteResult, stage

# Target amount of text that a task processes at a time. A single longer text is not split.
CHUNK_BYTES = 4 * 2**20
# Maximum row count for broadcasting a table with a few numeric columns.
BROADCAST_ROWS = 500_000
# Join key between results and documents. The hash distinguishes different texts with a null or duplicate id.
DOC_KEY = ["doc_id", "text_hash"]

_MIN_SCAN_SPLIT_BYTES = 4 * 2**20
_MIN_TASK_INPUT_BYTES = 2**19


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return repartition_if_small(
        docs.select(
            col("doc_id").cast("long"), null_to_empty(col("text")).alias("text")
        ),
        "doc_id",
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input that is too small for its scan to use all cores. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_INPUT_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SCAN_SPLIT_BYTES
        else df
    )


def null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def with_text_hash(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn("text_hash", xxhash64("text"))


def broadcast_if_small(staged: WriteResult) -> DataFrame:
    """Return the staged fixed-width rows, with a broadcast hint if there are at most `BROADCAST_ROWS` of them."""
    return broadcast(staged.rows) if staged.count <= BROADCAST_ROWS else staged.rows


def join_on_doc_key(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents (`doc_id`, `text`) to results keyed by `DOC_KEY`, then drop the results' key columns."""
    results_df = results_df.withColumnsRenamed(
        {"doc_id": "result_id", "text_hash": "result_hash"}
    )
    id_matches = docs["doc_id"].cast("long").eqNullSafe(results_df["result_id"])
    hash_matches = xxhash64(null_to_empty(docs["text"])) == results_df["result_hash"]
    return docs.join(results_df, id_matches & hash_matches, how).drop(
        results_df["result_id"], results_df["result_hash"]
    )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose `DOC_KEY` appears in `rejected_df`, preserving all columns."""
    return join_on_doc_key(
        docs,
        broadcast_if_small(stage(rejected_df.select(*DOC_KEY).distinct())),
        "left_anti",
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields its output columns in schema order, as arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of rows to produce the columns of `schema`."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, sized_by, size)), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], sized_by: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of the batches, each with about `size` bytes in the `sized_by` column."""
    for batch in batches:
        byte_lengths = pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths) // size
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
