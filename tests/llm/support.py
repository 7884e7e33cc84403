"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names the operators use internally.
CONFLICTING_COLUMNS = "row size text_hash result_id spans kept score shard words length held_out component".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, "a text without an id"),
    (None, None),
    (9004, "one row that is there twice"),
    (9004, "one row that is there twice"),
    (9005, "the first of two texts under one id"),
    (9005, "and this is the second of them"),
    (
        -(2**63),
        "ÄÖÜ äöü İ ǅ Σς 漢字 😀 non\xa0breaking\u2003em \x00nul \x1cseparator\x85next",
    ),
    (2**63 - 1, "word"),
]


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns that conflict with internal column names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": to_string_array([row[1] for row in rows]),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).coalesce(partitions)
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (page_id, url, html) rows, with extra columns that conflict with internal column names."""
    ids, urls, bodies = ([row[i] for row in rows] for i in range(3))
    table = pa.table(
        {
            "page_id": pa.array(ids, pa.int64()),
            "url": to_string_array(urls),
            "html": to_string_array(bodies),
        }
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).coalesce(2),
        "text",
        "title",
        "payload",
        "sha1",
        "refers_to",
    )


def to_string_array(values: list) -> pa.Array:
    return pa.array(values, pa.string())


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def read_table_rows(table_dir, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_dir / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]
