"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the documents output by the previous stage, and the directory of auxiliary tables. Its
output is written to Parquet before the next stage starts, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shiftledger.llm.decontamination import drop_contaminated
from shiftledger.llm.jaccard import drop_near_duplicates
from shiftledger.llm.pii import fit_pii_model, redact_pii
from shiftledger.llm.quality import drop_low_quality
from shiftledger.llm.queries import pack_with_checksums, read_table
from shiftledger.sources.filesystem import qualify_path
from shiftledger.sources.staging import (
    create_scratch_folder,
    staging_scope,
    write_folder,
)


def limit_native_memory(spark: SparkSession) -> None:
    """Configure the session to limit executor off-heap memory usage, without overriding values that are already set.

    Reduces the Arrow batch size. On a mounted file system, also disables vectored Parquet reads, because each thread in
    their pool retains a direct buffer as large as a column chunk of the text column.
    """
    settings = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}
    if qualify_path(spark, create_scratch_folder(spark, "probe").path).startswith(
        "file:"
    ):
        settings["parquet.hadoop.vectored.io.enabled"] = "false"
    for key, value in settings.items():
        spark.conf.set(key, spark.conf.get(key, None) or value)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or anomalous documents. As the first stage, this also configures the session."""
    limit_native_memory(spark)
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if the column is present."""
    redacted_df = redact_pii(docs, fit_pii_model(docs))
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning one row per segment."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`. The result lies under `spark.checkpoint.dir`.

    Null and blank texts go in the first stage, and repeated rows in the second. Texts of any length are handled whole,
    and null ids and further columns are carried along until packing. An empty table gives no pieces.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for stage_name, stage_fn in STAGES:
        output_folder = create_scratch_folder(spark, stage_name)
        with staging_scope():
            docs = write_folder(stage_fn(spark, docs, sf_dir), output_folder).rows
        if previous_folder:
            previous_folder.discard()
        previous_folder = output_folder
    return docs
