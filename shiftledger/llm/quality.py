"""Document quality filter: two heuristic rules, then an isolation forest on the statistics of documents that pass.

The forest is unsupervised. Labels are only used to calibrate the anomaly score threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    expr,
    lit,
    when,
    xxhash64,
)

from shiftledger.llm.frames import map_batches, exclude_documents
from shiftledger.llm.isolation_forest import IsolationForest
from shiftledger.llm.rule_statistics import compute_rule_statistics
from shiftledger.sources.staging import stage

# Isolation forest features. All are ratios, so length alone never makes a document anomalous. Some capitalization
# and repetition is normal in good text, so those features are clipped to a lower bound.
_FEATURES = (
    "n_symbols / word_chars",
    "n_symbols / n_words",
    "n_letters / word_chars",
    "greatest(n_capitals / word_chars, 0.1)",
    "word_chars / n_words",
    "n_short_words / n_words",
    "n_letterless_words / n_words",
    "top_word_count / n_words",
    "greatest(n_dup_lines / n_lines, 0.3)",
    "greatest(n_repeat_words / n_words, 0.2)",
)
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    A document fails the heuristic rules if it has fewer than `min_words` words or more than `max_repeat_percent`
    percent of them are repeated. Each tree is fit on `points_per_tree` distinct texts, so at most
    `trees * points_per_tree` texts are sampled. Scoring and calibration use all documents and labels.
    `default_threshold` applies unless the labels include both good and bad documents.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 200
    points_per_tree: int = 64
    default_threshold: float = 0.68
    seed: int = 0


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `compute_rule_statistics` columns plus `base_failed`, `anomaly_score` and `kept` for each input row.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). The threshold minimizes the sum of the false positive
    and false negative rates over labelled documents that pass the heuristic rules; ties resolve to the middle
    candidate. A document whose score equals the threshold is kept.

    Null or blank texts fail the heuristic rules, and long texts are not truncated. Rows with null or duplicate ids are
    evaluated independently. Labels with nulls or unmatched ids are ignored, and conflicting labels resolve to bad.
    Empty input returns no rows, and extra columns are ignored.
    """
    too_short = col("n_words") < max(rules.min_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    num_passing = approx_count_distinct(when(~col("base_failed"), col("text_hash")))
    staged_stats = stage(
        compute_rule_statistics(docs).withColumn(
            "base_failed", too_short | too_repetitive
        ),
        texts=num_passing,
    )
    scored_df = stage(
        _with_anomaly_scores(staged_stats.rows, staged_stats.measures["texts"], rules)
    ).rows
    threshold = _calibrate_threshold(
        scored_df.where("NOT base_failed"), labels, rules.default_threshold
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") <= threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, preserving all columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, labels, rules).where("NOT kept")
    )


def _with_anomaly_scores(
    stats_df: DataFrame, num_passing: int, rules: QualityRules
) -> DataFrame:
    features = array(
        *(when(col("n_words") > 0, expr(ratio)).otherwise(0.0) for ratio in _FEATURES)
    )
    features_df = stats_df.withColumn("point", features)
    # Sample by text hash so duplicates count once; otherwise a frequent text could look like an inlier.
    sample_size = rules.trees * rules.points_per_tree
    keyed_df = features_df.where("NOT base_failed").withColumn(
        "lot", xxhash64("text_hash", lit(rules.seed)) / 2.0**64
    )
    candidates_df = (
        keyed_df.where(col("lot") + 0.5 < 2 * sample_size / max(num_passing, 1))
        .select("lot", "point")
        .distinct()
    )
    sample = (
        candidates_df.orderBy("lot")
        .limit(sample_size)
        .toArrow()["point"]
        .combine_chunks()
    )
    forest = IsolationForest.fit(
        _to_feature_matrix(sample), rules.trees, rules.points_per_tree, rules.seed
    )

    def score_batch(batch: pa.RecordBatch) -> list:
        return [*batch.columns[:-1], forest.scores(_to_feature_matrix(batch["point"]))]

    schema = f"{stats_df.schema.toDDL()}, anomaly_score double"
    return map_batches(features_df, lambda batches: map(score_batch, batches), schema)


def _to_feature_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(_FEATURES))


def _calibrate_threshold(
    scored_df: DataFrame, labels: DataFrame, default: float
) -> float:
    deduped_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
    )
    score_bin = ceil(col("anomaly_score") * _SCORE_STEPS).alias("step")
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for quality, bin_idx, count in (
        scored_df.join(deduped_labels, "doc_id")
        .groupBy("quality", score_bin)
        .count()
        .collect()
    ):
        histogram[quality, bin_idx] = count
    if not histogram.sum(1).all():
        return default
    false_positive_rate, true_positive_rate = histogram.cumsum(1) / histogram.sum(
        1, keepdims=True
    )
    youden_j = true_positive_rate - false_positive_rate
    best_bins = np.flatnonzero(youden_j == youden_j.max())
    return (
        int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
        if youden_j.max() > 0
        else default
    )
