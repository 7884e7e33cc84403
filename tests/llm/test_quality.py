import random
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm import queries
from shiftledger.llm.isolation_forest import IsolationForest
from shiftledger.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    generate_random_words,
    read_table_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_labels_df(spark, *rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "#",
        "|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(300)]
    vocab = [f"w{i}" for i in range(100_000)]
    boundary_cases = [
        vocab[:49],
        vocab[:50],
        vocab[:75] + vocab[:25],
        vocab[:74] + vocab[:26],
    ]
    rows = [
        *enumerate(
            [*texts, *map(" ".join, boundary_cases), " ".join(vocab + vocab[:3])]
        ),
        *EDGE_CASE_ROWS,
    ]
    quality_df = evaluate_quality(
        make_documents(spark, rows),
        make_labels_df(spark, (None, 1), (1, None), (2, 1), (2, 0), (-5, 0)),
    )
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*row) for row in rows
    )
    assert quality_df.where("kept IS NULL OR (kept AND base_failed)").count() == 0


def test_outliers_get_higher_anomaly_scores():
    points = np.random.default_rng(1).normal(size=(2000, 3))
    center_score, edge_score, outlier_score = IsolationForest.fit(
        points, 100, 256, 0
    ).scores(np.array([[0, 0, 0], [2, 0, 0], [6, 6, 6]]))
    assert center_score < 0.45 < edge_score < 0.65 < outlier_score


@pytest.mark.parametrize("count", [0, 1, 2, 100])
def test_identical_points_get_neutral_anomaly_score(count):
    scores = IsolationForest.fit(np.ones((count, 2)), 10, 64, 0).scores(np.ones((1, 2)))
    assert scores == pytest.approx([0.5])


def test_labels_calibrate_anomaly_threshold(spark):
    rng = random.Random(2)
    # Synthetic documents: normal prose, mildly anomalous (title-cased) prose and symbol spam.
    formatters = (
        [" ".join] * 190
        + [lambda words: " ".join(words).title()] * 6
        + [" ### $$$ ".join] * 4
    )
    docs_df = make_documents(
        spark,
        [
            (doc_id, formatter(generate_random_words(rng, 2000)))
            for doc_id, formatter in enumerate(formatters)
        ],
    )
    lenient_df = drop_low_quality(
        docs_df,
        make_labels_df(
            spark, *((doc_id, int(doc_id < 196)) for doc_id in range(0, 200, 2))
        ),
    )
    assert lenient_df.columns == docs_df.columns
    assert {row.doc_id for row in lenient_df.collect()} == set(range(196))

    scores = sorted(
        evaluate_quality(docs_df, make_labels_df(spark))
        .select("anomaly_score", "doc_id")
        .collect()
    )
    strict_labels_df = make_labels_df(
        spark, (scores[20].doc_id, 1), (scores[120].doc_id, 0)
    )
    assert 20 < drop_low_quality(docs_df, strict_labels_df).count() <= 120


def test_drops_spam_when_its_duplicates_dominate_corpus(spark):
    rng = random.Random(3)
    # Synthetic prose and symbol spam.
    texts = [" ".join(generate_random_words(rng, 300)) for _ in range(100)] + [
        " #|# ".join(generate_random_words(rng, 300))
    ] * 300
    filtered_df = drop_low_quality(
        make_documents(spark, list(enumerate(texts))),
        make_labels_df(spark, (100, 0), (1, 1), (2, 1)),
    )
    assert 90 < filtered_df.count() == filtered_df.where("doc_id < 100").count()


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_low_quality(make_documents(spark, []), make_labels_df(spark)).count() == 0
    )


def test_base_metrics_match_reference_on_sample_corpus(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(
        queries.quality_verdicts(spark, str(sample_dir)), *BASE_COLUMNS
    ) == Counter(reference_base_metrics(*row) for row in rows)


def test_accuracy_on_held_out_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.read_table(spark, data_dir / "sf0.1", name)
        for name in ("documents", "labels")
    )
    quality_df = evaluate_quality(docs_df, labels_df.where("doc_id % 2 = 0")).where(
        "NOT base_failed"
    )
    confusion_matrix = collect_row_counts(
        quality_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.02 * confusion_matrix[0, False]
