"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm import queries
from shiftledger.llm.pii import find_pii, fit_pii_model, redact_pii
from shiftledger.llm.pii_labelers import LABELERS
from shiftledger.llm.weak_supervision import SpanClassifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    read_table_rows,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
REDACTION_CASES = {
    "😀 write to ann.lee@example.com, not 10.0.0.256 but 10.0.0.25.": "😀 write to [EMAIL], not 10.0.0.256 but [IP].",
    "pay 4111 1111 1111 1111 or call +1 (407) 555-0100": "pay [CARD] or call [PHONE]",
    "my card 4111-1111-1111-1112 has a typo": "my card [CARD] has a typo",
    "phone: (407) 555-0100, ssn 123-45-6789": "phone: [LOCAL_PHONE], ssn [NATIONAL_ID]",
    "IBAN DE00 1234 5678 0000 1234 00 please": "IBAN [BANK_ACCOUNT] please",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "[SECRET]"',
    "we asked Dr. Maria Example and Mr John Sample": "we asked Dr. [PERSON] and Mr [PERSON]",
    "1.2.3.4@5.6.7.8": "[EMAIL]",
}
PII_FREE_TEXTS = [
    "Released under the GNU General Public License, version 3. New York Times, 1999-2024.",
    "commit 0123456789abcdef0123456789abcdef01234567 fixed order 1234567812345678",
    "pi is 3.1415926535897932, and 1 2 3 4 5 6 7 8 9 10 is a count",
    "a-very-long-hyphenated-slug-from-2024 and The The",
]


def find_reference_spans(text):
    matches = (
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def count_valid_spans(results):
    return Counter(
        (row.doc_id, tuple((s.kind, s.start, s.end) for s in row.spans if s.valid))
        for row in results
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_pii_model(make_documents(spark, []))


def test_valid_spans_match_reference_regexes(spark, untrained):
    rng = random.Random(1)
    fragments = [
        *"0019..--@@  +(_aé😀\n",
        "255",
        "256",
        "00",
        "1.2.",
        "a@b.c",
        "+49 30",
        "4111111111111111",
        "00000",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 80))))
        for doc_id in range(3000)
    ] + EDGE_CASE_ROWS
    results = find_pii(make_documents(spark, rows), untrained).collect()
    assert count_valid_spans(results) == Counter(
        (doc_id, find_reference_spans(text)) for doc_id, text in rows
    )


def test_handles_long_character_runs_and_many_spans(spark, untrained):
    runs = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "Aa " * 1000,
    ]
    rows = [(doc_id, f"{run} x@y.de") for doc_id, run in enumerate(runs)]
    rows += [(8, "a@b" + ".c" * 100_000), (9, "é a@b.de " * 20_000)]
    expected = [f"{run} [EMAIL]" for run in runs] + ["[EMAIL]", "é [EMAIL] " * 20_000]
    assert [
        row.text for row in redact_pii(make_documents(spark, rows), untrained).collect()
    ] == expected


def test_redacts_pii_and_preserves_other_text(spark):
    docs_df = make_documents(
        spark, [*enumerate([*REDACTION_CASES, *PII_FREE_TEXTS]), *EDGE_CASE_ROWS]
    )
    redacted_df = redact_pii(docs_df, fit_pii_model(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        [*enumerate([*REDACTION_CASES.values(), *PII_FREE_TEXTS]), *EDGE_CASE_ROWS]
    )


def test_empty_table_returns_no_spans(spark, untrained):
    assert find_pii(make_documents(spark, []), untrained).count() == 0


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.93, 0.85, 0.6, 0.6, 0.6])
    true_labels = rng.choice([-1, 1], 20_000)
    votes = true_labels[:, None] * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
    votes *= rng.random((20_000, 5)) < 0.7
    inputs = np.column_stack((votes, rng.random(20_000) < 0.5 + 0.4 * true_labels))
    unique_inputs, counts = np.unique(inputs[:10_000], axis=0, return_counts=True)
    model = SpanClassifier.fit(
        unique_inputs[:, :5],
        unique_inputs[:, 5:],
        np.zeros(len(unique_inputs), bool),
        counts,
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.04)

    is_correct = (np.sign(inputs @ model.weights + model.bias) == true_labels)[10_000:]
    assert (
        is_correct.mean() > np.mean(np.sign(votes.sum(1) + 0.5) == true_labels) + 0.05
    )
    assert is_correct[~votes[10_000:].any(1)].mean() > 0.7


def test_downweights_labeler_that_disagrees_with_others(spark):
    rows = [(i, f"visa 4{i:014}{i % 10}") for i in range(300)]
    accuracies = dict(
        zip(LABELERS, fit_pii_model(make_documents(spark, rows))["card"].accuracies)
    )
    assert accuracies["validation"] < 0.6 and accuracies["cue"] > 0.9


def test_sample_corpus_matches_reference_spans(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    results = queries.personal_data_spans(spark, str(sample_dir)).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        reference_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(reference_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in reference_spans)
            for kind in REFERENCE_PII_RULES
        )
        assert set(reference_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(
            reference_spans
            or re.search(r"\b\d{16}\b|[0-9a-f]{40}", texts[row.doc_id], re.I)
        )
