import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shiftledger.llm import queries
from shiftledger.llm.ragged import Ragged
from shiftledger.llm.token_counts import MergeTable, count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    to_string_array,
    read_table_rows,
)

FRAGMENTS = [
    *" \n\r\t▁aé漢😀7",
    " " * 15,
    "<s>",
    "<0x0A>",
    "aaa",
    "the",
    "ing",
    "=" * 9,
]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def merges(library):
    return MergeTable.of(library)


def expected_token_counts(library, rows, token_limit):
    count_rows = (
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    )
    return Counter((*row, row[-1] > token_limit) for row in count_rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        max_size=5,
    )
)
def test_token_counts_match_sentencepiece(library, merges, texts):
    normalized = Ragged.from_arrow(
        to_string_array([library.normalize(text) for text in texts])
    )
    assert merges.count(normalized).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_handles_edge_case_rows_and_very_long_words(spark, path, library):
    rng = random.Random(1)
    long_texts = [
        "a" * 50_000,
        " " * 20_001,
        "".join(rng.choices("etaoin", k=30_000)),
        "漢字" * 10_000,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(long_texts),
        (10, "one two three"),
        (11, "one two three four"),
    ]
    assert collect_row_counts(
        count_tokens(make_documents(spark, rows), path, limit=3)
    ) == expected_token_counts(library, rows, 3)


def test_empty_input_returns_no_rows(spark, path):
    assert count_tokens(make_documents(spark, []), path).count() == 0


def test_token_counts_match_sentencepiece_on_sample_corpus(spark, data_dir, library):
    sample_dir = data_dir / "sf0.01"
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(
        queries.document_token_counts(spark, str(sample_dir))
    ) == expected_token_counts(library, rows, 4096)
