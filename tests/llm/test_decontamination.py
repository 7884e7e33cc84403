import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import split

from shiftledger.llm import queries
from shiftledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    lower,
    generate_random_words,
    read_table_rows,
)


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_matches(rows, items, window=10):
    """Yield each document's ID, word count, matched word positions and matched benchmark item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - window, 0) + bool(words)):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(item_ids - {None})
        )


def assert_matches_brute_force(spark, rows, items, **kwargs):
    results = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), **kwargs
    ).collect()
    hit_positions = [
        tuple(pos for span in row.spans for pos in range(span.start, span.end))
        for row in results
    ]
    assert [row.n_hit for row in results] == list(map(len, hit_positions))
    actual = Counter(
        (row.doc_id, row.n_words, positions, tuple(row.item_ids))
        for row, positions in zip(results, hit_positions)
    )
    assert actual == Counter(brute_force_matches(rows, items, kwargs.get("window", 10)))


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_finds_all_shared_windows_with_tied_hashes(spark, gram):
    rng = random.Random(gram)

    def random_text(length):
        return "".join(
            rng.choice("aAb") + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [
        (item_id, random_text(length))
        for item_id, length in enumerate([7, 9, 10, 10, 11, 25, 40])
    ] + [(7, "a " * 12)]
    rows = [(doc_id, random_text(rng.randint(0, 80))) for doc_id in range(200)] + [
        (200, "A " * 50)
    ]
    assert_matches_brute_force(spark, rows, items, gram=gram)


def test_edge_case_rows_and_items_without_broadcast_joins(
    spark, without_broadcast, monkeypatch
):
    for module in ("frames", "decontamination"):
        monkeypatch.setattr(f"shiftledger.llm.{module}.BROADCAST_ROWS", -1)
    words = generate_random_words(random.Random(1), 100_000)
    suffix = " ".join(words[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (10, suffix),
        (None, "without an ID"),
        (2, None),
        (3, "?!"),
        (4, "äöü İ"),
    ]
    items += [(5, "there twice"), (6, "the second")]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[-9:])),
        (3, "-".join(words[-10:]).upper()),
        *EDGE_CASE_ROWS,
    ]
    assert_matches_brute_force(spark, rows, items)


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [
        *range(0x250),
        0x2003,
        0x2028,
        0x212A,
        0x3000,
        0xFEFF,
        0x1F600,
        0x10FFFF,
    ]
    rows = [(code_point, f"left{chr(code_point)}right") for code_point in code_points]
    assert_matches_brute_force(
        spark, rows, [(1, "left right"), (2, "leftkright"), (3, "leftäright")]
    )


def test_matches_items_of_every_length_up_to_window_size(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(generate_random_words(rng, i, "aB"))) for i in range(60)]
    items = [
        (length, " ".join(rows[40 + length][1].split()[-length:]))
        for length in range(1, 13)
    ]
    assert_matches_brute_force(spark, rows, [*items, (20, rows[4][1])])


@pytest.mark.parametrize("periodic", [False, True])
def test_winnowing_selects_sparse_fingerprints_covering_all_windows(spark, periodic):
    words = generate_random_words(random.Random(2), 5000)
    words_df = make_documents(
        spark, [(1, " ".join(words[:2] * 2500 if periodic else words))]
    )
    words_df = words_df.select(split("text", " ").alias("words"))
    fingerprints = dict(
        winnow(words_df, window=10, gram=5).select("first", "fingerprint").collect()
    )
    assert len(fingerprints) == pytest.approx(
        5000 * (1 / 2 if periodic else 2 / 7), rel=0.1
    )

    ngram_hashes = dict(
        winnow(words_df, window=5, gram=5).select("first", "fingerprint").collect()
    )
    for start in range(4991):
        latest_start = max(fingerprints.keys() & range(start - 5, start + 1))
        assert fingerprints[latest_start] == min(
            ngram_hashes[start + offset] for offset in range(6)
        )


def test_drops_only_contaminated_documents(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, make_benchmark(spark, [(1, "The second"), (2, "a text")])
    )
    assert clean_df.columns == docs_df.columns
    assert Counter(EDGE_CASE_ROWS) - collect_row_counts(
        clean_df, "doc_id", "text"
    ) == Counter([EDGE_CASE_ROWS[3], EDGE_CASE_ROWS[8]])


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), (EDGE_CASE_ROWS, [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


def test_sample_corpus_matches_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(sample_dir, "benchmark", "item_id", "text")
    expected = Counter()
    for doc_id, n_words, hit_positions, item_ids in brute_force_matches(rows, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected[
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ] += 1
    assert any(row[-1] for row in expected)
    assert (
        collect_row_counts(queries.benchmark_contamination(spark, str(sample_dir)))
        == expected
    )
