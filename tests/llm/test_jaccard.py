import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from shiftledger.llm import jaccard, queries
from shiftledger.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    find_similar_sets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    lower,
    generate_random_words,
    read_table_rows,
    split_words,
)


def get_shingles(text, width):
    words = split_words(lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def brute_force_similar_pairs(rows, width, threshold):
    """Return the shingle sets and the row indices of each similar pair, using an all-pairs comparison."""
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    threshold_ratio = Fraction(str(threshold))
    pairs = []
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 2 * min(len(left), len(right)) >= max(len(left), len(right))
        ):
            overlap = len(left & right)
            if (
                overlap * threshold_ratio.denominator
                >= (len(left) + len(right) - overlap) * threshold_ratio.numerator
            ):
                pairs.append((a, b))
    return shingle_sets, pairs


def expected_components(rows, width, threshold):
    shingle_sets, pairs = brute_force_similar_pairs(rows, width, threshold)
    components = {i: {i} for i in range(len(rows))}
    for a, b in pairs:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    component_ids = [
        min((rows[j][0] for j in components[i] if rows[j][0] is not None), default=None)
        for i in components
    ]
    return Counter(
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_random_words(
            rng, rng.randint(0, 1)
        )
    return words


def make_near_duplicate_corpus(seed):
    """Generate star and chain clusters of near-duplicates around the threshold, shared passages and very short texts."""
    rng, texts = random.Random(seed), []
    shared_passage = generate_random_words(rng, 40)
    for _ in range(12):
        original = generate_random_words(rng, rng.randint(20, 200))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 6))
            for _ in range(rng.choice([1, 2, 5, 40]))
        ]
        texts += [
            shared_passage + original,
            shared_passage + original[:3],
            original[: len(original) * 9 // 10],
        ]
    revision = generate_random_words(rng, 120)
    texts += [revision := apply_random_edits(rng, revision, 1) for _ in range(40)]
    texts += [rng.choices("ab", k=rng.randint(1, 12)) for _ in range(60)]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([str.upper, str.lower])(" ".join(words)))
        for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(3, 0.9, 8), (5, 0.8, 1), (2, 0.6, 30)]
)
def test_components_match_brute_force(spark, width, threshold, fragments):
    rows = make_near_duplicate_corpus(width) + EDGE_CASE_ROWS
    components_df = jaccard_components(
        make_documents(spark, rows), width, threshold, fragments
    )
    assert collect_row_counts(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(rows, width, threshold)


def test_tiling_and_extra_pivot_rounds_do_not_change_components(
    spark, without_broadcast, monkeypatch
):
    monkeypatch.setattr(jaccard, "_TILE", 4)
    monkeypatch.setattr(jaccard, "_COMPARISONS_PER_ENTRY", 0)
    monkeypatch.setattr("shiftledger.llm.frames.BROADCAST_ROWS", -1)
    rows = make_near_duplicate_corpus(7)
    components_df = jaccard_components(make_documents(spark, rows), 3, 0.8)
    assert collect_row_counts(
        components_df, "doc_id", "n_shingles", "component_id"
    ) == expected_components(rows, 3, 0.8)


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_corpus(11)
    shingle_sets, pairs = brute_force_similar_pairs(rows, 3, 0.8)
    result = find_similar_sets(make_documents(spark, rows), width=3, threshold=0.8)
    sets_by_id = {
        member.set_id: shingle_sets[member.doc_id]
        for member in result.members.collect()
    }
    actual = Counter(
        (frozenset((sets_by_id[edge.a], sets_by_id[edge.b])), edge.overlap)
        for edge in result.links.collect()
    )
    expected = {
        (
            frozenset((shingle_sets[a], shingle_sets[b])),
            len(shingle_sets[a] & shingle_sets[b]),
        )
        for a, b in pairs
        if shingle_sets[a] != shingle_sets[b]
    }
    assert actual == Counter(expected)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(100_000)]
    words_with_new_suffix = words[:90_000] + [f"x{i}" for i in range(10_001)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:90_000])),
        (3, " ".join(words_with_new_suffix)),
    ]
    components_df = jaccard_components(
        make_documents(spark, rows), width=1, threshold=0.9
    )
    assert set(
        collect_row_counts(components_df, "doc_id", "n_shingles", "component_id")
    ) == {(1, 100_000, 1), (2, 90_000, 1), (3, 100_001, 3)}


def test_comparisons_scale_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    comparison_counts = []
    original_links_among = jaccard._Corpus.links_among

    def links_among_spy(corpus, candidates):
        comparison_counts.append(
            candidates.select("x.set_id", "y.set_id").distinct().count()
        )
        return original_links_among(corpus, candidates)

    monkeypatch.setattr(jaccard._Corpus, "links_among", links_among_spy)
    rng = random.Random(3)
    original = generate_random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, original, 1)))
        for doc_id in range(2000)
    ]
    assert collect_row_counts(
        jaccard_components(make_documents(spark, rows)), "component_id"
    ) == {(0,): 2000}
    assert sum(comparison_counts) < 10 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = " ".join(generate_random_words(random.Random(1), 100))
    docs_df = make_documents(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (2, text + " more"),
            (None, text),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        {(2, text + " more"), *EDGE_CASE_ROWS}
    )


def test_empty_table_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(
        queries.near_duplicate_groups(spark, str(sample_dir))
    ) == expected_components(rows, 3, 0.9)
