"""Exact Jaccard self-join of word n-gram sets, using vertical partitioning.

Shingles are ranked globally, rarest first. The rank range is partitioned into fragments, which splits each set into
segments. The overlap of two sets is computed per fragment and then summed per pair.

Candidate pairs are pruned by the following rules, none of which causes false negatives:

1. Identical sets are deduplicated and joined once, through a representative.
2. A set with too many shingles unique to its text cannot reach the threshold. Sampling a range of the hash space
   rules out most texts this way, so most shingles are never shuffled.
3. Prefix and positional filtering: similar sets share a low-ranked shingle with enough shingles after it.
4. Sets already in the same connected component are not compared, unless all similar pairs are requested.

Text is split on ASCII whitespace and only A to Z are lowercased. Shingles are compared by their 57-bit hashes.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from shiftledger.llm.frames import (
    DOC_KEY,
    broadcast_if_small,
    join_on_doc_key,
    map_chunks,
    select_texts,
    with_text_hash,
    exclude_documents,
)
from shiftledger.llm.shingles import (
    BITMAP_NUM_WORDS,
    HASH_BITS,
    rank_shingles,
    shingle_sets,
)
from shiftledger.operators.graphs import with_components
from shiftledger.operators.joins import lookup_join
from shiftledger.sources.staging import WriteResult, stage

# The prefilter samples this much more of the hash space than the fraction of unique shingles a matching set may have.
_SCREENING_MARGIN = 0.08
# Sets that share a shingle are compared in tiles of about this many rows per side.
_TILE = 2048
# Pivot rounds stop once the remaining comparisons per prefix entry drop to this number.
_COMPARISONS_PER_ENTRY = 1024


@dataclass(frozen=True)
class SimilarSets:
    """`members` maps each `doc_id` to a `set_id`. `links` holds set pairs `a` < `b` with `overlap` and `similarity`."""

    members: DataFrame
    links: DataFrame


def find_similar_sets(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, fragments: int = 8
) -> SimilarSets:
    """Return all similar pairs of distinct shingle sets, and the set id of each input row.

    Duplicate texts share one set, and a text without words has a null set id. The number of pairs can be quadratic
    in the size of a near-duplicate cluster; `jaccard_components` finds the clusters without enumerating every pair.
    """
    corpus = _Corpus.of(docs, width, threshold, fragments)
    entries = corpus.prefix_entries()
    links = corpus.links_among(
        corpus.remaining_pairs(entries, _find_unresolved_buckets(entries, seed=0))
    )
    members = lookup_join(
        corpus.rows, corpus.sets.select("digest", "set_id"), ["digest"], "left"
    )
    return SimilarSets(
        members.select("doc_id", "set_id"),
        links.rows.select("a", "b", "overlap", "similarity"),
    )


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, fragments: int = 8
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with a similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the component's smallest id), `is_first`
    (true for exactly one row per component, which has that id) and `text_hash`.

    A text with fewer than `width` words has one shingle. A null, empty or blank text has none and forms its own
    component. Texts are never truncated. Duplicate rows are treated like any other duplicate text, and different
    texts with the same id are evaluated separately. Null ids sort last, so `component_id` is null only if every id
    in the component is null. Empty input returns no rows, and other columns are ignored.
    """
    corpus = _Corpus.of(docs, width, threshold, fragments)
    labelled_sets = corpus.sets.join(_find_components(corpus), "set_id", "left")
    sets = stage(
        labelled_sets.select(
            "digest", "first", coalesce("component", "set_id").alias("component")
        )
    ).rows
    first_by_component = stage(
        sets.groupBy("component").agg(F.min("first").alias("first"))
    ).rows
    first_by_digest = stage(
        lookup_join(sets.drop("first"), first_by_component, ["component"]).drop(
            "component"
        )
    ).rows
    first_row = coalesce("first", _row_sort_key())
    return lookup_join(corpus.rows, first_by_digest, ["digest"], "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        first_row["doc_id"].alias("component_id"),
        (first_row["row"] == col("row")).alias("is_first"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the first row of each component found by `jaccard_components`, with all its columns.

    Rows with the same id and text are deduplicated to a single row.
    """
    by_key = jaccard_components(docs, width, threshold).groupBy(*DOC_KEY)
    key_stats = by_key.agg(
        F.max("is_first").alias("one_stays"), F.count("*").alias("copies")
    )
    duplicate_keys = stage(
        key_stats.where("copies > 1 OR NOT one_stays"), repeated=count_if("one_stays")
    )
    unique_docs = exclude_documents(docs, duplicate_keys.rows)
    if not duplicate_keys.measures["repeated"]:
        return unique_docs
    exact_duplicates = join_on_doc_key(
        docs, duplicate_keys.rows.where("one_stays").select(*DOC_KEY), "left_semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["doc_id", "text"]))


@dataclass(frozen=True)
class _Corpus:
    """A corpus prepared for the join: all `rows`, the distinct `sets`, and the `ranked` sets left by the prefilter."""

    rows: DataFrame
    sets: DataFrame
    ranked: DataFrame
    fragment_bounds: list[int]
    threshold: Fraction

    @classmethod
    def of(
        cls, docs: DataFrame, width: int, threshold: float, fragments: int
    ) -> "_Corpus":
        if width < 1 or fragments < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width and fragments must be positive, and the threshold above 0 and at most 1"
            )
        threshold_ratio = Fraction(threshold).limit_denominator(10**6)
        texts = select_texts(docs)
        rows = _prefilter_rows(texts, width, threshold_ratio)
        sets = stage(
            rows.where("size > 0")
            .groupBy("digest", "size", "might_link")
            .agg(F.min(_row_sort_key()).alias("first"))
            .withColumn("set_id", col("first.row")),
            shingles=F.sum(when(col("might_link"), col("size"))),
        )
        candidate_keys = stage(
            sets.rows.where("might_link").select(
                "first.doc_id", "first.text_hash", "set_id"
            )
        )
        candidate_texts = join_on_doc_key(
            texts, broadcast_if_small(candidate_keys), "inner"
        ).dropDuplicates(["set_id"])

        # Use rank quantiles as fragment boundaries to keep the fragments roughly balanced.
        sampled_rank = col("ranks")[pmod(F.hash("set_id"), size("ranks"))]
        quantiles = percentile_approx(
            sampled_rank, [i / fragments for i in range(fragments)], 100
        )
        ranked = stage(
            rank_shingles(
                candidate_texts, width, threshold_ratio, sets.measures["shingles"] or 0
            ),
            quantiles=quantiles,
        )
        bounds = sorted({0, *(ranked.measures["quantiles"] or [])[1:], 2**63 - 1})
        return cls(rows, sets.rows, ranked.rows, bounds, threshold_ratio)

    def prefix_entries(self) -> DataFrame:
        """Return one row per set and `rank` in its prefix. `rest` counts the set's shingles from that rank onward."""
        min_overlap = expr(
            f"(size * {self.threshold.numerator} - 1) DIV {self.threshold.denominator} + 1"
        )
        prefixes = self.ranked.select(
            "set_id",
            "size",
            size("ranks").alias("shared"),
            F.slice("ranks", 1, (size("ranks") - min_overlap + 1).cast("int")).alias(
                "prefix"
            ),
        )
        return prefixes.select(
            "*", posexplode("prefix").alias("at", "rank")
        ).selectExpr(
            "rank", "set_id", "size", "shared - at AS rest", "set_id AS component"
        )

    def remaining_pairs(self, entries: DataFrame, buckets: WriteResult) -> DataFrame:
        """Return all cross-component candidate pairs that pass the positional and bitmap filters.

        A bucket's largest component is never joined with itself, and large buckets are split into tiles to limit skew.
        """
        bucket_sizes = buckets.rows.select("rank", "members", "outsiders", "largest")
        entries = lookup_join(entries, bucket_sizes, ["rank"]).join(
            self.ranked.select("set_id", "bitmap"), "set_id"
        )
        entries = stage(entries).rows

        def assign_tiles(
            df: DataFrame, side: str, size_col: str, other_size_col: str
        ) -> DataFrame:
            return df.select(
                "rank",
                pmod(xxhash64("set_id"), ceil(col(size_col) / _TILE)).alias(
                    f"{size_col}_tile"
                ),
                explode(sequence(lit(0), ceil(col(other_size_col) / _TILE) - 1)).alias(
                    f"{other_size_col}_tile"
                ),
                _bucket_entry("bitmap").alias(side),
            )

        left_df = assign_tiles(
            entries.where("component != largest"), "x", "outsiders", "members"
        )
        right_df = assign_tiles(entries, "y", "members", "outsiders")
        # A shingle present in only one set flips at most one bit, so the Hamming distance gives a bound on the overlap.
        hamming_distance = expr(
            " + ".join(
                f"bit_count(x.bitmap[{i}] ^ y.bitmap[{i}])"
                for i in range(BITMAP_NUM_WORDS)
            )
        )
        size_sum = col("x.size") + col("y.size")
        return left_df.join(right_df, ["rank", "outsiders_tile", "members_tile"]).where(
            self.might_link()
            & self._suffices(size_sum - hamming_distance, 2 * size_sum)
        )

    def might_link(self) -> Column:
        """Check whether entries `x` and `y` could merge two components, assuming this is their first shared rank."""
        can_reach_threshold = self._suffices(
            least("x.rest", "y.rest").cast("long"), col("x.size") + col("y.size")
        )
        return can_reach_threshold & (col("x.component") != col("y.component"))

    def links_among(self, candidates: DataFrame) -> WriteResult:
        """Sum the per-fragment overlaps of each candidate pair `x`, `y` and keep the pairs that meet the threshold."""
        endpoints = [
            struct(f"{side}.set_id", f"{side}.size", f"{side}.component")
            for side in "xy"
        ]
        pairs = stage(
            candidates.select(
                least(*endpoints).alias("x"), greatest(*endpoints).alias("y")
            )
            .selectExpr(
                "x.set_id AS a",
                "y.set_id AS b",
                "x.component AS component_a",
                "y.component AS component_b",
                "x.size + y.size AS both_sizes",
            )
            .distinct()
        )

        def explode_segments(id_col: str) -> DataFrame:
            sets = self.ranked.withColumnRenamed("set_id", id_col).join(
                broadcast_if_small(pairs), id_col, "left_semi"
            )
            segments = array(
                *(
                    _ranks_between(low, high)
                    for low, high in pairwise(self.fragment_bounds)
                )
            )
            segments_df = sets.select(
                id_col, posexplode(segments).alias("fragment", f"segment_{id_col}")
            )
            return segments_df.where(size(f"segment_{id_col}") > 0)

        partial_overlaps = (
            pairs.rows.join(explode_segments("a"), "a")
            .join(explode_segments("b"), ["b", "fragment"])
            .select(
                *pairs.rows.columns,
                size(array_intersect("segment_a", "segment_b")).alias("partial"),
            )
        )
        overlaps = partial_overlaps.groupBy(*pairs.rows.columns).agg(
            F.sum("partial").alias("overlap")
        )
        links = overlaps.where(self._suffices(col("overlap"), col("both_sizes")))
        return stage(
            links.withColumn("similarity", expr("overlap / (both_sizes - overlap)"))
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size_sum - overlap) * self.threshold.numerator
        )


def _prefilter_rows(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each text's unique `row` id, its set's `size` and `digest`, and the `might_link` prefilter flag."""
    sample_hash_limit = int((1 - threshold + _SCREENING_MARGIN) * 2**HASH_BITS)

    def profile_chunk(chunk: pa.RecordBatch) -> list:
        sets = shingle_sets(chunk["text"], width)
        digests = [xxh3_128_digest(shingles) for shingles in sets]
        sampled_shingles = sets.where(sets.values < sample_hash_limit).to_lists()
        return [
            chunk["doc_id"],
            chunk["text_hash"],
            sets.lengths,
            digests,
            sampled_shingles,
        ]

    schema = (
        "doc_id long, text_hash long, size long, digest binary, in_slice array<long>"
    )
    profiled_df = map_chunks(with_text_hash(texts), profile_chunk, schema)
    profiles = stage(profiled_df.withColumn("row", monotonically_increasing_id()))
    unique_shingle_counts = (
        profiles.rows.select("row", explode("in_slice").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("row").alias("row"))
        .where("holders = 1")
        .groupBy("row")
        .agg(F.count("*").alias("unshared"))
    )
    max_overlap = col("size") - zeroifnull("unshared")
    might_link = (
        max_overlap * threshold.denominator >= col("size") * threshold.numerator
    )
    joined_df = profiles.rows.join(unique_shingle_counts, "row", "left")
    rows = stage(
        joined_df.select(
            "row", *DOC_KEY, "size", "digest", might_link.alias("might_link")
        )
    ).rows
    profiles.folder.discard()
    return rows


def _find_components(corpus: _Corpus) -> DataFrame:
    """Return the connected `component` of each ranked `set_id`.

    Sets that share a prefix rank form a bucket. Each round compares a bucket's sets with two pivots and then removes
    the pivots, which connects a near-duplicate cluster in linear time. Rounds repeat while they substantially reduce
    the remaining comparisons, after which all unresolved pairs are checked.
    """
    labels = corpus.ranked.selectExpr("set_id", "set_id AS component")
    entries = corpus.prefix_entries()
    comparisons = math.inf
    for seed in count():
        buckets = _find_unresolved_buckets(entries, seed)
        if not buckets.count:
            return labels
        prev_comparisons = comparisons
        comparisons = buckets.measures["comparisons"]
        if (
            seed
            and not _COMPARISONS_PER_ENTRY * buckets.measures["entries"]
            < comparisons
            < prev_comparisons / 2
        ):
            return _merge_components(
                labels, corpus.links_among(corpus.remaining_pairs(entries, buckets))
            )

        with_pivots = stage(
            lookup_join(entries, buckets.rows.select("rank", "pivots"), ["rank"])
        ).rows
        pivot_pairs = with_pivots.select(
            _bucket_entry().alias("x"), explode("pivots").alias("y")
        ).where(corpus.might_link())
        labels = _merge_components(labels, corpus.links_among(pivot_pairs))
        non_pivots = with_pivots.where(
            ~array_contains("pivots.set_id", col("set_id"))
        ).drop("pivots", "component")
        entries = non_pivots.join(labels, "set_id")


def _find_unresolved_buckets(entries: DataFrame, seed: int) -> WriteResult:
    """Return the ranks shared by multiple components, with their sizes, `largest` component and up to two `pivots`.

    One pivot is the set with the fewest rarer shingles, typically the original of many edited copies. The other is
    sampled by hash.
    """
    central_key = struct(
        (col("size") - col("rest")).alias("rarer"),
        "size",
        _bucket_entry().alias("entry"),
    )
    random_key = struct(
        F.hash("set_id", lit(seed)).alias("lot"), _bucket_entry().alias("entry")
    )
    component_stats = entries.groupBy("rank", "component").agg(
        F.count("*").alias("n"),
        F.min(central_key).alias("central"),
        F.min(random_key).alias("drawn"),
    )
    buckets = component_stats.groupBy("rank").agg(
        F.sum("n").alias("members"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
        max_by("component", "n").alias("largest"),
        array_distinct(array(F.min("central")["entry"], F.min("drawn")["entry"])).alias(
            "pivots"
        ),
    )
    return stage(
        buckets.where("outsiders > 0"),
        entries=F.sum("members"),
        comparisons=F.sum(col("outsiders").cast("double") * col("members")),
    )


def _merge_components(labels: DataFrame, links: WriteResult) -> DataFrame:
    if not links.count:
        return labels
    edges = links.rows.selectExpr("component_a AS a", "component_b AS b")
    return with_components(labels, col("component"), edges)


def _bucket_entry(*extra_cols: str) -> Column:
    return struct("set_id", "size", "rest", "component", *extra_cols)


def _ranks_between(low: int, high: int) -> Column:
    return F.filter("ranks", lambda rank: (rank >= low) & (rank < high))


def _row_sort_key() -> Column:
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row")
