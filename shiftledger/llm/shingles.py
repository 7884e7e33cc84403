"""Build sets of word n-grams (shingles) and order them globally by ascending document frequency."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from shiftledger.llm.ragged import Ragged, lower_ascii, split_words

# Bit width of a shingle hash. A shingle's rank stores the log2 of its frequency in the bits above the hash.
HASH_BITS = 57
BITMAP_NUM_WORDS = 16

_SHINGLES_PER_GROUP = 500_000
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(lower_ascii(Ragged.from_arrow(texts)))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.distinct.to_pylist()), np.uint64
    )[words.codes.values]
    remaining = words.codes.remaining()
    ngram_hashes = np.zeros_like(word_hashes)
    for offset in range(width):
        ngram_hashes += np.roll(word_hashes, -offset) * (remaining > offset)
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes *= _ODD_MULTIPLIER
    is_shingle_start = remaining >= width
    is_shingle_start[words.codes.firsts] = True

    sets = Ragged(
        (ngram_hashes >> np.uint64(64 - HASH_BITS)).view(np.int64), words.codes.offsets
    ).where(is_shingle_start)
    _sort_rows(sets)
    is_first_occurrence = np.diff(sets.values, prepend=-1) != 0
    is_first_occurrence[sets.firsts] = True
    return sets.where(is_first_occurrence)


def rank_shingles(
    texts: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Rank the shingles of each (`set_id`, `text`) row by global frequency, rarest first.

    Returns `set_id`, `size`, the ascending `ranks` of shingles shared with other sets, and a `bitmap` in which
    each shingle toggles one bit. Sets with too few shared shingles to reach the threshold are pruned.

    Counts are pre-aggregated per block of sets, summed per hash range, and cogrouped back with the blocks. Each
    shingle is therefore shuffled once per block, so even one that appears in every text does not cause skew.
    """
    num_groups = max(
        math.ceil(total_shingles / _SHINGLES_PER_GROUP),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    range_width = 2**HASH_BITS // num_groups + 1

    def count_in_block(block: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            shingle_sets(block["text"], width).values, return_counts=True
        )
        ranges, lengths = np.unique(shingles // range_width, return_counts=True)
        # The low 32 bits suffice within a range: a collision only overcounts, which ranks both shingles later.
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(ranges)),
                "range": ranges,
                "shingles": _pack_binary(shingles.astype(np.uint32), lengths),
                "counts": _pack_binary(counts.astype(np.uint32), lengths),
            }
        )

    def aggregate_in_range(partial_counts: pa.Table) -> pa.Table:
        shingles = Ragged.from_arrow(partial_counts["shingles"], np.uint32)
        codes = pa.array(shingles.values).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            codes, Ragged.from_arrow(partial_counts["counts"], np.uint32).values
        )
        log_freqs = np.ceil(np.log2(totals)).astype(np.uint8)[codes]
        return partial_counts.select(["block", "range"]).append_column(
            "levels", _pack_binary(log_freqs, shingles.lengths)
        )

    def rank_in_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"], width)
        _, inverse = np.unique(sets.values, return_inverse=True)
        log_freqs = (
            Ragged.from_arrow(frequencies.sort_by("range")["levels"])
            .values[inverse]
            .astype(np.int64)
        )
        ranks = Ragged(log_freqs << HASH_BITS | sets.values, sets.offsets).where(
            log_freqs > 0
        )
        _sort_rows(ranks)
        columns = {
            "set_id": block["set_id"],
            "size": sets.lengths,
            "ranks": ranks.to_lists().cast(pa.list_(pa.int64())),
            "bitmap": _build_bitmaps(sets).to_lists().cast(pa.list_(pa.int64())),
        }
        return pa.table(columns).filter(
            ranks.lengths * threshold.denominator >= sets.lengths * threshold.numerator
        )

    blocks = texts.select(
        "set_id", "text", pmod(xxhash64("set_id"), lit(num_groups)).alias("block")
    ).groupBy("block")
    counts_df = blocks.applyInArrow(
        count_in_block, "block long, range long, shingles binary, counts binary"
    )
    frequencies_df = counts_df.groupBy("range").applyInArrow(
        aggregate_in_range, "block long, range long, levels binary"
    )
    return blocks.cogroup(frequencies_df.groupBy("block")).applyInArrow(
        rank_in_block, "set_id long, size long, ranks array<long>, bitmap array<long>"
    )


def _sort_rows(rows: Ragged) -> None:
    for row in rows:
        row.sort()


def _pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return Ragged.of_lengths(values, lengths).to_binary().cast(pa.binary())


def _build_bitmaps(sets: Ragged) -> Ragged:
    bitmaps = np.zeros(len(sets) * BITMAP_NUM_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        sets.owners() * BITMAP_NUM_WORDS + sets.values // 64 % BITMAP_NUM_WORDS,
        1 << sets.values % 64,
    )
    return Ragged(bitmaps, np.arange(len(sets) + 1) * BITMAP_NUM_WORDS)
