"""Document log-likelihood under a word-level GRU language model trained on the corpus itself.

Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. The most frequent words get
their own network symbols. Any other word's probability is that of its family (a hash bucket of its leading and
trailing bytes) times its smoothed share of the family's count. Exact counts for all words are kept in a DataFrame,
whatever the vocabulary size.

Training runs for one epoch, split into a few rounds. In each round, every task trains a replica of the network on its
partition of that round's documents, and the replicas are averaged. Only the network weights and the frequent words
are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from shiftledger.llm.frames import (
    CHUNK_BYTES,
    iter_chunks,
    map_batches,
    map_chunks,
    null_to_empty,
    repartition_if_small,
)
from shiftledger.llm.gru import END, Gru
from shiftledger.llm.ragged import Ragged, lower_ascii, split_words
from shiftledger.sources.staging import stage

# Symbol 0 is the end token, followed by the word families and then the most frequent words.
_NUM_WORD_FAMILIES = 255
# Weight deltas are summed as fixed-point integers at this scale, so the result does not depend on task order.
_FIXED_POINT_SCALE = 2.0**-14
_LEVELS_PER_DOUBLING = 4
# Larger chunks contain more repeated words and let more sequences run in parallel with the longest document.
_CHUNK_BYTES = 4 * CHUNK_BYTES


@dataclass(frozen=True)
class Vocabulary:
    """Bounded summary of the training tokens: totals, the frequent `words` with their `counts`, and per-symbol counts.

    Family counts use add-one smoothing: one for each word in the family, plus one for unseen words.
    """

    tokens: int
    distinct: int
    words: pa.Array
    counts: np.ndarray
    symbol_counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    word_counts: DataFrame
    vocabulary: Vocabulary
    network: Gru
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, with the same output schema and semantics as `train_and_score`."""
        return _score(_encode(_prepare_texts(docs, lit(True)), self.vocabulary), self)


def train_and_score(
    docs: DataFrame,
    held_out: Column,
    network: Gru = Gru(),
    rounds: int = 4,
    frequent_words: int = 2**18,
    seed: int = 0,
) -> tuple[LanguageModel, DataFrame]:
    """Train on all documents that are not `held_out`, and score every document.

    The scores have one row per input row: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `score` (the model's log10 probability) and `base_score` (the same for an add-one unigram model).
    Counts for up to `frequent_words` words are sent to every task; all other counts are looked up with a join.

    A null or blank text consists of just the end token, and long texts are scored without truncation or state resets.
    A null `held_out` is treated as false. Duplicate rows are not deduplicated for training, and rows with a null or
    duplicate id are scored independently. Ties in word frequency are broken by byte order. With no training
    documents, the network stays untrained and `base_score` is 0. Empty input returns no rows. Other columns are
    ignored unless `held_out` references them.
    """
    if not _NUM_WORD_FAMILIES < network.symbols <= min(frequent_words, 2**16):
        raise ValueError(
            f"the network needs over {_NUM_WORD_FAMILIES} symbols, and no more than 65,536 or frequent_words"
        )
    texts = _prepare_texts(docs, held_out)
    word_counts, vocabulary = _count_words(
        texts.where("NOT held_out"), network.symbols, frequent_words
    )
    encoded = _encode(texts, vocabulary)

    weights = network.initial_vector(vocabulary.symbol_counts, seed)
    assigned_round = pmod(xxhash64("doc_id", "n_tokens", lit(seed)), lit(rounds))
    for round_index in range(rounds):
        round_df = encoded.where(~col("held_out") & (assigned_round == round_index))
        weights = _train_round(
            round_df, network, weights, pace=1 - round_index / rounds
        )
    model = LanguageModel(word_counts, vocabulary, network, weights)
    return model, _score(encoded, model)


def _prepare_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    return repartition_if_small(
        docs.select(
            col("doc_id").cast("long"),
            is_held_out,
            null_to_empty(col("text")).alias("text"),
        ),
        "doc_id",
    )


def _word_family_symbols(words: pa.Array) -> np.ndarray:
    """Hash each word's first two bytes and last byte, which hint at language and punctuation, to a family symbol."""
    word_bytes = Ragged.from_arrow(words)
    first = word_bytes.offsets[:-1]
    last = word_bytes.offsets[1:] - 1
    hash_key = (
        np.array([1, 2**8, 2**16])
        @ word_bytes.values[np.stack((first, np.minimum(first + 1, last), last))]
    )
    return 1 + (hash_key * 0x9E3779B1 >> 16) % _NUM_WORD_FAMILIES


def _count_words(
    texts: DataFrame, num_symbols: int, frequent_words: int
) -> tuple[DataFrame, Vocabulary]:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            words = split_words(lower_ascii(Ragged.from_arrow(chunk["text"])))
            yield [
                words.distinct,
                _word_family_symbols(words.distinct),
                np.bincount(words.codes.values),
            ]
            yield [[b""], [END], [len(chunk)]]

    partial_counts = map_batches(
        texts.select("text"), count_partition, "word binary, family int, count long"
    )
    counts = stage(
        partial_counts.groupBy("word", "family").agg(F.sum("count").alias("count"))
    ).rows
    # Find the frequency cutoff from a histogram. A top-k would make every task send k rows to a single node.
    level = floor(_LEVELS_PER_DOUBLING * log2("count"))
    grouped = counts.groupBy("family", level.alias("level"))
    histogram = grouped.agg(
        F.sum("count").alias("tokens"), count("*").alias("words")
    ).collect()
    words_per_level = np.bincount(
        [0, *(row.level for row in histogram)], [0, *(row.words for row in histogram)]
    )
    min_level = int(np.count_nonzero(np.cumsum(words_per_level[::-1]) > frequent_words))
    frequent_counts = counts.where(
        (col("family") != END) & (level >= min_level)
    ).toArrow()
    top_words = frequent_counts.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )

    symbol_counts = np.zeros(num_symbols, np.int64)
    symbol_counts[: 1 + _NUM_WORD_FAMILIES] = 1
    for row in histogram:
        symbol_counts[row.family] += row.tokens + row.words
    symbol_words = top_words.slice(0, num_symbols - 1 - _NUM_WORD_FAMILIES)
    symbol_counts[1 + _NUM_WORD_FAMILIES :][: len(symbol_words)] = (
        symbol_words["count"].to_numpy() + 1
    )
    np.subtract.at(
        symbol_counts,
        symbol_words["family"].to_numpy(),
        symbol_words["count"].to_numpy() + 1,
    )
    num_tokens = sum(row.tokens for row in histogram)
    num_distinct = sum(row.words for row in histogram)
    words = top_words["word"].combine_chunks().cast(pa.large_binary())
    return counts.drop("family"), Vocabulary(
        num_tokens, num_distinct, words, top_words["count"].to_numpy(), symbol_counts
    )


def _encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Stage each document's `symbols` and `rare_words`, with partial scores computed from the frequent words.

    `log_counts` sums log10(count + 1) over the tokens, and `log_shares` sums the log10 of each token's share of its
    symbol's count. At this point, both treat rare words as unseen.
    """
    num_word_symbols = len(vocabulary.symbol_counts) - 1 - _NUM_WORD_FAMILIES
    num_train_docs = max(vocabulary.symbol_counts[END] - 2, 0)

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        words = split_words(lower_ascii(Ragged.from_arrow(chunk["text"])))
        codes = words.codes
        ranks = pc.index_in(words.distinct, vocabulary.words).fill_null(-1).to_numpy()
        symbols = np.where(
            (ranks >= 0) & (ranks < num_word_symbols),
            1 + _NUM_WORD_FAMILIES + ranks,
            _word_family_symbols(words.distinct),
        )
        log_counts = np.log10(np.append(vocabulary.counts, 0)[ranks] + 1)
        log_shares = log_counts - np.log10(vocabulary.symbol_counts[symbols])
        symbol_stream = np.insert(
            symbols.astype(np.uint16)[codes.values], codes.offsets[1:], END
        )
        rare_codes = codes.where((ranks < 0)[codes.values])
        return [
            chunk["doc_id"],
            chunk["held_out"],
            codes.lengths + 1,
            codes.lengths - rare_codes.lengths + (num_train_docs > 0),
            codes.sums(log_counts[codes.values]) + np.log10(num_train_docs + 1),
            codes.sums(log_shares[codes.values]),
            Ragged.of_lengths(symbol_stream, codes.lengths + 1).to_binary(),
            pa.LargeListArray.from_arrays(
                rare_codes.offsets, words.distinct.take(rare_codes.values)
            ),
        ]

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_counts double, log_shares double, "
        "symbols binary, rare_words array<binary>"
    )
    encoded = map_chunks(texts, encode_chunk, schema, size=_CHUNK_BYTES)
    return stage(encoded.withColumn("row", monotonically_increasing_id())).rows


def _train_round(
    encoded: DataFrame, network: Gru, weights: np.ndarray, pace: float
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        streams = (
            Ragged.from_arrow(chunk["symbols"], np.uint16).values
            for chunk in iter_chunks(batches, "symbols")
        )
        local_weights, num_tokens = network.train(weights, streams, pace)
        if num_tokens:
            deltas = np.rint(
                (local_weights - weights).astype(float)
                * num_tokens
                / _FIXED_POINT_SCALE
            ).astype(np.int64)
            yield [np.arange(len(weights)), deltas, np.full(len(weights), num_tokens)]

    deltas = map_batches(
        encoded.select("symbols"),
        train_partition,
        "weight int, change long, tokens long",
    )
    mean_deltas = (
        deltas.groupBy("weight")
        .agg((F.sum("change") / F.sum("tokens")).alias("change"))
        .toArrow()
    )
    averaged_weights = weights.copy()
    averaged_weights[mean_deltas["weight"].to_numpy()] += (
        mean_deltas["change"].to_numpy() * _FIXED_POINT_SCALE
    )
    return averaged_weights


def _score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    network = model.network
    weights = model.weights
    vocabulary = model.vocabulary
    passthrough_schema = encoded.select(
        "row", "doc_id", "held_out", "n_tokens", "n_frequent", "log_counts"
    ).schema

    def score_chunk(chunk: pa.RecordBatch) -> list:
        log_probs = network.log_likelihoods(
            weights, Ragged.from_arrow(chunk["symbols"], np.uint16)
        ) / log(10)
        return [*chunk.columns[:-2], log_probs + chunk["log_shares"].to_numpy()]

    inputs = encoded.select(*passthrough_schema.names, "log_shares", "symbols")
    scored = map_chunks(
        inputs,
        score_chunk,
        f"{passthrough_schema.toDDL()}, score double",
        "symbols",
        _CHUNK_BYTES,
    )
    # Only rare words are joined, which excludes the hot keys that could cause skew.
    rare_word_stats = (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(model.word_counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    rare_log_counts = zeroifnull("rare_log_counts")
    log_total = log(vocabulary.tokens + vocabulary.distinct + 1, 10)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_frequent") + zeroifnull("n_rare")).alias("n_known"),
        lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + rare_log_counts - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("score") + rare_log_counts).alias("score"),
    )
