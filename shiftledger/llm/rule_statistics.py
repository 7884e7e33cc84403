"""Vectorized computation of the text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftledger.llm.frames import map_chunks, select_texts, with_text_hash
from shiftledger.llm.ragged import Ragged, cut, is_whitespace, split_words

# Characters that are common in markup, menus and spam but rare in prose.
_SYMBOLS = b"#*$%&|<>"
_COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_capitals n_letters n_short_words n_letterless_words "
    "n_lines n_dup_lines n_repeat_words top_word_count"
).split()


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and the following counts over the full text for each input row.

    Words are split on ASCII whitespace and compared without normalization.

    - `n_words`, `word_chars` (code points in words), `n_short_words` (at most three code points), `n_letterless_words`
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals` (A-Z), `n_letters` (A-Z, a-z and all non-ASCII characters)
    - `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that duplicate an earlier line)
    - `n_repeat_words` (words covered by a repeated trigram), `top_word_count` (frequency of the most common word)

    All counts are 0 for null or blank text. Null and duplicate ids are passed through, and extra columns are ignored.
    """

    def compute_chunk_stats(chunk: pa.RecordBatch) -> list:
        texts = Ragged.from_arrow(chunk["text"])
        counts = _word_counts(texts) | _line_counts(texts)
        return [
            chunk["doc_id"],
            chunk["text_hash"],
            *(counts[name] for name in _COUNT_COLUMNS),
        ]

    schema = ", ".join(
        f"{name} long" for name in ["doc_id", "text_hash", *_COUNT_COLUMNS]
    )
    return map_chunks(with_text_hash(select_texts(docs)), compute_chunk_stats, schema)


def _word_counts(texts: Ragged) -> dict[str, np.ndarray]:
    words = split_words(texts)
    codes = words.codes
    vocab = Ragged.from_arrow(words.distinct)
    data = vocab.values
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    char_counts = vocab.sums(data & 0xC0 != 0x80)
    letter_counts = vocab.sums(
        is_upper | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0xC0)
    )
    per_word_stats = {
        "word_chars": char_counts,
        "n_symbols": vocab.sums(np.isin(data, list(_SYMBOLS))),
        "n_capitals": vocab.sums(is_upper),
        "n_letters": letter_counts,
        "n_short_words": char_counts <= 3,
        "n_letterless_words": letter_counts == 0,
    }

    unigram_ids = _factorize_pairs(codes.owners(), codes.values)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(unigram_ids, np.roll(codes.values, -1)),
        np.roll(codes.values, -2),
    )
    is_full_trigram = codes.remaining() >= 3
    is_repeated = is_full_trigram & (
        np.bincount(trigram_ids, is_full_trigram)[trigram_ids] > 1
    )
    top_word_count = np.zeros(len(codes), np.int64)
    top_word_count[codes.lengths > 0] = np.maximum.reduceat(
        np.bincount(unigram_ids)[unigram_ids], codes.firsts
    )
    return {
        name: codes.sums(counts[codes.values])
        for name, counts in per_word_stats.items()
    } | {
        "n_words": codes.lengths,
        "n_repeat_words": codes.sums(
            is_repeated | np.roll(is_repeated, 1) | np.roll(is_repeated, 2)
        ),
        "top_word_count": top_word_count,
    }


def _line_counts(texts: Ragged) -> dict[str, np.ndarray]:
    in_line = texts.values != ord("\n")
    lines = cut(texts.where(in_line), ~np.roll(in_line, 1)[in_line])
    distinct_lines = Ragged.from_arrow(lines.distinct)
    non_blank = lines.codes.where(
        (distinct_lines.sums(~is_whitespace(distinct_lines.values)) > 0)[
            lines.codes.values
        ]
    )
    line_ids = _factorize_pairs(non_blank.owners(), non_blank.values)
    is_duplicate = np.diff(np.maximum.accumulate(line_ids), prepend=-1) == 0
    return {"n_lines": non_blank.lengths, "n_dup_lines": non_blank.sums(is_duplicate)}


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as an integer id, in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
