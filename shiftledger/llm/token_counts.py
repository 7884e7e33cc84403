"""Count tokens for a SentencePiece BPE model using vectorized merges over ragged arrays.

Each chunk of texts is split into pre-tokens at boundaries that no vocabulary piece can span. The pre-tokens of the
distinct words form the rows of a ragged array of symbols. Each iteration merges the lowest-ranked pair in every row
at once. A row with no mergeable pairs is finished, and its remaining symbols give its token count.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from shiftledger.llm.frames import iter_chunks, map_batches, select_texts
from shiftledger.llm.ragged import Ragged, cut

# The character SentencePiece substitutes for a space.
_SPACE_MARKER = "▁"
_NO_MERGE = np.iinfo(np.int32).max
# The vectorized path needs one iteration per merge, so longer rows use an equivalent heap-based implementation.
_MAX_VECTORIZED_LENGTH = 256


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) for each input row.

    Counts match the SentencePiece library without BOS and EOS tokens; special token strings in a text are treated as
    plain text. The model must be BPE with byte fallback, and the model file is only read on the driver.

    Null text is treated as empty and has no tokens. Texts are never truncated, and ties between equally ranked pairs
    go to the leftmost. Null and duplicate ids are passed through, empty input returns no rows, and extra columns are
    ignored.
    """
    model_bytes = Path(model_path).read_bytes()
    merges = MergeTable.of(SentencePieceProcessor(model_proto=model_bytes))

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        normalizer = SentencePieceProcessor(model_proto=model_bytes)
        for chunk in iter_chunks(batches, "text"):
            texts = chunk["text"].cast(pa.large_binary()).to_pylist()
            normalized = pa.array(
                [normalizer.normalize(text) for text in texts], pa.large_binary()
            )
            yield [
                chunk["doc_id"],
                pc.binary_length(chunk["text"]),
                merges.count(Ragged.from_arrow(normalized)),
            ]

    counts_df = map_batches(
        select_texts(docs), count_batches, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


@dataclass(frozen=True)
class MergeTable:
    """Lookup tables for a BPE vocabulary. Each value array ends with a sentinel for keys missing from its index."""

    characters: pd.Index
    character_symbols: np.ndarray
    pairs: pd.Index
    pair_ranks: np.ndarray
    pair_symbols: np.ndarray
    neighbours: pd.Index

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "MergeTable":
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        pieces = {
            model.id_to_piece(i): i
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        if not any(map(model.is_byte, ids)) or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        ):
            raise ValueError(
                "the model must have byte fallback, and no piece that spans two words"
            )

        _, ranks = np.unique([-model.get_score(i) for i in ids], return_inverse=True)
        characters = {
            ord(piece): symbol for piece, symbol in pieces.items() if len(piece) == 1
        }
        pairs = {
            _pack_pair(pieces[piece[:split]], pieces[piece[split:]]): symbol
            for piece, symbol in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        char_bigrams = {
            _pack_pair(ord(left), ord(right))
            for piece in pieces
            for left, right in pairwise(piece)
        }
        return cls(
            characters=pd.Index(list(characters)),
            character_symbols=np.array([*characters.values(), model.unk_id()]),
            pairs=pd.Index(list(pairs)),
            pair_ranks=np.append(ranks[list(pairs.values())], _NO_MERGE),
            pair_symbols=np.array([*pairs.values(), model.unk_id()]),
            neighbours=pd.Index(sorted(char_bigrams)),
        )

    def count(self, normalized: Ragged) -> np.ndarray:
        """Return the number of tokens in each normalized UTF-8 text."""
        marker = _SPACE_MARKER.encode()
        is_marker = np.logical_and.reduce(
            [np.roll(normalized.values, -i) == byte for i, byte in enumerate(marker)]
        )
        words = cut(normalized, is_marker & ~np.roll(is_marker, len(marker)))
        return words.codes.sums(
            self._count_words(Ragged.from_arrow(words.distinct))[words.codes.values]
        )

    def _count_words(self, utf8_words: Ragged) -> np.ndarray:
        code_points = np.frombuffer(
            utf8_words.values.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        is_char_start = utf8_words.values & 0xC0 != 0x80
        words = Ragged.of_lengths(code_points, utf8_words.sums(is_char_start))
        char_indices = self.characters.get_indexer(code_points)
        byte_lengths = np.diff(np.flatnonzero(is_char_start), append=len(is_char_start))

        # Split between characters that are not adjacent in any piece, since they can never merge.
        # This also segments scripts written without spaces.
        is_boundary = (
            self.neighbours.get_indexer(
                _pack_pair(np.roll(code_points, 1), code_points)
            )
            < 0
        )
        is_boundary[words.firsts] = True
        starts = np.flatnonzero(is_boundary)
        counts = np.where(char_indices < 0, byte_lengths - 1, 0)
        counts[starts] += self._survivors(
            Ragged(
                self.character_symbols[char_indices],
                np.append(starts, len(code_points)),
            )
        )
        return words.sums(counts)

    def _survivors(self, pre_tokens: Ragged) -> np.ndarray:
        """Return the number of symbols left in each row after applying all BPE merges."""
        counts = pre_tokens.lengths
        long_rows = np.flatnonzero(counts > _MAX_VECTORIZED_LENGTH)
        active = np.flatnonzero((counts > 1) & (counts <= _MAX_VECTORIZED_LENGTH))
        counts[long_rows] = [
            self._survivors_by_heap(row.tolist()) for row in pre_tokens.take(long_rows)
        ]

        rows = pre_tokens.take(active)
        # Merge table index of the pair starting at each symbol.
        pair_idx = self.pairs.get_indexer(
            _pack_pair(rows.values, np.roll(rows.values, -1))
        )
        while len(active):
            pair_idx[rows.offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                _pack_pair(self.pair_ranks[pair_idx], np.arange(len(pair_idx))),
                rows.firsts,
            )
            can_merge = best >> 32 != _NO_MERGE
            pos = best[can_merge] & 0xFFFFFFFF

            symbols = rows.values
            symbols[pos] = self.pair_symbols[pair_idx[pos]]
            pair_idx[pos] = self.pairs.get_indexer(
                _pack_pair(symbols[pos], symbols.take(pos + 2, mode="clip"))
            )
            pair_idx[pos - 1] = self.pairs.get_indexer(
                _pack_pair(symbols[pos - 1], symbols[pos])
            )

            keep_mask = np.repeat(can_merge, rows.lengths)
            keep_mask[pos + 1] = False
            active = active[can_merge]
            counts[active] -= 1
            rows = Ragged.of_lengths(symbols[keep_mask], counts[active])
            pair_idx = pair_idx[keep_mask]
        return counts

    def _survivors_by_heap(self, symbols: list[int | None]) -> int:
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < size
                and (pair := _pack_pair(symbols[left], symbols[next_pos[left]]))
                in self.pairs
            ):
                pair_idx = self.pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        int(self.pair_ranks[pair_idx]),
                        left,
                        pair,
                        int(self.pair_symbols[pair_idx]),
                    ),
                )

        for left in range(size):
            push_candidate(left)
        while heap:
            _, left, pair, merged = heapq.heappop(heap)
            right = next_pos[left]
            if (
                symbols[left] is not None
                and right < size
                and _pack_pair(symbols[left], symbols[right]) == pair
            ):
                symbols[left], symbols[right] = merged, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return size - symbols.count(None)


def _pack_pair(high, low):
    """Pack two integers (or integer arrays) into a 64-bit key that sorts like `(high, low)`."""
    return high << 32 | low
