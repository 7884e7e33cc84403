"""Ragged NumPy arrays for vectorized text processing, so tasks avoid Python loops over characters or words."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """Read the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def firsts(self) -> np.ndarray:
        """Start offsets of the non-empty rows."""
        return self.offsets[:-1][self.lengths > 0]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def remaining(self) -> np.ndarray:
        """Return the number of values from each position to the end of its row, inclusive."""
        return np.repeat(self.offsets[1:], self.lengths) - np.arange(len(self.values))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `weights`, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        totals[self.lengths > 0] = np.add.reduceat(
            weights, self.firsts, dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean `mask`, preserving the number of rows."""
        return self.of_lengths(self.values[mask], self.sums(mask))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        value_indices = np.repeat(
            self.offsets[row_indices] - (np.cumsum(lengths) - lengths), lengths
        )
        value_indices += np.arange(len(value_indices))
        return self.of_lengths(self.values[value_indices], lengths)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


@dataclass(frozen=True)
class SplitTexts:
    """Dictionary-encoded text segments. `codes` has one row per text, and each code is an index into `distinct`."""

    codes: Ragged
    distinct: pa.Array


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(texts: Ragged) -> Ragged:
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(
        texts.values + is_upper * np.uint8(ord("a") - ord("A")), texts.offsets
    )


def cut(texts: Ragged, split_mask: np.ndarray) -> SplitTexts:
    """Split texts before each byte where `split_mask` is true. Empty texts have no segments."""
    is_start = split_mask.copy()
    is_start[texts.firsts] = True
    starts = np.flatnonzero(is_start)
    encoded = (
        Ragged(texts.values, np.append(starts, len(is_start)))
        .to_binary()
        .dictionary_encode()
    )
    return SplitTexts(
        Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)),
        encoded.dictionary,
    )


def split_words(texts: Ragged) -> SplitTexts:
    """Split texts into words on ASCII whitespace."""
    is_space = is_whitespace(texts.values)
    in_word = ~is_space
    return cut(texts.where(in_word), np.roll(is_space, 1)[in_word])
