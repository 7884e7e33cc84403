"""Harmonic bin packing of tokenized documents into training sequences.

A piece is in size class k if k pieces of its length fit into a sequence but k + 1 do not. A sequence of that class
holds exactly k pieces, so there is no need to search for free space, and each task packs its own sequences without
a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shiftledger.llm.byte_bpe import ByteBpe
from shiftledger.llm.frames import iter_chunks, map_batches, select_texts

_SEQUENCES_PER_BATCH = 512
_SEQUENCE_IDS_PER_TASK = 2**33


class DocumentPiece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs sequences of `capacity` tokens. Pieces of size class `classes` or higher are mixed using next-fit.

    A piece just above a class boundary would waste up to half a sequence. It is split at that boundary, unless a
    sequence of pieces of its length would have a padding fraction of at most `max_padding`. With `max_padding=1`,
    only documents longer than `capacity` are split.
    """

    capacity: int = 2048
    classes: int = 32
    max_padding: float = 0.03

    def cut(self, num_tokens: int) -> Iterator[int]:
        """Yield the lengths of the pieces a document is split into."""
        while num_tokens:
            size_class = self.capacity // num_tokens
            within_padding_limit = (
                size_class > 0
                and size_class * num_tokens >= (1 - self.max_padding) * self.capacity
            )
            length = (
                num_tokens
                if within_padding_limit or size_class >= self.classes
                else self.capacity // (size_class + 1)
            )
            yield length
            num_tokens -= length

    def fill(self, pieces: Iterable[DocumentPiece]) -> Iterator[list[DocumentPiece]]:
        """Pack pieces with one open sequence per size class, then repack the leftovers using first-fit decreasing."""
        open_by_class = defaultdict(list)
        mixed_sequence = []
        mixed_tokens = 0
        for piece in pieces:
            size_class = self.capacity // piece.length
            if size_class < self.classes:
                open_by_class[size_class].append(piece)
                if len(open_by_class[size_class]) == size_class:
                    yield open_by_class.pop(size_class)
                continue
            if mixed_tokens + piece.length > self.capacity:
                yield mixed_sequence
                mixed_sequence, mixed_tokens = [], 0
            mixed_sequence.append(piece)
            mixed_tokens += piece.length
        yield from self._first_fit(
            [
                *mixed_sequence,
                *(piece for sequence in open_by_class.values() for piece in sequence),
            ]
        )

    def _first_fit(self, pieces: list[DocumentPiece]) -> Iterator[list[DocumentPiece]]:
        pending = sorted(pieces, key=lambda piece: -piece.length)
        while pending:
            sequence = []
            remaining_capacity = self.capacity
            skipped = []
            for piece in pending:
                if piece.length <= remaining_capacity:
                    sequence.append(piece)
                    remaining_capacity -= piece.length
                else:
                    skipped.append(piece)
            yield sequence
            pending = skipped


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize with a byte-level BPE `tokenizer.json`, append `end_id` to each document, and pack every token once.

    Returns one row per piece: `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, its
    `token_ids` as little-endian 32-bit integers, its `sequence_id`, and its `offset` in that sequence. Offsets are
    contiguous, but sequence ids are not.

    A null or empty text consists of just the end token, and long texts are split into as many pieces as needed. Rows
    with null or duplicate ids are packed like any other. Pieces in the same size class stay in id order, so task
    retries are deterministic. Empty input returns no rows, and other columns are ignored.
    """
    tokenizer = ByteBpe.load(tokenizer_path)
    end_token = np.array([end_id], "<u4")

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentPiece]:
        encode = tokenizer.encoder()
        for chunk in iter_chunks(batches, "text"):
            for doc_id, text_ids in zip(
                chunk["doc_id"].to_pylist(), encode(chunk["text"])
            ):
                token_ids = np.concatenate((text_ids, end_token))
                start = 0
                for length in packer.cut(len(token_ids)):
                    yield DocumentPiece(
                        doc_id,
                        start,
                        length,
                        len(token_ids),
                        token_ids[start : start + length].tobytes(),
                    )
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterable]:
        sequences = enumerate(
            packer.fill(iter_pieces(batches)),
            TaskContext.get().partitionId() * _SEQUENCE_IDS_PER_TASK,
        )
        while rows := [
            row
            for id_and_pieces in islice(sequences, _SEQUENCES_PER_BATCH)
            for row in _assign_offsets(*id_and_pieces)
        ]:
            yield map(list, zip(*rows))

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary, sequence_id long, offset long"
    return map_batches(
        select_texts(docs).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        schema,
    )


def _assign_offsets(sequence_id: int, pieces: list[DocumentPiece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield *piece, sequence_id, offset
        offset += piece.length
