import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftledger.llm import queries
from shiftledger.llm.byte_bpe import ByteBpe
from shiftledger.llm.packing import HarmonicPacker, DocumentPiece, pack_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_random_words,
    to_string_array,
    read_table_rows,
)

FRAGMENTS = [*" \n\t\xa0\u3000'aé漢!", "  ", "\r\n", "'s", "The", "42", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(path):
    return ByteBpe.load(path).encoder()


def get_sequence_sizes(pieces):
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    return list(sizes.values())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_tokenizers_library(encode, library_ids, texts):
    assert [ids.tolist() for ids in encode(to_string_array(texts))] == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(queries.tokenizer_path("word_bpe_49k.json"))


def test_size_class_k_packs_k_pieces_per_sequence():
    lengths = [60, 40, 30, 35, 26, 33, 51, 45]
    sequences = HarmonicPacker(capacity=100).fill(
        DocumentPiece(0, 0, length, length, b"") for length in lengths
    )
    packed_lengths = [[piece.length for piece in sequence] for sequence in sequences]
    assert packed_lengths == [[60], [40, 35], [30, 26, 33], [51], [45]]


def test_splits_documents_only_to_reduce_padding():
    assert list(HarmonicPacker(capacity=100).cut(260)) == [100, 100, 50, 10]
    assert list(HarmonicPacker(capacity=100).cut(49)) == [49]
    assert list(HarmonicPacker(capacity=100, max_padding=1).cut(260)) == [100, 100, 60]


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, path, library_ids):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(generate_random_words(random.Random(1), 30_000))),
        (2, "a<|endoftext|>b"),
    ]
    pieces = pack_documents(
        make_documents(spark, rows), path, 1, HarmonicPacker(capacity=64, classes=8)
    ).collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.token_ids, "<u4").tolist(), piece.start
        )
    )
    tokenized_docs = [(doc_id, library_ids(text) + [1]) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, ids in tokenized_docs
        for pos, token in enumerate(ids)
    )
    assert max(get_sequence_sizes(pieces)) == 64


def test_empty_table_returns_no_pieces(spark, path):
    assert pack_documents(make_documents(spark, []), path, 1).count() == 0


def test_packs_sample_corpus_with_low_padding(spark, data_dir, library_ids):
    sample_dir = data_dir / "sf0.01"
    tokens_by_doc = {
        doc_id: library_ids(text) + [1]
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, str(sample_dir)).collect()
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[piece.doc_id][piece.start : doc_offsets[piece.doc_id]],
                "<u4",
            )
        )
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sizes = get_sequence_sizes(pieces)
    assert max(sizes) <= 2048 and np.mean(sizes) > 0.98 * 2048
