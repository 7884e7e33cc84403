"""Batch tokenization with a byte-level BPE `tokenizer.json`."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from shiftledger.llm.ragged import Ragged, cut, is_whitespace

# The split regex of the byte-level pre-tokenizer.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class ByteBpe:
    ranks: dict[bytes, int]
    added_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "ByteBpe":
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        vocab = config["model"]["vocab"]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")

        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        unicode_to_byte = {
            0x100 + i: byte for i, byte in enumerate(non_printable_bytes)
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        base_tokens = vocab.keys() - added_tokens.keys()
        return cls(
            {
                token.translate(unicode_to_byte).encode("latin-1"): vocab[token]
                for token in base_tokens
            },
            added_tokens,
        )

    def encoder(self) -> Callable[[pa.Array], Ragged]:
        """Return a function that maps texts to token ids, encoding each distinct word only once per call."""
        encoding = tiktoken.Encoding(
            "byte_bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.added_tokens,
        )

        def encode(column: pa.Array) -> Ragged:
            texts = Ragged.from_arrow(column)
            # Splitting here is safe: the pattern always ends a match before these bytes and matches each side independently.
            is_visible = (texts.values > 0x20) & (texts.values < 0x7F)
            words = cut(
                texts,
                (np.roll(is_visible, 1) & is_whitespace(texts.values))
                | ((texts.values == 0x20) & np.roll(is_visible, -1)),
            )
            distinct_words = [
                word.decode(errors="replace") for word in words.distinct.to_pylist()
            ]
            token_ids = list(map(encoding.encode_ordinary, distinct_words))
            for token in self.added_tokens:
                for i in pc.indices_nonzero(
                    pc.match_substring(words.distinct, token)
                ).to_pylist():
                    token_ids[i] = encoding.encode(
                        distinct_words[i], allowed_special="all"
                    )
            flat_ids = np.fromiter(chain.from_iterable(token_ids), "<u4")
            ids_by_word = Ragged.of_lengths(flat_ids, list(map(len, token_ids))).take(
                words.codes.values
            )
            return Ragged(ids_by_word.values, ids_by_word.offsets[words.codes.offsets])

        return encode
