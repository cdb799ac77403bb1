"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizer.json`` file."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    bounded_slices,
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
)
from daybook.llm.merge_tree import GAP, Merges
from daybook.llm.pretokenize import split_pieces
from daybook.llm.texts import TextBatch, map_texts

# Merges run once per distinct piece in a batch, so larger batches do less total work,
# but their intermediate arrays take many times the batch size in memory.
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``tokens`` maps ids to bytes; ``added`` tokens match before any merges."""

    tokens: TextBatch
    byte_ids: np.ndarray
    merges: Merges
    added: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a tokenizer file on the driver. Executors receive the vocabulary with each task."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_text = {
            token_id: token.translate(byte_decoder)
            for token, token_id in token_to_id.items()
        }
        id_to_bytes = {
            token_id: token.encode("latin-1", "replace")
            for token_id, token in id_to_text.items()
        }
        id_to_bytes |= {token_id: content for content, token_id in added_tokens.items()}
        tokens = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.binary(),
        )

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pair_keys = pd.Index(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in pairs],
            np.int64,
        )
        merged_ids = np.array(
            [token_to_id[left + right] for left, right in pairs], np.int64
        )
        keep_mask = ~pair_keys.duplicated(keep="last")
        byte_ids = np.array(
            [token_to_id[character] for character in alphabet], np.int32
        )
        return cls(
            TextBatch.of(tokens),
            byte_ids,
            Merges(pair_keys[keep_mask], merged_ids[keep_mask]),
            added_tokens,
        )

    def encode(self, texts: TextBatch) -> pa.ListArray:
        pieces, n_pieces = split_pieces(texts, self.added)
        dict_encoded = pieces.as_arrow().dictionary_encode()
        unique_pieces = TextBatch.of(dict_encoded.dictionary)
        symbols = self.byte_ids[unique_pieces.data]
        self.merges.apply(symbols, unique_pieces.offsets)
        for content, token_id in self.added.items():
            if (piece_index := dict_encoded.dictionary.index(content).as_py()) >= 0:
                start, end = unique_pieces.offsets[piece_index : piece_index + 2]
                symbols[start], symbols[start + 1 : end] = token_id, GAP
        is_token = symbols != GAP
        unique_piece_tokens = to_list_array(
            sizes_to_offsets(unique_pieces.count(is_token)), symbols[is_token]
        )
        piece_tokens = unique_piece_tokens.take(dict_encoded.indices)
        return to_list_array(
            piece_tokens.offsets.to_numpy()[sizes_to_offsets(n_pieces)],
            piece_tokens.values,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        token_ids, sizes = flatten_list_array(id_lists)
        offsets = sizes_to_offsets(sizes)
        chunks = [pa.array([], pa.string())]
        for row_slice in bounded_slices(offsets, _BATCH_BYTES // 8):
            chunk_offsets = offsets[row_slice.start : row_slice.stop + 1]
            chunk_ids = token_ids[chunk_offsets[0] : chunk_offsets[-1]]
            is_known = (chunk_ids >= 0) & (chunk_ids < len(self.tokens))
            token_bytes = self.tokens.take(
                pa.array(chunk_ids, pa.int64(), mask=~is_known)
            )
            texts = TextBatch(
                token_bytes.data, token_bytes.offsets[chunk_offsets - chunk_offsets[0]]
            )
            chunks.append(
                pa.array([text.decode(errors="replace") for text in texts], pa.string())
            )
        return pa.concat_arrays(chunks)


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode the full text as ``array<int>`` token ids. Null or empty text gives an empty array.

    Merges of equal rank are applied leftmost first. Added tokens such as ``<|endoftext|>`` map to
    their ids, and no special tokens are inserted. The ids depend only on the text.
    """
    return map_texts(text, vocabulary.encode, "array<int>", _BATCH_BYTES)


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including added tokens. A null list gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(vocabulary.decode, batches)

    return decode_batches(token_ids)


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(0x100))
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    matching_flags = ("single_word", "lstrip", "rstrip")
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(token[flag] for token in config["added_tokens"] for flag in matching_flags),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without normalization or affixes is supported"
        )
