r"""Pre-tokenize texts for byte-level BPE, which merges only within the resulting pieces.

The splits match the standard GPT-2 pattern below, but are computed for a whole batch from the
classes of adjacent characters instead of one regex match at a time:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from daybook.llm.arrays import changes
from daybook.llm.texts import TextBatch

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_pieces(
    texts: TextBatch, added_tokens: Collection[bytes] = ()
) -> tuple[TextBatch, np.ndarray]:
    """Return the pieces of all texts in order, and the number of pieces per text.

    Each occurrence of one of ``added_tokens`` becomes a single piece and acts as a text boundary.
    """
    token_spans = list(_find_token_occurrences(texts, added_tokens))
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[np.array(token_spans, np.intp)] = True

    is_char_start = texts.data & 0xC0 != 0x80
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_start = np.zeros(len(texts.data), bool)
    is_start[is_char_start] = _piece_starts(
        code_points, is_boundary[:-1][is_char_start]
    )
    for start, end in token_spans:
        is_start[start + 1 : end] = False
    offsets = np.append(np.flatnonzero(is_start), len(texts.data))
    return TextBatch(texts.data, offsets), np.diff(
        np.searchsorted(offsets, texts.offsets)
    )


def _find_token_occurrences(
    texts: TextBatch, tokens: Collection[bytes]
) -> Iterator[tuple[int, int]]:
    """Yield the byte span of each token occurrence, using leftmost-longest matching."""
    if tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
        )
        for offset, text in zip(texts.offsets.tolist(), texts, strict=False):
            yield from (
                (offset + m.start(), offset + m.end()) for m in pattern.finditer(text)
            )


def _piece_starts(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    char_classes = _classify_characters(code_points)
    is_start = changes(char_classes) | is_boundary

    # Split off the last whitespace character before non-whitespace. If it is a plain space, it
    # becomes the prefix of the next piece.
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:]
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        match_ends = matches + len(suffix) + 1
        is_start[matches + 1] = False
        is_start[match_ends[match_ends < len(code_points)]] = True
    return is_start


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    """Classify characters using the Unicode version of ``tokenizers``, which defines the file format.

    Python's own tables use a different version and disagree on thousands of newer letters.
    """
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify(character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _SPACE

    unique_code_points = [
        *range(0x80),
        *np.unique(code_points[code_points >= 0x80]).tolist(),
    ]
    lookup_table = np.zeros(max(unique_code_points) + 1, np.uint8)
    lookup_table[unique_code_points] = [
        classify(chr(code_point)) for code_point in unique_code_points
    ]
    return lookup_table[code_points]
