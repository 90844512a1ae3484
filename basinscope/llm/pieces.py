"""Pre-tokenization: split UTF-8 text into the pieces that byte-level BPE encodes independently."""

import re
from collections.abc import Sequence

import numpy as np
import regex

from basinscope.llm.blocks import changes, concat_ranges

# Split pattern used by public byte-level vocabularies. `find_piece_boundaries` is its vectorized equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

CHAR_CLASS_PATTERN = regex.compile(r"(\p{White_Space})|(\p{L})|(\p{N})|(.)")
SPACE_CLASS = 1


def find_piece_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes] = ()
) -> np.ndarray:
    """Return the start offset of each `SPLIT_PATTERN` match in `data`, plus the end offset of the last match.

    `offsets` delimits the texts in `data`. Each special token is a single piece, and the text on either
    side of it is split independently.
    """
    special_spans = _find_specials(data, offsets, special_tokens)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = is_text_start[special_spans.ravel()] = True

    char_classes = _char_classes_per_byte(data)
    is_boundary = np.append(changes(char_classes), True) | is_text_start

    # Split the last character off each whitespace run. If it is an ASCII space, attach it to the next piece.
    is_space = char_classes == SPACE_CLASS
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation_byte := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces -= is_continuation_byte
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[data[matches + distance] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True

    is_boundary[
        concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)


def _find_specials(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(data.data, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_characters(characters: str) -> np.ndarray:
    return np.array(
        [match.lastindex for match in CHAR_CLASS_PATTERN.finditer(characters)], np.uint8
    )


def _char_classes_per_byte(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the index of the `CHAR_CLASS_PATTERN` group that matches its character."""
    class_lookup = _classify_characters(bytes(range(256)).decode("latin-1")).tobytes()
    char_classes = np.frombuffer(bytearray(data).translate(class_lookup), np.uint8)

    lead_idx = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
    multibyte_idx = concat_ranges(lead_idx, widths)
    code_points = np.frombuffer(
        data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    char_classes[multibyte_idx] = np.repeat(
        _classify_characters(distinct.tobytes().decode("utf-32-le"))[
            distinct.searchsorted(code_points)
        ],
        widths,
    )
    return char_classes
