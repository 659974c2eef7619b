"""Tokenization of a block of texts into dictionary-encoded words."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainloom.llm.arrays import decode_code_points, flatten_bytes

# Unicode blocks of scripts without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and Han ideographs.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Text i consists of the words `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = (
        words if is_nonempty.all() else words.filter(is_nonempty)
    ).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)


def normalize_characters(texts: pa.Array, categories: str) -> pa.Array:
    """Lowercase the texts and replace each character outside the given major Unicode `categories` with a space."""
    code_points, offsets = decode_code_points(*flatten_bytes(texts))
    char_map = np.bincount(code_points).astype("<u4")
    for code_point in np.flatnonzero(char_map).tolist():
        char_map[code_point] = ord(
            chr(code_point).lower()[0]
            if unicodedata.category(chr(code_point))[0] in categories
            else " "
        )
    joined = str(char_map.take(code_points), "utf-32-le")
    return pa.array(
        [
            joined[start:end]
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ],
        pa.string(),
    )
