"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_to_bytes,
    hash_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
)

_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that maps separators to spaces and A-Z to a-z."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class WordSpans(NamedTuple):
    """Words as byte spans of `data`. The words of text i are at `offsets[i]:offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)

    def spelled(self) -> pa.Array:
        return binary_array(
            self.data[self.data != _SPACE], sizes_to_offsets(self.sizes)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Lowercase A-Z and split texts into words on the separators in `translation_table`.

    `WHITESPACE_TRANSLATION` splits on ASCII whitespace, and `PUNCTUATION_TRANSLATION` on every
    non-alphanumeric ASCII character.
    """
    data, byte_offsets = flatten_to_bytes(texts)
    padded = np.insert(data, byte_offsets, _SPACE)
    normalized = np.frombuffer(padded.tobytes().translate(translation_table), np.uint8)
    in_word = normalized != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    offsets = np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets)))
    return WordSpans(normalized, starts, boundaries[1::2] - starts, offsets)


def ngram_hashes(hashes: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram ending at each word, zero-padding the start of each text."""
    positions = np.arange(len(hashes)) + (n - 1) * parent_indices(offsets)
    padded = np.zeros(len(hashes) + (n - 1) * len(offsets), np.uint64)
    padded[positions + n - 1] = hashes
    num_windows = len(padded) - n + 1
    combined = padded[:num_windows].copy()
    for shift in range(1, n):
        combined *= GOLDEN_RATIO_64
        combined += padded[shift : shift + num_windows]
    return mix64(combined[positions])
