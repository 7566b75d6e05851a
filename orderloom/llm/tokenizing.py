"""Wrappers around open-source tokenizers that encode pre-tokens: spans that no token crosses.

Pre-tokens repeat heavily in a corpus, so encoding each distinct one once avoids nearly all of the
tokenization work. Text is split only where the tokenizer's configuration guarantees identical token
ids. If the configuration is not recognized, each text is treated as a single pre-token.
"""

import json
import os
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from orderloom.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CALL_SIZE = 4096
_CACHE_SIZE = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a `tokenizers` (.json) or `sentencepiece` (.model) file.

    The vocabulary is broadcast, so the file only needs to exist on the driver. Each Python worker
    reuses one `encoder` across its tasks.
    """

    kind: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a file by absolute path, or relative to `folder` (default: `$TOKENIZER_DIR`)."""
        path = Path(name)
        if not path.is_absolute():
            path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"Expected a .json or .model file: {path}")
        return cls(path.suffix, path.read_bytes())

    @cached_property
    def encoder(self) -> "Encoder":
        return Encoder(self)

    def __reduce__(self):
        return Vocabulary, (self.kind, self.content)


class Encoder:
    """Caching encoder that matches the tokenizer's ids, without special tokens or truncation."""

    def __init__(self, vocabulary: Vocabulary):
        # Tokens that must not be split, or None if no split point is known to be safe.
        self._unbroken: Iterable[str] | None = None
        self._leading_space = False
        load = (
            self._load_tokenizers
            if vocabulary.kind == ".json"
            else self._load_sentencepiece
        )
        self._encode = load(vocabulary.content)
        self._torn = np.zeros(1 << 16, bool)
        for token in map(str.encode, self._unbroken or ()):
            self._torn[[left << 8 | right for left, right in zip(token, token[1:])]] = (
                True
            )
        self._ends_word, self._ends_space = _character_endings()
        self._forget()

    def _load_tokenizers(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
            )
        ):
            self._unbroken = [token["content"] for token in added_tokens]
        return lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _load_sentencepiece(self, content: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        probe = " A\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\t\n "
        only_escapes_spaces = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        )
        if not (only_escapes_spaces and model.is_byte(model.piece_to_id("<0x00>"))):
            return lambda texts: model.encode(texts, num_threads=1)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        self._unbroken = [piece.replace(_SPACE_MARK, " ") for piece in pieces]
        # The model prepends a space to each input, but only a document's first pre-token should get
        # one. Prefix each pre-token with a sentinel that never merges, then drop the prefix ids.
        self._leading_space = True
        vocab_chars = set("".join(pieces))
        sentinel = next(
            chr(code) for code in count(1) if chr(code) not in vocab_chars | {" "}
        )
        prefix_len = len(model.encode(sentinel))
        return lambda texts: [
            ids[prefix_len:]
            for ids in model.encode([sentinel + t for t in texts], num_threads=1)
        ]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded pre-tokens of all texts in order, and per-text offsets."""
        data, byte_offsets = flatten_to_bytes(texts)
        non_empty = np.diff(byte_offsets) > 0
        if self._leading_space:
            data = np.insert(data, byte_offsets[:-1][non_empty], ord(" "))
            byte_offsets = byte_offsets + sizes_to_offsets(non_empty)
        is_split = np.zeros(len(data) + 1, bool)
        if self._unbroken is not None:
            is_split[self._safe_cuts(data)] = True
        is_split[byte_offsets] = True
        splits = np.flatnonzero(is_split)
        return binary_array(data, splits).dictionary_encode(), np.searchsorted(
            splits, byte_offsets
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Find safe splits: before an ASCII delimiter following a word, or a space/newline run."""
        is_delim = bytes(byte < 128 and not chr(byte).isalnum() for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(is_delim), bool)
        )
        delim = data[2:][positions]
        prev = data[1:][positions].astype(np.uint16)
        suffix = data[positions].astype(np.uint16) << 8 | prev
        starts_space = ((delim == ord(" ")) | (delim == ord("\n"))) & ~self._ends_space[
            suffix
        ]
        is_safe = (self._ends_word[suffix] | starts_space) & ~self._torn[
            prev << 8 | delim
        ]
        return positions[is_safe] + 2

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.fromiter(map(len, self._each(pre_tokens)), np.int64, len(pre_tokens))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        if len(self._known) > _CACHE_SIZE or self._known.nbytes > 16 * _CACHE_SIZE:
            self._forget()
        pre_tokens, offsets = self.pre_tokens(texts)
        cache_indices = self._learn(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        sizes = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], sizes)
        ]
        return ids, sizes_to_offsets(sizes)[offsets]

    def _learn(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct pre-token, encoding and caching any misses."""
        positions = (
            pc.index_in(self._known, value_set=pre_tokens).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pre_tokens), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        encoded = list(self._each(misses))
        self._known = pa.concat_arrays([self._known, misses])
        self._sizes = np.append(self._sizes, np.fromiter(map(len, encoded), np.int64))
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(encoded), np.uint32)
        )
        return cache_indices

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._sizes, self._ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _each(self, pre_tokens: pa.Array) -> Iterable[list[int]]:
        for start in range(0, len(pre_tokens), _CALL_SIZE):
            batch = pre_tokens[start : start + _CALL_SIZE].to_numpy(
                zero_copy_only=False
            )
            yield from self._encode(
                [pre_token.decode(errors="replace") for pre_token in batch]
            )


def _character_endings() -> tuple[np.ndarray, np.ndarray]:
    """Build masks of byte pairs that always end an alphanumeric and that may end whitespace."""
    ends_word, ends_space = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        encoded = character.encode()
        suffix = (slice(None), *encoded) if len(encoded) == 1 else tuple(encoded[-2:])
        if character.isalnum() and len(encoded) <= 2:
            ends_word[suffix] = True
        elif character.isspace() or character == _SPACE_MARK:
            ends_space[suffix] = True
    return ends_word.ravel(), ends_space.ravel()
