"""Vectorised BPE tokenizers that encode a batch of texts at a time.

Each tokenizer type has its own pre-tokenization, and merges are applied once per distinct pre-token in a batch.
Special tokens are never added, and special token strings in the input are treated as plain text.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallybridge.llm import arrays
from tallybridge.llm.pair_merging import MERGED_AWAY, MergeRules

# The character that SentencePiece uses to represent a space within a piece.
SPACE_MARKER = "▁"

# Byte-level pre-tokenization splits between these character classes, and after these contraction suffixes.
LETTER, NUMBER, SIGN, BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@dataclass(frozen=True)
class Tokenizer(ABC):
    """Base class for BPE tokenizers. `surfaces` maps each token id to its bytes, and `byte_ids` each byte to its id.

    `special_pattern` matches the special tokens, if any, that the original library extracts from text by default.
    """

    # Whether the tokenizer prepends a space to non-empty texts.
    adds_space: ClassVar[bool] = False

    rules: MergeRules
    surfaces: pa.Array
    byte_ids: np.ndarray
    special_pattern: str = field(default="", kw_only=True)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        _, n_tokens, pre_token_indices, bounds = self._merge_distinct(texts)
        return np.diff(arrays.counts_to_bounds(n_tokens[pre_token_indices])[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them."""
        tokens, n_tokens, pre_token_indices, bounds = self._merge_distinct(texts)
        counts = n_tokens[pre_token_indices]
        return (
            tokens[
                arrays.concat_ranges(
                    arrays.counts_to_bounds(n_tokens)[pre_token_indices], counts
                )
            ],
            arrays.counts_to_bounds(counts)[bounds],
        )

    def _merge_distinct(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Deduplicate the pre-tokens and apply BPE merges to each distinct one.

        Returns the token ids and token counts of the distinct pre-tokens, the dictionary index of every pre-token
        occurrence, and the per-text offsets into those indices.
        """
        data, text_bounds = arrays.to_flat_bytes(
            self._normalised(pa.array(arrays.to_strings(texts), pa.string()))
        )
        is_boundary = np.append(self._cuts(data, text_bounds), True)
        is_boundary[text_bounds] = True
        pre_token_bounds = np.flatnonzero(is_boundary)
        pre_tokens = arrays.from_flat_bytes(data, pre_token_bounds).dictionary_encode()
        symbols, bounds = self._symbols(*arrays.to_flat_bytes(pre_tokens.dictionary))
        merged = self.rules.merge(symbols, np.diff(bounds))
        is_token = merged != MERGED_AWAY
        n_tokens = np.diff(arrays.counts_to_bounds(is_token)[bounds])
        return (
            merged[is_token],
            n_tokens,
            pre_tokens.indices.to_numpy(),
            np.searchsorted(pre_token_bounds, text_bounds),
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        return texts

    @abstractmethod
    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token."""

    @abstractmethod
    def _symbols(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids before merging, and each pre-token's offsets into them."""


@dataclass(frozen=True)
class PieceTokenizer(Tokenizer):
    """A SentencePiece BPE model with byte fallback.

    The model merges over the whole text, but never across a byte pair that appears in no piece. `joins` marks the
    byte pairs that do appear, and pre-tokens are split at all others. `character_ids` is -1 for unknown characters.
    """

    adds_space: ClassVar[bool] = True

    character_ids: np.ndarray
    joins: np.ndarray

    def _normalised(self, texts: pa.Array) -> pa.Array:
        prefixed_texts = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        return pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        return ~self.joins[
            np.roll(data, 1).astype(np.uint16) << 8 | data
        ] & _is_char_start(data)

    def _symbols(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_start = _is_char_start(data)
        char_ids = self.character_ids.take(_code_points(data), mode="clip")[
            np.cumsum(is_start) - 1
        ]
        is_symbol = is_start | (char_ids < 0)
        return (
            np.where(char_ids < 0, self.byte_ids[data], char_ids)[is_symbol],
            arrays.counts_to_bounds(is_symbol)[bounds],
        )


@dataclass(frozen=True)
class ByteTokenizer(Tokenizer):
    """A byte-level BPE tokenizer. `classes` maps each code point to its character class.

    A pre-token is a contraction, or a run of one character class with an optional leading space. The last character
    of a whitespace run is split off when more text follows.
    """

    classes: np.ndarray

    def _cuts(self, data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
        char_offsets = np.flatnonzero(_is_char_start(data))
        code_points = _code_points(data)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(char_offsets, text_bounds)] = True
        classes = self.classes[code_points]
        is_boundary = np.append(arrays.run_start_mask(classes), True) | is_text_start

        last_whitespace = np.flatnonzero(
            (classes == BLANK) & is_boundary[1:] & ~is_text_start[1:]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace[code_points[last_whitespace] == ord(" ")] + 1] = (
            False
        )

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )

        is_pre_token_start = np.zeros(len(data), bool)
        is_pre_token_start[char_offsets] = is_boundary[:-1]
        return is_pre_token_start

    def _symbols(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.byte_ids[data], bounds


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
