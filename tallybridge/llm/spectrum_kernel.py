"""Blended-spectrum presence kernel: the number of distinct character n-grams, up to length p, shared by two texts.

The count is normalized by the geometric mean of the two texts' own counts. Letters are lowercased, and all
other characters are treated as spaces. N-grams are identified by a 20-bit hash.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tallybridge.llm import arrays

_NGRAM_HASH_BITS = 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# The text index and the n-gram hash are packed into a single 32-bit sort key.
MAX_TEXTS = 1 << 32 - _NGRAM_HASH_BITS


@dataclass(frozen=True)
class Spectrum:
    """N-gram vocabulary of a set of landmark texts. Only these n-grams can be shared between a text and a landmark.

    `columns` maps each n-gram hash to its vocabulary index, or -1. `folding` maps code points to their normalized form.
    """

    max_length: int
    folding: np.ndarray
    columns: np.ndarray

    def project(self, texts: Sequence[str], matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix with one row per vocabulary n-gram."""
        text_ids, ngram_hashes = _hash_distinct_ngrams(
            texts, self.folding, self.max_length
        )
        columns = self.columns[ngram_hashes]
        # Out-of-vocabulary n-grams map to an extra last column, which is excluded from the product.
        active_mask = np.zeros(len(matrix) + 1, bool)
        active_mask[columns] = active_mask[-1] = True
        active_columns = np.flatnonzero(active_mask[:-1])
        presence = np.zeros(
            (len(texts), len(active_columns) + 1), np.result_type(matrix, np.float32)
        )
        presence.ravel()[
            text_ids * presence.shape[1] + (np.cumsum(active_mask) - 1)[columns]
        ] = 1
        norms = np.sqrt(np.bincount(text_ids, minlength=len(texts)))
        return (
            presence[:, :-1]
            @ matrix[active_columns].astype(presence.dtype, copy=False)
            / norms[:, None]
        )

    def count_letters(self, text: str) -> int:
        """Count the characters in a text that are not normalized to spaces."""
        return np.count_nonzero(
            self.folding[np.frombuffer(text.encode("utf-32-le"), np.uint32)] != ord(" ")
        )


def landmark_spectrum(
    landmarks: Sequence[str], max_length: int
) -> tuple[Spectrum, np.ndarray]:
    """Build the landmarks' spectrum and a presence matrix of n-grams (rows) by landmarks (columns)."""
    text_ids, ngram_hashes = _hash_distinct_ngrams(
        landmarks, _build_folding_table(), max_length
    )
    vocab, vocab_indices = np.unique(ngram_hashes, return_inverse=True)
    columns = np.full(1 << _NGRAM_HASH_BITS, -1, np.int32)
    columns[vocab] = np.arange(len(vocab))
    presence = np.zeros((len(vocab), len(landmarks)), bool)
    presence[vocab_indices, text_ids] = True
    return Spectrum(max_length, _build_folding_table(), columns), presence


def _hash_distinct_ngrams(
    texts: Sequence[str], folding: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and hashes, with one entry per distinct n-gram of each text."""
    # With this padding, any n-gram spanning two texts is all spaces, and every padded text already contains those.
    padding = " " * 2 * max_length
    joined = "".join(padding + text + padding for text in texts)
    code_points = folding[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    n_positions = len(code_points) - max_length
    shifted_text_ids = np.arange(len(texts), dtype=np.uint32) << np.uint32(
        _NGRAM_HASH_BITS
    )
    key_prefixes = np.repeat(
        shifted_text_ids, [len(text) + 2 * len(padding) for text in texts]
    )[:n_positions]

    keys = np.empty((max_length, n_positions), np.uint32)
    hashes = np.zeros(n_positions, np.uint32)
    for offset in range(max_length):
        hashes ^= hashes >> np.uint32(15)
        hashes += code_points[offset : offset + n_positions]
        hashes *= _HASH_MULTIPLIER
        np.bitwise_or(
            key_prefixes, hashes >> np.uint32(32 - _NGRAM_HASH_BITS), out=keys[offset]
        )
    keys = keys.ravel()
    keys.sort()
    distinct_keys = np.compress(arrays.run_start_mask(keys), keys).astype(np.int64)
    return (
        distinct_keys >> _NGRAM_HASH_BITS,
        distinct_keys & (1 << _NGRAM_HASH_BITS) - 1,
    )


@cache
def _build_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
        for character in characters
    )
    return np.fromiter(map(ord, folded), np.uint32)
