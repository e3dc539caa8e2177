"""SentencePiece vocabulary: piece bytes, log probabilities and trie-based matching against text."""

import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from tallybridge.llm import arrays
from tallybridge.llm.frames import require

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the text that the unknown piece decodes to.
_SPACE_MARK, _UNKNOWN_TEXT = "▁", " ⁇ "


@dataclass(frozen=True)
class Trie:
    """A double-array trie over bytes. Each node is a slot, and its child for a byte is slot `bases[node] + byte`."""

    bases: np.ndarray
    parents: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, piece_ids: Mapping[bytes, int]) -> "Trie":
        """Build a trie from a piece-to-id mapping. The root is slot 0 and has a child for every byte."""
        transitions = {b"": set(range(256))}
        for piece in piece_ids:
            for length in range(len(piece)):
                transitions.setdefault(piece[:length], set()).add(piece[length])
        size = 2 * 256 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        bases = np.zeros(size, np.int32)
        parents = np.full(size, -1, np.int32)
        pieces = np.full(size, -1, np.int32)
        slots, next_free_slot = {b"": 0}, 256
        for prefix, next_bytes in transitions.items():
            base = bases[slots[prefix]] = next_free_slot - min(next_bytes)
            next_free_slot = base + max(next_bytes) + 1
            for byte in next_bytes:
                child_prefix = prefix + bytes([byte])
                slots[child_prefix] = base + byte
                parents[base + byte], pieces[base + byte] = slots[
                    prefix
                ], piece_ids.get(child_prefix, -1)
        return cls(bases, parents, pieces)

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, piece ids) for matches of 2 or more bytes that fit in `remaining_bytes`."""
        positions = np.flatnonzero(remaining_bytes > 1)
        length = 1
        nodes = data.take(positions) + self.bases[0]
        while len(positions) and length < len(data):
            children = self.bases.take(nodes) + data[length:].take(
                positions, mode="clip"
            )
            length += 1
            active = np.flatnonzero(
                (self.parents.take(children) == nodes)
                & (remaining_bytes.take(positions) >= length)
            )
            positions = positions.take(active)
            nodes = children.take(active)
            pieces = self.pieces.take(nodes)
            matched = np.flatnonzero(pieces >= 0)
            yield length, positions.take(matched), pieces.take(matched)


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log probability of each piece id, plus a trie of the normal (non-special) pieces.

    `byte_ids` maps each byte to its single-byte piece, or to its byte-fallback piece if there is none. `joins` flags
    the byte bigrams that occur within any piece.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    trie: Trie
    byte_ids: np.ndarray
    joins: np.ndarray

    @classmethod
    def load(cls, model_file: str | None = None) -> "Vocabulary":
        """Load a model with byte fallback. Defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

        Unigram scores are already log probabilities. BPE scores are ranks, which are converted using Zipf's law.
        """
        require(
            bool(model_file or os.environ.get("TOKENIZER_DIR")),
            "give a model file, or set TOKENIZER_DIR",
        )
        model = sentencepiece.SentencePieceProcessor(
            model_file=model_file
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        require(
            all(map(model.is_byte, byte_ids)),
            "the model must have a piece for every byte",
        )

        surfaces = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[model.unk_id()] = _UNKNOWN_TEXT.encode()
        normal_pieces = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in range(len(model))
            if not (
                piece_id in surfaces
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            )
        }
        surfaces |= {piece_id: piece for piece, piece_id in normal_pieces.items()}

        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        if np.array_equal(scores, np.round(scores)):
            ranks = np.full(len(model), len(normal_pieces) + 1.0)
            ranks[sorted(normal_pieces.values())] = np.arange(1, len(normal_pieces) + 1)
            scores = -np.log(ranks * np.sum(1 / ranks))
        piece_bytes = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(model))],
            pa.large_binary(),
        )
        single_byte_ids = np.array(
            [
                normal_pieces.get(bytes([byte]), fallback)
                for byte, fallback in enumerate(byte_ids)
            ],
            np.int32,
        )
        bigram_mask = np.zeros(1 << 16, bool)
        bigram_mask[
            [
                first << 8 | second
                for piece in normal_pieces
                for first, second in pairwise(piece)
            ]
        ] = True
        return cls(
            piece_bytes, scores, Trie.of(normal_pieces), single_byte_ids, bigram_mask
        )

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return `Trie.matches` plus single-byte matches. Non-ASCII bytes fall back only where no piece starts."""
        multibyte_matches = list(self.trie.matches(data, remaining_bytes))
        is_unmatched = np.ones(len(data), bool)
        for _, positions, _ in multibyte_matches:
            is_unmatched[positions] = False
        positions = np.flatnonzero(is_unmatched | (data < 0x80))
        return [
            (1, positions, self.byte_ids.take(data.take(positions))),
            *multibyte_matches,
        ]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each id sequence delimited by `bounds` to bytes, stripping the leading space added by encoding."""
        _, piece_bounds, data = self.surfaces.take(ids).buffers()
        text_bounds = np.frombuffer(piece_bounds, np.int64)[bounds]
        data = np.frombuffer(data or b"", np.uint8, text_bounds[-1])
        text_starts = text_bounds[:-1][np.diff(text_bounds) > 0]
        leading_spaces = text_starts[data[text_starts] == 0x20]
        return arrays.from_flat_bytes(
            np.delete(data, leading_spaces),
            text_bounds - np.searchsorted(leading_spaces, text_bounds),
        )
