"""Loaders for public BPE tokenizer file formats."""

import base64
import json
import os
import re
import sys
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers.pre_tokenizers import ByteLevel

from tallybridge.llm import arrays
from tallybridge.llm.bpe import (
    BLANK,
    LETTER,
    NUMBER,
    SIGN,
    SPACE_MARKER,
    ByteTokenizer,
    PieceTokenizer,
    Tokenizer,
)
from tallybridge.llm.frames import require
from tallybridge.llm.pair_merging import MERGED_AWAY, MergeRules

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to consecutive code points from 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

# Unicode whitespace. Python's \s also matches four separator characters, which are excluded here.
_BLANK = r"[^\S\x1c-\x1f]"


def load_tokenizer(file: str) -> Tokenizer:
    """Load a non-normalizing BPE tokenizer: byte-level (.json, .tiktoken) or SentencePiece (.model).

    A bare file name is resolved against TOKENIZER_DIR. Other tokenizer types are rejected.
    A .tiktoken file does not specify its pre-tokenization, so it must be compatible with that of `ByteTokenizer`.
    """
    path = (
        Path(file)
        if os.path.dirname(file)
        else Path(os.environ.get("TOKENIZER_DIR", ""), file)
    )
    require(
        path.is_file(),
        f"there is no tokenizer file {path}: give its path, or set TOKENIZER_DIR",
    )
    loaders = {
        ".json": _load_byte_level,
        ".tiktoken": _load_rank_file,
        ".model": _load_sentencepiece,
    }
    require(
        path.suffix in loaders,
        f"a tokenizer file must end in one of {list(loaders)}, unlike {path.name}",
    )
    return loaders[path.suffix](path)


def _derive_merge_rules(
    vocab: Mapping[str, int] | Mapping[bytes, int], ranks: Sequence[int]
) -> MergeRules:
    """Build a merge rule for each token pair whose concatenation is also a token, using the merged token's rank."""
    return MergeRules.of(
        (vocab[token[:split]], vocab[token[split:]], ranks[token_id], token_id)
        for token, token_id in vocab.items()
        for split in range(1, len(token))
        if token[:split] in vocab and token[split:] in vocab
    )


def _load_sentencepiece(path: Path) -> PieceTokenizer:
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    require(
        all(map(model.is_byte, byte_ids)),
        f"{path.name} must have a piece for every byte",
    )
    pieces = [
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
        for piece_id in range(len(model))
    ]
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    vocab = {
        piece: i
        for i, piece in enumerate(pieces)
        if not any(check(i) for check in reserved_checks)
    }

    ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in range(len(model))],
        return_inverse=True,
    )[1]
    rules = _derive_merge_rules(vocab, ranks)
    code_point_to_id = {
        ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
    byte_pair_mask = np.zeros(1 << 16, bool)
    byte_pair_mask[
        [
            first << 8 | second
            for piece in vocab
            for first, second in pairwise(piece.encode())
        ]
    ] = True
    id_to_byte = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    token_bytes = pa.array(
        [id_to_byte.get(i, piece.encode()) for i, piece in enumerate(pieces)],
        pa.large_binary(),
    )

    tokenizer = PieceTokenizer(
        rules, token_bytes, np.array(byte_ids, np.int32), character_ids, byte_pair_mask
    )
    # sentencepiece does not expose the model type or normalization, so compare encodings of a text sensitive to both.
    probe = "  Ａ ﬁ\té  " + "".join(list(vocab)[::29])
    matches_reference = tokenizer.encode(pa.array([probe]))[0].tolist() == model.encode(
        probe
    )
    require(
        matches_reference,
        f"{path.name} must be a BPE model that leaves texts as they are",
    )
    return tokenizer


def _load_byte_level(path: Path) -> ByteTokenizer:
    config = json.loads(path.read_bytes())
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    modifies_text = config["normalizer"] or pre_tok.get("add_prefix_space")
    is_plain = not modifies_text and not any(map(model.get, _UNSUPPORTED_OPTIONS))
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tok.get("type") == "ByteLevel"
        and pre_tok.get("use_regex", True)
    )
    require(
        is_plain and is_byte_level,
        f"{path.name} must be a byte-level BPE tokenizer that leaves texts as they are",
    )

    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(b): b for b in _PRINTABLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }
    vocab = model["vocab"]
    require(
        char_to_byte.keys() <= vocab.keys(),
        f"{path.name} must have a token for every byte",
    )
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return ByteTokenizer(
        MergeRules.of(
            (vocab[a], vocab[b], rank, vocab[a + b])
            for rank, (a, b) in enumerate(merges)
        ),
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            pa.large_binary(),
        ),
        np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        _character_classes(),
        special_pattern=_special_pattern(config.get("added_tokens") or []),
    )


def _special_pattern(added_tokens: Sequence[Mapping]) -> str:
    """Build a regex that matches the added tokens, longest first, including any whitespace they strip."""

    def token_pattern(token: Mapping) -> str:
        pattern = re.escape(token["content"])
        if token["single_word"]:
            pattern = rf"(?<!\w){pattern}(?!\w)"
        if token["lstrip"]:
            pattern = f"(?:(?<!{_BLANK}){_BLANK}+)?{pattern}"
        return f"{pattern}{_BLANK}*" if token["rstrip"] else pattern

    return "|".join(
        map(
            token_pattern,
            sorted(added_tokens, key=lambda token: -len(token["content"])),
        )
    )


def _load_rank_file(path: Path) -> ByteTokenizer:
    vocab = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    require(
        all(bytes([byte]) in vocab for byte in range(256)),
        f"{path.name} must have a token for every byte",
    )
    byte_ids = np.array([vocab[bytes([byte])] for byte in range(256)], np.int32)
    id_to_bytes = {token_id: token for token, token_id in vocab.items() if token}
    token_bytes = pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )
    rules = _derive_merge_rules(vocab, range(len(token_bytes)))

    # tiktoken skips merging for a pre-token that is in the vocabulary, so merging must produce that same token.
    data, bounds = arrays.to_flat_bytes(token_bytes.take(list(id_to_bytes)))
    n_tokens = np.count_nonzero(
        rules.merge(byte_ids[data], np.diff(bounds)) != MERGED_AWAY
    )
    require(
        n_tokens == len(id_to_bytes),
        f"{path.name} has tokens that merging their bytes does not give",
    )
    return ByteTokenizer(rules, token_bytes, byte_ids, _character_classes())


@cache
def _character_classes() -> np.ndarray:
    """Classify every code point using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", SIGN: "!"}

    def classify(char: str) -> int:
        return next(
            (
                label
                for label, sample in samples.items()
                if len(pre_tokenize(sample + char)) == 1
            ),
            BLANK,
        )

    classes = np.full(sys.maxunicode + 1, SIGN, np.uint8)
    classes[:0x800] = [classify(chr(code_point)) for code_point in range(0x800)]
    for offset in range(0x800, len(classes), 0x800):
        block = (
            "".join(map(chr, range(offset, offset + 0x800)))
            .encode(errors="replace")
            .decode()
        )
        for _, (start, stop) in pre_tokenize(block):
            classes[offset + start : offset + stop] = classify(block[start])
    return classes
