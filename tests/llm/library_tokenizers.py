"""Reference tokenizer implementations and edge-case texts for tokenization tests."""

import base64
import os
import random
from functools import cache
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

from tallybridge.llm.bpe_files import BYTE_MODEL, PIECE_MODEL, load_tokenizer

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]

# Pre-tokenization regex used with RANK_FILES.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces \t\n tabs\r\n\r\n end  ",
    "it's I'll 'tis we've''d don't've 'S x'",
    "<s>plain</s> <|endoftext|> <0x41> <unk>",
    "a▁b ▁▁",
    "Grüße, 世界 📈 ﬁ ① \x00\x1f\x85\xa0 　x é ٣٤ \U00010d4a\U0010ffff",
    "1234567 3.14 $5,000!!! --- ...",
    " " * 1000 + "a",
    "x" + "=" * 777 + "ab" * 400,
]

load_cached_tokenizer = cache(load_tokenizer)


@cache
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    )


@cache
def byte_library():
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], BYTE_MODEL))
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def rank_library(file):
    lines = Path(os.environ["TOKENIZER_DIR"], file).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        file, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_library(file, text):
    if file in RANK_FILES:
        return rank_library(file).encode_ordinary(text)
    if file == PIECE_MODEL:
        return piece_library().encode(text)
    return byte_library().encode(text, add_special_tokens=False).ids


def generate_unspaced_text(n_chars, alphabet, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=n_chars))
