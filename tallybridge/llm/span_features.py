"""Tokenization, candidate segment generation and span-level feature extraction for PII detection.

Features encode cue words by class, punctuation by its literal value, and all other tokens by shape only. A model
therefore stores none of the PII it was trained on.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallybridge.llm import arrays
from tallybridge.llm.span_patterns import is_card, find_pattern_spans

MAX_SPAN_TOKENS = 16

# English, German, French and Spanish words that may indicate PII, grouped by class.
CUE_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme monsieur madame sr sra señor señora".split(),
    "naming": "name surname signed regards heiße appelle llamo".split(),
    "owner": "my his her your first last full customer patient mein mon mi".split(),
    "thing": "product file project host domain brand company table package code".split(),
    "contact": "contact dear attn cc write wrote ask meet met speak spoke thank thanks kontakt liebe lieber".split(),
    "given": """
        ada ahmed alan alice amy ana andrew ann anna antonio ben carlos carmen charles claire daniel david elena
        elizabeth emily emma eva fatima george grace hans helen henry isabel jack james jane jean jennifer john josé
        joseph juan julia karl kate klaus laura linda lisa luis maria marie mary michael miguel mohammed nina olivia
        omar paul peter pierre priya richard robert sarah sofia sophie stefan susan thomas tom william""".split(),
    "secret": "password passwd secret token key apikey bearer passwort contraseña".split(),
    "dot": ["dot"],
    "at": ["at"],
    "copula": "is was on to with ist am est le es el".split(),
    "born": "born birth birthday dob geboren geburtsdatum né née nacido nacida".split(),
    "phone": "phone tel call mobile fax telefon téléphone teléfono".split(),
    "street": "street st road rd avenue ave lane drive boulevard blvd rue calle avenida".split(),
    "month": "january february march april may june july august september october november december".split(),
}
STREET_SUFFIXES = ("straße", "strasse", "gasse", "allee", "platz")

# A cue word applies to segments that start within this many tokens after it.
_CUE_WINDOW_SIZE = 4

_CUE_BY_WORD = {word: cue for cue, words in CUE_WORDS.items() for word in words}

# Token classes. The class of a punctuation mark is `_MARK` plus its code point.
_CARD, _DIGITS, _MIXED, _LOWER, _CAPITALISED, _UPPER, _LETTERS, _MARK = range(1, 9)

_SEGMENTS_PER_BLOCK = 16_384


class Segments(NamedTuple):
    """Candidate segments as token ranges [`firsts`, `stops`), with one row of feature hashes per segment."""

    firsts: np.ndarray
    stops: np.ndarray
    features: np.ndarray


class TokenizedLines:
    """A batch of lines tokenized into alphanumeric runs and single non-alphanumeric characters.

    The tokens of line i start at `bounds[i]` and end with a line break token. `starts` and `ends` are code point
    offsets within the line. `patterned` lists each line's regex-matched spans; candidates cannot start or end
    inside them.
    """

    def __init__(self, lines: Sequence[str]) -> None:
        self.patterned = [find_pattern_spans(line) for line in lines]
        line_starts = arrays.counts_to_bounds([len(line) + 2 for line in lines])
        tokens = _Tokens("".join(f"{line} \n" for line in lines), line_starts[1:] - 1)
        self.bounds = np.searchsorted(tokens.starts, line_starts)
        self.owners = arrays.counts_to_group_ids(np.diff(self.bounds))
        self.starts, self.ends = (
            tokens.starts - line_starts[self.owners],
            tokens.ends - line_starts[self.owners],
        )
        self.spaced = (self.starts != np.roll(self.ends, 1)) | arrays.run_start_mask(
            self.owners
        )
        self.n_digits = tokens.n_digits
        self.cues = tokens.cues()
        self.classes, self.shapes = tokens.classes_and_shapes()
        self.symbols = np.where(self.cues != 0, self.cues, self.shapes)
        self._class_sums = _bigram_prefix_sums(self.classes, self.spaced)
        self._taken = self._within_patterns()

    def outlines(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each segment's outline: its token classes and the spacing between them."""
        return (
            self._class_sums[stops]
            - self._class_sums[firsts + 1]
            + self.classes[firsts]
        )

    def can_be_entities(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of segments with 1 to `MAX_SPAN_TOKENS` tokens on one line that do not split a regex match."""
        valid = (
            (firsts < stops)
            & (stops - firsts <= MAX_SPAN_TOKENS)
            & (self.owners[firsts] == self.owners[stops])
        )
        return (
            valid
            & ~self._taken[firsts]
            & ~(self._taken[stops - 1] & self._taken[stops])
        )

    def candidates(self, outlines: np.ndarray) -> Iterator[Segments]:
        """Yield all valid segments that match one of `outlines`, in blocks of bounded size."""
        prefilter = np.zeros(1 << 16, bool)
        prefilter[outlines.astype(np.uint16)] = True
        # Prefilter on the low 16 bits of the outline hash, which cheaply rejects nearly all non-matching segments.
        sums = self._class_sums.astype(np.uint16)
        bases = (self.classes - self._class_sums[1:]).astype(np.uint16)
        lengths = range(1, MAX_SPAN_TOKENS + 1)
        hits = [
            np.flatnonzero(prefilter.take(sums[length:-1] + bases[:-length]))
            for length in lengths
        ]
        firsts = np.concatenate(hits)
        stops = firsts + np.repeat(lengths, list(map(len, hits)))
        matches = np.flatnonzero(
            np.isin(self.outlines(firsts, stops), outlines)
            & self.can_be_entities(firsts, stops)
        )
        extract_features = _SpanFeatures(self)
        for block in np.split(
            matches, range(_SEGMENTS_PER_BLOCK, len(matches), _SEGMENTS_PER_BLOCK)
        ):
            yield Segments(
                firsts[block],
                stops[block],
                extract_features(firsts[block], stops[block]),
            )

    def tokens_within(self, line_idx: int, start: int, end: int) -> tuple[int, int]:
        """Return the index range of a line's tokens that are fully contained in the code point range [start, end)."""
        first = self.bounds[line_idx]
        stop = self.bounds[line_idx + 1] - 1
        return (
            first + np.searchsorted(self.starts[first:stop], start),
            first + np.searchsorted(self.ends[first:stop], end, "right"),
        )

    def _within_patterns(self) -> np.ndarray:
        in_pattern = np.zeros(len(self.owners), bool)
        for line_idx, spans in enumerate(self.patterned):
            for span in spans:
                in_pattern[
                    slice(*self.tokens_within(line_idx, span.start, span.end))
                ] = True
        return in_pattern


class _Tokens:
    """The tokens of a text, as code point offsets `starts` and `ends`. Each of `line_breaks` is also a token."""

    def __init__(self, text: str, line_breaks: np.ndarray) -> None:
        self._text = text
        self._points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self._points))
        self._in_word, is_space = self._which(str.isalnum), self._which(str.isspace)
        is_space[line_breaks] = False
        is_continuation = self._in_word & np.roll(self._in_word, 1)
        self.starts = np.flatnonzero(~is_space & ~is_continuation)
        self.ends = np.flatnonzero(~is_space & ~np.roll(is_continuation, -1)) + 1
        self.n_digits = self._count(self._which("0123456789".__contains__))

    def classes_and_shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's class hash and its shape hash, which combines the class with a length bucket."""
        lengths = self.ends - self.starts
        is_upper = self._which(str.isupper)
        n_upper = self._count(is_upper)
        n_lower = self._count(self._which(str.islower))
        is_number = self.n_digits == lengths
        cards = is_number & (lengths >= 13) & (lengths <= 19)
        cards[cards] = [
            is_card(self._text[start:end])
            for start, end in zip(self.starts[cards], self.ends[cards])
        ]
        word_buckets = np.where(lengths < 3, lengths, 0)
        conditions, classes, length_buckets = zip(
            (~self._in_word[self.starts], _MARK + self._points[self.starts], 0),
            (cards, _CARD, 0),
            (is_number, _DIGITS, np.minimum(lengths, 12)),
            (
                self.n_digits > 0,
                _MIXED,
                np.searchsorted([4, 8, 16, 32], lengths, "right"),
            ),
            ((n_upper == 0) & (n_lower > 0), _LOWER, word_buckets),
            ((n_upper == 1) & is_upper[self.starts], _CAPITALISED, word_buckets),
            ((n_upper > 0) & (n_lower == 0), _UPPER, word_buckets),
        )
        hashes = arrays.mix64(
            np.select(conditions, classes, _LETTERS).astype(np.uint64)
        )
        return hashes, arrays.combine(
            hashes, np.select(conditions, length_buckets, word_buckets)
        )

    def cues(self) -> np.ndarray:
        """Return the hash of each token's cue class, or 0 if it is not a cue word."""
        data = np.frombuffer(self._text.encode(), np.uint8)
        offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        tokens_and_gaps = arrays.from_flat_bytes(
            data, offsets[np.column_stack((self.starts, self.ends)).ravel()]
        )
        words = (
            tokens_and_gaps.view(pa.string())
            .take(np.arange(0, len(tokens_and_gaps), 2))
            .dictionary_encode()
        )
        lowercase_vocab = pc.utf8_lower(words.dictionary)
        cue_idx = (
            pc.index_in(lowercase_vocab, pa.array(list(_CUE_BY_WORD)))
            .fill_null(-1)
            .to_numpy()
        )
        hashes = np.array([*map(_hash, _CUE_BY_WORD.values()), 0], np.uint64)[cue_idx]
        for suffix in STREET_SUFFIXES:
            hashes[
                pc.ends_with(lowercase_vocab, suffix).to_numpy(zero_copy_only=False)
            ] = _hash("street")
        return hashes[words.indices.to_numpy()]

    def _which(self, predicate: Callable[[str], bool]) -> np.ndarray:
        lookup = np.zeros(self._alphabet[-1] + 1, bool)
        lookup[self._alphabet] = [
            predicate(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup.take(self._points)

    def _count(self, char_mask: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.counts_to_bounds(char_mask)
        return prefix_sums[self.ends] - prefix_sums[self.starts]


class _SpanFeatures:
    """Feature extractor that uses prefix sums over the tokens to compute any segment's features in constant time."""

    def __init__(self, lines: TokenizedLines) -> None:
        self.lines = lines
        self.n_spaces = arrays.counts_to_bounds(lines.spaced)
        self.n_digits = arrays.counts_to_bounds(lines.n_digits)
        self.cue_sums = _prefix_sum(lines.cues)
        self.symbol_sums = _bigram_prefix_sums(lines.symbols, lines.spaced)
        # Left context of each token. `lead_ins` hashes the nearest cue in the window and the tokens in between.
        # `qualifiers` holds the cue immediately before that one, to distinguish e.g. 'my name' from 'file name'.
        self.lead_ins = np.zeros_like(lines.cues)
        self.qualifiers = np.zeros_like(lines.cues)
        cue_idx = np.flatnonzero((lines.cues != 0) & (lines.cues != _hash("copula")))
        limits = np.minimum(
            np.diff(cue_idx, append=len(lines.cues)),
            lines.bounds[lines.owners[cue_idx] + 1] - 1 - cue_idx,
        )
        context = np.zeros(len(cue_idx), np.uint64)
        for distance in range(1, _CUE_WINDOW_SIZE + 1):
            cue_idx, context, limits = (
                values[limits >= distance] for values in (cue_idx, context, limits)
            )
            context = arrays.combine(context, lines.symbols[cue_idx + distance - 1])
            self.lead_ins[cue_idx + distance], self.qualifiers[cue_idx + distance] = (
                context,
                lines.cues[cue_idx - 1],
            )

    def __call__(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        lines, lasts = self.lines, stops - 1
        symbols = lines.symbols
        shapes = lines.shapes
        n_tokens = stops - firsts
        pattern = arrays.combine(
            self.symbol_sums[stops] - self.symbol_sums[firsts + 1], symbols[firsts]
        )
        outline = lines.outlines(firsts, stops)
        cues = self.cue_sums[stops] - self.cue_sums[firsts]
        left_context = self.lead_ins[firsts]
        prev_token = arrays.combine(symbols[firsts - 1], lines.spaced[firsts])
        next_token = arrays.combine(symbols[stops], lines.spaced[stops])
        templates = (
            (n_tokens,),
            (pattern,),
            (outline,),
            (outline, cues),
            (outline, left_context),
            (outline, prev_token),
            (outline, next_token),
            (left_context, shapes[firsts]),
            (left_context, n_tokens),
            (left_context, self.qualifiers[firsts]),
            (lines.classes[firsts], self.qualifiers[firsts]),
            (prev_token, symbols[firsts]),
            (symbols[lasts], next_token),
            (cues, lines.classes[firsts], lines.classes[lasts]),
            (
                self.n_digits[stops] - self.n_digits[firsts],
                self.n_spaces[stops] - self.n_spaces[firsts + 1],
            ),
            (
                np.log2(lines.ends[lasts] - lines.starts[firsts]).astype(np.int64),
                n_tokens,
            ),
        )
        seeds = arrays.mix64(np.arange(1, len(templates) + 1, dtype=np.uint64))
        hashes = [
            reduce(arrays.combine, parts, np.full(len(firsts), seed))
            for seed, parts in zip(seeds, templates)
        ]
        return np.stack(hashes).T


def _bigram_prefix_sums(hashes: np.ndarray, has_space_before: np.ndarray) -> np.ndarray:
    """Return prefix sums of hashed token bigrams and their spacing. A segment's range sum identifies its pattern."""
    return _prefix_sum(
        arrays.combine(arrays.combine(np.roll(hashes, 1), hashes), has_space_before)
    )


def _prefix_sum(hashes: np.ndarray) -> np.ndarray:
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes)))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())
