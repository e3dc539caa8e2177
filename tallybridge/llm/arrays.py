"""Hashing and ragged-array utilities that the operators run on executors."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process text in chunks of this size to bound memory use and keep their arrays in the CPU cache.
CHUNK_BYTES = 1 << 19

# The constants of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine hashes with integers element-wise into order-sensitive 64-bit hashes."""
    combined = first * _GOLDEN
    combined += np.asarray(second).astype(np.uint64, copy=False)
    return mix64(combined)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to offsets: the start of each group, followed by the end of the last."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=bounds[1:])
    return bounds


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by at least one of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def chunk_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = 512
) -> Iterator[slice]:
    """Yield consecutive slices limited by `max_bytes` and `max_rows`. An oversized text gets its own slice."""
    bounds = counts_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def to_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings, and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_flat_bytes(
    texts: pa.Array, prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts into a byte buffer and per-text offsets, prepending `prefix` to each. Nulls are treated as empty."""
    binary_type = pa.large_binary()
    prefix_scalar = pa.scalar(prefix, binary_type)
    empty_scalar = pa.scalar(b"", binary_type)
    _, bounds, data = pc.binary_join_element_wise(
        prefix_scalar, texts.cast(binary_type).fill_null(empty_scalar), empty_scalar
    ).buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1)
    return np.frombuffer(data or b"", np.uint8, bounds[-1]), bounds


def from_flat_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets; the inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class Words:
    """The words in a batch of texts, split on ASCII whitespace.

    `starts` and `ends` are byte offsets into `data`. Text i starts at byte `byte_bounds[i]` and at word `bounds[i]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_bounds = to_flat_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray((len(self.data),), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = combine(
            lengths.astype(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            if not len(pending):
                break
            remaining_bytes = lengths[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = combine(hashes[pending], block)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def digests(self, indices: np.ndarray) -> np.ndarray:
        """Return a 128-bit digest of each selected word as two halves. Unlike `hashes`, these are collision-resistant."""
        lengths = self.ends[indices] - self.starts[indices]
        words = from_flat_bytes(
            self.data[concat_ranges(self.starts[indices], lengths)],
            counts_to_bounds(lengths),
        ).dictionary_encode()
        digests = b"".join(
            [
                hashlib.blake2s(word).digest()
                for word in words.dictionary.to_numpy(zero_copy_only=False)
            ]
        )
        return (
            np.frombuffer(digests, "<u8").reshape(-1, 4)[words.indices.to_numpy(), :2].T
        )


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` symbols, building up the window length by doubling."""
    span = 1
    while span < size:
        step = min(span, size - span)
        symbols = combine(symbols[:-step], symbols[step:])
        span += step
    return symbols
