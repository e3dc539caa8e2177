"""Block-level JSON parsing that needs only a block's starting state: whether it is in a string, and its nesting depth.

A block starts at a comma or at the start of its file, so no escape sequence, number or character spans two blocks.
"""

import json
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from tallybridge.functions.json_grammar import (
    BARE_SCALAR_PATTERN,
    WHITESPACE_CHARS,
    STRING_PATTERN,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_KEY = ["file_key", "range_start", "piece_no"]

# `flips` is 1 if a block has an odd number of unescaped quotes. `rise_outside` and `rise_inside` are its net change
# in nesting depth if it starts outside or inside a string, respectively.
BLOCK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(BLOCK_KEY, pa.int64()),
        "data": pa.binary(),
        **dict.fromkeys(
            ["block_bytes", "flips", "rise_outside", "rise_inside"], pa.int64()
        ),
    }
)
BLOCK_SPLIT_TYPE = pa.struct(
    {
        "head": pa.string(),
        "records": pa.list_(pa.string()),
        "tail": pa.string(),
        "n_commas": pa.int64(),
        "ends_list": pa.bool_(),
    }
)

_IS_STRUCTURAL_BYTE = np.isin(np.arange(256), list(b'"[]{},:'))
_DEPTH_DELTAS = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)

_STRING = re.compile(STRING_PATTERN)
_BARE_SCALAR = re.compile(BARE_SCALAR_PATTERN)
_TOKENS_PATTERN = re.compile(
    rf"(?:[ \t\r\n\[\]{{}},:]++|{STRING_PATTERN}|{BARE_SCALAR_PATTERN})*+"
)
_STRIP_WHITESPACE_TABLE = str.maketrans("", "", WHITESPACE_CHARS)

# Rewrite rules that preserve validity or invalidity. Placeholders: " is a string, a is an array, 0 is any other value.
_REDUCTIONS = (
    (re.compile(r'\[(?:["a0](?:,["a0])*+)?\]'), "a"),
    (re.compile(r'\{(?:":["a0](?:,":["a0])*+)?\}'), "0"),
    (re.compile(r'(?:,["a0](?=,))++'), ",0"),
    (re.compile(r'(?:,":["a0](?=,))++'), ',":0'),
)
_MAX_REDUCED_LEVELS = 64
_MALFORMED_MARKER = "\0"


class BlockIndex:
    """Structural index of a JSON block.

    `quotes` holds the offsets of unescaped quotes. `signs` holds the structural characters outside strings, `places`
    their offsets, and `depths` the nesting depth after each one.
    """

    def __init__(self, data: bytes, in_string: bool, depth: int = 0) -> None:
        self.data, self.in_string = data, in_string
        masked = np.frombuffer(
            data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
        )
        offsets = np.flatnonzero(_IS_STRUCTURAL_BYTE[masked])
        is_quote = masked[offsets] == ord('"')
        self.quotes = offsets[is_quote]
        self.places = offsets[~is_quote & (np.cumsum(is_quote) % 2 == in_string)]
        self.signs = masked[self.places]
        self.depths = depth + np.cumsum(_DEPTH_DELTAS[self.signs])

    def rise(self) -> int:
        """Return the block's net change in nesting depth."""
        return int(_DEPTH_DELTAS[self.signs].sum())

    def outline(self, block_no: int, key_names: Sequence[str], max_depth: int) -> str:
        """Reduce the block to a structural outline. A file is valid JSON exactly when its concatenated outlines are.

        Values reduce to 0, "" or [], keys reduce to "", and consecutive entries collapse into one. A key within
        `max_depth` that matches `key_names[n]` is kept as "key<n>", preceded by an "at<n>" member that holds the
        block number and offset of its value.
        """
        ends_in_string = len(self.quotes) % 2 != self.in_string
        prefix = b'"' * self.in_string
        parts = []
        cursor = 0
        try:
            for key_index, start, colon in self._keys(key_names, max_depth):
                parts.append(_reduce_to_outline(prefix + self.data[cursor:start]))
                parts.append(
                    f'"at{key_index}":{{"block_no":{block_no},"offset":{colon}}},"key{key_index}"'
                )
                prefix, cursor = b"", colon
            parts.append(
                _reduce_to_outline(prefix + self.data[cursor:] + b'"' * ends_in_string)
            )
        except ValueError:
            return _MALFORMED_MARKER
        outline = "".join(parts)
        return outline[self.in_string : len(outline) - ends_in_string]

    def cut(self, array_depth: int, offset: int | None) -> dict:
        """Split the block at the commas of an array that opens after `offset`, or in an earlier block if it is None.

        The `head` before the first comma and the `tail` after the last may be partial records.
        """
        start = 0 if offset is None else self.data.index(b"[", offset) + 1
        end_offsets = self.places[(self.places >= start) & (self.depths < array_depth)]
        stop = end_offsets[0] if len(end_offsets) else len(self.data)
        commas = self.places[(self.signs == ord(",")) & (self.depths == array_depth)]
        bounds = [
            start - 1,
            *commas[(commas >= start) & (commas < stop)].tolist(),
            stop,
        ]
        head, *rest = (
            self.data[left + 1 : right].decode() for left, right in pairwise(bounds)
        )
        return {
            "head": head,
            "records": [text.strip(WHITESPACE_CHARS) for text in rest[:-1]],
            "tail": rest[-1] if rest else None,
            "n_commas": len(rest),
            "ends_list": len(end_offsets) > 0,
        }

    def _keys(
        self, key_names: Sequence[str], max_depth: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (index in `key_names`, start offset, colon offset) for each matching key within `max_depth`."""
        colons = self.places[(self.signs == ord(":")) & (self.depths <= max_depth)]
        for colon, n_quotes in zip(
            colons.tolist(), np.searchsorted(self.quotes, colons).tolist()
        ):
            if n_quotes >= 2:
                start = int(self.quotes[n_quotes - 2])
                if (key := json.loads(self.data[start:colon].decode())) in key_names:
                    yield key_names.index(key), start, colon


def gather_blocks(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Combine the comma-delimited fragments of each byte range into blocks, one `BLOCK_SCHEMA` row per block."""
    for (file_key, range_start), chunks in groupby(
        _join_fragments(batches), itemgetter(0)
    ):
        for piece_no, data in enumerate(
            _filled(map(itemgetter(1), chunks), block_bytes)
        ):
            data = data[1:] if range_start == piece_no == 0 else data
            outside_index = BlockIndex(data, in_string=False)
            inside_index = BlockIndex(data, in_string=True)
            summary = (
                len(data),
                len(outside_index.quotes) % 2,
                outside_index.rise(),
                inside_index.rise(),
            )
            row = file_key, range_start, piece_no, data, *summary
            yield pa.record_batch([[value] for value in row], BLOCK_SCHEMA)


def _join_fragments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Concatenate each batch's fragments by byte range, prefixing every fragment with a comma."""
    for batch in batches:
        file_keys = batch["file_key"].to_numpy()
        starts = batch["range_start"].to_numpy()
        bounds = [
            0,
            *(
                np.flatnonzero(
                    (file_keys[1:] != file_keys[:-1]) | (starts[1:] != starts[:-1])
                )
                + 1
            ),
            len(file_keys),
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(bounds, batch["fragment"].cast(pa.binary())), b","
        )
        for first_row, data in zip(bounds, joined.to_pylist()):
            yield (int(file_keys[first_row]), int(starts[first_row])), b"," + data


def _filled(chunks: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= min_bytes:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _reduce_to_outline(data: bytes) -> str:
    """Reduce complete tokens to an outline. Raises `ValueError` unless they are valid JSON tokens in UTF-8."""
    text = data.decode()
    if not _TOKENS_PATTERN.fullmatch(text):
        raise ValueError("not a sequence of JSON tokens")
    outline = _BARE_SCALAR.sub("0", _STRING.sub('"', text)).translate(
        _STRIP_WHITESPACE_TABLE
    )
    for _ in range(_MAX_REDUCED_LEVELS):
        previous_length = len(outline)
        for pattern, replacement in _REDUCTIONS:
            outline = pattern.sub(replacement, outline)
        if len(outline) == previous_length:
            break
    return outline.replace('"', '""').replace("a", "[]")
