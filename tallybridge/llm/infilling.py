"""Fill-in-the-middle (FIM) example generation using a secondary sort.

Each text is split into chunks of a few units, keyed by row and by position in the output. The shuffle groups
each row's chunks in that order, and they are streamed into a sink that builds either the full text or a digest,
which holds only one chunk at a time. The inverse transform strips the sentinel tokens and sorts the chunks again.
"""

import hashlib
import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, permutations, product
from typing import Literal, Protocol

import zstandard
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct
from pyspark.sql.types import StructType

from tallybridge.llm.frames import require

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Regexes that split a text into units. The matches of each pattern cover the entire text.
UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"\S+\s*|\s+",
    "character": r"(?s).",
}

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_SEGMENT_ORDERS = {PSM: (_PREFIX, _SUFFIX, _MIDDLE), SPM: (_SUFFIX, _PREFIX, _MIDDLE)}

# RDD shuffles are not rebalanced at runtime, so the partition count is derived up front from the total text size.
_BYTES_PER_TASK = 64 << 20

_LAYOUT_SCHEMA = "n bigint, form string, prefix_chars bigint, middle_chars bigint"

# A sort key is the row key (partition hash, task index, row index in that task) followed by a chunk position.
# The record holding the row's columns has no position, so it sorts before the row's text chunks.
_ROW_KEY_SLICE = slice(3)
_KeyedChunk = tuple[tuple[int, ...], bytes | tuple]


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. All sampling is derived from the SHA-256 of `<seed>:<doc_id>`, so reruns are deterministic.

    `percent` of the texts are transformed, and `spm_percent` of those use suffix-prefix-middle order. `marks` are
    the sentinel tokens inserted before the prefix, middle and suffix. A chunk holds whole units up to `piece_chars`
    characters, or part of a longer unit.
    """

    seed: int = 7
    unit: Literal["line", "word", "character"] = "line"
    percent: int = 100
    spm_percent: int = 50
    marks: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    piece_chars: int = 1 << 16

    def __post_init__(self) -> None:
        require(
            self.unit in UNIT_PATTERNS,
            f"the unit must be one of {list(UNIT_PATTERNS)}, not {self.unit!r}",
        )
        require(
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100,
            "shares must be from 0 to 100 percent",
        )
        require(
            self.piece_chars >= 1,
            f"a piece must hold at least one character, not {self.piece_chars}",
        )
        has_nesting = any(
            inner in outer for inner, outer in permutations(self.marks, 2)
        )
        has_overlap = any(
            a.endswith(b[:n])
            for a, b in product(self.marks, repeat=2)
            for n in range(1, len(b))
        )
        require(
            len(self.marks) == 3 and not has_nesting and not has_overlap,
            "there must be three marks that cannot overlap",
        )

    def draw(self, doc_id: int | None, text: str, n_units: int) -> tuple[str, int, int]:
        """Sample a text's FIM format and the unit offsets at which its prefix and middle end."""
        digest = hashlib.sha256(
            f"{self.seed}:{'' if doc_id is None else doc_id}".encode()
        ).digest()
        cut_a, cut_b, fim_draw, spm_draw = (
            int.from_bytes(digest[offset : offset + 4]) for offset in range(0, 16, 4)
        )
        is_plain = (
            not text
            or fim_draw % 100 >= self.percent
            or any(sentinel in text for sentinel in self.marks)
        )
        form = PLAIN if is_plain else SPM if spm_draw % 100 < self.spm_percent else PSM
        return form, *sorted((cut_a % (n_units + 1), cut_b % (n_units + 1)))


class Sink(Protocol):
    """Consumer of a text streamed as UTF-8 chunks."""

    def add(self, chunk: bytes) -> None:
        """Consume the next chunk."""

    def result(self) -> str:
        """Return the result computed from all chunks."""


class TextSink:
    """Sink that concatenates the chunks into the full text."""

    def __init__(self) -> None:
        self._pieces = []

    def add(self, chunk: bytes) -> None:
        self._pieces.append(chunk)

    def result(self) -> str:
        return b"".join(self._pieces).decode()


class Sha256Sink:
    """Sink that computes the SHA-256 hex digest of the text."""

    def __init__(self) -> None:
        self._digest = hashlib.sha256()

    def add(self, chunk: bytes) -> None:
        self._digest.update(chunk)

    def result(self) -> str:
        return self._digest.hexdigest()


def apply_infilling(
    docs: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    sink: Callable[[], Sink] = TextSink,
) -> DataFrame:
    """Replace `text` with its FIM example `output`, adding `n` (unit count), `form`, `prefix_chars` and `middle_chars`.

    Texts that are null, empty or contain a sentinel stay 'plain' with null lengths; null becomes ''. A null id is
    hashed as an empty string. If both split points coincide, the middle is empty. A very long text is split in a
    single task and shuffled in bounded chunks. Duplicate rows are preserved, other columns pass through unless
    their names collide with an output column, and empty input produces empty output.
    """
    rows, schema, n_partitions = _prepare_rows(
        docs, ["doc_id", "text"], f"{_LAYOUT_SCHEMA}, output string"
    )
    chunks = _partition_and_sort(
        rows.mapPartitionsWithIndex(partial(_split_documents, infilling)), n_partitions
    )
    return _assemble_dataframe(docs, chunks, sink, schema)


def invert_infilling(
    examples: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    sink: Callable[[], Sink] = TextSink,
) -> DataFrame:
    """Replace `output` with the original `text`, reconstructed from the `output` and `form` columns only.

    A null output becomes ''. Outputs whose form is neither 'psm' nor 'spm' are returned unchanged.
    """
    rows, schema, n_partitions = _prepare_rows(
        examples, ["form", "output"], "text string"
    )
    chunks = _partition_and_sort(
        rows.mapPartitionsWithIndex(partial(_split_examples, infilling)), n_partitions
    )
    return _assemble_dataframe(examples, chunks, sink, schema)


def round_trip(
    docs: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    sink: Callable[[], Sink] = Sha256Sink,
) -> DataFrame:
    """Run `apply_infilling` and add the result of `invert_infilling` on each output as `restored`.

    Chunks are streamed between the two steps within their partition, so the second sort needs no shuffle.
    """
    rows, schema, n_partitions = _prepare_rows(
        docs, ["doc_id", "text"], f"{_LAYOUT_SCHEMA}, output string, restored string"
    )
    chunks = _partition_and_sort(
        rows.mapPartitionsWithIndex(partial(_split_documents, infilling)), n_partitions
    )
    rekeyed = chunks.mapPartitions(
        partial(_digest_and_rekey, infilling, sink), preservesPartitioning=True
    )
    return _assemble_dataframe(
        docs, _partition_and_sort(rekeyed, n_partitions), sink, schema
    )


def _prepare_rows(
    df: DataFrame, input_cols: Sequence[str], output_ddl: str
) -> tuple[RDD, StructType, int]:
    """Return an RDD of (label, text, passthrough columns), the result schema and the sort's partition count."""
    label_col, text_col = input_cols
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(text_col, *output_schema.names).schema
    passthrough = struct(
        *(col(f"`{name.replace('`', '``')}`") for name in passthrough_schema.names)
    )
    rows = df.select(label_col, coalesce(text_col, lit("")), passthrough).rdd
    n_bytes = df.agg(F.sum(octet_length(text_col))).first()[0] or 0
    n_partitions = max(
        math.ceil(n_bytes / _BYTES_PER_TASK),
        rows.getNumPartitions(),
        rows.context.defaultParallelism,
    )
    return rows, StructType([*passthrough_schema, *output_schema]), n_partitions


def _partition_and_sort(pieces: RDD, n_partitions: int) -> RDD:
    """Partition chunks by their row's hash, unless already partitioned that way, and sort within partitions."""
    return pieces.repartitionAndSortWithinPartitions(n_partitions, _partition_key)


def _partition_key(key: tuple[int, ...]) -> int:
    return key[0]


def _assign_row_keys(task: int, rows: Iterable[Row]) -> Iterator[tuple]:
    """Yield each row prefixed with its row key.

    The partition hash excludes the row index, so a retried task sends every row to the same partition regardless
    of read order. It includes the task index, which spreads large groups of duplicates across partitions.
    """
    for row_index, (label, text, passthrough) in enumerate(rows):
        yield (
            zlib.crc32(f"{task}:{label}:{text}".encode()) >> 1,
            task,
            row_index,
        ), label, text, tuple(passthrough)


def _split_documents(
    infilling: InfillingConfig, task: int, rows: Iterable[Row]
) -> Iterator[_KeyedChunk]:
    unit_pattern = re.compile(UNIT_PATTERNS[infilling.unit])
    compress = _make_compressor()
    for key, doc_id, text, passthrough in _assign_row_keys(task, rows):
        unit_ends = [0, *(unit.end() for unit in unit_pattern.finditer(text))]
        form, prefix_end, middle_end = infilling.draw(doc_id, text, len(unit_ends) - 1)
        bounds = 0, unit_ends[prefix_end], unit_ends[middle_end], len(text)
        if form == PLAIN:
            lengths, segments = (None, None), [("", 0, len(text))]
        else:
            lengths = bounds[1], bounds[2] - bounds[1]
            segments = [
                (infilling.marks[segment], bounds[segment], bounds[segment + 1])
                for segment in _SEGMENT_ORDERS[form]
            ]
        yield key, (*passthrough, len(unit_ends) - 1, form, *lengths)
        chunks = (
            chunk
            for segment in segments
            for chunk in _unit_chunks(text, unit_ends, *segment, infilling.piece_chars)
        )
        for position, chunk in enumerate(chunks):
            yield (*key, position), compress(chunk.encode())


def _unit_chunks(
    text: str,
    unit_ends: Sequence[int],
    sentinel: str,
    start: int,
    stop: int,
    max_chars: int,
) -> Iterator[str]:
    """Chunk `text[start:stop]` at unit boundaries where possible, prepending the sentinel to the first chunk."""
    while sentinel or start < stop:
        limit = min(start + max_chars, stop)
        unit_end = unit_ends[bisect_right(unit_ends, limit) - 1]
        end = unit_end if unit_end > start else limit
        yield sentinel + text[start:end]
        sentinel, start = "", end


def _split_examples(
    infilling: InfillingConfig, task: int, rows: Iterable[Row]
) -> Iterator[_KeyedChunk]:
    compress = _make_compressor()
    for key, form, output, passthrough in _assign_row_keys(task, rows):
        yield key, passthrough
        for position, chunk in _locate_original_chunks(
            infilling, form, [output.encode()]
        ):
            yield (*key, *position), compress(chunk)


def _digest_and_rekey(
    infilling: InfillingConfig, sink: Callable[[], Sink], pieces: Iterable[_KeyedChunk]
) -> Iterator[_KeyedChunk]:
    """Stream each output into a sink and rekey its chunks by their position in the original text."""

    def tee_to_sink(output_sink: Sink, stream: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in stream:
            output_sink.add(chunk)
            yield chunk

    compress = _make_compressor()
    for key, columns, stream in _group_row_streams(pieces):
        *_, form, _, _ = columns
        output_sink = sink()
        for position, chunk in _locate_original_chunks(
            infilling, form, tee_to_sink(output_sink, stream)
        ):
            yield (*key, *position), compress(chunk)
        yield key, (*columns, output_sink.result())


def _locate_original_chunks(
    infilling: InfillingConfig, form: str, stream: Iterable[bytes]
) -> Iterator[tuple[tuple, bytes]]:
    """Strip the sentinels from an output and yield bounded chunks keyed by (segment, byte offset)."""
    segment_by_sentinel = (
        {sentinel.encode(): segment for segment, sentinel in enumerate(infilling.marks)}
        if form in _SEGMENT_ORDERS
        else {}
    )
    sentinel_pattern = re.compile(
        b"(%b)" % b"|".join(map(re.escape, segment_by_sentinel))
    )
    segment, offset, max_bytes = _PREFIX, 0, 4 * infilling.piece_chars
    for chunk in stream:
        for fragment in (
            sentinel_pattern.split(chunk) if segment_by_sentinel else [chunk]
        ):
            if fragment in segment_by_sentinel:
                segment = segment_by_sentinel[fragment]
                continue
            for start in range(0, len(fragment), max_bytes):
                yield (segment, offset + start), fragment[start : start + max_bytes]
            offset += len(fragment)


def _group_row_streams(
    pieces: Iterable[_KeyedChunk],
) -> Iterator[tuple[tuple, tuple, Iterator[bytes]]]:
    """Group sorted chunks by row, yielding the row key, its columns and a lazy stream of decompressed chunks."""
    decompress = zstandard.ZstdDecompressor().decompress
    for key, group in groupby(pieces, lambda chunk: chunk[0][_ROW_KEY_SLICE]):
        yield key, next(group)[1], (decompress(compressed) for _, compressed in group)


def _assemble_dataframe(
    df: DataFrame, pieces: RDD, sink: Callable[[], Sink], schema: StructType
) -> DataFrame:
    def assemble_rows(sorted_chunks: Iterable[_KeyedChunk]) -> Iterator[tuple]:
        for _, columns, stream in _group_row_streams(sorted_chunks):
            row_sink = sink()
            for chunk in stream:
                row_sink.add(chunk)
            yield *columns, row_sink.result()

    return df.sparkSession.createDataFrame(
        pieces.mapPartitions(assemble_rows), schema, verifySchema=False
    )


def _make_compressor() -> Callable[[bytes], bytes]:
    """Return a zstd compression function. Compressing chunks until assembly halves the sort's memory use and spill."""
    return zstandard.ZstdCompressor(level=1).compress
