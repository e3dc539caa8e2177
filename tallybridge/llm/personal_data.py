"""PII detection and masking, using patterns for fixed-format data and a semi-Markov CRF for everything else."""

import warnings
from collections.abc import Sequence
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, length, make_valid_utf8, xxhash64

from tallybridge.llm import arrays, span_crf
from tallybridge.llm.frames import make_text_udf
from tallybridge.llm.span_crf import SpanModel
from tallybridge.llm.span_examples import generate_synthetic_examples
from tallybridge.llm.span_features import MAX_SPAN_TOKENS, TokenizedLines
from tallybridge.llm.span_patterns import PATTERN_KINDS, Span

_DETECTION_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint>>, masked_text string"
)
_CHUNK_BYTES = 1 << 17
_SPAN_LIST_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and exclusive `end` (in code points) of all PII in the text.

    Email addresses, IP addresses, card numbers and international phone numbers are listed first, in that order. They
    are matched by pattern, independently of the model. The model's kinds follow. Spans never cross a line break.

    Null or empty text has no spans. Rows are processed independently, so duplicate rows get identical results. Each
    text is loaded in full by a single task, however long it is. When labelings tie, an entity that adds nothing to
    the score is omitted, and of two competing entities the one that ends first is kept. Empty input produces empty
    output.
    """
    return docs.withColumn("spans", _detection_column(model)["spans"])


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each `find_personal_data` span in `text` with <KIND>, merging overlapping spans. Nulls are preserved."""
    return docs.withColumn(
        "text", coalesce(_detection_column(model)["masked_text"], "text")
    )


def fit_span_model(
    annotated: DataFrame, *, max_lines: int = 20_000, max_line_chars: int = 1_000
) -> SpanModel:
    """Train on a hash-based sample of up to `max_lines` rows, each holding one line of `text` and its `spans`.

    Lines longer than `max_line_chars` characters are excluded, and annotations of pattern-matched kinds are ignored.
    Warns if any other annotations cannot be learned, such as those longer than `MAX_SPAN_TOKENS` tokens.
    """

    def get_trainable_spans(spans: list[Row] | None) -> list[Span]:
        annotations = (
            Span(span.kind, span.start, span.end) for span in spans or () if span
        )
        return [
            span
            for span in annotations
            if None not in span and span.kind not in PATTERN_KINDS
        ]

    lines = annotated.select("text", "spans").filter(length("text") <= max_line_chars)
    sample = lines.orderBy(xxhash64("text", "spans")).limit(max_lines).collect()
    model = span_crf.train(
        [(text, get_trainable_spans(spans)) for text, spans in sample]
    )
    if model.n_unlearned:
        causes = f"they have no token or over {MAX_SPAN_TOKENS}, or cut into data of fixed form"
        warnings.warn(
            f"{model.n_unlearned} annotations were not learned: {causes}", stacklevel=2
        )
    return model


@cache
def default_span_model(n_lines: int = 4_000) -> SpanModel:
    """Return a model trained on `n_lines` synthetic lines.

    It detects names that follow a title or context cue or start with a common given name, street addresses, birth
    dates, national phone and ID numbers, IBANs, spelled-out email addresses, keys and passwords, and card numbers
    that the pattern misses because of adjacent numbers.
    """
    return span_crf.train(generate_synthetic_examples(n_lines))


def _detection_column(model: SpanModel) -> Column:
    return make_text_udf(
        partial(_find, model), _DETECTION_SCHEMA, max_bytes=_CHUNK_BYTES
    )(make_valid_utf8("text"))


def _find(model: SpanModel, texts: pa.Array) -> pa.Array:
    """Return the spans and masked text for each input text. The masked text is null if there are no spans."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    line_starts = arrays.counts_to_bounds(
        pc.utf8_length(lines_by_text.flatten()).to_numpy() + 1
    )
    offsets = (
        line_starts[:-1] - line_starts[lines_by_text.offsets.to_numpy()[text_indices]]
    )
    lines = TokenizedLines(arrays.to_strings(lines_by_text.flatten()))
    spans = [[] for _ in range(len(texts))]
    masked_texts = [None] * len(texts)
    for text_idx, offset, pattern_spans, model_spans in zip(
        text_indices.tolist(), offsets.tolist(), lines.patterned, model.decode(lines)
    ):
        spans[text_idx] += [
            Span(kind, offset + start, offset + end)
            for kind, start, end in pattern_spans + model_spans
        ]

    kinds = (*PATTERN_KINDS, *model.kinds)
    for text_idx, text_spans in enumerate(spans):
        if text_spans:
            text_spans.sort(key=lambda span: (kinds.index(span.kind), span.start))
            masked_texts[text_idx] = _mask_spans(
                arrays.to_strings(texts[text_idx : text_idx + 1])[0], text_spans
            )
    columns = [pa.array(spans, _SPAN_LIST_TYPE), pa.array(masked_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["spans", "masked_text"])


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
