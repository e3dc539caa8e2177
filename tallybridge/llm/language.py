"""Language identification using kernel ridge regression with a string kernel and the Nystroem approximation."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

from tallybridge.functions.expressions import is_true
from tallybridge.functions.json_text import make_struct
from tallybridge.llm import arrays
from tallybridge.llm.frames import (
    require,
    unique_column_name,
    stage_compacted,
    make_text_udf,
    with_struct_fields,
)
from tallybridge.llm.spectrum_kernel import MAX_TEXTS, Spectrum, landmark_spectrum
from tallybridge.operators.expand import compute_once

UNDETERMINED = "und"

# Training augments each sampled text with passages of these lengths so that short texts are recognised too.
_PASSAGE_CHARS = (16, 48, 256)
_LANDMARK_CHARS = 1024

_PASSAGES_PER_PRODUCT = 32
_N_FITTING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest regression model with one output per language.

    A text's outputs are its kernel values against the landmarks multiplied by their coefficients. The kernel is an
    inner product of presence vectors, so the product of landmarks and coefficients is precomputed as `weights`.
    """

    languages: Sequence[str]
    spectrum: Spectrum
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the top-scoring language for each text, with its score clipped to [0, 1]."""
        outputs = self.outputs(arrays.to_strings(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        labels = pa.array([*self.languages, UNDETERMINED])
        predictions = labels.take(
            np.where(is_valid, outputs.argmax(axis=1), len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [predictions, outputs.max(axis=1).clip(0, 1) * is_valid],
            ["lang_pred", "score"],
        )

    def outputs(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's outputs averaged over its passages, weighted by letter count.

        Kernel values shrink for texts longer than the landmarks, because more of their n-grams are missing from the
        landmarks. Splitting each text evenly into passages no longer than a landmark makes scores length-independent.
        """
        sums = np.zeros((len(texts), len(self.languages)))
        n_letters = np.zeros(len(texts))
        indexed_passages = (
            (index, passage)
            for index, text in enumerate(texts)
            for passage in _split_passages(text)
        )
        for batch in batched(indexed_passages, _PASSAGES_PER_PRODUCT):
            text_indices, passages = map(list, zip(*batch))
            counts = np.array(
                [self.spectrum.count_letters(passage) for passage in passages]
            )
            np.add.at(
                sums,
                text_indices,
                counts[:, None] * self.spectrum.project(passages, self.weights),
            )
            np.add.at(n_letters, text_indices, counts)
        return sums / np.maximum(n_letters, 1)[:, None]


def fit_language_model(
    labelled: DataFrame,
    *,
    max_examples: int = 20_000,
    max_per_language: int = 500,
    n_landmarks: int = 256,
    max_gram_length: int = 4,
    ridge: float = 0.01,
) -> LanguageModel | None:
    """Fit a model on a bounded sample of `text` and `lang`. Return None if no row has both a language and a letter.

    The hash-based sample has at most `max_per_language` distinct texts per language and `max_examples` in total.
    Landmarks are passages from the first `n_landmarks` texts, taken round-robin across languages; allow a few dozen
    per language. Tasks compute partial sums of the normal equations, whose size is independent of the sample size.
    """
    require(
        1 <= n_landmarks <= MAX_TEXTS,
        f"there must be 1 to {MAX_TEXTS} landmarks, not {n_landmarks}",
    )
    sample = stage_compacted(
        _sample_examples(labelled, max_examples, max_per_language), max_per_language
    )
    landmarks = (
        sample.orderBy("turn", "ticket")
        .limit(n_landmarks)
        .select(_sample_passage(_LANDMARK_CHARS))
        .collect()
    )
    if not landmarks:
        return None
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    landmark_texts = [row[0] for row in landmarks]
    spectrum, presence = landmark_spectrum(landmark_texts, max_gram_length)
    norms = np.sqrt(presence.sum(axis=0))

    examples = sample.repartition(_N_FITTING_TASKS).select(
        "lang",
        explode(array("text", *map(_sample_passage, _PASSAGE_CHARS))).alias("text"),
    )
    partial_sums = examples.mapInArrow(
        partial(_normal_equations, spectrum, presence, norms, languages), "sums binary"
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(len(landmarks), -1)
        for row in partial_sums.collect()
    )
    gram, moments = np.hsplit(sums, [len(landmarks)])
    landmark_kernel = spectrum.project(landmark_texts, presence) / norms
    coefficients = np.linalg.lstsq(
        gram + ridge * landmark_kernel, moments, rcond=1e-10
    )[0]
    return LanguageModel(
        languages, spectrum, _quantize(presence @ (coefficients / norms[:, None]), 30)
    )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add `lang_pred` and its `score` in [0, 1], both computed from the full text only.

    Texts that are null or have no letters get 'und' and 0, as do all texts if `model` is None. Ties go to the
    language that sorts first. Duplicate rows get identical results. A very long text is loaded whole in a single
    task and scored passage by passage, like any other. Empty input produces empty output.
    """
    return with_struct_fields(docs, _prediction_column(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | None,
    *,
    wanted: Sequence[str] = (),
    min_score: float = 0.5,
) -> DataFrame:
    """Keep documents in the `wanted` languages (default: all model languages) and set `lang` to the prediction.

    Drops texts that have no letters or whose `identify_languages` score is below `min_score`. The score does not
    decrease with length, so long texts are not penalised.
    If `model` is None, every row whose text contains a letter is returned unchanged.
    """
    if model is None:
        return docs.filter(_has_letter())
    prediction_col = unique_column_name(docs, "prediction")
    language = col(prediction_col)["lang_pred"]
    score = col(prediction_col)["score"]
    is_accepted = (
        _has_letter()
        & language.isin(*(wanted or model.languages))
        & (score >= min_score)
    )
    scored = compute_once(docs, **{prediction_col: _prediction_column(model)})
    return scored.filter(is_accepted).withColumn("lang", language).drop(prediction_col)


def _prediction_column(model: LanguageModel | None) -> Column:
    if model is None:
        return make_struct(lang_pred=lit(UNDETERMINED), score=lit(0.0))
    return make_text_udf(model.predict, "lang_pred string, score double")(
        when(_has_letter(), col("text"))
    )


def _split_passages(text: str) -> Iterator[str]:
    n_passages = math.ceil(len(text) / _LANDMARK_CHARS)
    return (
        text[len(text) * i // n_passages : len(text) * (i + 1) // n_passages]
        for i in range(n_passages)
    )


def _has_letter() -> Column:
    return is_true(col("text").rlike(r"\p{L}"))


def _sample_examples(
    labelled: DataFrame, max_examples: int, max_per_language: int
) -> DataFrame:
    """Sample `lang` and `text` rows, adding the text hash as `ticket` and its rank within the language as `turn`."""
    eligible = labelled.filter(col("lang").isNotNull() & _has_letter())
    eligible = eligible.select("lang", xxhash64("text").alias("ticket"), "text")
    hashes = eligible.drop("text").distinct()
    counts = hashes.groupBy("lang").agg(count("*").alias("n_texts"))
    top_languages = broadcast(
        counts.orderBy(desc("n_texts"), "lang").limit(max_examples)
    )
    # Each language is ranked in a single task, so prefilter to its lowest hashes, with a generous safety margin.
    is_low_hash = (col("ticket") / 2.0**64 + 0.5) * col(
        "n_texts"
    ) <= 2 * max_per_language + 50
    rank = row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    candidates = hashes.join(top_languages, "lang", "left").filter(
        is_low_hash | col("n_texts").isNull()
    )
    sampled = candidates.select("lang", "ticket", rank.alias("turn"))
    sampled = (
        sampled.filter(col("turn") <= max_per_language)
        .orderBy("turn", "ticket", "lang")
        .limit(max_examples)
    )
    return eligible.join(broadcast(sampled), ["lang", "ticket"]).distinct()


def _sample_passage(n_chars: int) -> Column:
    """Return up to `n_chars` characters of `text`, starting at an offset derived from its hash."""
    n_offsets = greatest(length("text") - n_chars + 1, lit(1))
    return substring(
        "text",
        (pmod(xxhash64("ticket", lit(n_chars)), n_offsets) + 1).cast("int"),
        n_chars,
    )


def _normal_equations(
    spectrum: Spectrum,
    present: np.ndarray,
    lengths: np.ndarray,
    languages: Sequence[str],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sum of K'[K Y], for landmark kernel values K and one-hot language labels Y."""
    sums = np.zeros((len(lengths), len(lengths) + len(languages)))
    for batch in batches:
        for row_slice in arrays.chunk_slices(batch["text"], max_rows=256):
            kernel = _quantize(
                spectrum.project(arrays.to_strings(batch["text"][row_slice]), present)
                / lengths,
                16,
            )
            targets = np.array(batch["lang"][row_slice].to_pylist(), object)[
                :, None
            ] == np.array(languages, object)
            sums += kernel.T @ np.hstack((kernel, targets))
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _quantize(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Round to multiples of 2**-n_bits. This keeps sums exact, so results do not depend on how rows are batched."""
    return np.round(values * 2.0**n_bits) / 2.0**n_bits
