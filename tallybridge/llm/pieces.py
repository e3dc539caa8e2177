"""SentencePiece encoding and decoding. Encoding samples several distinct segmentations of each text."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from tallybridge.llm import arrays
from tallybridge.llm.frames import flat_map_texts, require
from tallybridge.llm.gumbel_search import sample_paths
from tallybridge.llm.piece_lattice import Lattice
from tallybridge.llm.piece_vocabulary import Vocabulary

_SAMPLE_SCHEMA = "doc_id bigint, sample_no int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"

# Larger chunks contain more repeated words, which the lattice only has to build once.
_LATTICE_CHUNK_BYTES = 1 << 20


def sample_encodings(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    n_samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0
) -> DataFrame:
    """Sample `n_samples` encodings of each full text without replacement, for subword regularization.

    Each output row has the `doc_id`, a 1-based `sample_no` in sampling order, the piece `ids`, their `log_prob`, and
    a `round_trip` flag for whether they decode to the original text. `log_inclusion` is the log inclusion probability:
    weighting samples by exp(log_prob - log_inclusion) gives an unbiased estimate of a mean over all segmentations.
    A lower `alpha` flattens the distribution. Samples depend only on `seed`, the id and the text, not on
    partitioning, so task retries and duplicate rows produce identical results.

    A text with fewer than `n_samples` segmentations returns all of them; null or empty text returns one, with no ids.
    A null id is hashed into the seed like any other. Text is not normalized and no control pieces are added. Other
    columns are ignored. Each text is loaded in full by a single task, however long it is. Empty input produces empty
    output.
    """
    require(
        n_samples >= 1 and alpha >= 0,
        "there must be at least one sample, and alpha cannot be negative",
    )
    doc_id = col("doc_id").cast("long")
    seeded = docs.select(doc_id, "text", xxhash64(doc_id, lit(seed)).alias("seed"))
    encode = partial(_encode_batch, vocabulary, n_samples, alpha)
    return flat_map_texts(
        seeded, encode, _SAMPLE_SCHEMA, max_bytes=_LATTICE_CHUNK_BYTES, max_rows=4096
    )


def decode_pieces(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `text` column, which is null if `ids` is null or contains a null or out-of-vocabulary id.

    Control pieces decode to an empty string, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = arrays.counts_to_bounds(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        in_vocabulary = (ids >= 0) & (ids < len(vocabulary.surfaces))
        is_decodable = pc.and_(
            id_lists.is_valid(),
            pa.array(np.diff(arrays.counts_to_bounds(~in_vocabulary)[bounds]) == 0),
        )
        return pc.if_else(
            is_decodable, vocabulary.decode(ids * in_vocabulary, bounds), None
        )

    return df.withColumn("text", make_valid_utf8(decode("ids").cast("string")))


def _encode_batch(
    vocabulary: Vocabulary, n_samples: int, alpha: float, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    lattice = Lattice(batch["text"], vocabulary, alpha)
    original_texts = batch["text"].cast(pa.binary()).fill_null(b"")
    sampled_paths = sample_paths(
        lattice, batch["seed"].to_numpy().view(np.uint64), n_samples
    )
    for sample_no, (samples, log_inclusion) in enumerate(sampled_paths, 1):
        decoded = vocabulary.decode(samples.pieces, samples.bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(samples.texts),
                "sample_no": np.full(len(samples.texts), sample_no, np.int32),
                "ids": arrays.to_list_array(samples.pieces, samples.bounds),
                "log_prob": samples.log_probs,
                "log_inclusion": log_inclusion,
                "round_trip": pc.equal(decoded, original_texts.take(samples.texts)),
            }
        )
