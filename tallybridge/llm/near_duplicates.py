"""Near-duplicate detection using LSH on DartMinHash signatures, with every match verified against the texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallybridge.llm import arrays, darts
from tallybridge.llm.components import connected_components
from tallybridge.llm.darts import WeightedSets
from tallybridge.llm.frames import (
    broadcast_if_small,
    flat_map_texts,
    require,
    stage_compacted,
)
from tallybridge.operators.keyed import join_lookup
from tallybridge.storage.folders import stage

_CONTENT_HASH_COLUMNS = ["content", "second_content"]
_SIGNATURE_SCHEMA = "doc_id bigint, content bigint, second_content bigint, weight bigint, buckets array<bigint>, sketch binary"
_TILE_KEY = ["group", "low_block", "high_block"]

# Fixed overhead added to each document's shingle count when sizing blocks, so that rows per block are bounded too.
_ROW_WEIGHT = 256

# One salt per bit of a long, so that a single bitmask records which salts a group uses.
_N_SALTS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if the weighted Jaccard similarity of their shingles is at least `threshold`. The default
    banding finds a pair with similarity 0.8 with probability 0.99995. `block_weight` is the number of shingles per
    block; a task compares two blocks at a time. It does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5
    block_weight: int = 400_000

    def __post_init__(self) -> None:
        require(
            0 < self.threshold <= 1,
            f"the threshold must be above 0 and at most 1, not {self.threshold}",
        )
        require(
            min(self.shingle_words, self.n_bands, self.band_size, self.block_weight)
            >= 1,
            "sizes must be positive",
        )

    @property
    def signature_size(self) -> int:
        """The number of hash values in a signature."""
        return self.n_bands * self.band_size

    @property
    def min_agreement(self) -> float:
        """The number of equal hash values a candidate pair needs: five standard deviations below the threshold."""
        expected = self.signature_size * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its connected component of near duplicates.

    Text is lowercased and split on whitespace. A text shorter than one shingle only matches texts with the same
    words, so all null and blank texts form one class. Rows that share an id are treated as one document, which can
    match on any of its texts. Rows with a null id are not compared and get a null class. Other columns are ignored.
    Each text is loaded in full by a single task, however long it is. Empty input produces empty output.
    """
    duplicates = _find_duplicate_components(docs, likeness).toDF("doc_id", "class_id")
    labeled = docs.select("doc_id").join(duplicates, "doc_id", "left")
    return labeled.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per class of `near_duplicate_classes`, preserving all columns and rows with a null id.

    The document with the smallest id is kept. If several rows share that id, the one whose text sorts first is kept.
    """
    ids = docs.select("doc_id").filter(col("doc_id").isNotNull())
    duplicate_ids = _find_duplicate_components(docs, likeness).select(
        col("node").alias("doc_id")
    )
    non_unique_ids = (
        ids.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    non_unique_ids = stage_compacted(
        non_unique_ids.join(duplicate_ids, "doc_id", "left_anti")
    )

    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.union(non_unique_ids)), "doc_id", "left_anti"
    )
    deduplicated_rows = (
        rows.join(broadcast_if_small(non_unique_ids), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by("row", struct("text")).alias("row"))
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _find_duplicate_components(
    docs: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the `connected_components` of the near-duplicate graph.

    Exact duplicates are linked to the copy with the smallest id, and only that copy goes through LSH. Buckets with
    the same smallest id form a group. The first pass compares every member with that document, which resolves close
    duplicates in linear time. Only groups that still span several components get a second pass, which compares
    cross-component pairs in blocks. This ensures that no match within a bucket is missed.
    """
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    ).dropna(subset="doc_id")
    signatures = stage(
        flat_map_texts(texts, partial(_compute_signatures, likeness), _SIGNATURE_SCHEMA)
    )
    exact_duplicates = stage_compacted(
        _non_first_members(
            signatures.select(*_CONTENT_HASH_COLUMNS, "doc_id"), _CONTENT_HASH_COLUMNS
        )
    )
    distinct_docs = signatures.join(
        exact_duplicates, ["doc_id", *_CONTENT_HASH_COLUMNS], "left_anti"
    )
    collisions = _non_first_members(
        distinct_docs.select(explode("buckets").alias("bucket"), "doc_id"), ["bucket"]
    )
    groups = stage_compacted(
        collisions.selectExpr(
            "first AS group", "explode(array(first, doc_id)) AS doc_id"
        ).distinct()
    )

    candidate_ids = broadcast_if_small(groups.select("doc_id"))
    find_edges = partial(
        _verified_links,
        sketches=signatures.select("doc_id", "weight", "sketch")
        .join(candidate_ids, "doc_id", "left_semi")
        .distinct(),
        texts=stage(texts.join(candidate_ids, "doc_id", "left_semi")),
        likeness=likeness,
    )
    initial_members = groups.selectExpr(
        "group", "doc_id", "doc_id AS component", "doc_id = group AS is_probe"
    )
    components = connected_components(
        exact_duplicates.select("doc_id", "first").union(find_edges(initial_members))
    )

    unresolved = stage_compacted(
        _unresolved_members(groups.filter("doc_id != group"), components)
    )
    return (
        components
        if unresolved.isEmpty()
        else connected_components(components.union(find_edges(unresolved)))
    )


def _non_first_members(members: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows whose `doc_id` is above the minimum for their key, with that minimum added as `first`."""
    id_ranges = members.groupBy(*key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_keys = id_ranges.filter(col("first") < col("last")).drop("last")
    return join_lookup(members, duplicate_keys, key, "inner").filter(
        col("doc_id") > col("first")
    )


def _unresolved_members(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of groups that span several components, marking those outside the largest as probes."""
    joined = groups.join(components.toDF("doc_id", "component"), "doc_id", "left")
    members = joined.select(
        "group", "doc_id", coalesce("component", "doc_id").alias("component")
    )
    largest = max_by("component", struct("size", "component"))
    unresolved_groups = (
        members.groupBy("group", "component")
        .agg(count("*").alias("size"), _salt_bitmask())
        .groupBy("group")
        .agg(
            largest.alias("largest"),
            count("*").alias("n"),
            bit_or("salts").alias("salts"),
        )
        .filter(col("n") > 1)
    )
    return _join_group_totals(members, unresolved_groups).selectExpr(
        *members.columns, "component != largest AS is_probe"
    )


def _join_group_totals(members: DataFrame, totals: DataFrame) -> DataFrame:
    """Join members to their group totals on a salted key, replicating each totals row only for its own `salts`."""
    salts = F.filter(
        lit(list(range(_N_SALTS))), lambda salt: bit_get("salts", salt) == 1
    )
    salted_totals = totals.withColumn("salt", explode(salts)).drop("salts")
    return join_lookup(
        members.withColumn("salt", _salt()), salted_totals, ["group", "salt"], "inner"
    ).drop("salt")


def _salt() -> Column:
    return pmod(F.hash("doc_id"), lit(_N_SALTS))


def _salt_bitmask() -> Column:
    """Aggregate the members' salts into a 64-bit mask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), _salt())).alias(
        "salts"
    )


def _verified_links(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return enough edges to connect each probe to all of its near duplicates within its `group`.

    Tiles are prefiltered by sketch, so a text is only shuffled to tiles where it has a candidate match.
    """
    tiles = _build_tiles(
        join_lookup(members, sketches, "doc_id", "inner"), likeness.block_weight
    )
    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _prefilter_tile(likeness, tile), tiles.schema
    )
    tiles_with_text = candidates.join(texts, "doc_id").groupBy(*_TILE_KEY)
    return tiles_with_text.applyInArrow(
        lambda tile: _verify_tile(likeness, tile), "doc_id bigint, partner bigint"
    )


def _build_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Hash each group's probes and non-probes into separate blocks, and pair each probe block with every block."""
    is_probe = col("is_probe")
    block = col("block")
    other_block = col("other")

    def count_blocks(condition: Column) -> Column:
        return ceil(
            F.sum(when(condition, col("weight") + _ROW_WEIGHT).otherwise(0))
            / block_weight
        )

    def assign_block(count_column: str) -> Column:
        return pmod(xxhash64("doc_id"), col(count_column))

    group_sizes = members.groupBy("group").agg(
        count_blocks(is_probe).alias("n_probing"),
        count_blocks(~is_probe).alias("n_others"),
        count_if(is_probe).alias("n"),
        _salt_bitmask(),
    )
    block_id = when(is_probe, assign_block("n_probing")).otherwise(
        col("n_probing") + assign_block("n_others")
    )
    n_paired_blocks = col("n_probing") + when(is_probe, col("n_others")).otherwise(0)
    return (
        _join_group_totals(members, group_sizes)
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .filter((block != other_block) | (col("n") > 1))
        .withColumns(
            {
                "low_block": least(block, other_block),
                "high_block": greatest(block, other_block),
            }
        )
        .select(*_TILE_KEY, "block", "doc_id", "component", "sketch")
    )


def _compute_signatures(
    likeness: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield `_SIGNATURE_SCHEMA` rows: a 128-bit content hash, one bucket per band and one sketch byte per MinHash."""
    shingle_sets = WeightedSets.of_shingles(batch["text"], likeness.shingle_words)
    signatures = darts.compute_signatures(shingle_sets, likeness.signature_size)
    buckets = reduce(arrays.combine, signatures.reshape(-1, likeness.band_size).T)
    weighted_hashes = arrays.combine(shingle_sets.elements, shingle_sets.weights)
    row_offsets = np.arange(len(batch) + 1)
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "content": shingle_sets.sums(weighted_hashes).view(np.int64),
            "second_content": shingle_sets.sums(arrays.mix64(weighted_hashes)).view(
                np.int64
            ),
            "weight": shingle_sets.sums(shingle_sets.weights),
            "buckets": arrays.to_list_array(
                buckets.view(np.int64), row_offsets * likeness.n_bands
            ),
            "sketch": arrays.from_flat_bytes(
                signatures.astype(np.uint8).ravel(),
                row_offsets * likeness.signature_size,
            ),
        }
    )


def _find_candidate_pairs(
    likeness: SimilarityConfig, tile: pa.Table, components: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each low-block row with the high-block rows that are in other components and have a similar sketch."""
    sketches = arrays.to_flat_bytes(tile["sketch"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    high_rows = np.flatnonzero(blocks == high_block)
    for row in np.flatnonzero(blocks == low_block):
        high_rows = high_rows[1:] if low_block == high_block else high_rows
        unconnected = high_rows[components[high_rows] != components[row]]
        candidates = unconnected[
            np.count_nonzero(sketches[unconnected] == sketches[row], axis=1)
            >= likeness.min_agreement
        ]
        if len(candidates):
            yield row, candidates


def _prefilter_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(tile), bool)
    for row, candidates in _find_candidate_pairs(
        likeness, tile, tile["component"].to_numpy()
    ):
        is_candidate[row] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def _verify_tile(likeness: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of the tile's verified matches, which has fewer edges than the tile has rows."""
    shingle_sets = WeightedSets.of_shingles(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    shingle_ids = pa.array(shingle_sets.elements).dictionary_encode().indices.to_numpy()
    total_weights = shingle_sets.sums(shingle_sets.weights)
    row_weights = np.zeros(len(shingle_ids), np.int64)
    components = tile["component"].to_numpy().copy()
    edges = []
    for row, candidates in _find_candidate_pairs(likeness, tile, components):
        row_slice = slice(shingle_sets.bounds[row], shingle_sets.bounds[row + 1])
        indices, sizes = shingle_sets.members(candidates)
        row_weights[shingle_ids[row_slice]] = shingle_sets.weights[row_slice]
        min_weights = np.minimum(
            row_weights[shingle_ids[indices]], shingle_sets.weights[indices]
        )
        row_weights[shingle_ids[row_slice]] = 0
        intersection = np.add.reduceat(min_weights, arrays.counts_to_bounds(sizes)[:-1])
        matches = candidates[
            intersection
            / (total_weights[row] + total_weights[candidates] - intersection)
            >= likeness.threshold
        ]
        if len(matches):
            matched_components = np.unique(components[matches])
            edges.extend(
                (components[row], component) for component in matched_components
            )
            components[np.isin(components, matched_components)] = components[row]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"doc_id": endpoints[:, 0], "partner": endpoints[:, 1]})
