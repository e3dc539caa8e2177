"""Exact k-nearest-neighbor search over texts by edit distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallybridge.functions.json_text import make_struct
from tallybridge.operators.keyed import join_lookup
from tallybridge.storage.folders import checkpoint

# Approximate number of same-length candidates per block.
BLOCK_SIZE = 256

_UNBOUNDED_DISTANCE = 2**30
_BLOCK_KEY = ["length", "block"]


def find_nearest_texts(texts: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the `k` candidates with the smallest Levenshtein distance to each distinct `text`.

    `candidates` has a unique `candidate_id`, which breaks ties, and the text column `candidate`. The result
    has `text`, `choice_no`, `candidate_id` and `distance`.

    The length difference of two texts is a lower bound on their distance. The first pass searches one block
    from each of the `k` nearest lengths to find a radius that contains `k` candidates. The second pass searches
    all blocks whose length is within that radius. It prunes candidates whose character counts alone differ by
    more than the radius, and stops each distance computation early once it exceeds the radius. Block searches
    are distributed across all tasks, and each emits only its top `k`.
    """
    blocks = checkpoint(_build_candidate_blocks(candidates, k))
    length_buckets = blocks.groupBy("length").agg(
        F.min("block").alias("block"), F.max("block").alias("last_block")
    )
    # n distinct lengths require about n * n / 2 characters of candidate text, so this list stays small.
    all_buckets = length_buckets.agg(collect_list(struct("*"))).scalar()
    queries = _repartition_fixed(texts.select("text").distinct(), "text").withColumn(
        "shelves", all_buckets
    )

    def length_diff(bucket: Column) -> Column:
        return F.abs(bucket["length"] - length("text"))

    sorted_buckets = sort_array(
        transform(
            "shelves", lambda bucket: make_struct(gap=length_diff(bucket), shelf=bucket)
        )
    )["shelf"]
    initial_probes = queries.select("text", inline(F.slice(sorted_buckets, 1, k)))
    radius = when(count("*") == k, F.max("distance")).otherwise(_UNBOUNDED_DISTANCE)
    radii = (
        _find_top_k_in_blocks(initial_probes, blocks, k, lit(_UNBOUNDED_DISTANCE))
        .groupBy("text")
        .agg(radius.alias("radius"))
    )

    radius_probes = (
        queries.join(radii, "text")
        .select(
            "text",
            "radius",
            inline(
                F.filter("shelves", lambda bucket: length_diff(bucket) <= col("radius"))
            ),
        )
        .withColumn("block", explode(sequence("block", "last_block")))
    )
    return _find_top_k_in_blocks(radius_probes, blocks, k, col("radius"))


def _build_candidate_blocks(candidates: DataFrame, k: int) -> DataFrame:
    """Group the candidates into `members` arrays by `length` and `block`."""
    # Only the first k duplicates of a text can be selected. Spark also applies this limit before the shuffle.
    duplicate_rank = row_number().over(
        Window.partitionBy("candidate").orderBy("candidate_id")
    )
    eligible = candidates.withColumn("twin_no", duplicate_rank).filter(
        col("twin_no") <= k
    )
    with_length = eligible.withColumn("length", length("candidate"))
    block_counts = with_length.groupBy("length").agg(
        ceil(count("*") / BLOCK_SIZE).alias("n_blocks")
    )
    return (
        join_lookup(with_length, block_counts, "length")
        .groupBy(
            "length", pmod(xxhash64("candidate_id"), col("n_blocks")).alias("block")
        )
        .agg(
            collect_list(
                struct("candidate_id", "candidate", _char_count_signature("candidate"))
            ).alias("members")
        )
    )


def _find_top_k_in_blocks(
    probes: DataFrame, blocks: DataFrame, k: int, radius: Column
) -> DataFrame:
    """Return each text's `k` nearest candidates within `radius` across all the blocks it probes."""

    def passes_prefilter(member: Column) -> Column:
        differing_bits = col("tally").bitwiseXOR(member["tally"])
        exclusive_bit_counts = (
            bit_count(differing_bits.bitwiseAND(signature))
            for signature in (col("tally"), member["tally"])
        )
        return greatest(*exclusive_bit_counts) <= radius

    def score_candidate(member: Column) -> Column:
        distance = call_function(
            "levenshtein", col("text"), member["candidate"], radius
        )
        return make_struct(distance=distance, candidate_id=member["candidate_id"])

    matches = F.filter(
        transform(F.filter("members", passes_prefilter), score_candidate),
        lambda score: score["distance"] >= 0,
    )
    match_rank = row_number().over(
        Window.partitionBy("text").orderBy("distance", "candidate_id")
    )
    # A left join can only broadcast the blocks, which preserves the partitioning of the probes.
    return (
        _repartition_fixed(
            probes.select("*", _char_count_signature("text")), "text", *_BLOCK_KEY
        )
        .join(blocks, _BLOCK_KEY, "left")
        .select("text", inline(F.slice(sort_array(matches), 1, k)))
        .withColumn("choice_no", match_rank)
        .filter(col("choice_no") <= k)
    )


def _repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed partition count so that AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _char_count_signature(text_col: str) -> Column:
    """Build a bitmask over 32 character classes, with one bit for a first occurrence and another for a second.

    An edit sets at most one of these bits and clears at most one, so they give a lower bound on the distance.
    """

    def add_char(acc: Column, char: Column) -> Column:
        class_bit = call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.ascii(char), 32)
        )
        return acc.bitwiseOR(class_bit).bitwiseOR(
            shiftleft(acc.bitwiseAND(class_bit), 32)
        )

    return aggregate(
        array_remove(split(text_col, ""), ""), lit(0).cast("long"), add_char
    ).alias("tally")
