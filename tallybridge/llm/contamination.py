"""Benchmark decontamination: finding short test items within long documents, in built-in functions only.

MinHash estimates resemblance, and an item hardly resembles a document a thousand times its size. So the items
are partitioned by size, in powers of two, and for each partition the documents are cut into blocks of half its
least size. Under a hash function, an item's least shingle is then likely to be the least of its block too, if the
document has it at all. The index holds a few minima per item, however long the item is.

An item too short for a shingle is a single shingle of its own length, and is looked up exactly. Ordinary text
holds such items by chance, as it does the answers 'A' and 'yes', so only a distinctive one counts as a leak.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    floor,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallybridge.functions.expressions import bind, typed_literal, array_or_empty
from tallybridge.llm.frames import (
    ROW_KEY,
    broadcast_if_small,
    join_on_row_key,
    select_keyed_texts,
    require,
    stage_compacted,
)
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup
from tallybridge.storage.folders import stage

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Scripts that are written without spaces: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)

_ITEMS_PER_FILE = 20_000


@dataclass(frozen=True)
class ContainmentConfig:
    """A document holds an item if it has at least the share `threshold` of the item's distinct shingles.

    Words are lower-cased runs of letters and digits; in scripts without spaces, each of these is a word of its own.
    `max_miss` bounds the probability of overlooking a pair in the worst case: one right at the threshold, whose
    shingles are strewn all over the document.

    An item that is too short for a shingle is distinctive if it has `min_words` words or `min_chars` characters, and
    is rare: no more distinct texts hold it than `max_holders` plus the share `max_holder_share` of all rows.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss: float = 0.0005
    min_words: int = 3
    min_chars: int = 20
    max_holders: int = 10
    max_holder_share: float = 0.0001

    def __post_init__(self) -> None:
        require(
            0 < self.threshold <= 1 and 0 < self.max_miss < 1,
            "the threshold and the miss rate must be shares",
        )
        require(
            self.shingle_words >= 1,
            f"a shingle must have at least one word, not {self.shingle_words}",
        )

    @property
    def n_hashes(self) -> int:
        """How many hash functions it takes. An item outnumbers the other shingles of a block two to one."""
        return math.ceil(math.log(self.max_miss) / math.log(1 - self.threshold * 2 / 3))


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Add `leaks`: the `item_id` and exact `containment` of each of the items, with their `text`, that a text holds.

    An item with too few words for one shingle is held by the texts that have all its words in a row. All of those
    are listed in `short_matches`, with the `n_texts` distinct texts that hold them; the distinctive ones are leaks too.

    Both lists are sorted. A text or an item without words, null included, matches nothing. Repeated items count once,
    and a null `item_id` is listed as null. Each row of the documents, whatever its id, gets the result of its own
    text. A very long text is held whole in one task. An empty table gives an empty one, and no items give no leaks.
    """

    def listed(condition: Column, measure: str) -> Column:
        return sort_array(collect_set(when(condition, struct("item_id", measure))))

    lists = {
        "leaks": listed(col("is_leak"), "containment"),
        "short_matches": listed(col("n_texts") > 0, "n_texts"),
    }
    matches = _find_leaks(docs, items, containment).groupBy(*ROW_KEY)
    found = stage_compacted(
        matches.agg(*(entries.alias(name) for name, entries in lists.items()))
    )
    flagged = join_on_row_key(
        docs, broadcast_if_small(found, 64 + 32 * sum(map(size, lists)))
    )
    return flagged.withColumns({name: array_or_empty(col(name)) for name in lists})


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """The documents in which `flag_contaminated` finds no leak, unchanged."""
    found = stage_compacted(
        _find_leaks(docs, items, containment)
        .filter("is_leak")
        .select(*ROW_KEY)
        .distinct()
    )
    return join_on_row_key(docs, broadcast_if_small(found), "left_anti")


def _find_leaks(
    docs: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """The pairs of a document and an item that it holds, with `containment`, `is_leak` and a short one's `n_texts`."""
    items = (
        items.select("item_id", "text")
        .distinct()
        .withColumn("item_key", xxhash64("text"))
    )
    wanted = array_distinct(_text_shingles(containment.shingle_words))
    items = compute_once(items, n_words=size(_split_words()), wanted=wanted).filter(
        col("n_words") > 0
    )
    items = stage_compacted(items, _ITEMS_PER_FILE)

    is_short = col("n_words") < containment.shingle_words
    leaks = _find_shingle_leaks(docs, items.filter(~is_short), containment)
    leaks = leaks.withColumns({"n_texts": lit(None).cast("long"), "is_leak": lit(True)})
    lengths = sorted(
        row.n_words
        for row in items.filter(is_short).select("n_words").distinct().collect()
    )
    return (
        leaks.unionByName(
            _match_short_items(docs, items.filter(is_short), lengths, containment)
        )
        if lengths
        else leaks
    )


def _match_short_items(
    docs: DataFrame,
    items: DataFrame,
    lengths: Sequence[int],
    containment: ContainmentConfig,
) -> DataFrame:
    """The pairs in which all words of an item, which has one of the `lengths`, stand in a row in the document."""
    phrases = items.select(
        "item_id", "n_words", array_join(_split_words(), " ").alias("phrase")
    )
    held = concat(
        *(
            array_or_empty(array_distinct(_text_shingles(n_words)))
            for n_words in lengths
        )
    )
    texts = select_keyed_texts(docs, xxhash64("text").alias("text_hash"))
    runs = texts.select(*ROW_KEY, "text_hash", explode(held).alias("phrase"))
    pairs = stage(
        runs.join(broadcast_if_small(phrases, 64 + octet_length("phrase")), "phrase")
    )

    counts = pairs.groupBy("phrase").agg(count_distinct("text_hash").alias("n_texts"))
    is_rare = (
        col("n_texts")
        <= containment.max_holders + containment.max_holder_share * docs.count()
    )
    is_long = (col("n_words") >= containment.min_words) | (
        length("phrase") >= containment.min_chars
    )
    judged = join_lookup(pairs, counts, "phrase").withColumns(
        {"containment": lit(1.0), "is_leak": is_rare & is_long}
    )
    return judged.select(*ROW_KEY, "item_id", "containment", "n_texts", "is_leak")


def _find_shingle_leaks(
    docs: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """The candidate pairs whose containment, counted on the shingles' own words, reaches the threshold."""
    candidates = _find_candidate_pairs(
        select_keyed_texts(docs), items, containment
    ).groupBy(*ROW_KEY)
    candidates = stage_compacted(
        candidates.agg(collect_list("item_key").alias("item_keys"))
    )
    suspects = select_keyed_texts(docs).join(
        broadcast_if_small(candidates, 48 + 8 * size("item_keys")), ROW_KEY
    )
    n_bytes = (
        64 + size("wanted") * 16 + octet_length("text") * containment.shingle_words
    )
    pairs = (
        compute_once(suspects, held=_text_shingles(containment.shingle_words))
        .select(*ROW_KEY, "held", explode("item_keys").alias("item_key"))
        .join(broadcast_if_small(items, n_bytes).drop("text"), "item_key")
    )
    share = size(array_intersect("held", "wanted")) / size("wanted")
    verified = compute_once(pairs, containment=share).filter(
        col("containment") >= containment.threshold
    )
    return verified.select(*ROW_KEY, "item_id", "containment")


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """The distinct pairs of a text and an item whose minimum, under some hash function, is that of a block."""
    width = greatest(F.pow(2, floor(log2(size("wanted"))) - 1).cast("int"), lit(1))
    items = items.select("item_key", "text", width.alias("width"))
    widths = sorted(row.width for row in items.select("width").distinct().collect())
    index = _hash_shingles(items, containment).select(
        "item_key", _minhash_bucket(col("hashes"))
    )

    probes = (
        _hash_shingles(texts, containment)
        .withColumn("width", explode(typed_literal(widths, "array<int>")))
        .withColumn("start", explode(sequence(lit(1), size("hashes"), "width")))
        .select(*ROW_KEY, _minhash_bucket(F.slice("hashes", "start", "width")))
    )
    return (
        probes.join(broadcast_if_small(stage_compacted(index)), "bucket")
        .drop("bucket")
        .distinct()
    )


def _split_words() -> Column:
    return regexp_extract_all(
        regexp_replace(lower("text"), _UNSPACED_SCRIPT_PATTERN, " $0 "),
        lit(_WORD_PATTERN),
        0,
    )


def _text_shingles(n_words: int) -> Column:
    return _shingles(n_words, lambda *words: concat_ws(" ", *words))


def _shingles(n_words: int, name: Callable[..., Column]) -> Column:
    """The `name` of each run of `n_words` words of `text`; null if there is none."""

    def named(words: Column) -> Column:
        starts = when(size(words) >= n_words, sequence(lit(0), size(words) - n_words))
        return transform(
            starts,
            lambda start: name(*(words[start + offset] for offset in range(n_words))),
        )

    return bind(_split_words(), named)


def _hash_shingles(texts: DataFrame, containment: ContainmentConfig) -> DataFrame:
    """One row per text and hash function, with the `hashes` of the text's shingles in their order."""
    shingled = compute_once(
        texts, shingles=_shingles(containment.shingle_words, xxhash64)
    ).drop("text")
    seeded = shingled.dropna(subset="shingles").withColumn(
        "seed", explode(lit(list(range(containment.n_hashes))))
    )
    return compute_once(
        seeded, hashes=transform("shingles", lambda shingle: xxhash64("seed", shingle))
    )


def _minhash_bucket(hashes: Column) -> Column:
    """The least of some hashes, marked with the `width` of the partition."""
    return xxhash64(array_min(hashes), "width").alias("bucket")
