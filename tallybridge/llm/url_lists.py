"""URL filtering: classify captures by the list entries in effect at fetch time, using only built-in functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    instr,
    lead,
    least,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    to_date,
    trim,
    try_url_decode,
    when,
)

from tallybridge.functions.expressions import bind
from tallybridge.functions.json_text import make_struct
from tallybridge.llm.frames import unique_column_name, stage_compacted
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import join_lookup

# Entry actions, from lowest to highest priority. 'remove' deletes the pattern from the list.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL_REGEX = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^\s/?#:@]*+)(?::\d*)?"
    r"(/[^?#]*?)?(?:[?#]|\s*$)"
)
_IP_ADDRESS_REGEX = r"^\[|^[0-9.]+$"

_LIST_ENTRY_KEY = ["pattern", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped list entries to rows of `pattern`, `list_name`, `action`, `valid_from` and `valid_to`.

    An entry has a `list_name`, a `pattern` (a host with an optional path), one of `ACTIONS`, a `listed_at` time
    and optionally `expires_at`. It is valid from `listed_at` (inclusive) until it expires or is superseded by the
    next entry for the same list and pattern (exclusive); `valid_to` is null if neither happens. Timestamp ties are
    broken by action priority, then by latest expiry. Entries without a host, a time or a known action are
    ignored, and a null list name becomes ''. Times are dates or timestamps without a time zone.

    The next entry is looked up within the same day and then across days, so no task sorts a pattern's full history.
    """
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    action = lower(trim("action"))
    parsed_entries = _parse_urls(
        entries.select(
            col("pattern").alias("url"),
            coalesce("list_name", lit("")).alias("list_name"),
            _to_timestamp_ntz(col("listed_at")).alias("valid_from"),
            make_struct(
                strength=array_position(lit(list(ACTIONS)), action),
                is_endless=expires_at.isNull(),
                expires_at=_to_timestamp_ntz(expires_at),
                action=action,
            ).alias("entry"),
        ).filter(col("valid_from").isNotNull() & (col("entry.strength") > 0))
    )
    changes = (
        parsed_entries.groupBy(
            _build_pattern(col("labels"), col("segments")).alias("pattern"),
            "list_name",
            "valid_from",
        )
        .agg(F.max("entry").alias("entry"))
        .withColumn("day", to_date("valid_from"))
    )
    change_days = changes.groupBy(*_LIST_ENTRY_KEY, "day").agg(
        F.min("valid_from").alias("opening")
    )
    next_day_change = lead("opening").over(
        Window.partitionBy(*_LIST_ENTRY_KEY).orderBy("day")
    )
    same_day_change = lead("valid_from").over(
        Window.partitionBy(*_LIST_ENTRY_KEY, "day").orderBy("valid_from")
    )
    valid_to = least(coalesce(same_day_change, "later"), "entry.expires_at")
    with_next_day = changes.join(
        change_days.withColumn("later", next_day_change), [*_LIST_ENTRY_KEY, "day"]
    )
    return with_next_day.select(
        *_LIST_ENTRY_KEY, "entry.action", "valid_from", valid_to.alias("valid_to")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `verdict` for each `url` as of `fetched_at`, and the matched `list_name`, `pattern` and `listed_at`.

    See `build_validity_intervals` for the schema of `entries`. A pattern matches its host and path, including all
    subdomains and subpaths. Entries valid at fetch time are ranked by most host labels, then longest path, then
    'block' before 'allow', then list name. The verdict is the top entry's action, or 'unlisted' if none matches.
    It is 'invalid' if the URL is null or has no host, and otherwise 'undated' if the time is null. Duplicate rows get
    identical results. Empty `captures` gives no rows, and with empty `entries` no URL is listed.

    The as-of join runs in two steps: first to the days on which a pattern changed (at most one value per day), then
    to the intervals of the latest such day. This avoids joining a hot host's captures to its full history.
    """
    intervals = stage_compacted(build_validity_intervals(entries)).withColumn(
        "day", to_date("valid_from")
    )
    change_days = (
        intervals.groupBy(*_LIST_ENTRY_KEY, "day")
        .agg(F.min("valid_from").alias("opening"))
        .groupBy(*_LIST_ENTRY_KEY)
    )
    change_days = change_days.agg(collect_list("opening").alias("openings"))

    fetched_at = col("fetched_at")
    fetches = (
        captures.select("url", _to_timestamp_ntz(fetched_at).alias("fetched_at"))
        .dropna()
        .distinct()
    )
    as_of_day = to_date(
        array_max(F.filter("openings", lambda first_change: first_change <= fetched_at))
    )
    candidates = join_lookup(
        _explode_candidate_patterns(fetches, intervals), change_days, "pattern", "inner"
    ).withColumn("day", as_of_day)
    rules = intervals.filter(col("action") != "remove")
    active_matches = join_lookup(
        candidates.drop("openings"), rules, [*_LIST_ENTRY_KEY, "day"], "inner"
    )
    active_matches = active_matches.filter(
        (col("valid_from") <= fetched_at)
        & ~(col("valid_to") <= fetched_at).eqNullSafe(True)
    )
    precedence = struct(
        -col("n_labels"), -col("n_segments"), col("action") != "block", "list_name"
    )
    best_matches = active_matches.groupBy("url", "fetched_at").agg(
        min_by(
            struct("action", "list_name", "pattern", "valid_from"), precedence
        ).alias("entry")
    )

    decision_col = unique_column_name(captures, "decision")
    decision = col(decision_col)
    join_condition = (col("url") == decision["url"]) & (
        _to_timestamp_ntz(fetched_at) == decision["fetched_at"]
    )
    verdict = (
        when(_extract_host(col("url")).isNull(), "invalid")
        .when(fetched_at.isNull(), "undated")
        .otherwise(coalesce(decision["entry"]["action"], lit("unlisted")))
    )
    match_fields = {
        "list_name": "list_name",
        "pattern": "pattern",
        "listed_at": "valid_from",
    }
    return (
        captures.join(
            best_matches.select(struct("*").alias(decision_col)), join_condition, "left"
        )
        .withColumns(
            {"verdict": verdict}
            | {
                column: decision["entry"][field]
                for column, field in match_fields.items()
            }
        )
        .drop(decision_col)
    )


def _explode_candidate_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per `pattern` matching a fetched URL, up to the maximum listed host and path depths."""
    n_labels = col("n_labels")
    n_segments = col("n_segments")
    max_labels, max_segments = intervals.agg(
        F.max(size(split(substring_index("pattern", "/", 1), r"\."))),
        F.max(size(split("pattern", "/")) - 1),
    ).first()
    suffix_lengths = sequence(lit(1), least(size("labels"), lit(max_labels or 1)))
    prefix_lengths = sequence(lit(0), least(size("segments"), lit(max_segments or 0)))
    return (
        _parse_urls(fetches)
        .withColumn("n_labels", explode(suffix_lengths))
        .withColumn("n_segments", explode(prefix_lengths))
        .withColumn(
            "pattern",
            _build_pattern(
                F.slice("labels", -n_labels, n_labels),
                F.slice("segments", 1, n_segments),
            ),
        )
        .drop("labels", "segments")
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    """Parse `url` into host `labels` and decoded path `segments`, resolving '.' and '..'. Drop rows without a host."""

    def resolve_segment(reversed_path: Column, segment: Column) -> Column:
        """Apply one segment to the accumulated path, which holds slash-terminated segments in reverse order."""
        parent_path = substr(reversed_path, instr(reversed_path, "/") + 1)
        child_path = concat_ws("/", segment, reversed_path)
        return (
            when(segment == "..", parent_path)
            .when(segment.isin("", "."), reversed_path)
            .otherwise(child_path)
        )

    def split_host(host: Column) -> Column:
        return when(host.rlike(_IP_ADDRESS_REGEX), array(host)).otherwise(
            split(host, r"\.")
        )

    path = bind(
        regexp_extract("url", _URL_REGEX, 2),
        lambda raw: coalesce(try_url_decode(replace(raw, lit("+"), lit("%2B"))), raw),
    )
    segments = reverse(
        array_remove(
            split(aggregate(split(path, "/"), lit(""), resolve_segment), "/"), ""
        )
    )
    return compute_once(
        df, labels=bind(_extract_host(col("url")), split_host), segments=segments
    ).dropna(subset="labels")


def _extract_host(url: Column) -> Column:
    return nullif(btrim(lower(regexp_extract(url, _URL_REGEX, 1)), lit(".*")), lit(""))


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_timestamp_ntz(time: Column) -> Column:
    return time.cast("timestamp_ntz")
