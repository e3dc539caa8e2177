"""Server registry lookups, upserts and traffic reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import is_true, size_or_zero
from tallybridge.functions.json_text import make_struct
from tallybridge.functions.text import or_empty, join_sorted_distinct
from tallybridge.operators.expand import compute_once
from tallybridge.operators.keyed import first_per_key, last_per_key, join_lookup
from tallybridge.operators.numbering import assign_ids, assign_uids
from tallybridge.sources.json_files import explode_parsed_records, parse_array_files
from tallybridge.sources.tables import (
    RECORD_POSITION_COLUMNS,
    read_landed_files,
    read_table,
)
from tallybridge.storage.folders import checkpoint, resolve_output_folder
from tallybridge.storage.tables import Table

# Columns populated by every server definition.
SETTING_COLUMNS = ("url", "http_method", "start_hour", "end_hour", "suspended")


def build_server_lookup(servers: DataFrame, join_key: str, **columns: str) -> DataFrame:
    """Build a lookup deduplicated by server name, aliased as `join_key`. `columns` maps aliases to source columns."""
    deduplicated = first_per_key(servers, ["name"], ["server_id"])
    return deduplicated.select(
        col("name").alias(join_key),
        *(col(column).alias(name) for name, column in columns.items()),
    )


def parse_server_definitions(files: DataFrame) -> DataFrame:
    """Parse server definitions, dropping unnamed ones. Missing or wrongly typed settings default to '', 0 or false."""
    record = col("record")
    settings = make_struct(
        url=or_empty(variants.get_string(record, "URL")),
        http_method=or_empty(variants.get_string(record, "HTTPMethod")),
        start_hour=coalesce(
            variants.get_integer(record, "startSubmissionPeriod").try_cast("int"),
            lit(0),
        ),
        end_hour=coalesce(
            variants.get_integer(record, "endSubmissionPeriod").try_cast("int"), lit(0)
        ),
        suspended=is_true(variants.get_boolean(record, "suspended")),
    )
    sources = transform(
        variants.elements(record, "allowedSources"),
        lambda source: variants.get_string(source),
    )
    records = compute_once(
        explode_parsed_records(parse_array_files(files)),
        name=variants.get_string(record, "name"),
    )
    definitions = records.select(
        *RECORD_POSITION_COLUMNS,
        "name",
        settings.alias("settings"),
        sources.alias("sources"),
    )
    return definitions.filter(col("name") != "")


def upsert_definitions(definitions: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge definitions into the registry, adding `action` and `n_updates`. New servers have no ids yet.

    Settings come from the latest definition for each name. The allow-list is set on insert and never updated.
    """
    first_sources = min_by("sources", struct(*RECORD_POSITION_COLUMNS))
    latest = last_per_key(
        definitions,
        ["name"],
        RECORD_POSITION_COLUMNS,
        n_definitions=count("*"),
        first_sources=first_sources,
    )
    is_new = col("server_id").isNull()
    has_definition = col("n_definitions").isNotNull()
    return (
        existing.join(latest, "name", "full")
        .withColumns(
            {name: coalesce(f"settings.{name}", name) for name in SETTING_COLUMNS}
        )
        .withColumn(
            "allowed_sources",
            when(is_new, col("first_sources")).otherwise(col("allowed_sources")),
        )
        .select(
            *existing.columns,
            when(is_new, "created")
            .when(has_definition, "updated")
            .otherwise("kept")
            .alias("action"),
            (coalesce("n_definitions", lit(0)) - is_new.cast("long")).alias(
                "n_updates"
            ),
        )
    )


def server_registry_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert server definition files into the `relay_servers` table, matching on name.

    The table is seeded from the data folder. Returns all servers and writes the totals to `server_totals`.
    """
    output = resolve_output_folder(spark, output_dir)
    table = Table(output / "relay_servers")
    existing = table.read(read_table(spark, data_dir, "relay_servers"))
    merged = checkpoint(
        upsert_definitions(
            parse_server_definitions(read_landed_files(spark, data_dir, "servers")),
            existing,
        )
    )

    is_new = col("action") == "created"
    with_ids = assign_ids(
        merged.filter(is_new).drop("server_id", "uid"), ["name"], existing, "server_id"
    )
    new_servers = assign_uids(with_ids, "server_id", existing.select("uid"))
    table.replace(
        merged.filter(~is_new).unionByName(new_servers).select(existing.columns)
    )
    totals = count_if(is_new).alias("n_created"), coalesce(
        F.sum("n_updates"), lit(0)
    ).alias("n_updated")
    Table(output / "server_totals").replace(merged.agg(*totals))
    return merged.select(
        "name",
        "action",
        col("server_id").alias("old_server_id"),
        *SETTING_COLUMNS,
        size_or_zero(col("allowed_sources")).alias("n_allowed"),
        "n_updates",
    )


def server_allowed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the registered sources on each server's allow-list, and count requests from allowed and other sources."""
    servers = read_table(spark, data_dir, "relay_servers")
    allow_list_entries = servers.select(
        "server_id", explode("allowed_sources").alias("name")
    )
    allow_lists = (
        join_lookup(allow_list_entries, servers.select("name"), "name", "left_semi")
        .groupBy("server_id")
        .agg(collect_set("name").alias("allowed"))
    )
    route_counts = (
        read_table(spark, data_dir, "relay_requests")
        .groupBy(col("destination_server").alias("name"), "source_server")
        .count()
    )
    enriched_servers = servers.join(allow_lists, "server_id", "left")
    n_allowed = F.sum(
        when(array_contains("allowed", col("source_server")), col("count"))
    )
    traffic = (
        join_lookup(route_counts, enriched_servers, "name", "inner")
        .groupBy("server_id")
        .agg(F.sum("count").alias("n_requests"), n_allowed.alias("n_allowed"))
    )
    return (
        enriched_servers.join(traffic, "server_id", "left")
        .fillna({"n_requests": 0, "n_allowed": 0})
        .select(
            "server_id",
            "name",
            join_sorted_distinct(col("allowed")).alias("allowed_names"),
            "n_requests",
            "n_allowed",
        )
        .withColumn("n_refused", col("n_requests") - col("n_allowed"))
    )
