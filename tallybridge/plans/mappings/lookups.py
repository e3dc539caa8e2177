"""Per-feed lookups built from the mapping table, with one row per source code."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallybridge.errors import ConflictingCodesError, ConfigurationError
from tallybridge.functions.expressions import equality_filter
from tallybridge.functions.text import fold_key, or_empty
from tallybridge.operators.keyed import first_per_key, last_per_key

# Whether senders key their values by source code or by the target's element id.
Scheme = Literal["code", "uid"]

_KEY_COLUMNS = {"code": "code", "uid": "dataelement"}


def build_unit_lookup(mappings: DataFrame, instance: str) -> DataFrame:
    """Map `vote_code` to `org_unit` using the oldest mapping per code. A missing destination becomes ''."""
    units = mappings.filter(equality_filter(what="ou", instance_name=instance)).select(
        "mapping_id",
        col("source_orgunit").alias("vote_code"),
        or_empty(col("dest_orgunit")).alias("org_unit"),
    )
    return first_per_key(units, ["vote_code"], ["mapping_id"]).drop("mapping_id")


def filter_item_mappings(mappings: DataFrame, instance: str) -> DataFrame:
    """Return all data element mappings for a target instance."""
    return mappings.filter(equality_filter(what="de", instance_name=instance))


def build_item_lookup(
    mappings: DataFrame, instance: str, *extra_columns: str
) -> DataFrame:
    """Map `item_code` to `data_element` and `extra_columns` using the oldest mapping per code."""
    items = filter_item_mappings(mappings, instance).select(
        "mapping_id",
        col("code").alias("item_code"),
        col("dataelement").alias("data_element"),
        *extra_columns,
    )
    return first_per_key(items, ["item_code"], ["mapping_id"]).drop("mapping_id")


def build_indicator_lookup(mappings: DataFrame, source: str) -> DataFrame:
    """Map `code_key` (the trimmed, lowercased code) to `data_element`. Keys are unique if `require_no_clash` passes."""
    return mappings.filter(equality_filter(what="de", source_name=source)).select(
        fold_key(col("code")).alias("code_key"),
        col("dataelement").alias("data_element"),
    )


def build_value_key_lookup(
    mappings: DataFrame,
    scheme: Scheme = "code",
    source: str = "default",
    instance: str = "default",
) -> DataFrame:
    """Map `code` (a submitted value's key) to `data_element`, `category_option_combo` and `mapping_id`.

    Uses the latest mapping per code, regardless of its type (`what`).
    """
    if scheme not in _KEY_COLUMNS:
        raise ConfigurationError(
            f"the mapping scheme must be 'code' or 'uid', not {scheme!r}"
        )
    keyed = mappings.filter(
        equality_filter(source_name=source, instance_name=instance)
    ).select(
        col(_KEY_COLUMNS[scheme]).alias("code"),
        "mapping_id",
        col("dataelement").alias("data_element"),
        "category_option_combo",
    )
    return last_per_key(keyed, ["code"], ["mapping_id"])


def find_conflicting_codes(mappings: DataFrame) -> DataFrame:
    """Find duplicate data element codes within each source, ignoring case and surrounding whitespace."""
    return (
        mappings.filter(col("what") == "de")
        .groupBy("source_name", fold_key(col("code")).alias("code_key"))
        .agg(
            count("*").alias("n_mappings"),
            count_distinct("dataelement").alias("n_elements"),
            F.min("mapping_id").alias("first_mapping_id"),
            F.max("mapping_id").alias("last_mapping_id"),
        )
        .filter(col("n_mappings") > 1)
    )


def require_no_clash(mappings: DataFrame, source: str) -> None:
    """Raise if the source has conflicting data element codes, since values could map to the wrong element."""
    conflicting_code = (
        find_conflicting_codes(mappings)
        .filter(col("source_name") == source)
        .agg(F.min("code_key"))
        .first()[0]
    )
    if conflicting_code is not None:
        raise ConflictingCodesError(
            f"source {source!r} has several element mappings for the code {conflicting_code!r}"
        )
