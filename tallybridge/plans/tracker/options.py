"""Normalise free-text values to option codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    lower,
    transform,
    translate,
    when,
)

from tallybridge.functions.json_text import make_struct
from tallybridge.functions.text import fold_key

# Match strategies in order of precedence.
MATCH_STRATEGIES = ("alias", "code", "loose")

OPTION_LOOKUP_TYPE = f"struct<{', '.join(f'{strategy}: array<struct<key: string, code: string>>' for strategy in MATCH_STRATEGIES)}>"


def build_option_lookup(aliases: Column, options: Column) -> Column:
    """Build a rule's (lookup key, option code) pairs for each match strategy, preserving list order."""

    def build_lookup_entries(entries: Column, key_fn) -> Column:
        valid_entries = F.filter(entries, lambda entry: entry["code"].isNotNull())
        return transform(
            valid_entries,
            lambda entry: make_struct(key=key_fn(entry), code=entry["code"]),
        )

    return make_struct(
        alias=build_lookup_entries(aliases, lambda entry: lower(entry["alias"])),
        code=build_lookup_entries(options, lambda entry: lower(entry["code"])),
        loose=build_lookup_entries(
            options, lambda entry: _remove_separators(lower(entry["code"]))
        ),
    )


def normalise_option_value(value: Column, option_lookup: Column) -> Column:
    """Return the matching option code as defined in the rule, or the original value if there is no match."""
    return coalesce(*_lookup_codes(value, option_lookup).values(), value)


def get_match_strategy(value: Column, option_lookup: Column) -> Column:
    """Return the first strategy in `MATCH_STRATEGIES` that finds a code, or 'none'."""
    matches = (
        when(code.isNotNull(), strategy)
        for strategy, code in _lookup_codes(value, option_lookup).items()
    )
    return coalesce(*matches, lit("none"))


def _lookup_codes(value: Column, option_lookup: Column) -> dict[str, Column]:
    normalised_key = fold_key(value)
    keys = {
        "alias": normalised_key,
        "code": normalised_key,
        "loose": _remove_separators(normalised_key),
    }
    return {
        strategy: get(
            option_lookup[strategy]["code"],
            array_position(option_lookup[strategy]["key"], keys[strategy]).cast("int")
            - 1,
        )
        for strategy in MATCH_STRATEGIES
    }


def _remove_separators(text: Column) -> Column:
    return translate(text, " -", "")
