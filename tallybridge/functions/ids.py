"""Deterministic identifiers derived from natural keys, so they are stable across task retries and reruns."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    concat,
    concat_ws,
    lit,
    md5,
    pmod,
    regexp_replace,
    substring,
    translate,
    unhex,
    xxhash64,
)

from tallybridge.functions.text import matches

UID_LENGTH = 11
STORED_UID_PATTERN = "[A-Za-z0-9]{11}"
NEW_UID_PATTERN = "[A-Za-z][A-Za-z0-9]{10}"


def is_uid(text: Column) -> Column:
    """Check whether the text is exactly eleven ASCII letters or digits."""
    return matches(text, STORED_UID_PATTERN)


def hashed_uid(*keys: Column) -> Column:
    """Hash the keys into a UID of one letter and ten alphanumeric characters. `assign_uids` resolves collisions."""
    letters = string.ascii_letters
    first_char = substring(lit(letters), pmod(F.hash(*keys), len(letters)) + 1, 1)
    suffix = translate(
        substring(base64(unhex(_digest(keys))), 1, UID_LENGTH - 1), "+/", "Aa"
    )
    return concat(first_char, suffix)


def task_id(*keys: Column) -> Column:
    """Return the 128-bit hash of the keys, formatted like a UUID."""
    return regexp_replace(_digest(keys), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")


def synthetic_event_id(*keys: Column) -> Column:
    """Return a negative id for a synthetic event, so it cannot collide with the delivery log's positive ids."""
    return xxhash64(*keys).bitwiseOR(-(2**63))


def _digest(keys: tuple[Column, ...]) -> Column:
    return md5(concat_ws("\x1f", *keys))
