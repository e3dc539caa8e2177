"""List requests from an admin UI, with field selection, filters and sort order given as short strings."""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit
from pyspark.sql.types import AtomicType, DataType

from tallybridge.functions.expressions import all_of
from tallybridge.operators.keyed import join_lookup
from tallybridge.operators.paging import Page, paginate

_COMPARISONS = {
    "EQ": operator.eq,
    "GT": operator.gt,
    "GE": operator.ge,
    "LT": operator.lt,
    "LE": operator.le,
}
_COMMA_OUTSIDE_BRACKETS = re.compile(r",(?![^\[]*\])")
_RELATED_FIELDS = re.compile(r"(\w+)\[(.*)\]")


@dataclass(frozen=True)
class Relation:
    """A lookup table with one row per `key`, referenced by the listed table's foreign key `via`.

    A `required` relation is an inner join: unmatched rows are neither listed nor counted.
    """

    table: DataFrame
    key: str
    via: str
    required: bool = False


@dataclass(frozen=True)
class ListRequest:
    """The fields, filters, sort order and page to return. Unknown fields and malformed items are ignored.

    `fields` has the form 'a,b,relation[x,y]'; if it names no known field, all columns are returned.
    A filter has the form 'field:OP:value' with EQ, GT, GE, LT or LE; any other operator defaults to EQ.
    An order item is 'field:asc' or 'field:desc'. Operators and directions are case-insensitive.
    """

    fields: str = ""
    filters: Sequence[str] = ()
    order: Sequence[str] = ()
    page: Page = field(default_factory=lambda: Page(size=50))


def list_rows(
    df: DataFrame,
    key_col: str,
    request: ListRequest,
    relations: Mapping[str, Relation] | None = None,
) -> DataFrame:
    """Apply a list request to a DataFrame, using the unique column `key_col` as the sort tiebreaker.

    The result has the selected fields, related ones as `relation_field`, and the columns added by `paginate`.
    Related fields are joined to the page only, not to the whole table.
    """
    relations = relations or {}
    column_types = {
        column.name: column.dataType
        for column in df.schema
        if isinstance(column.dataType, AtomicType)
    }
    base_fields, related_fields = _parse_fields(request.fields, df.columns, relations)

    filtered = df.filter(all_of(_parse_filters(request.filters, column_types)))
    for relation in relations.values():
        if relation.required:
            related_keys = relation.table.select(col(relation.key).alias(relation.via))
            filtered = join_lookup(filtered, related_keys, relation.via, "left_semi")

    page = paginate(
        filtered,
        [*_parse_sort_order(request.order, column_types), key_col],
        request.page,
    )
    for name, fields in related_fields.items():
        relation = relations[name]
        columns = (col(column).alias(f"{name}_{column}") for column in fields)
        page = join_lookup(
            page,
            relation.table.select(col(relation.key).alias(relation.via), *columns),
            relation.via,
        )
    return page.select(
        *base_fields, *(name for name in page.columns if name not in df.columns)
    )


def _parse_fields(
    field_spec: str, columns: Sequence[str], relations: Mapping[str, Relation]
) -> tuple[Sequence[str], dict[str, list[str]]]:
    items = _COMMA_OUTSIDE_BRACKETS.split(field_spec)
    relation_matches = filter(
        None, (_RELATED_FIELDS.fullmatch(item.strip()) for item in items)
    )
    related_fields = {
        name: _filter_known_columns(fields.split(","), relations[name].table.columns)
        for name, fields in (match.groups() for match in relation_matches)
        if name in relations
    }
    return _filter_known_columns(items, columns) or columns, related_fields


def _filter_known_columns(names: Sequence[str], columns: Sequence[str]) -> list[str]:
    return [name for name in dict.fromkeys(map(str.strip, names)) if name in columns]


def _parse_filters(
    filters: Sequence[str], column_types: Mapping[str, DataType]
) -> list[Column]:
    well_formed = (
        parts for parts in (item.split(":", 2) for item in filters) if len(parts) == 3
    )
    return [
        _COMPARISONS.get(comparison.upper(), operator.eq)(
            col(name), lit(value).try_cast(column_types[name])
        )
        for name, comparison, value in well_formed
        if name in column_types
    ]


def _parse_sort_order(
    order_by: Sequence[str], column_types: Mapping[str, DataType]
) -> list[Column]:
    sort_fns = {"asc": asc_nulls_last, "desc": desc_nulls_first}
    items = (item.partition(":") for item in order_by)
    return [
        sort_fns[direction.lower()](name)
        for name, _, direction in items
        if name in column_types and direction.lower() in sort_fns
    ]
