"""JSON schema validation, built as column expressions that list a document's violations.

Validation is a single expression over the parsed document, so it takes one pass and no shuffle.
A violation is a `struct<path: array<string>, problem: string>`, where the path holds keys and
zero-based array indices and is empty for the document root.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    concat,
    flatten,
    lit,
    map_keys,
    map_values,
    size,
    transform,
    transform_values,
    when,
)

from tallybridge.functions import variants
from tallybridge.functions.expressions import bind, is_true
from tallybridge.functions.json_text import make_struct

Path = tuple[Column, ...]


class JsonShape:
    """Base class for the expected schema of a JSON value that is present."""

    def problem(self, value: Column) -> Column:
        """Return the error code for the value itself, ignoring nested values; null if it is valid."""
        raise NotImplementedError

    def findings(self, value: Column, path: Path) -> Column:
        """Return an array of violations for the value and its nested values. The array may contain nulls."""
        error = self.problem(value)
        return array(when(error.isNotNull(), _make_violation(path, error)))

    def faults(self, document: Column) -> Column:
        """Return an array of all violations in a parsed document."""
        return array_compact(self.findings(document, ()))


@dataclass(eq=False)
class StringShape(JsonShape):
    """A JSON string. Reports 'pattern' if it fails `check`."""

    check: Callable[[Column], Column] | None = None

    def problem(self, value: Column) -> Column:
        text = variants.get_string(value)
        type_error = when(text.isNull(), "type")
        return (
            type_error.when(~self.check(text), "pattern") if self.check else type_error
        )


@dataclass(eq=False)
class EnumShape(JsonShape):
    """One of the `allowed` strings. Reports 'enum' for other strings and the `mistyped` code for non-strings."""

    allowed: Sequence[str]
    mistyped: str = "type"

    def problem(self, value: Column) -> Column:
        text = variants.get_string(value)
        return when(text.isNull(), self.mistyped).when(
            ~text.isin(*self.allowed), "enum"
        )


@dataclass(eq=False)
class IntegerShape(JsonShape):
    """A whole number. Reports 'negative' for values below zero unless `signed` is set."""

    signed: bool = False

    def problem(self, value: Column) -> Column:
        number = variants.number(value)
        type_error = when(~is_true(number % 1 == 0), "type")
        return type_error if self.signed else type_error.when(number < 0, "negative")


class BooleanShape(JsonShape):
    """A JSON boolean."""

    def problem(self, value: Column) -> Column:
        return when(variants.get_boolean(value).isNull(), "type")


@dataclass(eq=False)
class ArrayShape(JsonShape):
    """An array whose elements share one shape. Reports 'empty' for an empty array unless `may_be_empty` is set."""

    element: JsonShape
    may_be_empty: bool = True

    def problem(self, value: Column) -> Column:
        return _container_error(variants.elements(value), self.may_be_empty)

    def findings(self, value: Column, path: Path) -> Column:
        def validate_element(element: Column, index: Column) -> Column:
            return self.element.findings(element, (*path, index.cast("string")))

        def validate_array(elements: Column) -> Column:
            return flatten(transform(elements, validate_element))

        return _container_violations(
            variants.elements(value), self.may_be_empty, path, validate_array
        )


@dataclass(eq=False)
class ObjectShape(JsonShape):
    """A JSON object. Reports 'missing' for absent required keys and, if `closed`, 'extra' for unknown keys."""

    required: Mapping[str, JsonShape] = field(default_factory=dict)
    optional: Mapping[str, JsonShape] = field(default_factory=dict)
    closed: bool = False
    may_be_empty: bool = True

    def problem(self, value: Column) -> Column:
        if self.may_be_empty:
            return when(~variants.is_object(value), "type")
        return _container_error(variants.members(value), self.may_be_empty)

    def findings(self, value: Column, path: Path) -> Column:
        keys_by_shape = defaultdict(list)
        for key, shape in {**self.required, **self.optional}.items():
            keys_by_shape[shape].append(key)

        def validate_member(key: Column, member: Column) -> Column:
            violations = (
                array(_make_violation((*path, key), lit("extra")))
                if self.closed
                else array()
            )
            for shape, keys in reversed(keys_by_shape.items()):
                violations = when(
                    key.isin(*keys), shape.findings(member, (*path, key))
                ).otherwise(violations)
            return violations

        def validate_object(members: Column) -> Column:
            member_violations = flatten(
                map_values(transform_values(members, validate_member))
            )
            if not self.required:
                return member_violations
            missing_keys = array_except(lit(list(self.required)), map_keys(members))
            return concat(
                transform(
                    missing_keys,
                    lambda key: _make_violation((*path, key), lit("missing")),
                ),
                member_violations,
            )

        return _container_violations(
            variants.members(value), self.may_be_empty, path, validate_object
        )


STRING = StringShape()
BOOLEAN = BooleanShape()
NON_NEGATIVE_INT = IntegerShape()


def fields_with_shape(shape: JsonShape, *keys: str) -> dict[str, JsonShape]:
    """Map each key to the same shape, for use as the fields of an `ObjectShape`."""
    return dict.fromkeys(keys, shape)


def format_path(path: Column, root: Column | str) -> Column:
    """Format a violation's path in dot notation, returning `root` for the empty path."""
    return when(size(path) == 0, root).otherwise(array_join(path, "."))


def _make_violation(path: Path, error: Column) -> Column:
    return make_struct(path=array(*path).cast("array<string>"), problem=error)


def _container_error(container: Column, may_be_empty: bool) -> Column:
    type_error = when(container.isNull(), "type")
    return (
        type_error if may_be_empty else type_error.when(size(container) == 0, "empty")
    )


def _container_violations(
    container: Column,
    may_be_empty: bool,
    path: Path,
    validate_children: Callable[[Column], Column],
) -> Column:
    def validate(bound_container: Column) -> Column:
        error = _container_error(bound_container, may_be_empty)
        return when(error.isNull(), validate_children(bound_container)).otherwise(
            array(_make_violation(path, error))
        )

    return bind(container, validate)
