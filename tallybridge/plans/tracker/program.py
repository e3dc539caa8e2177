"""Program configuration: each field's path in a project document and its default value."""

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json, when

from tallybridge.errors import ConfigurationError
from tallybridge.plans.tracker.rules import explode_program_rules


@dataclass(frozen=True)
class Field:
    """A rule's settings for populating a value. `spellings` is the option lookup, or None without options or aliases."""

    is_attribute: bool
    stage_uid: str
    rule_uid: str
    mandatory: bool
    path: str | None
    default_value: str | None
    spellings: dict | None


@dataclass(frozen=True)
class Program:
    """A program and its fields, ordered by stage and UID. An unknown program has no fields."""

    uid: str
    entity_type: str | None = None
    search_attribute: str | None = None
    fields: tuple[Field, ...] = ()

    @property
    def attributes(self) -> list[Field]:
        """The entity-level attribute fields."""
        return [field for field in self.fields if field.is_attribute]

    @property
    def stage_uids(self) -> list[str]:
        """The sorted UIDs of the stages with at least one field."""
        return sorted(
            {field.stage_uid for field in self.fields if not field.is_attribute}
        )

    @property
    def payload_fields(self) -> list[Field]:
        """The fields with a path, plus mandatory attributes without one, whose defaults are sent unnormalised."""
        return [
            field if field.path else replace(field, spellings=None)
            for field in self.fields
            if field.path or (field.is_attribute and field.mandatory)
        ]

    @property
    def search_path(self) -> str | None:
        """The path of the attribute that identifies an entity."""
        return next(
            (
                field.path
                for field in self.attributes
                if field.rule_uid == self.search_attribute
            ),
            None,
        )

    def require_fillable(self) -> None:
        """Raise if a mandatory attribute has no path or default, as the target system would reject every entity."""
        unconfigured_uids = [
            field.rule_uid
            for field in self.attributes
            if field.mandatory and not field.path and field.default_value is None
        ]
        if unconfigured_uids:
            raise ConfigurationError(
                f"mandatory attributes of {self.uid} have neither path nor default: {unconfigured_uids}"
            )


def load_program(programs: DataFrame, program_uid: str) -> Program:
    """Collect a program's configuration (one row of the program table) to the driver for building the query plan."""
    selected_program = programs.filter(col("program_uid") == program_uid)
    option_lookup_json = when(
        col("has_options") | col("has_aliases"), to_json("spellings")
    )
    rules = (
        explode_program_rules(selected_program, "entity_type", "search_attribute")
        .withColumn("spellings", option_lookup_json)
        .drop("accepted")
        .collect()
    )
    if not rules:
        return Program(program_uid)
    fields = (
        Field(
            is_attribute=rule.is_attribute,
            stage_uid=rule.stage_uid,
            rule_uid=rule.rule_uid,
            mandatory=rule.mandatory,
            path=rule.path,
            default_value=rule.default_value,
            spellings=rule.spellings and json.loads(rule.spellings),
        )
        for rule in rules
        if rule.rule_uid is not None and rule.stage_uid is not None
    )
    sorted_fields = sorted(fields, key=lambda field: (field.stage_uid, field.rule_uid))
    return Program(
        program_uid,
        rules[0].entity_type,
        rules[0].search_attribute,
        tuple(sorted_fields),
    )
