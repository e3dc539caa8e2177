"""Schemas for the target's import formats: keys, types and allowed values."""

from functools import partial

from tallybridge.functions.dates import is_real_date
from tallybridge.functions.shapes import (
    NON_NEGATIVE_INT,
    BOOLEAN,
    STRING,
    EnumShape,
    ArrayShape,
    ObjectShape,
    StringShape,
    IntegerShape,
    fields_with_shape,
)
from tallybridge.functions.text import matches
from tallybridge.plans.submissions.replies import (
    CONFLICTS_SCHEMA,
    IMPORT_COUNTS,
    SEVERITIES,
)

_DATE = StringShape(is_real_date)
_PERIOD = StringShape(partial(matches, pattern=r"\d{6,8}"))

DATA_VALUE_SET_SCHEMA = ObjectShape(
    required={
        "dataValues": ArrayShape(
            ObjectShape(
                required={
                    **fields_with_shape(STRING, "dataElement", "orgUnit", "value"),
                    "period": _PERIOD,
                },
                optional=fields_with_shape(
                    STRING,
                    "categoryOptionCombo",
                    "attributeOptionCombo",
                    "comment",
                    "storedBy",
                ),
            ),
            may_be_empty=False,
        )
    },
    optional={
        **fields_with_shape(STRING, "dataSet", "orgUnit", "attributeOptionCombo"),
        "completeDate": _DATE,
        "period": _PERIOD,
    },
    closed=True,
)

IMPORT_OPTIONS = {
    "importStrategy": ("CREATE", "UPDATE", "CREATE_AND_UPDATE", "DELETE"),
    "atomicMode": ("ALL", "OBJECT"),
    "flushMode": ("AUTO", "OBJECT"),
    "validationMode": ("FULL", "SKIP"),
}
ENROLLMENT_STATUSES = ("ACTIVE", "COMPLETED", "CANCELLED")
EVENT_STATUSES = ("ACTIVE", "COMPLETED", "SCHEDULE", "VISITED", "OVERDUE", "SKIPPED")
TRACKER_DOMAINS = ("trackedEntities", "enrollments", "events", "relationships")

_ENTITY_REQUIRED_FIELDS = fields_with_shape(
    STRING, "trackedEntity", "orgUnit", "trackedEntityType"
)
_ENROLLMENT_REQUIRED_FIELDS = fields_with_shape(
    STRING, "enrollment", "trackedEntity", "orgUnit", "program", "enrollmentDate"
)
_EVENT_REQUIRED_FIELDS = fields_with_shape(
    STRING, "event", "program", "programStage", "orgUnit", "eventDate"
)

_one_of = partial(EnumShape, mistyped="enum")
_MINIMAL_EVENTS_SCHEMA = ArrayShape(
    ObjectShape(_EVENT_REQUIRED_FIELDS, {"status": _one_of(EVENT_STATUSES)})
)

# Minimum requirements for a tracker import: required keys and allowed values.
MINIMAL_TRACKER_SCHEMA = ObjectShape(
    optional={
        **{option: _one_of(values) for option, values in IMPORT_OPTIONS.items()},
        "trackedEntities": ArrayShape(ObjectShape(_ENTITY_REQUIRED_FIELDS)),
        "enrollments": ArrayShape(
            ObjectShape(
                _ENROLLMENT_REQUIRED_FIELDS,
                {
                    "status": _one_of(ENROLLMENT_STATUSES),
                    "events": _MINIMAL_EVENTS_SCHEMA,
                },
            )
        ),
        "events": _MINIMAL_EVENTS_SCHEMA,
    }
)

_ENTITY_SCHEMA = ObjectShape(
    required=_ENTITY_REQUIRED_FIELDS,
    optional={
        **fields_with_shape(BOOLEAN, "inactive", "deleted"),
        "attributes": ArrayShape(
            ObjectShape(fields_with_shape(STRING, "attribute", "value"))
        ),
    },
)
_EVENT_SCHEMA = ObjectShape(
    required={**_EVENT_REQUIRED_FIELDS, "eventDate": _DATE},
    optional={
        **fields_with_shape(STRING, "trackedEntity", "enrollment"),
        "status": EnumShape(EVENT_STATUSES),
        "dueDate": _DATE,
        "deleted": BOOLEAN,
        "dataValues": ArrayShape(
            ObjectShape(fields_with_shape(STRING, "dataElement", "value"))
        ),
        "notes": ArrayShape(
            ObjectShape(optional=fields_with_shape(STRING, "note", "storedBy"))
        ),
    },
)
_ENROLLMENT_SCHEMA = ObjectShape(
    required={**_ENROLLMENT_REQUIRED_FIELDS, "enrollmentDate": _DATE},
    optional={
        "incidentDate": _DATE,
        "status": EnumShape(ENROLLMENT_STATUSES),
        "deleted": BOOLEAN,
        "events": ArrayShape(_EVENT_SCHEMA),
    },
)
_RELATED_OBJECT_SCHEMA = ObjectShape(
    optional=fields_with_shape(STRING, "trackedEntity", "enrollment", "event"),
    may_be_empty=False,
)
_RELATIONSHIP_SCHEMA = ObjectShape(
    required={
        "relationshipType": STRING,
        **fields_with_shape(_RELATED_OBJECT_SCHEMA, "from", "to"),
    },
    optional={"relationship": STRING, "deleted": BOOLEAN},
)

TRACKER_IMPORT_SCHEMA = ObjectShape(
    optional={
        **{option: EnumShape(values) for option, values in IMPORT_OPTIONS.items()},
        **fields_with_shape(BOOLEAN, "dryRun", "skipTextValidation"),
        "trackedEntities": ArrayShape(_ENTITY_SCHEMA),
        "enrollments": ArrayShape(_ENROLLMENT_SCHEMA),
        "events": ArrayShape(_EVENT_SCHEMA),
        "relationships": ArrayShape(_RELATIONSHIP_SCHEMA),
    },
    closed=True,
)

_SEVERITY = EnumShape(SEVERITIES)
_DOMAIN_SUMMARY_SCHEMA = ObjectShape(
    optional={
        "status": _SEVERITY,
        **fields_with_shape(IntegerShape(signed=True), *IMPORT_COUNTS),
        "importSummaries": ArrayShape(
            ObjectShape(
                {"status": _SEVERITY, "reference": STRING},
                {"conflicts": CONFLICTS_SCHEMA},
            )
        ),
    }
)

TRACKER_REPORT_SCHEMA = ObjectShape(
    required={
        "status": EnumShape(("OK", "WARNING", "ERROR")),
        "responseType": EnumShape(("ImportReport",)),
        "stats": ObjectShape(
            fields_with_shape(
                NON_NEGATIVE_INT, "created", "updated", "deleted", "ignored"
            )
        ),
    },
    optional={
        "message": STRING,
        "trackerImportSummaries": ObjectShape(
            optional=fields_with_shape(_DOMAIN_SUMMARY_SCHEMA, *TRACKER_DOMAINS)
        ),
        "conflicts": CONFLICTS_SCHEMA,
        "imported": BOOLEAN,
    },
)
