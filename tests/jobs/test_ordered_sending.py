"""Tests for payload content and delivery order when five senders forward a job's outbox to a fake target."""

from pathlib import Path

import pytest

from tallybridge.plans.budget import outturns, value_store
from tallybridge.plans.hierarchy import provisioning
from tallybridge.sending.courier import Dispatcher
from tallybridge.sending.forwarding import forward_payloads
from tallybridge.storage.folders import Folder
from tallybridge.storage.outboxes import read_payloads
from tests.support.compare import collect_sorted_rows
from tests.support.crashes import crashing
from tests.support.rows import (
    BUDGET_MAPPINGS,
    make_budget_line,
    make_landed_file,
    time_after_noon,
    unit,
)
from tests.support.scripted_target import RecordingTarget

UNITS = [
    unit(1, "/A", unit_groups=[{"uid": "G"}]),
    *(unit(n, f"/A/R{n}", parent_id=1) for n in range(2, 8)),
]
LANDED_UNITS_FILE = make_landed_file(
    "units",
    [{"id": "New", "path": "/A/R2/New", "level": 3, "openingDate": "2024-01-01"}],
)
DEFINITIONS = {
    "unit_levels": [{"uid": "L", "name": "Land", "level": 1}],
    "unit_attributes": [{"uid": "T"}],
}


@pytest.fixture
def target(tmp_path):
    return RecordingTarget(tmp_path / "received")


@pytest.fixture
def send(spark, out, target):
    output_folder = Folder(spark, out)
    return lambda outbox_name: forward_payloads(
        read_payloads(output_folder / outbox_name),
        Dispatcher(target, output_folder / "attempts", ["key"]),
    )


def test_each_step_waits_for_previous_step_to_succeed(spark, data, out, target, send):
    data_dir = data(org_units=UNITS, landed_files=[LANDED_UNITS_FILE], **DEFINITIONS)
    for _ in range(2):
        provisioning.provision_server(spark, data_dir, out, chunk_size=1)
    target.down_for = '"id":"R5"'
    assert collect_sorted_rows(send("provisioning_outbox"), "outcome") == [
        "delivered"
    ] * 9 + ["failed", "waiting"]
    target.down_for = "\0"
    send("provisioning_outbox")
    sent = [
        (name, record.get("level"))
        for payload in target.received()
        for name, [record] in payload.items()
    ]
    definitions = [
        (provisioning.LEVELS, 1),
        (provisioning.GROUPS, None),
        (provisioning.ATTRIBUTES, None),
    ]
    assert sent == definitions + [
        (provisioning.UNITS, level) for level in (1, *[2] * 7, 3)
    ]
    assert target.received()[-1][provisioning.UNITS][0]["parent"] == {"id": "R2"}


@pytest.mark.parametrize(("force", "uids"), [(False, []), (True, ["T"])])
def test_attributes_only_skips_target_with_facilities_unless_forced(
    spark, data, out, force, uids
):
    data_dir = data(org_units=UNITS, landed_files=[LANDED_UNITS_FILE], **DEFINITIONS)
    options = {
        "attributes_only": True,
        "target_dir": data_dir,
        "facility_level": 2,
        "force": force,
    }
    assert (
        collect_sorted_rows(
            provisioning.provision_server(spark, data_dir, out, **options), "uid"
        )
        == uids
    )
    assert not Path(out, "org_units").exists()


def test_last_value_sent_for_cell_matches_merge_result(spark, data, out, target, send):
    pulls = [
        make_budget_line(
            q1_release=float(n), pulled_at=time_after_noon(hours=5 * n % 13)
        )
        for n in range(1, 13)
    ]
    data_dir = data(budget_outturns=pulls, code_mappings=BUDGET_MAPPINGS)
    outturns.outturn_sync(spark, data_dir, out)
    send("outbox")
    sent_values = [payload["dataValues"][0]["value"] for payload in target.received()]
    assert sent_values == [
        str(n) for n in sorted(range(1, 13), key=lambda n: 5 * n % 13)
    ]

    late_line = make_budget_line(q1_release=99.0, pulled_at=time_after_noon(hours=10.5))
    data_dir = data(budget_outturns=[*pulls, late_line], code_mappings=BUDGET_MAPPINGS)
    outturns.outturn_sync(spark, data_dir, out)
    for _ in range(2):
        send("outbox")
    assert [
        payload["dataValues"][0]["value"] for payload in target.received()[12:]
    ] == ["99", *sent_values[-2:]]
    assert (
        collect_sorted_rows(value_store.data_value_merge(spark, data_dir), "value")
        == sent_values[-1:]
    )


def test_only_live_bulk_outbox_version_is_sent(spark, data, out, target, send):
    data_dir = data(
        budget_outturns=[make_budget_line(q1_release=1.0)],
        code_mappings=BUDGET_MAPPINGS,
    )
    with crashing(Folder, "touch", on_call=2):
        outturns.outturn_batch_payloads(spark, data_dir, out)
    assert send("bulk_outbox").isEmpty()
    for _ in range(2):
        outturns.outturn_batch_payloads(spark, data_dir, out)
        assert collect_sorted_rows(send("bulk_outbox"), "outcome") == ["delivered"]
    assert len(target.received()) == 1
