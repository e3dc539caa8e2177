"""Registry of the jobs exposed by the CLI, grouped by domain."""

from tallybridge.plans import json_faults
from tallybridge.plans.budget import (
    delivery,
    indicators,
    outturns,
    reports,
    resync,
    scans,
    value_store,
)
from tallybridge.plans.budget import retries as value_retries
from tallybridge.plans.feeds import cache, changes, year_cache
from tallybridge.plans.hierarchy import (
    change_requests,
    definitions,
    geometry,
    load,
    metadata,
    paced_delivery,
    provisioning,
    reporting,
    tree,
)
from tallybridge.plans.mappings import export, imports, upkeep
from tallybridge.plans.relay import (
    admin,
    dispatch,
    drain,
    enqueue,
    payloads,
    schedules,
    servers,
)
from tallybridge.plans.relay import delivery as relay_delivery
from tallybridge.plans.relay import retries as relay_retries
from tallybridge.plans.submissions import (
    accounts,
    delivery_log,
    estimates,
    failure_model,
    intake,
    log,
    purge,
    push,
    replies,
    retention,
    retries,
    value_sets,
)
from tallybridge.plans.tracker import documents, refresh, rules, sync, validation
from tallybridge.sending import forwarding
from tallybridge.sources import landing
from tallybridge.streaming import change_pull, deliveries, indicator_store, submissions

JOBS = (
    # File ingestion and payload delivery
    landing.land_files,
    landing.land_projects,
    forwarding.send_outbox,
    json_faults.json_faults,
    # Facility reports and their delivery
    delivery_log.create_log,
    intake.submission_intake,
    intake.submission_errors,
    value_sets.submission_value_sets,
    value_sets.submission_values_by_uid,
    push.submission_push,
    push.deliver_submissions,
    log.submission_log_state,
    log.search_log,
    log.submission_daily_status,
    purge.purge_log,
    purge.delete_submission,
    retention.log_retention,
    retention.list_dead_folders,
    retries.submission_retry_candidates,
    retries.submission_requeue_batches,
    retries.requeue_task,
    replies.push_acceptance,
    replies.import_totals,
    replies.import_conflicts,
    replies.import_response_errors,
    replies.submission_reconciliation,
    estimates.approx_reporting_units,
    estimates.approx_delivery_latency,
    failure_model.delivery_failure_model,
    accounts.search_accounts,
    # Budget lines and indicators
    outturns.outturn_sync,
    outturns.outturn_batch_payloads,
    resync.mapping_import_resync,
    resync.sync_feeds,
    resync.list_skipped_lines,
    resync.skipped_lines_current,
    value_store.data_value_merge,
    indicators.indicator_sync,
    delivery.indicator_send_params,
    delivery.value_push_delivery,
    value_retries.push_values,
    value_retries.list_dead_letters,
    value_retries.resend_dead_letters,
    scans.outturn_snapshot_scan,
    scans.indicator_snapshot_scan,
    scans.indicator_snapshot_values,
    scans.outcome_snapshot_scan,
    scans.budget_code_lists,
    scans.outturn_pattern_values,
    reports.outturn_dimension_totals,
    reports.budget_absorption,
    # Feeds
    cache.index_snapshots,
    year_cache.year_snapshot_cache,
    year_cache.load_year_cache,
    changes.page_changes,
    changes.replay_changes,
    # Mappings
    imports.mapping_import_csv,
    imports.mapping_import_sheet,
    imports.mapping_upsert,
    imports.delete_mappings,
    export.mapping_export,
    upkeep.search_mappings,
    upkeep.mapping_duplicate_keys,
    upkeep.unmapped_codes,
    upkeep.mapping_suggestions,
    # Projects and tracked entities
    sync.project_sync,
    refresh.refresh_projects,
    sync.project_entity_match,
    sync.project_tracker_payloads,
    sync.project_attribute_changes,
    documents.project_field_values,
    documents.project_indicator_targets,
    rules.program_rule_rows,
    validation.entity_validation,
    validation.entity_value_types,
    validation.entity_option_check,
    validation.entity_attribute_gaps,
    validation.option_normalisation,
    # Org units
    load.org_unit_load,
    metadata.hierarchy_sync,
    provisioning.provision_server,
    paced_delivery.deliver_hierarchy,
    change_requests.unit_change_requests,
    metadata.unit_payloads,
    tree.unit_parent_check,
    tree.unit_children_and_groups,
    tree.unit_ancestors,
    tree.district_units,
    geometry.unit_geometry_outlines,
    geometry.facility_covering_units,
    geometry.facility_inside_parent,
    definitions.unit_revision_diff,
    definitions.unit_patch_operations,
    definitions.unit_patch_apply,
    reporting.reporting_completeness,
    reporting.hierarchy_value_rollup,
    # Relay queue
    enqueue.request_enqueue,
    enqueue.request_blacklist_filter,
    enqueue.request_uid_backfill,
    dispatch.request_dispatch_check,
    drain.drain_queue,
    relay_delivery.send_relay_outbox,
    relay_delivery.relay_requests,
    relay_delivery.deliver_queue,
    relay_retries.list_failed_sends,
    relay_retries.reset_send_retries,
    dispatch.request_dependency_chains,
    dispatch.batch_first_error,
    dispatch.copy_retry_reset,
    admin.list_requests,
    admin.list_servers,
    admin.clear_requests,
    payloads.request_json_validity,
    payloads.payload_value_rows,
    payloads.aggregate_payload_errors,
    payloads.tracker_payload_errors,
    payloads.tracker_schema_conformance,
    payloads.tracker_import_conformance,
    payloads.tracker_response_objects,
    payloads.relay_import_totals,
    schedules.schedules_due,
    schedules.cron_schedules_due,
    schedules.cron_firings,
    schedules.async_job_poll,
    servers.server_registry_upsert,
    servers.server_allowed_traffic,
    # Streaming jobs
    submissions.run_intake,
    deliveries.run_status,
    deliveries.run_overdue_watch,
    indicator_store.run_indicator_sync,
    change_pull.pull_changes,
)
