"""Declared schemas of all input tables. Timestamps are timezone-naive and represent UTC."""

RULE_TYPE = """struct<
    uid: string, name: string, value_type: string, mandatory: boolean,
    options: array<struct<id: string, code: string, name: string>>,
    aliases: array<struct<alias: string, code: string>>,
    path: string, default_value: string>"""

ENTRIES_TYPE = "array<struct<uid: string, value: string>>"

SCHEMAS = {
    # Raw report requests. Rows with the same id are duplicates.
    "submissions": "submission_id bigint, received_at timestamp_ntz, sender string, body string",
    # The append-only delivery log. Rows with the same id are duplicates.
    "submission_events": """
        event_id bigint, submission_id bigint, event_at timestamp_ntz, kind string, status string,
        task_id string, http_status int, response string, errors string""",
    # Raw budget lines, with one column per quarter and measure.
    "budget_outturns": """
        row_id bigint, pulled_at timestamp_ntz, government string, fiscal_year string,
        vote_code string, vote_name string, programme_code string, department_code string,
        project_code string, budget_output_code string, item_code string, item_description string,
        approved_budget double, revised_budget double,
        q1_release double, q1_expenditure double, q2_release double, q2_expenditure double,
        q3_release double, q3_expenditure double, q4_release double, q4_expenditure double""",
    # Raw indicator rows. All measures are stored as strings.
    "indicator_projections": """
        row_id bigint, pulled_at timestamp_ntz, fiscal_year string, vote_code string,
        programme_code string, department_code string, budget_output_code string,
        indicator_code string, indicator_name string, target_y1 string,
        q1_actual_target string, q1_reason string,
        q2_actual_target string, q2_cum_performance string, q2_reason string,
        q3_actual_target string, q3_cum_performance string, q3_reason string,
        q4_actual_target string, q4_cum_performance string, q4_reason string""",
    # Mappings from source codes to target system ids.
    "code_mappings": """
        mapping_id bigint, uid string, code string, what string, name string, description string,
        dataset string, dataelement string, category_option_combo string, category_option string,
        category_combo string, instance_name string, source_name string,
        source_orgunit string, dest_orgunit string,
        dimensions array<struct<
            source_field: string, category_option: string, category_option_combo: string,
            dimension_type: string>>,
        updated_at timestamp_ntz""",
    # Uploaded and fetched files, one row per file.
    "landed_files": """
        file_id bigint, landed_at timestamp_ntz, kind string, operation string, variables string,
        endpoint string, schema_tag string, content string""",
    # Nested project documents.
    "projects": """
        project_id bigint, name string, budget_code string, classification string,
        project_status string, start_date string, end_date string,
        program struct<code: string, name: string>,
        organization struct<code: string, name: string, parent: struct<code: string, name: string>>,
        outputs array<struct<name: string, description: string>>,
        activities array<struct<name: string, start_date: string, end_date: string>>,
        locations array<struct<name: string>>,
        outcomes array<struct<name: string, indicators: array<struct<
            name: string, baseline: string, targets: array<struct<target_year: string, target: string>>>>>>,
        investment_stats string""",
    # The target system's rules for tracked entities, with the source paths and defaults used to populate them.
    "tracker_programs": f"""
        program_uid string, name string, entity_type string, search_attribute string,
        attributes array<{RULE_TYPE}>,
        stages array<struct<stage_uid: string, name: string, elements: array<{RULE_TYPE}>>>""",
    # Existing entities in the target system.
    "tracked_entities": f"""
        entity_uid string, program_uid string, org_unit string, created_at timestamp_ntz,
        attributes {ENTRIES_TYPE},
        stage_events array<struct<event_uid: string, stage_uid: string, data_values: {ENTRIES_TYPE}>>""",
    # The facility hierarchy.
    "org_units": """
        unit_id bigint, uid string, code string, name string, short_name string, hierarchy_level int,
        parent_id bigint, path string, mfl_id string, mfl_parent string, address string,
        opening_date date, deleted boolean, geometry string,
        unit_groups array<struct<uid: string, name: string>>,
        revisions array<struct<revision: int, definition: string>>""",
    # The named levels of the hierarchy.
    "unit_levels": "level_id bigint, uid string, name string, code string, level int",
    # Custom attribute definitions.
    "unit_attributes": """
        attribute_id bigint, uid string, code string, name string, short_name string, value_type string,
        mandatory boolean, is_unique boolean, for_units boolean""",
    # Tracker payloads posted directly to the target system, with its import reports.
    "tracker_imports": "request_id bigint, sent_at timestamp_ntz, body string, response string",
    # The queue of requests relayed between servers.
    "relay_requests": """
        request_id bigint, uid string, created_at timestamp_ntz, source_server string,
        destination_server string, cc_servers array<string>, cc_status string, depends_on bigint,
        batch_id string, object_type string, content_type string, body string, status string,
        status_code string, retries int, errors string, response string, async_job_id string,
        async_tasks string, msisdn string, facility string, district string,
        report_year int, report_month string, report_week string, suspended boolean,
        schedule struct<
            sched_type: string, repeat_kind: string, repeat_seconds: int, cron_expression: string,
            next_run_at: timestamp_ntz, is_active: boolean>""",
    # The server registry.
    "relay_servers": """
        server_id bigint, uid string, name string, url string, http_method string, suspended boolean,
        start_hour int, end_hour int, allowed_sources array<string>""",
    # The change feed: each change's id, update time and type.
    "events": "event_id bigint, ts timestamp_ntz, event_type string",
    # The accounts that may post submissions. A higher id is newer.
    "accounts": "account_id bigint, uid string, username string, email string, active boolean, admin boolean",
}

# Schema and timestamp column of each delivery log table. Result events also record the number of values sent.
LOG_TABLES = {
    "submissions": (SCHEMAS["submissions"], "received_at"),
    "submission_events": (f"{SCHEMAS['submission_events']}, n_values int", "event_at"),
}

# Ingestion also stores each file's source path, and the record chunks of snapshots that are too large for one row.
LANDED_FILES_SCHEMA = f"{SCHEMAS['landed_files']}, origin string"
LANDED_RECORDS_SCHEMA = "origin string, landed_at timestamp_ntz, records_before bigint, records array<string>"

# A queued request may specify its own HTTP method and a path relative to its recipients' URLs.
RELAY_QUEUE_SCHEMA = f"{SCHEMAS['relay_requests']}, http_method string, url_path string"
