"""Schema definitions for the input tables."""

BUSINESS_TABLES = {
    "companies": """
        company_id bigint, export_seq bigint, source_file string, company_name string, region_code string,
        company_rating string, fleet_size int, approved string""",
    "shuttles": """
        shuttle_id bigint, export_seq bigint, company_id bigint, market string, shuttle_type string, engines int,
        passenger_capacity int, crew int, inspected string, price string""",
    "reviews": """
        review_id bigint, revision int, shuttle_id bigint, reviewer_id bigint, market string,
        reviewed_at timestamp_ntz, landed_at timestamp_ntz, rating int,
        scores struct<comfort: int, service: int, punctuality: int>, fare_cents int, remark string""",
    "landed_files": """
        file_id bigint, site_id bigint, dataset_name string, file_path string, landed_at timestamp_ntz, body string""",
}

LOG_TABLES = {
    "job_runs": """
        run_id bigint, site_id bigint, env string, job_name string, launched_by string, parent_run_id bigint,
        scheduled_for timestamp_ntz, created_at timestamp_ntz, run_config string""",
    "run_events": """
        event_id bigint, run_id bigint, site_id bigint, event_type string, event_at timestamp_ntz,
        logged_at timestamp_ntz, step_name string, upstream_key string, attempt int, dataset_name string,
        downstream_key string, row_count bigint, failure struct<error_class: string, message: string>""",
}

CONFIGURATION_TABLES = {
    "catalog_entries": """
        dataset_name string, dataset_kind string, base_path string, filename_suffix string, group_name string""",
    "declared_keys": "key_no bigint, dataset_name string, partition_key string",
    "key_mappings": """
        upstream_dataset string, downstream_dataset string, upstream_key string, downstream_keys array<string>""",
    "flow_steps": "step_name string, flow_name string, tags array<string>, inputs array<string>, outputs array<string>",
}

SCHEMAS = BUSINESS_TABLES | LOG_TABLES | CONFIGURATION_TABLES
