"""Compare every exact report with its reference SQL query on sample, edge-case and empty tables."""

import pytest

from keyloom.jobs import (
    audits,
    audits_sql,
    company_files,
    company_files_sql,
    correlations,
    correlations_sql,
    flat_folders,
    flat_folders_sql,
    flight_files,
    flight_files_sql,
    maintenance,
    maintenance_sql,
    markets,
    markets_sql,
    preparation,
    preparation_sql,
    pricing,
    pricing_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    releases,
    releases_sql,
    routing,
    routing_sql,
    run_reports,
    run_reports_sql,
    step_shapes,
    step_shapes_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.helpers import assert_same_rows, connect

REFERENCE_QUERIES = {
    preparation.preprocess_companies: preparation_sql.CLEAN_COMPANIES,
    preparation.preprocess_shuttles: preparation_sql.CLEAN_SHUTTLES,
    preparation.data_processing_job: preparation_sql.MODEL_INPUT,
    preparation.parallel_preprocessing_job: preparation_sql.ROW_COUNT_RECONCILIATION,
    pricing.train_test_split: pricing_sql.SPLIT_ASSIGNMENTS,
    pricing.regressor_per_partition: pricing_sql.MARKET_REGRESSIONS,
    company_files.partitioned_companies_job: company_files_sql.COLLECTED_COMPANIES,
    company_files.regional_companies_job: company_files_sql.REGION_SUMMARIES,
    step_shapes.file_backed_branch_job: step_shapes_sql.SHUTTLE_COPY_METRICS,
    step_shapes.transient_branch_job: step_shapes_sql.TAGGED_LAUNCH_METRICS,
    step_shapes.two_input_sum_job: step_shapes_sql.PEOPLE_PER_SHUTTLE,
    step_shapes.even_odd_split_job: step_shapes_sql.PARITY_COUNTS,
    step_shapes.copy_double_job: step_shapes_sql.DERIVED_AMOUNTS,
    step_shapes.message_sink_job: step_shapes_sql.MESSAGE_DELIVERIES,
    step_shapes.gated_passthrough_job: step_shapes_sql.PUBLISHED_COMPANIES,
    step_shapes.parameterised_step: step_shapes_sql.GOOD_REVIEWS_PER_LAUNCH,
    publishing.identity_partitioned_job: publishing_sql.FLEET_BY_MARKET,
    publishing.static_mapped_job: publishing_sql.REVIEWS_BY_CODE,
    publishing.scatter_by_month: publishing_sql.MONTH_CONTENTS,
    publishing.overwrite_control: publishing_sql.MONTHS_AFTER_TWO_SAVES,
    publishing.csv_round_trip: publishing_sql.FLAT_REVIEWS,
    publishing.declared_key_scan: publishing_sql.DECLARED_MARKET_ROWS,
    maintenance.single_partition_job: maintenance_sql.SINGLE_KEY_LAUNCHES,
    maintenance.backfill_range_job: maintenance_sql.DAYS_BEFORE_AFTER_BACKFILL,
    maintenance.resume_after_failure_job: maintenance_sql.MARKETS_AFTER_RESUMING,
    maintenance.scheduled_refresh_job: maintenance_sql.REFRESHED_DAY_SUMMARIES,
    maintenance.partition_upsert: maintenance_sql.CURRENT_REVIEWS_BY_MONTH,
    maintenance.rebuild_downstream_partition: maintenance_sql.FEBRUARY_SHUTTLE_TOTALS,
    flat_folders.flat_folder_publish_job: flat_folders_sql.PUBLISHED_REVIEWS,
    flat_folders.flat_folder_scan: flat_folders_sql.FLIGHTS_IN_FOLDERS,
    flight_files.partition_file_resolution: flight_files_sql.RESOLVED_FILES,
    flight_files.flat_file_scan: flight_files_sql.FLIGHT_RECORDS,
    flight_files.path_to_key: flight_files_sql.PATH_PARTITION_KEYS,
    flight_files.dataset_exists: flight_files_sql.AVAILABLE_KEYS,
    flight_files.missing_key_ranges: flight_files_sql.MISSING_RANGES,
    flight_files.unread_files: flight_files_sql.SKIPPED_FILES,
    flight_files.file_schema_check: flight_files_sql.HEADER_CHECKS,
    flight_files.guarded_partition_write: flight_files_sql.VALIDATED_WRITES,
    flight_files.landed_files_rollup: flight_files_sql.WEEKLY_FLIGHTS,
    routing.route_first_target: routing_sql.FIRST_DESKS,
    routing.route_all_targets: routing_sql.REVIEWS_AT_ALL_DESKS,
    routing.route_many_to_one_merge: routing_sql.MERGED_ZONES,
    routing.route_chain: routing_sql.LEVEL_SUMMARIES,
    routing.route_per_output: routing_sql.WEEK_AND_MONTH_CONTENTS,
    audits.undeclared_keys: audits_sql.UNDECLARED_KEYS,
    audits.unmapped_keys: audits_sql.UNMAPPED_MARKETS,
    audits.key_collision_audit: audits_sql.SAFE_KEY_COLLISIONS,
    audits.fanout_key_pairs: audits_sql.FANOUT_KEY_PAIRS,
    audits.mixed_output_check: audits_sql.STEP_SHAPES,
    markets.per_partition_ranking: markets_sql.BEST_EARNING_SHUTTLES,
    markets.per_partition_function: markets_sql.SCORED_FARES,
    markets.keyless_step_job: markets_sql.REVIEW_CALENDARS,
    markets.gather_shuttle_totals: markets_sql.SHUTTLE_TOTALS,
    markets.whole_side_input: markets_sql.SEATS_BY_MARKET_AND_TYPE,
    markets.key_aligned_inputs: markets_sql.FLEET_MATCHED_WITH_REVIEWS,
    quality.load_checks: quality_sql.RULE_VIOLATIONS,
    quality.quarantine_rows: quality_sql.QUARANTINED_REVISIONS,
    quality.checked_publish: quality_sql.PUBLISH_CHECK_RESULTS,
    quality.partition_profile: quality_sql.COLUMN_PROFILES,
    run_reports.latest_materialization: run_reports_sql.LATEST_VERSIONS,
    run_reports.unbuilt_key_ranges: run_reports_sql.UNMATERIALIZED_RANGES,
    run_reports.shared_partition_writes: run_reports_sql.SHARED_WRITES,
    run_reports.asset_group_activity: run_reports_sql.GROUP_ACTIVITY,
    run_reports.failing_partitions: run_reports_sql.FAILING_TASKS,
    run_reports.step_failure_report: run_reports_sql.STEP_FAILURES,
    run_reports.run_outcomes: run_reports_sql.RUN_OUTCOMES,
    run_reports.missed_schedule_days: run_reports_sql.MISSED_DAYS,
    run_reports.rerun_chains: run_reports_sql.RERUN_FAMILIES,
    run_reports.run_parameter_resolution: run_reports_sql.EFFECTIVE_PARAMETERS,
    run_reports.parameter_changes: run_reports_sql.PARAMETER_CHANGES,
    run_reports.premature_steps: run_reports_sql.PREMATURE_STARTS,
    run_reports.gate_status: run_reports_sql.GATE_STATES,
    run_reports.asset_lineage: run_reports_sql.DATASET_LINEAGE,
    run_reports.stale_partitions: run_reports_sql.STALE_PARTITIONS,
    run_reports.late_data_impact: run_reports_sql.LATE_DATA_IMPACT,
    streams.incremental_partitioned_ingest: streams_sql.INGESTED_MARKETS,
    streams.stream_shuttle_upsert: streams_sql.CURRENT_FLEET,
    streams.stream_file_arrivals: streams_sql.CURRENT_FILES,
    streams.stream_routed_totals: streams_sql.DAILY_ZONE_TOTALS,
    streams.stream_failure_alerts: streams_sql.FAILURE_ALERTS,
    streams.stream_gate_release: streams_sql.GATE_RELEASES,
    streams.stream_overdue_gates: streams_sql.OVERDUE_GATES,
    run_reports.run_parallelism: run_reports_sql.RUN_PARALLELISM,
    correlations.in_memory_step_job: correlations_sql.MARKET_CORRELATIONS,
    releases.versioned_publish_job: releases_sql.LOADED_VERSIONS,
    releases.version_rollback_job: releases_sql.MARKETS_AFTER_ROLLBACK,
    releases.evolving_schema_job: releases_sql.GATHERED_MONTHS,
    releases.drift_check_job: releases_sql.DRIFT_CHECK_RESULTS,
    upkeep.stored_join_job: upkeep_sql.EARNINGS_PER_LAUNCH,
    upkeep.revised_totals_job: upkeep_sql.CURRENT_ZONE_TOTALS,
    upkeep.withdrawn_reviews_job: upkeep_sql.PAID_REVIEW_MOVES,
    upkeep.rearranged_join_job: upkeep_sql.SHUTTLE_EARNINGS,
    correlations.rating_percentiles_job: correlations_sql.RATING_PERCENTILES,
}
# Skip empty input for jobs that reject empty saves; their own tests cover that case.
CASES = [
    pytest.param(report, tables, id=f"{report.__name__}-{tables}")
    for report in REFERENCE_QUERIES
    for tables in ("sample", "awkward", "empty")
    if tables != "empty"
    or report not in (publishing.scatter_by_month, flat_folders.flat_folder_publish_job)
]


@pytest.mark.parametrize(("report", "tables"), CASES)
def test_report_matches_reference_query(result_of, folders, report, tables):
    expected = connect(folders[tables]).sql(REFERENCE_QUERIES[report]).to_arrow_table()
    assert expected.num_rows or tables == "empty"
    assert_same_rows(result_of(report, tables), expected)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("report", [publishing.materialization_log])
def test_materialization_log_matches_reference_query_ignoring_timestamps(
    result_of, folders, report, tables
):
    log = result_of(report, tables)
    expected = (
        connect(folders[tables]).sql(publishing_sql.LOGGED_PARTITIONS).to_arrow_table()
    )
    assert_same_rows(log.drop_columns("logged_at"), expected)
    assert log["logged_at"].null_count == 0


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("report", [run_reports.model_provenance])
def test_model_provenance_matches_reference_query(result_of, folders, report, tables):
    expected = (
        connect(folders[tables]).sql(run_reports_sql.CURRENT_MODELS).to_arrow_table()
    )
    assert_same_rows(result_of(report, tables), expected)


def collect_and_verify(result, query, data_dir):
    """Assert that the result matches the reference query on the query's columns, then return its full rows."""
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert_same_rows(result.select(expected.column_names), expected)
    return result.to_pylist()


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("report", [upkeep.change_compaction_job])
def test_compaction_preserves_rows_and_leaves_one_file_per_market(
    result_of, folders, report, tables
):
    for row in collect_and_verify(
        result_of(report, tables),
        upkeep_sql.MARKETS_BEFORE_AFTER_COMPACTION,
        folders[tables],
    ):
        assert (
            min(row["rows_after"], 1)
            == row["files_after"]
            <= row["files_before"]
            <= row["rows_added"]
        )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("report", [upkeep.targeted_erasure_job])
def test_erasure_preserves_other_rows_and_rewrites_only_affected_files(
    result_of, folders, report, tables
):
    for row in collect_and_verify(
        result_of(report, tables), upkeep_sql.MARKETS_AFTER_ERASURE, folders[tables]
    ):
        assert (
            min(row["rows_erased"], 1)
            == row["files_rewritten"]
            <= row["files_opened"]
            <= row["files_before"]
        )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("report", [releases.content_refresh_job])
def test_reload_updates_versions_only_for_changed_partitions(
    result_of, folders, report, tables
):
    for row in collect_and_verify(
        result_of(report, tables), releases_sql.RELOAD_EFFECTS, folders[tables]
    ):
        assert row["old_version"] and row["new_version"]
        assert (row["old_version"] == row["new_version"]) == (
            row["rows_added"] + row["rows_removed"] == 0
        )
