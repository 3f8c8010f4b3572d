"""Tests for what job entry points write, preserve and reject across multiple runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from keyloom import KEY, FileDataset, Workspace
from keyloom.errors import (
    DeclarationError,
    EmptySaveError,
    FlowError,
    MissingDatasetError,
    ParameterError,
    SchemaError,
    UndeclaredKeyError,
    UnmappedKeyError,
)
from keyloom.jobs import (
    company_files,
    flight_files,
    flight_files_sql,
    maintenance,
    preparation,
    pricing,
    publishing,
    quality,
    routing,
    step_shapes,
    training,
)
from keyloom.jobs.markets import per_partition_function
from keyloom.models.store import RegressorDataset
from keyloom.monitoring import runs
from keyloom.plans import declarations
from keyloom.sources import lookups
from tests.awkward_tables import write_table, write_tables
from tests.helpers import connect, get_data_file_mtimes, collect_rows


def stop(*_):
    raise OSError("a stop that is made up for the test")


def moved(
    workspace: Workspace, data_dir: str | None = None, env: str = "local"
) -> Workspace:
    return Workspace(
        workspace.spark, data_dir or workspace.data_dir, workspace.output_dir, env
    )


def stored_dataset_names(workspace: Workspace) -> set[str]:
    return {path.name for path in Path(workspace.root).iterdir()} - {"run_log"}


def test_single_step_can_run_alone(workspace):
    preparation.prepare(workspace, ["preprocess_shuttles"])
    assert stored_dataset_names(workspace) == {"preprocessed_shuttles"}
    with pytest.raises(FlowError):
        preparation.prepare(workspace, ["preprocess_rockets"])
    with pytest.raises(MissingDatasetError, match="model_input_table"):
        training.train_price_model(workspace)


def test_missing_columns_and_values_fail_the_job(workspace, tmp_path):
    data_dir = tmp_path / "data"
    write_tables(data_dir)
    pq.write_table(
        pq.read_table(data_dir / "shuttles.parquet").drop_columns("price"),
        data_dir / "shuttles.parquet",
    )
    write_table(
        data_dir, "declared_keys", [{"key_no": 1, "dataset_name": "reviews_by_market"}]
    )
    with pytest.raises(SchemaError, match="price"):
        training.run_project(moved(workspace, str(data_dir)))
    with pytest.raises(DeclarationError, match=KEY):
        maintenance.store_markets(moved(workspace, str(data_dir)))


def test_failed_project_run_resumes_from_stored_outputs(workspace, monkeypatch):
    def get_run_status():
        return collect_rows(
            runs.summarise_run_outcomes(workspace.log.runs(), workspace.log.events()),
            "status",
            "tasks_failed",
        )

    overrides = {"model_options": {"test_size": 0.5}}
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(RegressorDataset, "save", stop)
        training.run_project(workspace, overrides, run_id=1)
    assert get_run_status() == [("failure", 1)]

    mtimes_before = get_data_file_mtimes(workspace.root)
    [score] = (
        training.run_project(moved(workspace), overrides, run_id=1)
        .load("scores")
        .values()
    )
    assert (get_run_status(), get_data_file_mtimes(workspace.root)) == (
        [("success", 0)],
        mtimes_before,
    )
    assert score.test_rows == pytest.approx(score.train_rows, rel=0.4)


def test_namespace_is_prepared_and_trained_in_isolation(workspace):
    prod = moved(workspace, env="prod")
    for flow in ("data_processing", "data_science"):
        training.run_predictors(prod, ["reviews_predictor"], ["base"], [flow])
    assert stored_dataset_names(prod) == {"reviews_predictor"}
    assert (
        training.ModelVariant("reviews_predictor", "base").regressor(prod).load().target
        == "rating"
    )


def test_environment_selects_variants_to_train_and_track(workspace):
    with pytest.raises(ParameterError):
        training.train_variants(moved(workspace, env="moon"))
    dev = moved(workspace, env="dev")
    for random_state in (1, 2):
        training.train_variants(
            dev, {"model_options": {"random_state": random_state}}, track=True
        )
    child_runs = (
        training.get_experiment_tracker(dev).runs().filter("parent_run_id IS NOT NULL")
    )
    name = "price_predictor.test1"
    assert collect_rows(
        child_runs, "run_name", "model_version", "parameters.random_state"
    ) == [(name, 1, "1"), (name, 2, "2")]
    assert (
        training.get_experiment_tracker(dev).model(name).load()
        == training.ModelVariant(*name.split(".")).regressor(dev).load()
    )


def test_tuning_resumes_from_stored_trials(workspace):
    preparation.prepare(workspace)
    initial_trials = collect_rows(
        pricing.tune(workspace, trials=3), "trial_no", "penalty", "rmse"
    )
    assert (
        collect_rows(pricing.tune(workspace, trials=5), "trial_no", "penalty", "rmse")[
            :3
        ]
        == initial_trials
    )
    assert (
        RegressorDataset(
            workspace.spark, workspace.path("price_predictor.base.tuned_regressor")
        ).versions()
        == 2
    )


def test_regions_can_be_processed_one_at_a_time(workspace):
    company_files.lay_out_regional_files(workspace)
    assert set(
        collect_rows(company_files.process_regions(workspace, ["region_eu.csv"]), KEY)
    ) == {("region_eu.csv",)}
    with pytest.raises(UndeclaredKeyError):
        company_files.process_regions(workspace, ["region_EU.csv"])


def test_step_selection_must_include_producer_of_intermediate(workspace):
    with pytest.raises(FlowError, match="intermediate"):
        step_shapes.publish_current_reviews(workspace, ["tag2"])


def test_nothing_is_published_if_the_backup_fails(workspace, monkeypatch):
    original_save = FileDataset.save
    monkeypatch.setattr(
        FileDataset,
        "save",
        lambda self, df: stop() if "backup" in self.path else original_save(self, df),
    )
    with pytest.raises(OSError):
        step_shapes.publish_companies(workspace)
    assert stored_dataset_names(workspace) == set()


def test_invalid_override_is_rejected_before_reading_data(workspace):
    with pytest.raises(ParameterError, match="period.days"):
        step_shapes.count_good_reviews(
            moved(workspace, "/no/such/folder"), {"period": {"days": "many"}}
        )
    assert step_shapes.count_good_reviews(workspace, {"unknown": 1}).count() > 0


def test_publish_fleet_is_idempotent(workspace, caplog):
    first_result = collect_rows(publishing.publish_fleet(workspace))
    assert collect_rows(publishing.publish_fleet(workspace)) == first_result
    assert (
        workspace.file("whole_fleet").load().count()
        == workspace.partitioned("shuttles_by_market").load().count()
    )
    assert "have no target" in caplog.text


def test_rejected_scatter_or_route_writes_nothing(workspace, folders):
    with pytest.raises(EmptySaveError):
        publishing.scatter_months(moved(workspace, folders["empty"]))
    with pytest.raises(UndeclaredKeyError):
        publishing.scatter_months(workspace, on_undeclared="error")
    with pytest.raises(UnmappedKeyError):
        routing.route_markets(workspace, "reviews_by_desk", on_unmapped="error")
    assert get_data_file_mtimes(workspace.root) == {}


def test_backfill_rewrites_only_its_range_and_is_idempotent(workspace):
    days = maintenance.store_days(workspace, until="2024-03-01")
    keys = ("2024-02-24", "2024-04-01", "2024-02-29")

    def get_mtimes_outside_range():
        return [
            get_data_file_mtimes(days.folder(key))
            for key in days.keys
            if key not in keys
        ]

    mtimes_before = get_mtimes_outside_range()
    count_before = days.load().count()
    results = {
        (maintenance.backfill_days(workspace, keys[0], keys[-1]), days.load().count())
        for _ in range(2)
    }
    [(rebuilt_keys, count_after)] = results
    assert (rebuilt_keys, get_mtimes_outside_range()) == (
        keys,
        mtimes_before,
    ) and count_after > count_before


def test_rebuild_month_reads_only_its_daily_partitions(workspace):
    days = maintenance.store_days(workspace)
    month_mapping = workspace.declarations.mapping(
        "reviews_by_day", "reviews_by_month"
    ).into(["2024-02"])
    for path in (
        path
        for key in month_mapping.unmapped
        for path in get_data_file_mtimes(days.folder(key))
    ):
        # Deliberately corrupt the file so that any read fails.
        Path(path).write_text("not parquet")
    rebuilt_counts = collect_rows(
        maintenance.rebuild_month(workspace, "2024-02"), "row_count"
    )
    assert (
        sum(count for (count,) in rebuilt_counts)
        == days.load(month_mapping.mapped).count()
    )


def test_market_without_rows_before_cutoff_is_skipped_and_keeps_its_files(workspace):
    publishing.publish_guest_reviews(workspace, run_id=1)
    mtimes_before = get_data_file_mtimes(workspace.root)
    publishing.publish_guest_reviews(workspace, run_id=2, until="1900-01-01")
    assert get_data_file_mtimes(workspace.root) == mtimes_before != {}
    assert collect_rows(workspace.log.events().filter("run_id = 2"), "event_type") == [
        ("run_start",),
        ("run_success",),
    ]


def test_overwriting_one_summary_partition_leaves_others_unchanged(workspace):
    routing.summarise_levels(workspace)
    days = workspace.partitioned("summaries.reviews_by_day", keys_of="reviews_by_day")
    first_key, *other_keys = days.available_keys()
    mtimes_before = [get_data_file_mtimes(days.folder(key)) for key in other_keys]
    days.rebuild(
        days.load([first_key]).withColumn("row_count", lit(-1).cast("bigint")),
        [first_key],
    )
    assert collect_rows(days.load().filter("row_count < 0"), KEY) == [(first_key,)]
    assert [
        get_data_file_mtimes(days.folder(key)) for key in other_keys
    ] == mtimes_before


def test_key_agnostic_function_runs_for_each_market(spark, tmp_path):
    def count_by_market(markets):
        write_table(
            tmp_path,
            "reviews",
            [{"review_id": 1, "market": market} for market in markets],
        )
        result = per_partition_function(
            spark, str(tmp_path), lambda df: df.groupBy("review_id").count()
        )
        return collect_rows(result, KEY, "count")

    write_table(
        tmp_path,
        "declared_keys",
        [(key_no, "reviews_by_market", key) for key_no, key in enumerate("abc")],
    )
    assert (count_by_market("abbz"), count_by_market("aaabb")) == (
        [("a", 1), ("b", 2)],
        [("a", 3), ("b", 2)],
    )


def test_oversized_declaration_does_not_block_other_datasets(workspace, monkeypatch):
    monkeypatch.setattr(declarations, "FETCHED_WHOLE", 5)
    monkeypatch.setattr(lookups, "MAX_DECLARED_ROWS", 5)
    assert workspace.declarations.keys("reviews_by_zone") == ["inner", "outer", ""]
    assert (
        workspace.declarations.mapping("reviews_by_zone", "zone_summary").unmapped == []
    )


def test_rejected_market_keeps_its_files(workspace):
    dataset = workspace.partitioned("checked_reviews")
    dataset.rebuild(workspace.keyed_table("reviews", "market", "checked_reviews"))
    mtimes_before = {
        key: get_data_file_mtimes(dataset.folder(key)) for key in dataset.keys
    }
    published_by_key = dict(
        collect_rows(quality.publish_checked(workspace), KEY, "published")
    )
    assert {
        key: get_data_file_mtimes(dataset.folder(key)) != mtimes_before[key]
        for key in dataset.keys
    } == published_by_key
    assert any(
        mtimes_before[key] and not is_published
        for key, is_published in published_by_key.items()
    )


def test_every_review_is_saved_or_quarantined(workspace):
    screened = quality.screen_reviews(workspace)
    reviews_df = workspace.table("reviews")
    combined_df = (
        screened.load().union(screened.load_set_aside()).select(reviews_df.columns)
    )
    assert (
        combined_df.exceptAll(reviews_df).isEmpty()
        and reviews_df.exceptAll(combined_df).isEmpty()
    )


def test_malformed_lines_are_quarantined_with_file_and_line_number(workspace):
    malformed_df = (
        flight_files.load_flights(workspace)
        .read([None])
        .dropna(subset=["line_no", "line"])
    )
    join_sql = f"({flight_files_sql.RESOLVED_FILES}) JOIN ({flight_files_sql.HEADER_CHECKS}) USING (file_id)"
    query = f"SELECT file_id, sum(bad_lines) FROM {join_sql} WHERE bad_lines > 0 GROUP BY 1 ORDER BY 1"
    assert (
        collect_rows(malformed_df.groupBy("file_id").count())
        == connect(workspace.data_dir).sql(query).fetchall()
        != []
    )


def test_later_write_overwrites_daily_partition_only_if_accepted(workspace, tmp_path):
    data_dir = tmp_path / "data"
    write_tables(data_dir)

    def run_job(*files):
        common_fields = {
            "dataset_name": "daily_flights",
            "file_path": "raw/daily/d1.csv",
        }
        rows = [
            common_fields
            | {"file_id": i, "site_id": site, "body": f"flown_on,x\n{lines}"}
            for i, site, lines in files
        ]
        write_table(data_dir, "landed_files", rows)
        return collect_rows(
            flight_files.write_daily_flights(moved(workspace, str(data_dir))).read(),
            "site_id",
            "file_id",
        )

    assert run_job((1, 1, "d1,\nd1,"), (2, 2, "d1,")) == [(1, 1), (1, 1), (2, 2)]
    assert run_job((3, 1, "d1,"), (4, 2, "d1,\nd2,"), (5, 2, ""), (6, 2, "d1,\n,")) == [
        (1, 3),
        (2, 2),
    ]
    assert collect_rows(
        workspace.file("daily_flight_writes").load(), "file_id", "refusal"
    ) == [
        (3, None),
        (4, "record_of_another_day"),
        (5, "no_records"),
        (6, "unlabelled_record"),
    ]
