"""Tests that check reports against hand-computed results on small inputs. No SQL is involved."""

from datetime import date, datetime, timedelta

import pytest

from keyloom.jobs import (
    audits,
    correlations,
    flight_files,
    markets,
    quality,
    releases,
    run_reports,
    upkeep,
)
from keyloom.sources import lookups
from keyloom.sources.tables import SCHEMAS
from tests.awkward_tables import write_table
from tests.helpers import collect_rows

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that collects a report's rows. ``keys`` lists each dataset's keys; omitted tables are empty."""

    def run_report(report, keys=None, **tables):
        pairs = [
            (dataset, key)
            for dataset, declared_keys in (keys or {}).items()
            for key in declared_keys
        ]
        tables["declared_keys"] = [
            (10 * index, *pair) for index, pair in enumerate(pairs)
        ][::-1]
        for name in SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return collect_rows(report(spark, str(tmp_path)))

    return run_report


def steps(**step_specs):
    return [
        (name, "flow", [], inputs, outputs)
        for name, (inputs, outputs) in step_specs.items()
    ]


def files(*file_specs):
    """Build landed file rows from (site, dataset, path, body) tuples, ordered from oldest to newest."""
    return [
        (file_id, site, dataset, path, NOON, body)
        for file_id, (site, dataset, path, body) in enumerate(file_specs, 1)
    ]


def written(event_id, **columns):
    return {
        "event_id": event_id,
        "run_id": 1,
        "site_id": 1,
        "event_type": "materialized",
        "event_at": NOON,
    } | columns


def make_market_rows(*names):
    return [{"market": name} for name in names]


DAILY_CATALOG = [("daily", "partitioned", "d", ".csv", None)]
DELIVERED_FILES = files(
    (1, "daily", "d/a.csv", ""),
    (1, "daily", "d/a.csv", "xx"),
    (1, "daily", "d/a", "é"),
    (1, "daily", "d/c", "x"),
    (2, "daily", "d/z.csv", "x"),
    (2, "daily", "e/a.csv", "x"),
    (2, "cargo", "d/a.csv", "x"),
)


def test_dataset_exists_when_a_declared_key_has_a_file(result):
    assert result(
        flight_files.dataset_exists,
        {"daily": "cba"},
        catalog_entries=DAILY_CATALOG,
        landed_files=DELIVERED_FILES,
    ) == [
        (1, "cargo", 0, [], False),
        (1, "daily", 3, ["c", "a"], True),
        (2, "cargo", 0, [], False),
        (2, "daily", 3, [], False),
    ]


def test_landed_dataset_count_can_exceed_declared_row_limit(result, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_DECLARED_ROWS", 3)
    landed_files = files(
        *((index % 2, f"dataset {index}", "a", "") for index in range(10))
    )
    assert len(result(flight_files.dataset_exists, landed_files=landed_files)) == 20


def test_missing_key_ranges_are_contiguous_in_declared_order(result):
    keys = {"daily": "yxcbwva"}
    assert result(
        flight_files.missing_key_ranges,
        keys,
        catalog_entries=DAILY_CATALOG,
        landed_files=DELIVERED_FILES,
    ) == [
        (1, "daily", "b", "v", 3),
        (1, "daily", "y", "x", 2),
        (2, "daily", "y", "a", 7),
    ]


def test_unread_files_reports_skip_reason_and_size(result):
    assert result(
        flight_files.unread_files,
        {"daily": "cba"},
        catalog_entries=DAILY_CATALOG,
        landed_files=DELIVERED_FILES,
    ) == [
        (1, 1, "daily", "d/a.csv", "superseded", 0),
        (3, 1, "daily", "d/a", "superseded", 2),
        (5, 2, "daily", "d/z.csv", "undeclared_key", 1),
        (6, 2, "daily", "e/a.csv", "outside_folder", 1),
        (7, 2, "cargo", "d/a.csv", "unknown_dataset", 1),
    ]


def test_weekly_rollup_is_complete_when_every_day_has_a_record(result):
    file_specs = [
        (1, "a.csv", "passengers\n900"),
        (1, "a.csv", "passengers,minutes\n1,10\n1,10\nshort\nx,"),
        (1, "a", "passengers\n900"),
        (1, "b", "minutes,passengers\n5,4"),
        (1, "unmapped.csv", "passengers\n900"),
        (2, "a.csv", "flown_on\nb"),
        (2, "b.csv", "passengers\n"),
    ]
    weeks_by_day = {"a": ["gone", "w1", "w2"], "b": ["w1"], "undeclared": ["w1"]}
    assert result(
        flight_files.landed_files_rollup,
        {"daily_flights": ["a", "b", "unmapped"], "weekly_flights": ["w2", "w1"]},
        catalog_entries=[("daily_flights", "partitioned", "d", ".csv", None)],
        key_mappings=[
            ("clean_flights", "weekly_flights", *entry)
            for entry in weeks_by_day.items()
        ],
        landed_files=files(
            *(
                (site, "daily_flights", f"d/{name}", body)
                for site, name, body in file_specs
            )
        ),
    ) == [(1, "w1", 4, 6, 25, 2, True), (2, "w1", 1, 0, 0, 1, False)]


def test_fanout_uses_first_declared_target_or_identity_mapping(result):
    assert result(
        audits.fanout_key_pairs,
        {"in": "ba", "mapped": "xy", "same": "a"},
        flow_steps=steps(
            both=(["in", "in", "plain"], ["mapped", "same"]), gather=(["in"], ["plain"])
        ),
        key_mappings=[("in", "mapped", "b", ["gone", None, "y", "x"])],
    ) == [
        ("both", "in", "mapped", "a", 2, "static", None),
        ("both", "in", "mapped", "b", 1, "static", "y"),
        ("both", "in", "same", "a", 2, "identity", "a"),
        ("both", "in", "same", "b", 1, "identity", None),
    ]


def test_steps_are_classified_by_input_and_output_partitioning(result):
    dataset_kinds = {"p": "partitioned", "f": "file", "signal": "nothing"}
    flow_steps = steps(
        a=([], ["p", "unlisted"]),
        b=(["p"], ["signal", None]),
        c=(["f", "p"], ["p", "p", "signal"]),
        d=(["P"], ["p"]),
        e=(["p"], ["f"]),
        f=(["signal"], ["f", "P"]),
    )
    entries = [(name, kind, None, None, None) for name, kind in dataset_kinds.items()]
    assert result(
        audits.mixed_output_check, flow_steps=flow_steps, catalog_entries=entries
    ) == [
        ("a", 1, 1, "mixed", False),
        ("b", 0, 0, "sink", True),
        ("c", 1, 0, "map", True),
        ("d", 1, 0, "scatter", True),
        ("e", 0, 1, "gather", True),
        ("f", 0, 2, "plain", True),
    ]


def test_undeclared_keys_suggests_first_normalized_match(result):
    assert result(
        audits.undeclared_keys,
        {"reviews_by_market": ["halo", "Halo", "é"], "companies": ["1.csv"]},
        reviews=make_market_rows("Halo", " HALO ", " HALO ", "É", "\thalo", "", None),
        shuttles=make_market_rows("halo"),
        companies=[{"source_file": "1.CSV"}],
    ) == [
        ("companies", "1.CSV", 1, "1.csv"),
        ("reviews_by_market", "", 1, None),
        ("reviews_by_market", "\thalo", 1, None),
        ("reviews_by_market", " HALO ", 2, "halo"),
        ("reviews_by_market", "É", 1, None),
        ("reviews_by_market", None, 1, None),
        ("shuttles_by_market", "halo", 1, None),
    ]


def test_unmapped_keys_reports_reason_and_affected_row_count(result):
    desks_by_market = {
        "a": ["gone", "desk"],
        "b": [],
        "c": ["Desk", None],
        "undeclared": [],
    }
    assert result(
        audits.unmapped_keys,
        {"reviews_by_market": "abcd", "desks": ["desk"]},
        key_mappings=[
            ("reviews_by_market", "desks", *entry) for entry in desks_by_market.items()
        ],
        reviews=make_market_rows(*"abbd"),
    ) == [
        ("desks", "b", "empty_list", 2),
        ("desks", "c", "undeclared_target", 0),
        ("desks", "d", "no_entry", 1),
    ]


def test_audit_flags_keys_that_collide_or_are_empty_after_sanitization(result):
    assert result(
        audits.key_collision_audit,
        reviews=make_market_rows("a-b", "a-b", "_a😀b.", "A-b", "a--b", "é", "", None),
    ) == [
        ("", None, 0, "invalid", 1),
        ("A-b", "A_b", 1, "ok", 1),
        ("_a😀b.", "a_b", 2, "collides", 1),
        ("a--b", "a__b", 1, "ok", 1),
        ("a-b", "a_b", 2, "collides", 2),
        ("é", None, 0, "invalid", 1),
    ]


def test_partition_profile_counts_nulls_and_includes_empty_partitions(result):
    rows = [
        {"market": "a", "shuttle_id": 5, "rating": -1, "scores": (3, None, None)},
        {
            "market": "a",
            "shuttle_id": 5,
            "rating": 200,
            "fare_cents": 0,
            "scores": (None, 1, 1),
        },
        {"market": "a", "shuttle_id": 2**40},
        {"market": "A", "shuttle_id": 1},
    ]
    assert result(
        quality.partition_profile, {"reviews_by_market": "ab"}, reviews=rows
    ) == [
        ("a", "fare_cents", 3, 2, 1, 0, 0),
        ("a", "rating", 3, 1, 2, -1, 200),
        ("a", "reviewer_id", 3, 3, 0, None, None),
        ("a", "scores.comfort", 3, 2, 1, 3, 3),
        ("a", "shuttle_id", 3, 0, 2, 5, 2**40),
        *(
            ("b", name, 0, 0, 0, None, None)
            for name in (
                "fare_cents",
                "rating",
                "reviewer_id",
                "scores.comfort",
                "shuttle_id",
            )
        ),
    ]


def test_review_that_changes_market_is_in_daily_counts_of_both(result):
    revisions = [
        (1, 1, "a", 0),
        (1, 2, "b", 0),
        (2, 1, "a", 0),
        (2, 2, "a", 1),
        (2, 2, "a", 1),
        (3, 1, "a", 1),
    ]
    revisions += [
        (4, 1, "a", 0),
        (4, 2, "a", None),
        (5, 1, "a", 1),
        (6, 1, "unmapped", 0),
    ]
    rows = [
        {"review_id": review_id, "revision": revision, "market": market}
        | ({} if day_offset is None else {"reviewed_at": NOON + timedelta(day_offset)})
        for review_id, revision, market, day_offset in revisions
    ]
    assert result(
        markets.keyless_step_job,
        {
            "reviews_by_market": ["a", "b", "empty", "unmapped"],
            "reviews_by_zone": ["zone"],
        },
        key_mappings=[
            ("reviews_by_market", "reviews_by_zone", key, ["zone"])
            for key in ("a", "b", "empty")
        ],
        reviews=rows,
    ) == [
        ("a", date(2024, 3, 1), "zone", 1, 1, 0.25),
        ("a", date(2024, 3, 2), "zone", 3, 4, 0.75),
        ("b", date(2024, 3, 1), "zone", 1, 1, 1.0),
    ]


def test_asset_group_comes_from_catalog_or_first_producing_step(result):
    events = [
        *[written(1, dataset_name="own", row_count=5)] * 2,
        written(2, dataset_name="own", row_count=1, site_id=2),
        written(3, dataset_name="made"),
        written(
            4, dataset_name="raw", row_count=2, event_at=NOON + timedelta(hours=12)
        ),
        written(5, dataset_name="raw", run_id=99),
        written(6),
    ]
    assert result(
        run_reports.asset_group_activity,
        run_events=events,
        job_runs=[{"run_id": 1, "env": "prod"}],
        catalog_entries=[("own", "file", None, None, "reports")],
        flow_steps=steps(**{"b": ([], ["made"]), "Z.y.fit": ([], ["made", "own"])}),
    ) == [
        ("prod", "Z__y__flow", date(2024, 3, 1), 1, 1, 1, 0),
        ("prod", "external", date(2024, 3, 2), 1, 1, 1, 2),
        ("prod", "reports", date(2024, 3, 1), 2, 1, 2, 6),
    ]


def test_lineage_uses_shortest_path_of_successful_steps_per_site(result):
    flow_steps = steps(
        ab=(["a", "params:x", None], ["b"]),
        bc=(["b"], ["c"]),
        ac=(["a"], ["c"]),
        ca=(["c"], ["a"]),
    )
    successes = [
        (1, "ab"),
        (1, "bc"),
        (1, "bc"),
        (2, "ac"),
        (2, "ca"),
        (3, "bc"),
        (3, "ab"),
        (4, "retired"),
    ]
    events = [
        {"site_id": site, "step_name": name, "event_type": "step_success"}
        for site, name in successes
    ]
    events += [{"site_id": 1, "step_name": "ac", "event_type": "step_failure"}]
    assert result(
        run_reports.asset_lineage, flow_steps=flow_steps, run_events=events
    ) == [
        *[(1, "a", "b", 1), (1, "a", "c", 2), (1, "b", "c", 1)],
        *[(2, "a", "c", 1), (2, "c", "a", 1)],
        *[(3, "a", "b", 1), (3, "a", "c", 2), (3, "b", "c", 1)],
    ]


def test_late_rows_are_counted_once_per_affected_partition(result):
    days = ["2024-03-01", "2024-03-02", "2024-03-03"]
    week = timedelta(hours=168)
    delays = [
        (0, 2 * week),
        (0, 2 * week),
        (1, week + timedelta(microseconds=1)),
        (2, week),
    ]
    rows = [
        {
            "reviewed_at": NOON + timedelta(day),
            "landed_at": NOON + timedelta(day) + delay,
        }
        for day, delay in delays
    ]
    mappings = [("reviews_by_day", "weeks", day, ["gone", "w", "w"]) for day in days]
    assert result(
        run_reports.late_data_impact,
        {"reviews_by_day": days, "weeks": "w", "copy": "wv"},
        flow_steps=steps(
            roll=(["reviews_by_day"], ["weeks", "copy"]),
            copy=(["weeks"], ["copy"]),
            back=(["copy"], ["weeks"]),
        ),
        key_mappings=[
            *mappings,
            ("reviews_by_day", "copy", days[0], ["w"]),
            ("reviews_by_day", "copy", days[2], ["v"]),
        ],
        reviews=rows,
    ) == [
        ("copy", "w", 1, 2, 3),
        ("reviews_by_day", days[0], 0, 1, 2),
        ("reviews_by_day", days[1], 0, 1, 1),
        ("weeks", "w", 1, 2, 3),
    ]


def test_unbuilt_key_ranges_covers_only_datasets_materialized_at_the_site(result):
    events = [
        written(1, dataset_name="days", downstream_key="a"),
        written(2, dataset_name="days", downstream_key="stray"),
    ]
    events += [
        written(3, dataset_name="days", downstream_key="z", event_type="step_failure")
    ]
    assert result(
        run_reports.unbuilt_key_ranges,
        {"days": "zyab", "weeks": "w"},
        run_events=events,
    ) == [
        (1, "days", "b", "b", 1),
        (1, "days", "z", "y", 2),
    ]


def test_shared_partition_writes_reports_last_writer_and_rows_at_risk(result):
    writes = [
        (1, "a", 5, 0),
        (2, "a", 7, 1),
        (4, "b", 100, 2),
        (3, "c", None, 2),
        (5, "d", 20, 0),
    ]
    partition = {"dataset_name": "zones", "downstream_key": "inner"}
    events = [
        written(
            event_id,
            upstream_key=key,
            row_count=row_count,
            event_at=NOON + timedelta(hours=hour),
            **partition,
        )
        for event_id, key, row_count, hour in writes
    ]
    events += [events[1], written(6, run_id=2, upstream_key="a", **partition)]
    assert result(run_reports.shared_partition_writes, run_events=events) == [
        (1, "zones", "inner", 4, "b", 27)
    ]


def test_step_is_premature_if_started_before_its_run_materializes_the_input(result):
    starts = [
        (1, "make"),
        (1, "use"),
        (2, "make"),
        (2, "use"),
        (3, "make"),
        (3, "use"),
        (4, "use"),
    ]
    events = [
        written(0, run_id=run_id, step_name=name, event_type="step_start")
        for run_id, name in starts
    ]
    events += [
        written(1, dataset_name="a"),
        written(2, run_id=2, dataset_name="a", event_at=NOON + timedelta(1)),
    ]
    flow_steps = steps(make=([], ["a"]), use=(["a", "raw", "own"], ["own"]))
    assert result(
        run_reports.premature_steps, flow_steps=flow_steps, run_events=events
    ) == [
        (2, "use", "a", NOON, NOON + timedelta(1)),
        (3, "use", "a", NOON, None),
    ]


def test_model_provenance_uses_latest_run_that_wrote_the_model(result):
    configs = {1: None, 2: '{"model_options": {"random_state": 7}}'}
    runs = [
        {"run_id": run_id, "site_id": 5, "env": "prod", "run_config": config}
        for run_id, config in configs.items()
    ]
    events = [
        written(run_id, run_id=run_id, dataset_name="price.regressor")
        for run_id in (1, 2, 2, 99)
    ]
    events += [
        written(3, dataset_name="regressor.notes"),
        written(4, event_type="run_success"),
    ]
    assert result(run_reports.model_provenance, job_runs=runs, run_events=events) == [
        (5, "prod", "price.regressor", 2, NOON, 2, 0.2, 7, False)
    ]


def make_reviews(columns, *rows):
    """Build review rows with the given columns, converting (month, day) tuples to timestamps in 2024."""
    converted_rows = (
        [datetime(2024, *value) if isinstance(value, tuple) else value for value in row]
        for row in rows
    )
    records = (dict(zip(columns.split(), row, strict=True)) for row in converted_rows)
    return [
        {"review_id": index, "revision": 1, "landed_at": NOON} | row
        for index, row in enumerate(records)
    ]


def test_only_latest_revisions_are_appended_and_compaction_leaves_one_file(result):
    rows = [
        (1, 1, "a", (4, 1), 10),
        (1, 1, "a", (4, 1), 10),
        (1, 3, "b", (4, 24), 30),
        (1, 2, "a", (4, 25), 20),
    ]
    rows += [
        (2, 1, "b", (4, 26), 1),
        (2, 2, "b", (4, 26), 2),
        (3, 1, "a", (4, 30), 5),
        (3, 2, None, (5, 9), 5),
    ]
    reviews = make_reviews("review_id revision market landed_at fare_cents", *rows)
    assert result(
        upkeep.change_compaction_job,
        {"reviews_by_market": ["a", "b", "c"]},
        reviews=reviews,
    ) == [
        ("a", 2, 0, 0, 0, 2, 0),
        ("b", 2, 2, 2, 32, 2, 1),
        ("c", 0, 0, 0, 0, 0, 0),
    ]


def test_erases_five_latest_reviewers_breaking_ties_by_lowest_id(result):
    rows = [(reviewer_id, "a", (4, 1), 10) for reviewer_id in range(1, 7)]
    rows += [
        (9, "a", (4, 2), 10),
        (9, "b", (1, 1), 10),
        (None, "c", (5, 1), 7),
        (6, "stray", (6, 1), 10),
    ]
    reviews = make_reviews("reviewer_id market landed_at fare_cents", *rows)
    assert result(
        upkeep.targeted_erasure_job,
        {"reviews_by_market": ["a", "b", "c"]},
        reviews=reviews,
    ) == [
        ("a", 5, 2, 20, 1, 1, 1),
        ("b", 1, 0, 0, 1, 1, 1),
        ("c", 0, 1, 7, 1, 0, 0),
    ]


def test_rejected_or_interrupted_save_publishes_no_version(result):
    reviews = make_reviews(
        "market landed_at fare_cents",
        ("halo", (2, 1), 5),
        ("halo", (3, 5), 6),
        ("a", (4, 1), None),
    )
    assert result(
        releases.versioned_publish_job,
        {"reviews_by_market": ["a", "halo"]},
        reviews=reviews,
    ) == [
        ("after_retry", "a", "run3", 1, 0),
        ("after_retry", "halo", "run3", 2, 11),
        ("after_stop", "halo", "run1", 1, 5),
        ("pinned", "halo", "run1", 1, 5),
    ]


@pytest.mark.parametrize("months", [[1, 2, 3], [1], [3]])
def test_columns_missing_from_monthly_schema_are_read_as_null(result, months):
    scores = {"comfort": 1, "service": 2, "punctuality": 3}
    rows = ((7, (month, 9), 80, 5, "a", scores) for month in months)
    reviews = make_reviews(
        "review_id reviewed_at rating fare_cents market scores", *rows
    )
    expected_by_month = {
        1: (80, 5, None, 1, None),
        2: (80, 5, "a", 1, 2),
        3: (None, 5, "a", 1, 2),
    }
    actual = result(
        releases.evolving_schema_job,
        {"reviews_by_month": ["2024-01", "2024-02", "2024-03"]},
        reviews=reviews,
    )
    assert actual == [
        (f"2024-0{month}", month, 7, 1, *expected_by_month[month]) for month in months
    ]


def test_fare_covers_price_when_full_capacity_revenue_is_at_least_the_price(result):
    shuttles = [
        {
            "shuttle_id": shuttle_id,
            "export_seq": shuttle_id,
            "passenger_capacity": 3,
            "price": "$3.03",
        }
        for shuttle_id in (1, 2)
    ]
    rows = [
        (1, (3, 1), 101),
        (1, (3, 1), 100),
        (1, (4, 1), None),
        (1, (4, 2), 2**31 - 1),
        (None, (3, 1), 5),
    ]
    reviews = make_reviews("shuttle_id landed_at fare_cents", *rows)
    assert result(upkeep.stored_join_job, shuttles=shuttles, reviews=reviews) == [
        (1, 1, 2, 201, 1),
        (1, 2, 0, 0, 0),
        (2, 1, 4, 200 + 2**31, 2),
        (2, 2, 0, 0, 0),
    ]


def test_fare_revision_below_maximum_does_not_propagate_past_month(result):
    rows = [
        (1, 1, (1, 5), (1, 6), "a", 90),
        (2, 1, (1, 5), (1, 6), "a", 10),
        (2, 2, (1, 5), (4, 20), "a", 20),
    ]
    keys = {
        "reviews_by_day": ["2024-01-05", "2024-02-05"],
        "reviews_by_month": ["m"],
        "reviews_by_quarter": ["q"],
    }
    mappings = [(*list(keys)[:2], "2024-01-05", ["m"]), (*list(keys)[1:], "m", ["q"])]
    reviews = make_reviews(
        "review_id revision reviewed_at landed_at market fare_cents", *rows
    )
    actual = result(
        releases.content_refresh_job, keys, key_mappings=mappings, reviews=reviews
    )
    assert [(*row[1:6], row[6] == row[7]) for row in actual] == [
        ("2024-01-05", True, 1, 1, 2, False),
        ("2024-02-05", True, 0, 0, 0, True),
        ("m", True, 0, 0, 1, True),
        ("q", False, 0, 0, 1, True),
    ]


def test_drift_in_one_column_rejects_the_market_partition(result):
    rows = [("a", (2, 1), 50, fare) for fare in range(4)] + [
        ("a", (3, 1), None, fare) for fare in range(4, 9)
    ]
    rows += [("b", (2, 1), 1, 1), ("b", (3, 1), 1, 1), ("b", (3, 1), 2, 1)]
    reviews = make_reviews("market landed_at rating fare_cents", *rows)
    assert result(
        releases.drift_check_job, {"checked_reviews": ["a", "b"]}, reviews=reviews
    ) == [
        ("a", "fare_cents", 4, 5, 1.0, True, False, 4),
        ("a", "rating", 4, 0, None, False, False, 4),
        ("b", "fare_cents", 1, 2, 0.0, False, True, 2),
        ("b", "rating", 1, 2, 0.5, False, True, 2),
    ]


def test_correlations_use_pairwise_complete_rows(result):
    rows = [
        ("a", 1, 1, {"comfort": 3}),
        ("a", 2, 3, {"comfort": 3}),
        ("a", 3, 2, None),
        ("a", None, 9, None),
    ]
    reviews = make_reviews("market rating fare_cents scores", *rows)
    actual = result(
        correlations.in_memory_step_job,
        {"reviews_by_market": ["a", "b"]},
        reviews=reviews,
    )
    assert len(actual) == 10 and [row[1:] for row in actual if row[3]] == [
        ("fare_cents", "comfort", 2, None),
        ("rating", "comfort", 2, None),
        ("rating", "fare_cents", 3, 0.5),
    ]


def test_critical_path_uses_slowest_partition_per_step_and_is_null_for_cycles(result):
    spans = [
        (1, "make", "x", 0, 4),
        (1, "make", "x", 4, 7),
        (1, "make", "y", 2, 8),
        (1, "use", None, 10, 12),
    ]
    spans += [
        (1, "unknown", None, 3, 3),
        (1, "use", None, 9, 5),
        (2, "use", None, 0, 1),
        (2, "back", None, 1, 2),
    ]
    events = [
        written(
            0,
            run_id=run_id,
            step_name=step,
            upstream_key=key,
            attempt=attempt,
            event_type=event_type,
        )
        | {"event_at": NOON + timedelta(microseconds=offset)}
        for attempt, (run_id, step, key, *offsets) in enumerate(spans)
        for event_type, offset in zip(
            ("step_start", "step_success" if attempt else "step_failure"),
            offsets,
            strict=True,
        )
    ]
    flow_steps = steps(make=([], ["a"]), use=(["a", "c"], ["b"]), back=(["b"], ["c"]))
    actual = result(
        run_reports.run_parallelism, flow_steps=flow_steps, run_events=events * 2
    )
    assert actual == [(1, 15, 10, 2, 9), (2, 2, 2, 1, None)]


def test_undoing_reload_restores_only_markets_without_later_changes(result):
    rows = [
        ("a", (2, 1), 1),
        ("a", (3, 20), 2),
        ("a", (4, 5), 4),
        ("b", (2, 1), 8),
        ("c", (4, 5), 16),
    ]
    reviews = make_reviews(
        "market landed_at fare_cents", *rows, ("halo", (2, 1), 32), ("halo", (4, 5), 64)
    )
    assert result(
        releases.version_rollback_job,
        {"reviews_by_market": ["a", "b", "c", "halo"]},
        reviews=reviews,
    ) == [
        ("a", "restored", 1, 1, 2, 3),
        ("b", "untouched", 0, 0, 1, 8),
        ("c", "restored", 0, 1, 0, 0),
        ("halo", "superseded", 0, 0, 2, 96),
    ]


def test_late_revision_moves_review_between_aggregates(result):
    rows = [(1, 1, "a", (3, 1), (3, 1), 80, 10), (1, 2, "b", (3, 2), (4, 25), 60, 20)]
    rows += [(2, 1, "a", (3, 1), (3, 1), 101, 5), (3, 1, "b", (3, 9), (3, 9), 50, 7)]
    rows += [(3, 3, None, (3, 9), (4, 26), 50, 7), (3, 2, "b", (3, 9), (5, 9), 50, 7)]
    reviews = make_reviews(
        "review_id revision market reviewed_at landed_at rating fare_cents", *rows
    )
    keys = {"reviews_by_market": ["a", "b"], "reviews_by_zone": ["inner", "outer"]}
    mappings = [
        ("reviews_by_market", "reviews_by_zone", *pair)
        for pair in [("a", ["inner"]), ("b", ["outer"])]
    ]
    assert result(
        upkeep.revised_totals_job, keys, key_mappings=mappings, reviews=reviews
    ) == [
        ("inner", date(2024, 3, 1), 1, 5, 0, 0),
        ("outer", date(2024, 3, 2), 1, 20, 1, 60),
    ]


def test_refund_in_latest_revision_deletes_review_regardless_of_arrival_order(result):
    refunded_rows = [
        (1, 1, "a", (3, 1), 10),
        (1, 3, "a", (4, 2), 0),
        (1, 2, "a", (5, 9), 20),
    ]
    reinstated_rows = [(2, 1, "a", (3, 1), -5), (2, 2, "b", (4, 2), 40)]
    rows = [
        *refunded_rows,
        *reinstated_rows,
        (3, 1, "b", (3, 1), None),
        (4, 2, "b", (3, 1), 80),
        (4, 1, "b", (4, 2), 0),
    ]
    reviews = make_reviews("review_id revision market landed_at fare_cents", *rows)
    actual = result(
        upkeep.withdrawn_reviews_job, {"reviews_by_market": ["a", "b"]}, reviews=reviews
    )
    assert actual == [("a", 0, 1, 0, 0), ("b", 1, 0, 3, 120)]


def test_percentiles_use_only_valid_ratings_within_each_market(result):
    ratings = [
        ("a", 0),
        ("a", 50),
        ("a", 50),
        ("a", 100),
        ("a", 101),
        ("a", -1),
        ("b", 0),
        ("c", None),
    ]
    reviews = make_reviews(
        "review_id market rating",
        *((review_id, *row) for review_id, row in enumerate(ratings)),
    )
    actual = result(
        correlations.rating_percentiles_job,
        {"reviews_by_market": ["a", "b", "c"]},
        reviews=reviews,
    )
    assert [row[-1] for row in actual] == [0.25, 0.75, 0.75, 1.0, None, None, 1.0, None]
