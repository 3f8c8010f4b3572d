"""Tests for streaming jobs across restarts, batch replays and runs with no new data."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from keyloom.jobs import streams, streams_sql
from keyloom.streaming.landing import LandingZone
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, connect, get_data_file_mtimes, collect_rows

REFERENCE_QUERIES = {
    streams.incremental_partitioned_ingest: streams_sql.INGESTED_MARKETS,
    streams.stream_shuttle_upsert: streams_sql.CURRENT_FLEET,
    streams.stream_file_arrivals: streams_sql.CURRENT_FILES,
    streams.stream_routed_totals: streams_sql.DAILY_ZONE_TOTALS,
    streams.stream_failure_alerts: streams_sql.FAILURE_ALERTS,
    streams.stream_gate_release: streams_sql.GATE_RELEASES,
    streams.stream_overdue_gates: streams_sql.OVERDUE_GATES,
}


@pytest.fixture(scope="module", autouse=True)
def stop_after_every_batch():
    """Fail each query after it writes a batch but before the checkpoint commit, then restart it to force a replay."""
    original_catch_up = LandingZone.catch_up

    def catch_up_with_restart(landing, rows, handle):
        def process_batch_then_fail(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise OSError("a stop that is made up for the test")

        try:
            original_catch_up(landing, rows, process_batch_then_fail)
        except StreamingQueryException as error:
            assert "made up for the test" in str(error)
            original_catch_up(landing, rows, handle)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(LandingZone, "catch_up", catch_up_with_restart)
        yield


@pytest.mark.parametrize("tables", ["awkward"])
@pytest.mark.parametrize("report", REFERENCE_QUERIES)
def test_batch_replay_is_idempotent(result_of, folders, report, tables):
    assert_same_rows(
        result_of(report, tables),
        connect(folders[tables]).sql(REFERENCE_QUERIES[report]).to_arrow_table(),
    )


def test_ingests_only_new_files_regardless_of_mtime(workspace, tmp_path):
    landing_dir = str(tmp_path / "landing")
    reviews_df = workspace.table("reviews")
    reviews_df.filter("revision > 0").write.parquet(f"{landing_dir}/first")
    markets = streams.ingest_reviews(workspace, landing_dir)
    mtimes_before = get_data_file_mtimes(markets.path)
    streams.ingest_reviews(workspace, landing_dir)
    assert get_data_file_mtimes(markets.path) == mtimes_before

    reviews_df.filter("revision <= 0").write.parquet(f"{landing_dir}/second")
    for path in get_data_file_mtimes(f"{landing_dir}/second"):
        os.utime(path, (0, 0))
    streams.ingest_reviews(workspace, landing_dir)
    assert mtimes_before.items() < get_data_file_mtimes(markets.path).items()
    assert markets.read().count() == reviews_df.count()


def test_gate_is_released_only_when_every_key_has_signalled(workspace, tmp_path):
    landing_dir = str(tmp_path / "landing")
    signals_df = workspace.table("run_events").filter(
        "run_id = 1 AND dataset_name = 'zones_ready'"
    )
    signals_df.filter("downstream_key <> 'outer'").write.parquet(f"{landing_dir}/first")
    assert streams.watch_gates(workspace, landing_dir).read().count() == 0
    signals_df.filter("downstream_key = 'outer'").write.parquet(f"{landing_dir}/second")
    assert collect_rows(
        streams.watch_gates(workspace, landing_dir).read(), "run_id", "key_count"
    ) == [(1, 3)]


def test_deduplicates_file_arrivals_within_a_batch(workspace, tmp_path):
    file_record = (1, 7, "daily_flights", "raw/daily/d2.csv", None, "flight_code\nF1")
    write_table(tmp_path / "landing", "landed_files", [file_record, file_record])
    assert collect_rows(
        streams.load_arrivals(workspace, str(tmp_path / "landing")).read(), "line_no"
    ) == [(1,), (2,)]


def test_overdue_gate_is_reported_once_when_event_time_passes_deadline(
    workspace, tmp_path
):
    start = datetime(1969, 12, 31, 23, 50)
    tick = timedelta(microseconds=1)
    deadline = start + timedelta(minutes=30)

    def make_start(run_id, logged_at):
        return {
            "run_id": run_id,
            "event_type": "step_start",
            "step_name": "summarise_zone",
            "logged_at": logged_at,
        }

    def make_signals(run_id, logged_at, *keys):
        signal = {
            "run_id": run_id,
            "event_type": "materialized",
            "dataset_name": "zones_ready",
            "logged_at": logged_at,
        }
        return [signal | {"downstream_key": key} for key in keys]

    def run_batch(batch_name, *events):
        write_table(tmp_path / "landing" / batch_name, "run_events", list(events))
        return collect_rows(
            streams.watch_deadlines(
                workspace, str(tmp_path / "landing"), wait_minutes=30
            ).load()
        )

    assert (
        run_batch(
            "early",
            *make_signals(1, start - tick, "inner"),
            *make_signals(3, start, "inner"),
        )
        == []
    )
    assert (
        run_batch(
            "begun",
            make_start(1, start),
            make_start(2, start),
            *make_signals(2, deadline, "inner", "outer"),
        )
        == []
    )
    assert (
        run_batch(
            "just in time",
            *make_signals(2, deadline, ""),
            *make_signals(1, deadline, "inner", "stray"),
        )
        == []
    )
    expected = [(1, "zones_ready", start, 1, ["", "outer"])]
    assert (
        run_batch(
            "another run",
            {"run_id": 9, "event_type": "run_start", "logged_at": deadline + tick},
        )
        == expected
    )
    late_events = [
        make_start(1, deadline + tick),
        make_start(2, deadline + tick),
        *make_signals(1, start + timedelta(days=1), "", "outer"),
    ]
    assert run_batch("late", *late_events) == expected
