"""Tests for flow execution: outputs, hooks, fan-out by key, gates, failures and restarts."""

import threading
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from keyloom import (
    KEY,
    Catalog,
    DataChecks,
    FileDataset,
    FileFormat,
    Flow,
    Hooks,
    KeyedView,
    KeyMapping,
    MemoryDataset,
    PartitionedDataset,
    Rule,
    RunLog,
    Signal,
    Step,
    run_flow,
)
from keyloom.errors import (
    CheckFailedError,
    DeclarationError,
    FlowError,
    GateClosedError,
    PartitionFailureError,
    UndeclaredKeyError,
    UnmappedKeyError,
    PartitionKeyMismatchError,
)
from keyloom.monitoring import assets, gates, runs, steps
from keyloom.plans.declarations import Gate
from keyloom.plans.flow import pass_on
from keyloom.plans.run_log import EVENT_COLUMNS
from keyloom.streaming.landing import LandingZone
from keyloom.streaming.sensors import raise_failure_alerts
from tests.helpers import get_data_file_mtimes, create_keyed_df, collect_rows

KEYS = ["p1", "p2", "p3", "p4"]
MANY_TO_ONE_MAPPING = KeyMapping.between(
    KEYS, ["a", "b"], {"p1": "a", "p2": "a", "p3": "b"}
)


class RecordingHooks(Hooks):
    def __init__(self):
        self.calls = []
        for hook_name in vars(Hooks):
            if hook_name.startswith(("before", "after", "on")):
                setattr(
                    self,
                    hook_name,
                    lambda *_, hook_name=hook_name: self.calls.append(hook_name),
                )


class FlakyFunction:
    """A step function that raises on its first ``failures`` calls, then returns its input unchanged."""

    def __init__(self, failures):
        self.failures, self.calls = failures, 0

    def __call__(self, value):
        self.calls += 1
        if self.calls <= self.failures:
            raise OSError("made up for the test")
        return value


@pytest.fixture
def log(spark, tmp_path):
    return RunLog(spark, str(tmp_path / "log"), "dev")


@pytest.fixture
def catalog(spark, tmp_path):
    df = create_keyed_df(spark, ("p1", 1), ("p2", 2), ("p2", 2), ("p3", 3))
    datasets = {
        "number": MemoryDataset(3),
        "rows": MemoryDataset(df),
        "source": KeyedView(lambda: df, KEYS),
        "same": PartitionedDataset(spark, str(tmp_path / "same"), KEYS),
        "ns.merged": PartitionedDataset(spark, str(tmp_path / "merged"), ["a", "b"]),
        "table": FileDataset(spark, str(tmp_path / "table")),
        "ready": Signal(),
    }
    return Catalog(
        datasets,
        {
            ("source", "ns.merged"): MANY_TO_ONE_MAPPING,
            ("same", "ns.merged"): MANY_TO_ONE_MAPPING,
        },
    )


def test_outputs_are_matched_by_position_or_by_name(catalog, log):
    flow = Flow(
        [
            Step(
                "pair",
                lambda n, step: (n, n + step),
                ["number", "params:step"],
                ["low", "high"],
            ),
            Step(
                "named",
                lambda a, b: {"product": a * b, "ns.sum": a + b},
                ["low", "high"],
                ["ns.sum", "ns.product"],
            ),
        ]
    )
    result = run_flow(flow, catalog, log.open("job", {"step": 2}))
    assert [result.load(name) for name in ("low", "high", "ns.sum", "ns.product")] == [
        3,
        5,
        8,
        15,
    ]


@pytest.mark.parametrize("returned", [1, (1,), (1, 2, 3), {"a": 1, "c": 2}, (1, None)])
def test_step_must_return_all_declared_outputs(catalog, log, returned):
    with pytest.raises(FlowError):
        run_flow(
            Flow([Step("step", lambda: returned, [], ["a", "b"])]),
            catalog,
            log.open("job"),
        )


@pytest.mark.parametrize(
    ("inputs", "outputs", "keys", "error"),
    [
        (["source"], ["same", "table"], None, FlowError),
        (["source"], ["same", "uncatalogued"], None, FlowError),
        (["made_by_nobody"], ["table"], None, FlowError),
        (["source"], ["same"], {"source": ["p9"]}, UndeclaredKeyError),
        (["source"], ["table"], {"source": ["p1"]}, FlowError),
    ],
)
def test_invalid_run_is_rejected_before_any_step_executes(
    catalog, log, inputs, outputs, keys, error
):
    first = FlakyFunction(0)
    flow = Flow(
        [
            Step("first", first, ["number"], ["ready"]),
            Step("second", pass_on, [*inputs, "ready"], outputs),
        ]
    )
    with pytest.raises(error):
        run_flow(flow, catalog, log.open("job"), keys=keys)
    assert first.calls == 0


def test_catalog_rejects_callable_key_mappings():
    with pytest.raises(DeclarationError):
        Catalog({}, {("days", "weeks"): lambda key: key})


def test_hooks_are_called_in_order(catalog, log):
    recorder = RecordingHooks()
    run_flow(
        Flow([Step("copy", pass_on, ["number"], ["copy"])]),
        catalog,
        log.open("job"),
        hooks=[recorder],
    )
    expected_calls = "before_run before_load after_load before_step after_step before_save after_save after_run"
    assert recorder.calls == expected_calls.split()


def test_failure_triggers_error_hooks_and_is_logged_and_raised(catalog, log):
    recorder = RecordingHooks()
    sink = FlakyFunction(0)
    flow = Flow(
        [
            Step("first", FlakyFunction(9), ["number"], ["ready"]),
            Step("second", sink, ["number", "ready"]),
        ]
    )
    with pytest.raises(OSError):
        run_flow(flow, catalog, log.open("job"), hooks=[recorder], retries=1)
    assert (recorder.calls.count("on_step_error"), recorder.calls[-1], sink.calls) == (
        2,
        "on_run_error",
        0,
    )
    report_df = steps.build_failure_report(log.runs(), log.events())
    assert collect_rows(report_df) == [
        ("job", "first", "OSError", 2, 1, 0, "made up for the test")
    ]


def test_failure_alerts_stream_from_run_log_one_file_per_batch(
    spark, catalog, log, tmp_path
):
    with pytest.raises(OSError):
        run_flow(
            Flow([Step("sink", FlakyFunction(1), ["number"])]),
            catalog,
            log.open("job", run_id=4),
        )
    checkpoint = tmp_path / "progress"
    events = LandingZone(
        spark,
        f"{log.folder}/events",
        EVENT_COLUMNS,
        str(checkpoint),
        FileFormat("json"),
        batch_size=1,
    )
    alerts = raise_failure_alerts(events, log.runs(), str(tmp_path / "alerts"))
    assert collect_rows(alerts.read(), "run_id", "env", "alert_text") == [
        (4, "dev", "OSError: made up for the test")
    ]
    assert (checkpoint / "commits" / "3").exists()


def test_retries_recover_from_transient_failures(catalog, log):
    run_flow(
        Flow([Step("sink", FlakyFunction(2), ["number"])]),
        catalog,
        log.open("job"),
        retries=2,
    )
    assert collect_rows(
        steps.build_failure_report(log.runs(), log.events()), "failures", "recovered"
    ) == [(2, 2)]
    assert collect_rows(
        runs.summarise_run_outcomes(log.runs(), log.events()),
        "status",
        "tasks_succeeded",
    ) == [("success", 1)]


@pytest.mark.parametrize("rules", [{"on_load": "rows"}, {"on_save": "table"}])
def test_data_checks_reject_invalid_data(catalog, log, rules):
    checks = DataChecks(
        **{phase: {name: [Rule("small", "value < 3")]} for phase, name in rules.items()}
    )
    with pytest.raises(CheckFailedError):
        run_flow(
            Flow([Step("copy", pass_on, ["rows"], ["table"])]),
            catalog,
            log.open("job"),
            hooks=[checks],
        )
    assert not catalog["table"].exists()


def test_independent_steps_run_concurrently(catalog, log):
    barrier = threading.Barrier(2, timeout=30)
    run_flow(
        Flow([Step("one", barrier.wait), Step("two", barrier.wait)]),
        catalog,
        log.open("job"),
    )


def test_intermediate_is_cached_only_while_multiple_steps_need_it(catalog, log):
    cache_states = []
    consumers = [
        Step(name, lambda df: cache_states.append(df.is_cached), ["shared"])
        for name in ("one", "two")
    ]
    flow = Flow(
        [Step("make", lambda df: df.distinct(), ["rows"], ["shared"]), *consumers]
    )
    assert not run_flow(flow, catalog, log.open("job")).load("shared").is_cached
    run_flow(flow.select(to_steps=["one"]), catalog, log.open("job"))
    assert cache_states == [True, True, False]


def test_restart_reruns_only_incomplete_or_in_memory_steps(catalog, log):
    persisted = FlakyFunction(0)
    in_memory = FlakyFunction(0)
    sink = FlakyFunction(1)
    flow = Flow(
        [
            Step("stored", persisted, ["rows"], ["table"]),
            Step("unstored", in_memory, ["table"], ["passing"]),
            Step("last", sink, ["passing"]),
        ]
    )
    with pytest.raises(OSError):
        run_flow(flow, catalog, log.open("job", run_id=7))
    for _ in range(2):
        run_flow(flow, catalog, log.open("job", run_id=7))
    assert (persisted.calls, in_memory.calls, sink.calls) == (1, 2, 2)
    assert collect_rows(log.materializations(), "asset_key", "row_count") == [
        ("dev/passing", None),
        ("dev/table", 4),
    ]


def test_run_cannot_resume_with_different_parameters(log):
    log.open("job", {"size": 1}, run_id=7)
    with pytest.raises(FlowError):
        log.open("job", {"size": 2}, run_id=7)


def test_schedule_gaps_and_reruns_are_detected_from_run_log(catalog, log):
    flow = Flow([Step("sink", FlakyFunction(1), ["number"])])
    with pytest.raises(OSError):
        run_flow(
            flow,
            catalog,
            log.open("job", run_id=1, scheduled_for=datetime(2024, 3, 1, 2, 30)),
        )
    run_flow(flow, catalog, log.open("job", run_id=2, parent_run_id=1))
    run_flow(
        flow,
        catalog,
        log.open("job", run_id=3, scheduled_for=datetime(2024, 3, 3, 2, 30)),
    )
    assert collect_rows(
        runs.find_schedule_gaps(log.runs(), log.events()), "day_count", "runs_launched"
    ) == [(2, 1)]
    lineage_df = runs.resolve_rerun_lineage(log.runs(), log.events())
    assert collect_rows(lineage_df, "run_id", "root_run_id", "family_succeeded") == [
        (1, 1, True),
        (2, 1, True),
        (3, 3, True),
    ]


def test_scatter_map_and_gather_preserve_all_rows(catalog, log):
    flow = Flow(
        [
            Step("scatter", pass_on, ["rows"], ["same"]),
            Step("merge", pass_on, ["same"], ["ns.merged"], row_by_row=True),
            Step("gather", pass_on, ["ns.merged"], ["table"]),
        ]
    )
    gathered_df = run_flow(flow, catalog, log.open("job")).load("table")
    assert collect_rows(gathered_df) == [
        ("a", 1, "p1"),
        ("a", 2, "p2"),
        ("a", 2, "p2"),
        ("b", 3, "p3"),
    ]
    materializations_df = log.materializations().filter("step_name = 'merge'")
    assert collect_rows(
        materializations_df, "asset_key", "upstream_key", "downstream_key", "row_count"
    ) == [
        ("dev/ns/merged", "p1", "a", 1),
        ("dev/ns/merged", "p2", "a", 2),
        ("dev/ns/merged", "p3", "b", 1),
    ]
    assert assets.get_latest_versions(log.events()).count() == 6


def test_selected_key_propagates_downstream_and_merged_partition_stays_complete(
    catalog, log
):
    def build_flow(factor):
        scale_step = Step(
            "scale",
            lambda df: df.withColumn("value", df.value * factor),
            ["source"],
            ["same"],
        )
        return Flow([scale_step, Step("merge", pass_on, ["same"], ["ns.merged"])])

    run_flow(build_flow(1), catalog, log.open("job"))
    mtimes_before = get_data_file_mtimes(
        catalog["ns.merged"].folder("b")
    ) | get_data_file_mtimes(catalog["same"].folder("p2"))
    run_flow(build_flow(10), catalog, log.open("job"), keys={"source": ["p1"]})
    assert collect_rows(catalog.load("ns.merged"), KEY, "value") == [
        ("a", 2),
        ("a", 2),
        ("a", 10),
        ("b", 3),
    ]
    assert (
        get_data_file_mtimes(catalog["ns.merged"].folder("b"))
        | get_data_file_mtimes(catalog["same"].folder("p2"))
        == mtimes_before
    )


def test_resuming_with_more_keys_reruns_downstream_step(catalog, log):
    flow = Flow(
        [
            Step("copy", pass_on, ["source"], ["same"]),
            Step("gather", pass_on, ["same"], ["table"]),
        ]
    )
    assert (
        run_flow(flow, catalog, log.open("job", run_id=1), keys={"source": ["p1"]})
        .load("table")
        .count()
        == 1
    )
    mtimes_before = get_data_file_mtimes(catalog["same"].folder("p1"))
    assert run_flow(flow, catalog, log.open("job", run_id=1)).load("table").count() == 4
    assert get_data_file_mtimes(catalog["same"].folder("p1")) == mtimes_before


def test_empty_key_selection_produces_empty_output(catalog, log):
    flow = Flow(
        [
            Step("copy", pass_on, ["source"], ["same"]),
            Step("gather", pass_on, ["same"], ["table"]),
        ]
    )
    assert (
        run_flow(flow, catalog, log.open("job"), keys={"source": []})
        .load("table")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    ("whole_inputs", "side_keys"), [([], ["p3"]), (["same"], ["p1", "p2", "p3"])]
)
def test_side_input_is_pruned_to_selected_keys_unless_in_whole_inputs(
    catalog, log, whole_inputs, side_keys
):
    def add_side_input_keys(main_df, side_df):
        scanned_keys = [
            key
            for key in KEYS
            if any(catalog["same"].folder(key) in path for path in side_df.inputFiles())
        ]
        return main_df.withColumn("side", lit(scanned_keys))

    catalog["same"].save(catalog.load("rows"))
    step = Step(
        "step",
        add_side_input_keys,
        ["source", "same"],
        ["ns.merged"],
        whole_inputs=whole_inputs,
    )
    run_flow(Flow([step]), catalog, log.open("job"), keys={"source": ["p3"]})
    assert collect_rows(catalog.load("ns.merged"), KEY, "side") == [("b", side_keys)]


def test_per_key_step_runs_on_each_partition_without_key_column(catalog, log):
    def compute_total(df, factor):
        assert df.columns == ["value"]
        return df.agg((F.sum("value") * factor).alias("total"))

    flow = Flow(
        [
            Step(
                "total",
                compute_total,
                ["source", "number"],
                ["ns.merged"],
                per_key=True,
            )
        ]
    )
    merged_df = run_flow(flow, catalog, log.open("job")).load("ns.merged")
    assert collect_rows(merged_df, KEY, "upstream_key", "total") == [
        ("a", "p1", 3),
        ("a", "p2", 12),
        ("b", "p3", 9),
    ]
    assert (
        run_flow(flow, catalog, log.open("job"), keys={"source": ["p4"]})
        .load("ns.merged")
        .count()
        == 3
    )
    with pytest.raises(FlowError, match="per key"):
        run_flow(
            Flow(
                [
                    Step(
                        "total",
                        compute_total,
                        ["rows", "number"],
                        ["table"],
                        per_key=True,
                    )
                ]
            ),
            catalog,
            log.open("job"),
        )


def test_unmapped_rows_fail_step_or_are_dropped_and_logged(spark, catalog, log):
    catalog["same"].save(create_keyed_df(spark, ("p1", 1), ("p4", 4), ("p4", 5)))
    with pytest.raises(UnmappedKeyError, match="p4"):
        run_flow(
            Flow([Step("merge", pass_on, ["same"], ["ns.merged"])]),
            catalog,
            log.open("job"),
        )
    assert (
        not catalog["ns.merged"].exists()
        and log.events().filter("event_type LIKE '%success'").isEmpty()
    )

    run_flow(
        Flow([Step("merge", pass_on, ["same"], ["ns.merged"], on_unmapped="drop")]),
        catalog,
        log.open("job"),
    )
    unmapped_events_df = log.events().filter("event_type = 'stranded'")
    assert collect_rows(
        unmapped_events_df, "dataset_name", "upstream_key", "row_count"
    ) == [("ns.merged", "p4", 2)]


def test_emptied_partition_is_logged_with_zero_row_count(catalog, log):
    for minimum in (0, 3):
        step = Step(
            "keep",
            lambda df, minimum: df.filter(df.value >= minimum),
            ["source", "params:least"],
            ["same"],
        )
        run_flow(Flow([step]), catalog, log.open("job", {"least": minimum}))
    assert collect_rows(
        assets.get_latest_versions(log.events()), "downstream_key", "row_count"
    ) == [("p1", 0), ("p2", 0), ("p3", 1)]


def test_evaluation_error_in_final_output_fails_run(catalog, log):
    step = Step(
        "divide",
        lambda df: df.repartition(2).select(1 / (df.value - 2)),
        ["rows"],
        ["unstored"],
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run_flow(Flow([step]), catalog, log.open("job"))
    assert collect_rows(
        runs.summarise_run_outcomes(log.runs(), log.events()), "status"
    ) == [("failure",)]
    assert log.materializations().isEmpty()


@pytest.mark.parametrize("output", ["same", "ns.merged"])
def test_step_cannot_write_outside_selected_keys(catalog, log, output):
    step = Step("step", lambda df: df.withColumn(KEY, lit("p1")), ["source"], [output])
    with pytest.raises(PartitionKeyMismatchError, match="p1"):
        run_flow(Flow([step]), catalog, log.open("job"), keys={"source": ["p3"]})
    assert not catalog[output].exists()


def test_gate_opens_only_when_every_key_has_signalled(catalog, log):
    copy_step = Step("copy", pass_on, ["source"], ["same", "ready"])
    flow = Flow([copy_step, Step("collect", pass_on, ["same", "ready"], ["table"])])

    def get_gate_status():
        return collect_rows(
            gates.status(log.events(), [Gate("ready", ["copy"], KEYS)]),
            "is_open",
            "missing_keys",
        )

    with pytest.raises(GateClosedError, match="p3"):
        run_flow(
            flow, catalog, log.open("job", run_id=1), keys={"source": ["p1", "p2"]}
        )
    with pytest.raises(GateClosedError, match="p3"):
        run_flow(flow.select(names=["collect"]), catalog, log.open("job", run_id=1))
    assert (catalog["table"].exists(), get_gate_status()) == (
        False,
        [(False, ["p3", "p4"])],
    )
    run_flow(flow, catalog, log.open("job", run_id=1), keys={"source": ["p3", "p4"]})
    assert (catalog.load("table").count(), get_gate_status()) == (4, [(True, [])])


def test_key_failure_also_fails_keys_with_same_target_partition(catalog, log):
    def fail_on_p1(df):
        if df.filter(df[KEY] == "p1").count():
            raise PartitionFailureError({"p1": "made up for the test"})
        return df

    with pytest.raises(PartitionFailureError):
        run_flow(
            Flow([Step("step", fail_on_p1, ["source"], ["ns.merged"])]),
            catalog,
            log.open("job", run_id=1),
        )
    assert catalog["ns.merged"].available_keys() == ["b"]
    assert collect_rows(steps.find_failing_tasks(log.events()), "upstream_key") == [
        ("p1",),
        ("p2",),
    ]

    mtimes_before = get_data_file_mtimes(catalog["ns.merged"].folder("b"))
    run_flow(
        Flow([Step("step", pass_on, ["source"], ["ns.merged"])]),
        catalog,
        log.open("job", run_id=1),
    )
    assert catalog.load("ns.merged").count() == 4
    assert get_data_file_mtimes(catalog["ns.merged"].folder("b")) == mtimes_before


def test_isolate_keys_limits_task_failure_to_affected_partition(catalog, log):
    step = Step(
        "divide",
        lambda df: df.repartition(2).withColumn("x", 1 / (df.value - 2)),
        ["source"],
        ["same"],
    )
    with pytest.raises(
        PartitionFailureError, match="'p2': .*DIVIDE_BY_ZERO"
    ) as exc_info:
        run_flow(Flow([step]), catalog, log.open("job"), isolate_keys=True)
    assert (list(exc_info.value.failures), catalog["same"].available_keys()) == (
        ["p2"],
        ["p1", "p3"],
    )
