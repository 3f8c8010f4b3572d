"""Tests for flows built from configuration tables."""

import pytest

from keyloom import Flow, RunLog, Step, Workspace, run_flow
from keyloom.errors import DeclarationError, FlowError, UnmappedKeyError
from keyloom.jobs import preparation_sql, routing_sql
from keyloom.jobs.configured_flows import configured_flow_job, run_configured
from keyloom.jobs.configured_flows_sql import ZONE_REPORT_LOG
from keyloom.monitoring import gates, lineage
from keyloom.plans.configured import build_catalog, build_flow
from keyloom.plans.declarations import ConfigTables
from keyloom.plans.flow import pass_on
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, connect, collect_rows


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("report", [configured_flow_job])
def test_zone_report_runs_only_required_steps(result_of, folders, report, tables):
    assert_same_rows(
        result_of(report, tables),
        connect(folders[tables]).sql(ZONE_REPORT_LOG).to_arrow_table(),
    )


def test_keys_can_be_routed_to_first_target_only(workspace):
    with pytest.raises(UnmappedKeyError):
        run_configured(
            workspace, flows=["market_routing"], all_targets=False, retries=0
        )
    write_log = run_configured(
        workspace, flows=["market_routing"], all_targets=False, on_unmapped="drop"
    )
    write_log = write_log.where("step_name = 'merge_zones'")
    expected_sql = (
        f"SELECT downstream_key, row_count FROM ({routing_sql.MERGED_ZONES}) ORDER BY 1"
    )
    row_counts = write_log.groupBy("downstream_key").sum("row_count")
    assert (
        collect_rows(row_counts)
        == connect(workspace.data_dir).sql(expected_sql).fetchall()
    )


def test_project_runs_end_to_end_and_log_supports_monitoring(spark, folders, tmp_path):
    workspace = Workspace(spark, folders["small"], str(tmp_path))
    steps = [
        step for step in workspace.declarations.steps if step.flow_name != "drafts"
    ]
    flows = {step.flow_name for step in steps}
    write_log = run_configured(
        workspace, flows=flows, retries=0, on_unmapped="drop"
    ).toPandas()
    assert set(write_log.dataset_name) == {
        name for step in steps for name in step.outputs
    }

    row_counts = write_log.groupby("dataset_name").row_count.sum()
    connection = connect(folders["small"])
    assert row_counts["reviews_by_desk"] == len(
        connection.sql(routing_sql.REVIEWS_AT_ALL_DESKS).df()
    )
    assert row_counts["preprocessed_shuttles"] == len(
        connection.sql(preparation_sql.CLEAN_SHUTTLES).df()
    )
    assert (
        row_counts["reviews_by_day"]
        == row_counts["reviews_by_week"]
        == row_counts["reviews_by_quarter"]
    )

    events = workspace.log.events()
    assert (
        collect_rows(gates.status(events, workspace.declarations.gates()), "is_open")
        == [(True,)] * 3
    )
    assert lineage.stale(events, workspace.declarations).isEmpty()

    align_log = run_configured(
        workspace, names=["align_fleet"], keys={"shuttles_by_market": ["low_orbit"]}
    )
    assert collect_rows(align_log, "upstream_key", "downstream_key") == [
        ("low_orbit", "low_orbit")
    ]


def test_dataset_with_suffix_names_files_by_partition_key(spark, tmp_path):
    write_table(
        tmp_path,
        "catalog_entries",
        [(name, "partitioned", name, ".csv", None) for name in ("raw", "out")],
    )
    write_table(
        tmp_path,
        "declared_keys",
        [(1, "raw", "1"), (2, "raw", "2"), (3, "out", "1"), (4, "out", "2")],
    )
    write_table(tmp_path, "key_mappings", [])
    write_table(tmp_path, "flow_steps", [("copy", "flow", [], ["raw"], ["out"])])
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "1.csv").write_text("a,b\nx,y\n")
    config = ConfigTables(spark, str(tmp_path))
    flow = build_flow(config, {"copy": pass_on})
    catalog = build_catalog(spark, config, flow, str(tmp_path))
    run_flow(flow, catalog, RunLog(spark, str(tmp_path / "log")).open("job"))
    assert [path.read_text() for path in tmp_path.glob("out/1.csv/part-*")] == [
        "a,b,upstream_key\nx,y,1\n"
    ]


def test_rejects_step_with_missing_function_or_mixed_outputs(spark, folders, tmp_path):
    workspace = Workspace(spark, folders["small"], str(tmp_path))
    with pytest.raises(DeclarationError, match="draft.digest_desks"):
        run_configured(workspace, tags=["draft"])
    flow = build_flow(
        workspace.declarations,
        {"draft.digest_desks": pass_on},
        names=["draft.digest_desks"],
    )
    with pytest.raises(FlowError, match="mixes"):
        workspace.launch(
            "draft",
            flow,
            build_catalog(spark, workspace.declarations, flow, workspace.root),
        )


@pytest.mark.parametrize(
    ("kind", "base_path"), [("file", "a/../../b"), ("file", "/"), ("pickle", "a")]
)
def test_rejects_catalog_entry_with_unknown_kind_or_path_outside_root(
    spark, tmp_path, kind, base_path
):
    write_table(tmp_path, "catalog_entries", [("out", kind, base_path, None, None)])
    flow = Flow([Step("step", pass_on, ["in"], ["out"])])
    with pytest.raises(DeclarationError):
        build_catalog(spark, ConfigTables(spark, str(tmp_path)), flow, str(tmp_path))
