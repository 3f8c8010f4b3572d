"""Tests for flow construction, step selection and parameter resolution."""

from datetime import date

import pytest

from keyloom import Flow, Step
from keyloom.errors import FlowError, ParameterError
from keyloom.plans.flow import pass_on
from keyloom.plans.parameters import get_parameter, resolve_parameters

FLOW = Flow(
    [
        Step(
            "b.c.report", pass_on, ["left", "right"], ["report"], ["daily"], "reporting"
        ),
        Step("clean", pass_on, ["raw", "params:limit"], ["clean"], ["daily", "base"]),
        Step("b.left", pass_on, ["clean"], ["left"], ["base"]),
        Step("bc.right", pass_on, ["clean", "side"], ["right"]),
    ]
)
DEFAULTS = {
    "rate": 0.5,
    "count": 3,
    "anything": None,
    "period": {"first": date(2024, 1, 1), "days": 31},
}


def test_steps_are_topologically_sorted():
    layers = [sorted(step.name for step in layer) for layer in FLOW.layers]
    assert layers == [["clean"], ["b.left", "bc.right"], ["b.c.report"]]
    assert FLOW.free_inputs == {"raw", "side"}


@pytest.mark.parametrize(
    ("selection", "names"),
    [
        ({}, "b.c.report b.left bc.right clean"),
        ({"flows": ["reporting"]}, "b.c.report"),
        ({"names": "clean"}, "clean"),
        ({"tags": ["daily", "base"]}, "b.c.report b.left clean"),
        ({"namespaces": ["b"]}, "b.c.report b.left"),
        ({"from_steps": ["b.left"]}, "b.c.report b.left"),
        ({"to_steps": ["bc.right"]}, "bc.right clean"),
        ({"from_inputs": ["side"]}, "b.c.report bc.right"),
        ({"to_outputs": ["left"]}, "b.left clean"),
        (
            {"from_inputs": ["clean"], "to_outputs": ["report"], "tags": ["base"]},
            "b.left",
        ),
    ],
)
def test_select_returns_matching_steps(selection, names):
    assert sorted(FLOW.select(**selection).steps) == names.split()


@pytest.mark.parametrize(
    "selection",
    [
        {"names": ["clean", "typo"]},
        {"tags": []},
        {"flows": ["reporting"], "tags": ["base"]},
    ],
)
def test_select_rejects_unknown_steps_and_empty_selections(selection):
    with pytest.raises(FlowError):
        FLOW.select(**selection)


@pytest.mark.parametrize(
    "wirings",
    [
        [("same", [], ["a"]), ("same", [], ["b"])],
        [("one", [], ["a"]), ("two", [], ["a"])],
        [("one", ["b"], ["a"]), ("two", ["a"], ["b"])],
        [("one", "raw", ["a"])],
    ],
)
def test_rejects_invalid_flow_definitions(wirings):
    with pytest.raises(FlowError):
        Flow(Step(name, pass_on, inputs, outputs) for name, inputs, outputs in wirings)


def test_namespaces_share_only_free_inputs_and_parameters():
    combined_flow = FLOW.namespaced("x", tags=["new"]) + FLOW.namespaced("y")
    step = combined_flow.steps["x.clean"]
    assert (step.inputs, step.outputs, step.tags) == (
        ["raw", "params:limit"],
        ["x.clean"],
        ["daily", "base", "new"],
    )
    assert combined_flow.steps["y.bc.right"].inputs == ["y.clean", "side"]
    assert combined_flow.steps["y.bc.right"].namespace == "y.bc"


def test_overrides_are_deep_merged_without_mutating_defaults():
    resolved = resolve_parameters(
        DEFAULTS,
        {"rate": 1, "anything": [1], "extra": "x", "period": {"first": "2024-02-03"}},
    )
    period = {"first": date(2024, 2, 3), "days": 31}
    assert resolved == {
        "rate": 1.0,
        "count": 3,
        "anything": [1],
        "period": period,
        "extra": "x",
    }
    assert resolve_parameters(DEFAULTS)["period"] == {
        "first": date(2024, 1, 1),
        "days": 31,
    }


@pytest.mark.parametrize(
    "overrides",
    [
        {"count": "3"},
        {"count": 1.5},
        {"count": True},
        {"rate": None},
        {"period": 7},
        {"period": {"first": "May"}},
        [],
    ],
)
def test_rejects_override_with_wrong_type(overrides):
    with pytest.raises(ParameterError):
        resolve_parameters(DEFAULTS, overrides)


def test_get_parameter_returns_all_parameters_or_one_by_path():
    assert (
        get_parameter(DEFAULTS, "parameters"),
        get_parameter(DEFAULTS, "params:period.days"),
    ) == (DEFAULTS, 31)
    with pytest.raises(ParameterError):
        get_parameter(DEFAULTS, "params:count.digits")
