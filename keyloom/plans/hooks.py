"""Lifecycle hooks for runs, steps, and dataset loads and saves."""

from collections.abc import Mapping, Sequence
from typing import Any

from keyloom.operators.checks import Rule, enforce_rules
from keyloom.plans.flow import Step


class Hooks:
    """Base class for lifecycle hooks; override the ones you need. An error in a load or save hook fails the step.

    Independent steps run in separate threads, so hooks may be called concurrently.
    """

    def before_run(self, run_id: int) -> None:
        """Called when a launch starts."""

    def after_run(self, run_id: int) -> None:
        """Called after every step of a launch has finished."""

    def on_run_error(self, run_id: int, error: Exception) -> None:
        """Called when a launch fails, before the error is re-raised."""

    def before_step(self, step: Step, inputs: Mapping[str, Any]) -> None:
        """Called before a step's function runs."""

    def after_step(self, step: Step, outputs: Mapping[str, Any]) -> None:
        """Called after a step's function returns, before any output is saved."""

    def on_step_error(self, step: Step, error: Exception) -> None:
        """Called when a step attempt fails."""

    def before_load(self, step: Step, name: str) -> None:
        """Called before a dataset is loaded."""

    def after_load(self, step: Step, name: str, value: Any) -> None:
        """Called after a dataset is loaded."""

    def before_save(self, step: Step, name: str, value: Any) -> None:
        """Called before a dataset is saved."""

    def after_save(self, step: Step, name: str, value: Any) -> None:
        """Called after a dataset is saved."""

    def annotate(self, step: Step) -> Mapping[str, str]:
        """Return metadata to log with each of the step's materializations."""
        return {}


def call_hooks(hooks: Sequence[Hooks], method_name: str, *args: Any) -> None:
    """Call ``method_name`` on each hook, in order."""
    for hook in hooks:
        getattr(hook, method_name)(*args)


class DataChecks(Hooks):
    """Enforce per-dataset data quality rules after loading or before saving, failing the step on a violation."""

    def __init__(
        self,
        on_load: Mapping[str, Sequence[Rule]] | None = None,
        on_save: Mapping[str, Sequence[Rule]] | None = None,
    ):
        self._on_load = on_load or {}
        self._on_save = on_save or {}

    def after_load(self, step: Step, name: str, value: Any) -> None:
        if rules := self._on_load.get(name):
            enforce_rules(value, rules)

    def before_save(self, step: Step, name: str, value: Any) -> None:
        if rules := self._on_save.get(name):
            enforce_rules(value, rules)
