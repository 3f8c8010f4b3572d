"""Nested parameters with overrides type-checked against their defaults."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from keyloom.errors import ParameterError

# Reserved input names that refer to all parameters or a single parameter instead of a dataset.
ALL_PARAMETERS = "parameters"
PARAMETER_PREFIX = "params:"


def is_parameter(name: str) -> bool:
    """Return whether a step input refers to a parameter."""
    return name == ALL_PARAMETERS or name.startswith(PARAMETER_PREFIX)


def get_parameter(parameters: Mapping[str, Any], name: str) -> Any:
    """The value of an input such as ``parameters``, ``params:period`` or ``params:period.days``."""
    value = parameters
    for part in (
        [] if name == ALL_PARAMETERS else name.removeprefix(PARAMETER_PREFIX).split(".")
    ):
        if not isinstance(value, Mapping) or part not in value:
            raise ParameterError(f"no value is given for {name}")
        value = value[part]
    return value


def resolve_parameters(
    defaults: Mapping[str, Any], overrides: Mapping[str, Any] | None = None
) -> dict[str, Any]:
    """Return a launch's parameters by deep-merging ``overrides`` over ``defaults``, without mutating the defaults.

    An override must match the type of its default, except that ints are coerced to floats and ISO strings to dates.
    A parameter with no default, or a default of ``None``, accepts any value.
    """
    return _apply_override(
        ALL_PARAMETERS, defaults, {} if overrides is None else overrides
    )


def _apply_override(name: str, default: Any, value: Any) -> Any:
    if isinstance(default, Mapping) and isinstance(value, Mapping):
        return {
            **default,
            **{
                key: _apply_override(f"{name}.{key}", default.get(key), value[key])
                for key in value
            },
        }
    if default is None or type(value) is type(default):
        return value
    if type(default) is float and type(value) is int:
        return float(value)
    if isinstance(default, date) and isinstance(value, str):
        try:
            return type(default).fromisoformat(value)
        except ValueError as error:
            raise ParameterError(f"{name}: {error}") from None
    raise ParameterError(
        f"{name} must be of type {type(default).__name__}, not {value!r}"
    )
