"""Tests that parsing parameter overrides in Spark matches Python's strict JSON parser."""

import json
import random

from keyloom.monitoring.run_configs import resolve_parameters
from keyloom.sources.lookups import create_small_table
from tests.awkward_tables import RUN_CONFIGS

DEFAULTS = {"test_size": 0.2, "random_state": 42}
WELL_FORMED = [
    '{"model_options": {"test_size": 0.25, "random_state": -70}, "more": [1, {"a": "\\u00e9\\n"}, true]}',
    '{"x":1.5e3,"model_options":{"y":[null],"random_state":9223372036854775807,"test_size":1E-2}}',
    '{"model_options": {"test_size": {"a": 1, "a": 2}}}',
    '{"model\\u005foptions": {"test_size": 0.1234567890123456789012345678901234567890123}}',
]


def corrupt_text(text: str, rng: random.Random) -> str:
    """The text with a character or two changed, which is damage that is made up for the test."""
    for _ in range(rng.randint(1, 2)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *"{}[]\",:.-+0e \n\\x/'"])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def expected(text: str | None) -> tuple:
    try:
        config = json.loads("{}" if text is None else text)
    except json.JSONDecodeError:
        return False, None, None
    options = config.get("model_options", {}) if isinstance(config, dict) else None
    if not isinstance(options, dict):
        return False, None, None
    test_size, random_state = (
        options.get(name, default) for name, default in DEFAULTS.items()
    )
    is_valid = (
        type(test_size) in (int, float)
        and type(random_state) is int
        and -(2**63) <= random_state < 2**63
    )
    return (True, float(test_size), random_state) if is_valid else (False, None, None)


def test_valid_and_corrupted_configs_match_python_parser(spark):
    rng = random.Random(0)
    configs = {
        *RUN_CONFIGS,
        *WELL_FORMED,
        *(corrupt_text(text, rng) for text in WELL_FORMED for _ in range(3000)),
    }
    runs_df = create_small_table(
        spark, ((text,) for text in configs), "run_config string"
    )
    actual = {
        text: tuple(values)
        for text, *values in resolve_parameters(
            runs_df, "model_options", DEFAULTS
        ).collect()
    }
    assert {
        text: actual[text] for text in configs if actual[text] != expected(text)
    } == {}


def test_resolves_boolean_and_string_parameters(spark):
    configs = [
        '{"s": {"flag": true, "name": "b"}}',
        '{"s": {"flag": 1}}',
        '{"s": {"name": 1}}',
        None,
    ]
    runs_df = create_small_table(
        spark, ((text,) for text in configs), "run_config string"
    )
    resolved = (
        resolve_parameters(runs_df, "s", {"flag": False, "name": "a"})
        .drop("run_config")
        .collect()
    )
    assert resolved == [
        (True, True, "b"),
        (False, None, None),
        (False, None, None),
        (True, False, "a"),
    ]
