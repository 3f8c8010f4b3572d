"""Check that the documentation stays in sync with the code."""

import re
from pathlib import Path

import pytest

import keyloom
from keyloom import cli

ROOT = Path(__file__).parents[1]


@pytest.mark.parametrize("document", ["README.md", "docs/tables.md"])
def test_doc_examples_run(spark, tmp_path, monkeypatch, document):
    monkeypatch.setattr(keyloom, "build_session", lambda master: spark)
    examples = re.findall(
        r"```python\n(.*?)```", (ROOT / document).read_text(), re.DOTALL
    )
    assert examples
    exec("".join(examples).replace("/data/example", str(tmp_path)), {})


def test_every_job_and_report_is_documented():
    documented = re.findall(
        r"^\| (?:job|report) \| `(\w+)`",
        (ROOT / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert sorted(documented) == sorted([*cli.get_entry_points(), *cli.reports()])
