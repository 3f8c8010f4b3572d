"""Check that the example in the corpus operators guide still works."""

import re
from pathlib import Path

import keyloom
from tests.llm.helpers import sample_dir


def test_guide_example_runs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyloom, "build_session", lambda master: spark)
    guide = (Path(__file__).parents[2] / "docs" / "corpus.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", guide, re.DOTALL)
    exec(
        example.replace("/data/corpus", sample_dir("sf0.001")).replace(
            "/data/out", str(tmp_path)
        ),
        {},
    )
    assert len(list(tmp_path.glob("sequences/shard=*"))) == 8
    assert spark.read.parquet(str(tmp_path / "pages")).count() == 50
