"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keyloom.sources.lookups import create_small_table

_SYLLABLES = "ka lo mi ne ru sa te vo di fe ön ça ß ri pu".split()
_COMMON_WORDS = "the of and to in".split()


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text in which about a third of the words are stop words."""
    return " ".join(
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_table(spark, rows, "doc_id bigint, text string")


def edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls in either column, blank and very long text, unusual characters, duplicate rows and IDs."""
    rng = random.Random(7)
    duplicate_text = random_text(rng, 80)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, random_text(rng, long_text_words)),
        (
            904,
            "\N{BOM}İstanbul ΣΑΣ e\N{COMBINING ACUTE ACCENT} 你好世界 \N{ROCKET}\x00\N{NO-BREAK SPACE}end",
        ),
        (905, duplicate_text),
        (905, duplicate_text),
        (906, random_text(rng, 50)),
        (906, random_text(rng, 50)),
        (None, random_text(rng, 50)),
        (None, random_text(rng, 50)),
        (None, None),
        (-(2**63), "x"),
        (2**63 - 1, "a" * 3000),
    ]


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add ``names``, some internal operator column names and a dotted name as columns, each set to its own name."""
    conflicting_names = (
        "id label owner content start end position turn root count a.b".split()
    )
    return docs.withColumns({name: lit(name) for name in (*conflicting_names, *names)})


def sample_dir(scale: str = "sf0.01") -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table without Spark."""
    table = pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the plan runs no Python code on the executors."""
    assert not any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow", "RDD")
    )
