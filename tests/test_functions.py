"""Tests for column expressions."""

import hashlib
import re
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from keyloom.functions import cells, keys
from keyloom.functions.measures import earliest_first_order, micros_between
from keyloom.functions.sampling import hash_bucket
from keyloom.sources.lookups import create_small_table


def evaluate(spark, function, values, spark_type="string"):
    df = create_small_table(
        spark, ((value,) for value in values), f"value {spark_type}"
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            cells.parse_flag,
            {"t": True, " T ": True, "f": False, "F": False},
            ["", "true", "t\n", "\tt", None],
        ),
        (
            cells.parse_percentage,
            {"93%": 0.93, " 100% ": 1.0, "007%": 0.07},
            ["0.9", "8.5%", "101%", "9%\n", "٩%"],
        ),
        (
            cells.parse_money,
            {
                "$6,093.50": Decimal("6093.50"),
                " 1 2 ": Decimal(12),
                "999999999.9": Decimal("999999999.90"),
            },
            ["7e3", "-$50.00", "$6.200,50", "1234567890", "5.", ".5", "$", "5\n"],
        ),
        (
            cells.parse_count,
            {"0": 0, "007": 7, "999999999": 999_999_999},
            ["", " 1", "+1", "1.0", "1234567890"],
        ),
        (
            keys.safe_key,
            {"2024-01-01": "2024_01_01", "a b/c": "a_b_c", "_a😀-B_": "a__B"},
            ["", "__", "環状", None],
        ),
    ],
)
def test_parses_valid_strings_and_returns_null_for_invalid(
    spark, function, readable, unreadable
):
    assert evaluate(spark, function, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


@given(st.lists(st.text(), min_size=30))
def test_safe_key_sanitizes_strings_and_is_idempotent(spark, raw_keys):
    safe_keys = evaluate(spark, keys.safe_key, raw_keys)
    assert safe_keys == [
        re.sub(r"\W", "_", key, flags=re.ASCII).strip("_") or None for key in raw_keys
    ]
    assert evaluate(spark, keys.safe_key, safe_keys) == safe_keys


def test_loose_key_lowercases_only_ascii_letters(spark):
    assert evaluate(spark, keys.loose_key, [" HaLo ", "Å\t"]) == ["halo", "Å\t"]


def test_extracts_partition_key_from_path(spark):
    keys_by_path = {
        "a/b/p1.csv": "p1",
        "a/b/x/y.csv.csv": "x/y.csv",
        "a/bc/p.csv": "p",
        "p.CSV": "p.CSV",
        "a/b/.csv": "",
    }
    actual = evaluate(
        spark,
        lambda path: keys.extract_key_from_path(path, lit("a/b"), lit(".csv")),
        keys_by_path,
    )
    assert actual == list(keys_by_path.values())


def test_hash_bucket_matches_md5_reference(spark):
    ids = [0, -1, 7, 2**63 - 1]
    expected = [
        int(hashlib.md5(f"5:{row_id}".encode()).hexdigest()[:8], 16) % 100
        for row_id in ids
    ]
    assert (
        evaluate(spark, lambda row_id: hash_bucket(row_id, 5), ids, "bigint")
        == expected
    )


def test_timestamp_functions_ignore_session_time_zone(spark):
    # Daylight saving time starts on this date, so the session time zone skips from 02:00 to 03:00.
    timestamps = [(datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30, 0, 1))]
    df = create_small_table(spark, timestamps, "start timestamp_ntz, end timestamp_ntz")
    row = df.select(
        micros_between(col("start"), col("end")),
        earliest_first_order("start") > earliest_first_order("end"),
        keys.day_key("start"),
        keys.month_key("end"),
        keys.within_days("end", ["2024-03-10", "not a day"]),
        keys.within_days("end", ["2024-03-08", "2024-03-09"]),
    ).first()
    assert tuple(row) == (7_200_000_001, True, "2024-03-10", "2024-03", True, False)
