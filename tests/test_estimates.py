"""Check that approximate reports stay within their error bounds of the exact values."""

import pytest

from keyloom.jobs import (
    quality,
    reviews_sql,
    routing,
    routing_sql,
    run_reports,
    run_reports_sql,
)
from tests.helpers import connect

pytestmark = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def is_quantile(value: int | None, values: list[int], quantile: float) -> bool:
    if not values:
        return value is None
    below = sum(other < value for other in values)
    at_or_below = sum(other <= value for other in values)
    return (
        value in values
        and below / len(values) - 0.01 <= quantile <= at_or_below / len(values) + 0.01
    )


@pytest.mark.parametrize("report", [quality.approx_partition_profile])
def test_approx_market_profiles(result_of, folders, report, tables):
    aggregates = "count(*), count(DISTINCT reviewer_id), count(DISTINCT shuttle_id), list(fare_cents)"
    query = f"SELECT partition_key, {aggregates} FROM {reviews_sql.REVIEWS_BY_MARKET} GROUP BY 1 ORDER BY 1"
    estimates = result_of(report, tables).sort_by("partition_key").to_pylist()
    for row, exact in zip(
        estimates, connect(folders[tables]).sql(query).fetchall(), strict=True
    ):
        key, row_count, reviewer_count, shuttle_count, fares = exact
        assert list(row.values())[:4] == [
            key,
            row_count,
            approx_estimate(reviewer_count),
            approx_estimate(shuttle_count),
        ]
        fares = [fare for fare in fares if fare is not None]
        assert is_quantile(row["fare_p50"], fares, 0.5) and is_quantile(
            row["fare_p95"], fares, 0.95
        )


@pytest.mark.parametrize("report", [routing.routed_distinct_reviewers])
def test_approx_distinct_reviewers_per_period(result_of, folders, report, tables):
    exact = (
        connect(folders[tables]).sql(routing_sql.EXACT_PASSENGERS_PER_PERIOD).fetchall()
    )
    estimates = sorted(
        tuple(row.values()) for row in result_of(report, tables).to_pylist()
    )
    assert estimates == [(*row[:3], approx_estimate(row[3])) for row in sorted(exact)]


@pytest.mark.parametrize("report", [run_reports.step_duration_quantiles])
def test_approx_step_duration_quantiles(result_of, folders, report, tables):
    query = f"SELECT step_name, list(duration) FROM ({run_reports_sql.ATTEMPT_DURATIONS}) GROUP BY 1 ORDER BY 1"
    estimates = result_of(report, tables).sort_by("step_name").to_pylist()
    for row, (step, durations) in zip(
        estimates, connect(folders[tables]).sql(query).fetchall(), strict=True
    ):
        assert (row["step_name"], row["attempts"], row["max_us"]) == (
            step,
            len(durations),
            max(durations),
        )
        assert is_quantile(row["p50_us"], durations, 0.5) and is_quantile(
            row["p95_us"], durations, 0.95
        )
