"""Shared DuckDB SQL fragments for review views, declared partition keys and key mappings."""


def declared_keys_sql(dataset_name: str) -> str:
    """Build a subquery that selects a dataset's declared partition keys."""
    return f"(SELECT partition_key FROM declared_keys WHERE dataset_name = '{dataset_name}')"


def targets(upstream: str, downstream: str) -> str:
    """Build a subquery pairing each mapped ``upstream_key`` with each of its declared ``target`` keys.

    ``place`` is the target's position in the mapping's list of downstream keys.
    """
    return f"""(
        SELECT m.upstream_key, k.partition_key AS target, list_position(m.downstream_keys, k.partition_key) AS place
        FROM key_mappings m JOIN declared_keys k
          ON k.dataset_name = m.downstream_dataset AND list_contains(m.downstream_keys, k.partition_key)
        WHERE m.upstream_dataset = '{upstream}' AND m.downstream_dataset = '{downstream}')"""


def first_target_sql(upstream: str, downstream: str) -> str:
    """Build a subquery pairing each mapped ``upstream_key`` with its first ``target``."""
    return f"(SELECT upstream_key, arg_min(target, place) AS target FROM {targets(upstream, downstream)} GROUP BY 1)"


def _keyed_reviews(key: str, dataset_name: str) -> str:
    return f"(SELECT *, {key} AS partition_key FROM reviews WHERE {key} IN {declared_keys_sql(dataset_name)})"


REVIEWS_BY_MARKET = _keyed_reviews("market", "reviews_by_market")
REVIEWS_BY_DAY = _keyed_reviews("strftime(reviewed_at, '%Y-%m-%d')", "reviews_by_day")
REVIEWS_BY_MONTH = _keyed_reviews("strftime(reviewed_at, '%Y-%m')", "reviews_by_month")

IS_LATEST_REVISION = (
    "row_number() OVER (PARTITION BY review_id ORDER BY revision DESC) = 1"
)
CURRENT_REVIEWS = f"(SELECT * FROM reviews QUALIFY {IS_LATEST_REVISION})"

FARE_TOTAL = "coalesce(sum(fare_cents), 0)::BIGINT AS fare_total"
HAS_INVALID_RATING = "(rating IS NULL OR rating NOT BETWEEN 0 AND 100)"
