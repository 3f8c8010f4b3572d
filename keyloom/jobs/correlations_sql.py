"""DuckDB reference queries for the ``correlations`` jobs."""

from itertools import combinations

from keyloom.jobs.reviews_sql import REVIEWS_BY_MARKET

MARKET_CORRELATIONS = "\nUNION ALL".join(
    f"""
    SELECT partition_key, '{x}' AS first_column, '{y}' AS second_column, regr_count({x}, {y})::BIGINT AS pair_rows,
           nullif(corr({x}, {y}), 'NaN') AS correlation
    FROM (SELECT *, unnest(scores) FROM {REVIEWS_BY_MARKET}) GROUP BY 1"""
    for x, y in combinations(
        ["rating", "fare_cents", "comfort", "service", "punctuality"], 2
    )
)

RATING_PERCENTILES = f"""
SELECT partition_key, review_id, revision, rating,
       if(is_rated, cume_dist() OVER (PARTITION BY partition_key, is_rated ORDER BY rating), NULL) AS percentile
FROM (SELECT *, rating BETWEEN 0 AND 100 AS is_rated FROM {REVIEWS_BY_MARKET})
"""
