"""DuckDB reference queries for the ``step_shapes`` jobs."""

from keyloom.jobs.preparation_sql import latest_exports_sql
from keyloom.jobs.reviews_sql import CURRENT_REVIEWS, FARE_TOTAL, REVIEWS_BY_MARKET

SHUTTLE_COPY_METRICS = """
SELECT unnest(['intermediate', 'output1', 'output2', 'output3', 'output4']) AS dataset_name, count(*) AS row_count,
       count(DISTINCT shuttle_id) AS shuttle_count, coalesce(sum(passenger_capacity), 0)::BIGINT AS seat_total,
       count(*) - count(price) AS null_prices, coalesce(sum(length(price)), 0)::BIGINT AS price_chars
FROM shuttles
"""

TAGGED_LAUNCH_METRICS = f"""
SELECT unnest(['all', 'all', 'all', 'all', 'tag0', 'tag1']) AS launch_name,
       unnest(['output1', 'output2', 'output3', 'output4', 'output2', 'output3']) AS output_name,
       count(*) AS row_count, {FARE_TOTAL}
FROM {CURRENT_REVIEWS}
"""

PEOPLE_PER_SHUTTLE = f"""
SELECT shuttle_id, crew, reviewers, coalesce(crew, 0) + coalesce(reviewers, 0) AS people
FROM {latest_exports_sql("shuttles", "shuttle_id")}
FULL JOIN (
    SELECT shuttle_id, count(DISTINCT reviewer_id) AS reviewers FROM reviews WHERE shuttle_id IS NOT NULL GROUP BY 1
) USING (shuttle_id)
"""

PARITY_COUNTS = f"""
SELECT output_name, count(reviewer_id) AS row_count, count(DISTINCT reviewer_id) AS reviewers, {FARE_TOTAL}
FROM (VALUES ('even', 0), ('odd', 1)) halves(output_name, remainder)
LEFT JOIN reviews ON abs(reviewer_id % 2) = remainder
GROUP BY 1
"""

DERIVED_AMOUNTS = """
SELECT unnest(['value_copy', 'value_double', 'value_double_plus1']) AS output_name, review_id, revision,
       unnest([fare_cents::BIGINT, fare_cents::BIGINT * 2, fare_cents::BIGINT * 2 + 1]) AS amount
FROM reviews
"""

MESSAGE_DELIVERIES = """
SELECT 'value=' || coalesce(rating::VARCHAR, 'None') AS message, count(*) AS deliveries FROM reviews GROUP BY 1
"""

PUBLISHED_COMPANIES = "SELECT export_seq, company_id, source_file, company_name, company_rating FROM companies"

GOOD_REVIEWS_PER_LAUNCH = f"""
SELECT launch_name, partition_key, count(*) AS row_count, avg(rating) AS mean_rating
FROM (VALUES ('defaults', 60, 31), ('strict', 80, 31), ('quarter', 60, 91)) launches(launch_name, min_rating, span)
JOIN {REVIEWS_BY_MARKET}
  ON rating BETWEEN min_rating AND 100 AND reviewed_at::DATE - DATE '2024-01-01' BETWEEN 0 AND span - 1
GROUP BY 1, 2
"""
