"""DuckDB reference queries for the ``preparation`` jobs."""

from keyloom.jobs.reviews_sql import CURRENT_REVIEWS


def _parse_flag(column: str) -> str:
    return f"CASE WHEN trim({column}, ' ') IN ('t', 'T') THEN true WHEN trim({column}, ' ') IN ('f', 'F') THEN false END"


def latest_exports_sql(table: str, id_column: str, within: str = "") -> str:
    """Build a subquery that selects the latest exported row per non-null ID."""
    return f"""(
        SELECT * FROM {table} WHERE {id_column} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {within and within + ","} {id_column} ORDER BY export_seq DESC) = 1)"""


_PERCENT = "try_cast(regexp_extract(trim(company_rating, ' '), '^([0-9]{1,3})%$', 1) AS INTEGER)"
_AMOUNT = "regexp_replace(price, '[$, ]', '', 'g')"

COMPANY_RATING = f"CASE WHEN {_PERCENT} <= 100 THEN {_PERCENT} / 100 END"
APPROVED = _parse_flag("approved")
INSPECTED = _parse_flag("inspected")
PRICE = rf"try_cast(regexp_extract({_AMOUNT}, '^[0-9]{{1,9}}(\.[0-9]{{1,2}})?$') AS DECIMAL(11, 2))"

CLEAN_COMPANIES = f"""
SELECT company_id, company_name, region_code, {COMPANY_RATING} AS company_rating, fleet_size, {APPROVED} AS approved
FROM {latest_exports_sql("companies", "company_id")}
"""

CLEAN_SHUTTLES = f"""
SELECT shuttle_id, company_id, market, shuttle_type, engines, passenger_capacity, crew,
       {INSPECTED} AS inspected, {PRICE} AS price
FROM {latest_exports_sql("shuttles", "shuttle_id")}
"""

MODEL_INPUT = f"""
SELECT * FROM (
    SELECT review_id, shuttle_id, company_id, s.market, engines, passenger_capacity, crew, inspected, approved,
           company_rating, rating, price
    FROM {CURRENT_REVIEWS} r JOIN ({CLEAN_SHUTTLES}) s USING (shuttle_id) JOIN ({CLEAN_COMPANIES}) USING (company_id))
WHERE rating BETWEEN 0 AND 100 AND COLUMNS(* EXCLUDE market) IS NOT NULL
"""


def _row_reconciliation_sql(
    table: str, id_column: str, parsed_columns: dict[str, str]
) -> str:
    parse_failure_count = " + ".join(
        f"count(*) FILTER ({column} IS NOT NULL AND ({expr}) IS NULL)"
        for column, expr in parsed_columns.items()
    )
    return f"""
        SELECT 'preprocessed_{table}' AS dataset_name, count(*) AS rows_read,
               count(*) - count({id_column}) AS rows_without_id,
               count({id_column}) - count(DISTINCT {id_column}) AS rows_superseded,
               count(DISTINCT {id_column}) AS rows_written,
               (SELECT {parse_failure_count} FROM {latest_exports_sql(table, id_column)}) AS values_lost
        FROM {table}"""


ROW_COUNT_RECONCILIATION = f"""
{_row_reconciliation_sql("companies", "company_id", {"company_rating": COMPANY_RATING, "approved": APPROVED})}
UNION ALL
{_row_reconciliation_sql("shuttles", "shuttle_id", {"price": PRICE, "inspected": INSPECTED})}
"""
