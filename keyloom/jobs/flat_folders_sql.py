"""DuckDB reference queries for the ``flat_folders`` jobs."""

from keyloom.jobs.flight_files_sql import FILE_RECORDS, RESOLVED_FILES
from keyloom.jobs.reviews_sql import REVIEWS_BY_MARKET, declared_keys_sql


def _is_valid_path(path: str) -> str:
    return f"""(NOT contains({path}, chr(0))
        AND len([n FOR n IN string_split({path}, '/') IF n IN ('', '.', '..') OR strlen(n) > 255]) = 0)"""


PUBLISHED_REVIEWS = f"""
WITH entries AS (
    SELECT partition_key, partition_key || '.csv' AS entry_path FROM {declared_keys_sql("reviews_by_market")}
    WHERE {_is_valid_path("(partition_key || '.csv')")})
SELECT partition_key, entry_path, review_id, revision, shuttle_id, reviewed_at, rating, fare_cents
FROM {REVIEWS_BY_MARKET} JOIN entries own USING (partition_key)
WHERE NOT EXISTS (FROM entries other WHERE starts_with(other.entry_path, own.entry_path || '/'))
"""

FLIGHTS_IN_FOLDERS = f"""
WITH named AS (FROM landed_files WHERE {_is_valid_path("file_path")}),
landed_files AS (
    FROM named own WHERE NOT EXISTS (
        FROM named other WHERE (other.site_id, other.dataset_name) = (own.site_id, own.dataset_name)
                           AND starts_with(other.file_path, own.file_path || '/')))
SELECT site_id, dataset_name, partition_key, file_path, flight_code, flown_on, passengers, minutes
FROM ({RESOLVED_FILES}) JOIN {FILE_RECORDS} USING (file_id)
"""
