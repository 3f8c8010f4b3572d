"""Deterministic hash bucketing of rows."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring

BUCKETS = 100


def hash_bucket(row_id: Column, seed: int) -> Column:
    """Return a bucket from 0 to 99 that depends only on the id and the seed.

    Unlike ``randomSplit``, the result is stable across file layouts, clusters and task retries, and can be
    reproduced in any tool that supports MD5.
    """
    digest = md5(concat(lit(f"{seed}:"), row_id.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")
