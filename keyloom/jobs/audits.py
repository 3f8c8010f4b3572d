"""Audits that check the configuration for internal consistency and against the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyloom.functions.keys import KEY
from keyloom.operators import key_audits, step_audits
from keyloom.operators.per_key import keyed, union_all
from keyloom.workspace import InputTables

# Dataset name -> (input table, partition key column), for datasets partitioned by an input column.
KEY_COLUMNS = {
    "companies": ("companies", "source_file"),
    "shuttles_by_market": ("shuttles", "market"),
    "reviews_by_market": ("reviews", "market"),
}


def undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that jobs skip because their key is undeclared, and suggest the likely intended key."""
    inputs = InputTables(spark, data_dir)
    keys_df = union_all(
        inputs.table(table).select(
            lit(dataset).alias("dataset_name"), col(column).alias(KEY)
        )
        for dataset, (table, column) in KEY_COLUMNS.items()
    )
    return key_audits.undeclared(keys_df, inputs.table("declared_keys"))


def unmapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List declared markets that have no target in a mapping, with the reason and the number of affected reviews."""
    inputs = InputTables(spark, data_dir)
    reviews_df = keyed(inputs.table("reviews"), "market")
    return key_audits.unmapped(
        reviews_df,
        "reviews_by_market",
        inputs.table("declared_keys"),
        inputs.table("key_mappings"),
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market's sanitized key, flagging collisions and keys that are empty after sanitizing."""
    return key_audits.audit_key_collisions(
        InputTables(spark, data_dir).table("reviews"), "market"
    )


def fanout_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the upstream and downstream key pairs for each step between partitioned datasets."""
    inputs = InputTables(spark, data_dir)
    return step_audits.resolve_key_pairs(
        *map(inputs.table, ("flow_steps", "declared_keys", "key_mappings"))
    )


def mixed_output_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each configured step by its input and output partitioning, and report whether it is valid."""
    inputs = InputTables(spark, data_dir)
    return step_audits.classify_step_partitioning(
        inputs.table("flow_steps"), inputs.table("catalog_entries")
    )
