"""Resolve delivered files to partition keys, and report missing keys and skipped files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    element_at,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from keyloom.functions.keys import KEY, is_under_folder, extract_key_from_path
from keyloom.operators.joins import blocked_cross_join
from keyloom.operators.key_ranges import gaps
from keyloom.operators.versions import keep_latest
from keyloom.plans.declarations import ConfigTables
from keyloom.sources.lookups import create_lookup_table

SITE_PARTITION_COLUMNS = ["site_id", "dataset_name", KEY]


def with_partition_keys(files_df: DataFrame, declarations: ConfigTables) -> DataFrame:
    """Add the ``partition_key`` parsed from each path, along with the ``under_base`` and ``is_declared`` flags."""
    spark = files_df.sparkSession
    base_paths_df = create_lookup_table(
        spark,
        (
            (name, entry.base_path, entry.filename_suffix)
            for name, entry in declarations.entries.items()
        ),
        "dataset_name string, base_path string, suffix string",
    )
    declared_keys_df = create_lookup_table(
        spark,
        (
            (name, key, True)
            for name, keys in declarations.keys_by_dataset.items()
            for key in keys
        ),
        f"dataset_name string, {KEY} string, is_declared boolean",
    )
    path = col("file_path")
    folder = col("base_path")
    return (
        files_df.join(base_paths_df, "dataset_name", "left")
        .withColumns(
            {
                KEY: extract_key_from_path(path, folder, col("suffix")),
                "under_base": is_under_folder(path, folder),
            }
        )
        .join(declared_keys_df, ["dataset_name", KEY], "left")
        .fillna({"is_declared": False})
        .drop("base_path", "suffix")
    )


def file_precedence() -> Column:
    """Return the ordering for files that share a key: prefer suffixed over unsuffixed, then newer over older."""
    return struct((~col("used_fallback")).alias("suffixed"), "file_id")


def resolve_files(files_df: DataFrame, declarations: ConfigTables) -> DataFrame:
    """Select one file per declared key and site, adding ``key_position`` and ``used_fallback``.

    Unmatched files are filtered out before the shuffle. All input columns are kept, so drop ``body`` first if unused.
    """
    path_rows = []
    for name, entry in declarations.entries.items():
        if entry.base_path is None:
            continue
        fallback_by_suffix = (
            {entry.filename_suffix: False, "": True}
            if entry.filename_suffix
            else {"": False}
        )
        for position, key in enumerate(declarations.keys(name), 1):
            path_rows += [
                (name, f"{entry.base_path}/{key}{suffix}", key, position, is_fallback)
                for suffix, is_fallback in fallback_by_suffix.items()
            ]
    schema = f"dataset_name string, file_path string, {KEY} string, key_position int, used_fallback boolean"
    candidates_df = files_df.join(
        create_lookup_table(files_df.sparkSession, path_rows, schema),
        ["dataset_name", "file_path"],
    )
    return keep_latest(candidates_df, SITE_PARTITION_COLUMNS, file_precedence())


def resolve_files_with_bodies(
    files_df: DataFrame, declarations: ConfigTables, *extra_id_cols: str
) -> DataFrame:
    """Run ``resolve_files``, then join ``body`` back onto the selected files only.

    If a file can appear more than once, pass ``extra_id_cols`` to uniquely identify each copy.
    """
    join_keys = ["file_id", *extra_id_cols]
    resolved_df = resolve_files(
        files_df.select("site_id", "dataset_name", "file_path", *join_keys),
        declarations,
    )
    return files_df.select(*join_keys, "body").join(resolved_df, join_keys)


def _get_available_key_positions(
    files_df: DataFrame, declarations: ConfigTables
) -> DataFrame:
    """Return ``keys`` and the sorted ``positions`` that have a file, per site and dataset delivered to any site."""
    ordered_keys = sort_array(collect_list(struct("key_no", KEY)))[KEY]
    keys_df = (
        declarations.table("declared_keys")
        .groupBy("dataset_name")
        .agg(ordered_keys.alias("keys"))
    )
    datasets_df = (
        files_df.select("dataset_name").distinct().join(keys_df, "dataset_name", "left")
    )
    positions_df = (
        resolve_files(
            files_df.select("site_id", "dataset_name", "file_path", "file_id"),
            declarations,
        )
        .groupBy("site_id", "dataset_name")
        .agg(sort_array(collect_list("key_position")).alias("positions"))
    )
    return (
        blocked_cross_join(files_df.select("site_id").distinct(), datasets_df)
        .join(positions_df, ["site_id", "dataset_name"], "left")
        .withColumns({name: coalesce(name, array()) for name in ("keys", "positions")})
    )


def get_key_availability(files_df: DataFrame, declarations: ConfigTables) -> DataFrame:
    """Return the declared keys that have a file, and whether any do, per site and delivered dataset."""
    return _get_available_key_positions(files_df, declarations).select(
        "site_id",
        "dataset_name",
        size("keys").cast("bigint").alias("declared_count"),
        transform("positions", lambda position: element_at("keys", position)).alias(
            "available_keys"
        ),
        (size("positions") > 0).alias("is_present"),
    )


def find_missing_key_ranges(
    files_df: DataFrame, declarations: ConfigTables
) -> DataFrame:
    """Return the contiguous ranges of declared keys that have no file, per site and delivered dataset."""
    return gaps(_get_available_key_positions(files_df, declarations)).select(
        "site_id", "dataset_name", "first_key", "last_key", "key_count"
    )


def find_skipped_files(files_df: DataFrame, declarations: ConfigTables) -> DataFrame:
    """Return the files that scans skip, each with its ``reason`` and ``size`` in bytes."""
    metadata_df = files_df.select("site_id", "dataset_name", "file_path", "file_id")
    resolved_ids_df = resolve_files(metadata_df, declarations).select("file_id")
    reason = (
        when(~col("dataset_name").isin(list(declarations.entries)), "unknown_dataset")
        .when(~col("under_base"), "outside_folder")
        .when(~col("is_declared"), "undeclared_key")
        .otherwise("superseded")
    )
    sizes_df = files_df.select(
        *metadata_df.columns, octet_length("body").cast("bigint").alias("size")
    )
    skipped_df = with_partition_keys(
        sizes_df.join(resolved_ids_df, "file_id", "left_anti"), declarations
    )
    return skipped_df.select(
        "file_id",
        "site_id",
        "dataset_name",
        "file_path",
        reason.alias("reason"),
        "size",
    )
