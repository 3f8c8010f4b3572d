"""Read and write delivered files in storage, using the folder layout ``<root>/<site_id>/<dataset>``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, concat_ws, explode, lit

from keyloom.functions.keys import KEY
from keyloom.operators.joins import blocked_cross_join
from keyloom.plans.declarations import ConfigTables
from keyloom.sources import named_files, storage
from keyloom.sources.keyed_table import folder_name_expr
from keyloom.sources.lookups import create_key_table
from keyloom.sources.stores import StorageConfig

_FILE_LOCATION_COLUMNS = ["site_id", "dataset_name", "file_path"]


def _folder(root: str) -> Column:
    return concat_ws("/", lit(root), "site_id", folder_name_expr(col("dataset_name")))


def _names(stem: Column, suffix: Column) -> Column:
    return array_distinct(array(concat_ws("", stem, suffix), stem))


def write_latest_files(files_df: DataFrame, root: str) -> DataFrame:
    """Write the latest body of each delivered path under ``root``, declared or not, and return the skipped paths.

    A path is skipped if it is not a valid file path within its folder, for example if it is another path's parent.
    """
    path = col("file_path")
    latest_df = files_df.groupBy(_FILE_LOCATION_COLUMNS).agg(
        F.max("file_id").alias("file_id")
    )
    valid_df = latest_df.filter(named_files.is_nameable(path))
    parents_df = (
        valid_df.withColumn("file_path", explode(named_files.parent_paths(path)))
        .select(_FILE_LOCATION_COLUMNS)
        .distinct()
    )
    writable_df = valid_df.join(parents_df, _FILE_LOCATION_COLUMNS, "left_anti")
    root = storage.qualify_path(files_df.sparkSession, root)
    target_path = concat_ws("/", _folder(root), path)
    contents_df = files_df.select("file_id", col("body").alias("content"))
    output_df = contents_df.join(writable_df, "file_id").withColumn("path", target_path)
    named_files.write_files(output_df, StorageConfig.at(files_df.sparkSession, root))
    return latest_df.join(writable_df, _FILE_LOCATION_COLUMNS, "left_anti")


def _read_existing_files(candidates_df: DataFrame, config: StorageConfig) -> DataFrame:
    return named_files.read_file_contents(
        named_files.find_files(candidates_df, config).withColumnRenamed(
            "entry", "file_path"
        ),
        config,
    )


def read_folder_files(
    spark: SparkSession, folder: str, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Return the ``file_path`` and ``body`` of each key's file in ``folder``, falling back to the unsuffixed name."""
    folder = storage.qualify_path(spark, folder)
    location_cols = {"folder": lit(folder), "names": _names(col(KEY), lit(suffix))}
    return _read_existing_files(
        create_key_table(spark, keys).withColumns(location_cols),
        StorageConfig.at(spark, folder),
    )


def read_site_files(
    spark: SparkSession, root: str, declarations: ConfigTables
) -> DataFrame:
    """Like ``read_folder_files``, but for every declared key at every site with a folder under ``root``."""
    root = storage.qualify_path(spark, root)
    config = StorageConfig.at(spark, root)
    sites_df = named_files.list_folder(spark, root, config).select(
        col("name").try_cast("bigint").alias("site_id")
    )
    entries_df = declarations.table("catalog_entries").filter("base_path IS NOT NULL")
    file_names = _names(concat_ws("/", "base_path", KEY), col("filename_suffix")).alias(
        "names"
    )
    keys_df = (
        declarations.table("declared_keys")
        .join(entries_df, "dataset_name")
        .select("dataset_name", KEY, file_names)
    )
    return _read_existing_files(
        blocked_cross_join(sites_df.dropna().distinct(), keys_df).withColumn(
            "folder", _folder(root)
        ),
        config,
    )
