"""Read and write Parquet tables partitioned by a relative folder path, such as ``key_folder=north/turn=1``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, str_to_map, substring_index
from pyspark.sql.types import StructType

from keyloom.sources import storage
from keyloom.sources.formats import PARQUET

FOLDER_PATH_COLUMN = "_folder"


def scan(
    spark: SparkSession,
    root: str,
    paths: Iterable[str],
    schema: StructType | None = None,
) -> DataFrame:
    """Read the given files or folders under ``root``, without listing other paths or inferring partition columns."""
    reader = PARQUET.reader(spark, schema).option("recursiveFileLookup", True)
    return reader.load([storage.escape_glob(f"{root}/{path}") for path in paths])


def source_file_path(depth: int) -> Column:
    """Return a row's source file name, prefixed with its last ``depth`` parent folders."""
    return substring_index("_metadata.file_path", "/", -depth - 1)


def write_to_folders(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    *,
    whole: bool = False,
) -> None:
    """Write each row to its ``_folder`` under ``root``, partitioning on ``partition_by`` and sorting files on ``sort_by``.

    Folders that receive rows are overwritten once all tasks succeed. With ``whole``, all of ``root`` is overwritten.
    """
    partition_values = str_to_map(col(FOLDER_PATH_COLUMN), lit("/"), lit("="))
    output_df = df.withColumns(
        {name: partition_values[name] for name in partition_by}
    ).drop(FOLDER_PATH_COLUMN)
    writer = (
        output_df.sortWithinPartitions(*partition_by, *sort_by)
        .write.partitionBy(*partition_by)
        .mode("overwrite")
    )
    writer.option("partitionOverwriteMode", "static" if whole else "dynamic").parquet(
        root
    )
