"""Find, read and write files by their exact names, on the executors.

Spark's built-in readers list files from a single process, treat paths as globs, and silently skip names starting with
``_`` or ``.``. Its writers cannot set file names. Files named after their keys are therefore located and written in
tasks, using Arrow file systems. Paths must be fully qualified, for example with ``storage.qualify_path``.
"""

import io
import logging
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    call_function,
    col,
    collect_set,
    forall,
    lit,
    make_valid_utf8,
    octet_length,
    parse_url,
    transform,
    when,
)
from pyspark.sql.types import StructType

from keyloom.shipping import ship_library
from keyloom.sources import storage
from keyloom.sources.lookups import collect_bounded, create_lookup_table
from keyloom.sources.scratch import ScratchFolder
from keyloom.sources.stores import StorageConfig

LOGGER = logging.getLogger(__name__)

Batches = Iterator[pa.RecordBatch]

_MAX_NAME_LENGTH = 255
_MAX_PATH_LENGTH = 3000
_CHUNK_BYTES = 4 << 20


def is_nameable(path: Column) -> Column:
    """Check that a relative path is normalized, stays inside its folder and is valid on common file systems."""
    segments = F.split(path, "/")
    segments_valid = forall(
        segments,
        lambda name: ~name.isin("", ".", "..")
        & (octet_length(name) <= _MAX_NAME_LENGTH),
    )
    return (
        segments_valid & ~path.contains("\0") & (octet_length(path) <= _MAX_PATH_LENGTH)
    )


def parent_paths(path: Column) -> Column:
    """Return an array of all ancestor folders of a relative path."""
    prefixes = transform(
        F.split(path, "/"),
        lambda _, depth: call_function("substring_index", path, lit("/"), depth),
    )
    return array_remove(prefixes, "")


def spark_can_open(path: str) -> bool:
    """Return whether Spark can read a file with this name without skipping it or failing on its checksum path."""
    name = path.rpartition("/")[2]
    return not (
        name.startswith(("_", ".")) or name.endswith("._COPYING_") or ":" in name
    )


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition rows to distribute file I/O across tasks.

    The partition count is explicit because each row represents work on a file, so the small data size must not
    reduce parallelism.
    """
    ship_library(rows.sparkSession)
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def _write(store: StorageConfig, batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            file_system, location = store.locate(path)
            file_system.create_dir(location.rpartition("/")[0])
            with file_system.open_output_stream(location, compression=None) as file:
                file.write(content.as_buffer())
        yield batch.select(["path"])


def write_files(files_df: DataFrame, store: StorageConfig) -> int:
    """Write each ``content`` to its ``path`` and return the file count. Task retries are idempotent."""
    return (
        spread(files_df.select("path", "content"), "path")
        .mapInArrow(partial(_write, store), "path string")
        .count()
    )


def _copy_file_batches(store: StorageConfig, batches: Batches) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            (file_system, source), (_, target) = store.locate(
                row["source"]
            ), store.locate(row["path"])
            file_system.copy_file(source, target)
            # On the local file system, Spark stores each file's checksum in a hidden sidecar file.
            checksum_paths = [
                "{0}/.{2}.crc".format(*location.rpartition("/"))
                for location in (source, target)
            ]
            if file_system.get_file_info(checksum_paths[0]).is_file:
                file_system.copy_file(*checksum_paths)
        yield batch


def copy_files(paths_df: DataFrame, store: StorageConfig) -> int:
    """Copy each ``source`` to its ``path`` on the same file system and return the file count."""
    return (
        spread(paths_df, "path")
        .mapInArrow(partial(_copy_file_batches, store), paths_df.schema)
        .count()
    )


def _list(store: StorageConfig, folder: str, batches: Batches) -> Batches:
    file_system, location = store.locate(folder)
    for _ in batches:
        entries = file_system.get_file_info(
            fs.FileSelector(location, allow_not_found=True)
        )
        yield pa.record_batch(
            {"name": pa.array([entry.base_name for entry in entries], pa.string())}
        )


def list_folder(spark: SparkSession, folder: str, store: StorageConfig) -> DataFrame:
    """List the ``name`` of each direct child of a folder. The result is empty if the folder does not exist."""
    ship_library(spark)
    return spark.range(1, numPartitions=1).mapInArrow(
        partial(_list, store, folder), "name string"
    )


def _list_files_with_sizes(
    store: StorageConfig, path: str, in_parts: bool
) -> list[tuple[str, int]]:
    file_system, location = store.locate(path)
    try:
        file_info = file_system.get_file_info(location)
    except OSError as error:
        # If the parent folder lookup also fails, the store is unreachable, so let that error propagate.
        file_system.get_file_info(location.rpartition("/")[0])
        LOGGER.warning("skipping %s, which cannot be looked up: %s", path, error)
        return []
    if file_info.type == fs.FileType.Directory and in_parts:
        parts = (
            part
            for part in file_system.get_file_info(fs.FileSelector(location))
            if part.is_file
        )
        return [
            (f"{path}/{part.base_name}", part.size)
            for part in parts
            if part.base_name.startswith("part-")
        ]
    return [(path, file_info.size)] if file_info.is_file else []


def _find_file_batches(
    store: StorageConfig, in_parts: bool, batches: Batches
) -> Batches:
    match_type = pa.struct(
        {
            "row": pa.int64(),
            "entry": pa.string(),
            "path": pa.string(),
            "size": pa.int64(),
        }
    )
    for batch in batches:
        matches = []
        for row_index, candidate in enumerate(
            batch.select(["folder", "names"]).to_pylist()
        ):
            for name in candidate["names"]:
                if files := _list_files_with_sizes(
                    store, f"{candidate['folder']}/{name}", in_parts
                ):
                    matches += [(row_index, name, *file) for file in files]
                    break
        row_indices, *file_cols = pa.array(matches, match_type).flatten()
        passthrough = batch.drop_columns(["folder", "names"]).take(row_indices)
        yield pa.record_batch(
            [*passthrough.columns, *file_cols],
            [*passthrough.column_names, "entry", "path", "size"],
        )


def find_files(
    candidates_df: DataFrame, store: StorageConfig, *, in_parts: bool = False
) -> DataFrame:
    """Return the ``entry``, ``path`` and ``size`` of the first of ``names`` that is a file in each row's ``folder``.

    Other columns are passed through, and unmatched rows are dropped. No files are opened. With ``in_parts``, a folder
    of ``part-`` files also matches and produces one row per part file.
    """
    valid_df = spread(
        candidates_df.withColumn("names", F.filter("names", is_nameable)),
        "folder",
        "names",
    )
    file_schema = StructType.fromDDL("entry string, path string, size bigint")
    output_schema = StructType(
        candidates_df.drop("folder", "names").schema.fields + file_schema.fields
    )
    return valid_df.mapInArrow(
        partial(_find_file_batches, store, in_parts), output_schema
    )


def scan_with_metadata(
    reader: DataFrameReader, files_df: DataFrame, *metadata_fields: str
) -> DataFrame:
    """Scan each ``path`` with ``reader``, adding the other ``files_df`` columns and the given ``_metadata`` fields."""
    spark = files_df.sparkSession
    files = collect_bounded(files_df)
    extra_schema = files_df.drop("path").schema
    lookup_rows = (
        (
            storage.uri_path(spark, file.path),
            *(file[name] for name in extra_schema.names),
        )
        for file in files
    )
    df = reader.load(sorted({storage.escape_glob(file.path) for file in files}))
    source_file_path = parse_url(col("_metadata.file_path"), lit("PATH")).alias("_file")
    df = df.select(
        "*", source_file_path, *(f"_metadata.{name}" for name in metadata_fields)
    )
    return df.join(
        create_lookup_table(
            spark, lookup_rows, f"_file string, {extra_schema.toDDL()}"
        ),
        "_file",
    ).drop("_file")


def _open_buffered(store: StorageConfig, path: str) -> io.BufferedReader:
    file_system, location = store.locate(path)
    return io.BufferedReader(file_system.open_input_file(location))


def _read_whole_files(store: StorageConfig, batches: Batches) -> Batches:
    for batch in batches:
        row_indices, bodies, buffered_bytes = [], [], 0
        for row_index, path in enumerate(batch["path"].to_pylist()):
            with _open_buffered(store, path) as file:
                header = file.readline()
                while chunk := file.read(_CHUNK_BYTES) + file.readline():
                    row_indices.append(row_index)
                    bodies.append((header + chunk).decode(errors="replace"))
                    if (buffered_bytes := buffered_bytes + len(chunk)) >= _CHUNK_BYTES:
                        yield batch.take(row_indices).append_column("body", bodies)
                        row_indices, bodies, buffered_bytes = [], [], 0
        if row_indices:
            yield batch.take(row_indices).append_column("body", bodies)


def _add_first_lines(store: StorageConfig, batches: Batches) -> Batches:
    def read_first_line(path: str) -> str:
        with _open_buffered(store, path) as file:
            return file.readline().decode(errors="replace")

    for batch in batches:
        yield batch.append_column(
            "first_line",
            pa.array(map(read_first_line, batch["path"].to_pylist()), pa.string()),
        )


def _reassemble_splits(batches: Batches) -> Batches:
    """Reassemble input splits into header-prefixed chunks, without duplicating the header in a file's first split."""
    seen_splits = set()
    for batch in batches:
        lines, start = batch["value"].to_pylist(), 0
        splits = zip(
            batch["source"].to_pylist(),
            batch["file_block_start"].to_pylist(),
            strict=True,
        )
        for split, group in groupby(splits):
            end = start + sum(1 for _ in group)
            skip_header = split[1] == 0 and split not in seen_splits
            body = batch["first_line"][start].as_py() + "".join(
                line + "\n" for line in lines[start + skip_header : end]
            )
            yield batch[start : start + 1].select(["source"]).append_column(
                "body", [body]
            )
            seen_splits.add(split)
            start = end


def read_file_contents(files_df: DataFrame, store: StorageConfig) -> DataFrame:
    """Read each file's text into ``body``. Large files produce multiple rows, each starting with the header line.

    Files too large for one task are read with Spark's text reader, which splits them across tasks.
    """
    spark = files_df.sparkSession
    passthrough_cols = files_df.drop("path", "size").columns
    is_large = (
        col("size")
        > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    files_df, metrics = ScratchFolder(spark, "files").keep(
        files_df, large=collect_set(when(is_large, col("path")))
    )
    paths_to_split = list(filter(spark_can_open, metrics["large"]))
    unsplit_df = spread(files_df.filter(~col("path").isin(paths_to_split)), "path")
    bodies_df = unsplit_df.mapInArrow(
        partial(_read_whole_files, store),
        StructType(list(files_df.schema)).add("body", "string"),
    )
    if paths_to_split:
        paths_df = (
            files_df.select("path").filter(col("path").isin(paths_to_split)).distinct()
        )
        headers_df = paths_df.mapInArrow(
            partial(_add_first_lines, store), "path string, first_line string"
        )
        reader = spark.read.format("text").options(lineSep="\n", **store.settings)
        lines_df = scan_with_metadata(
            reader, headers_df.withColumn("source", col("path")), "file_block_start"
        )
        lines_df = lines_df.withColumn("value", make_valid_utf8("value"))
        bodies_df = bodies_df.unionByName(
            lines_df.mapInArrow(_reassemble_splits, "path string, body string").join(
                files_df, "path"
            )
        )
    return bodies_df.select(*passthrough_cols, "body")
