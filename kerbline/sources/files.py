"""Load downloaded files as DataFrames with one row per file.

Each row has `load_date`, `file_name` and the content: `body` for text, otherwise `file_bytes`.
`file_id` gives the arrival order; files read from a folder have none until IDs are assigned. Text
files read from a folder are named by full path, and their `stamp` changes when they are rewritten.
"""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.ordering import with_group_position
from kerbline.session import (
    broadcast_if_small,
    materialize_with_metrics,
    get_part_bytes,
    ensure_min_parallelism,
)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LARGE_FILE_THRESHOLD_PARTS = 4

# Filters on columns derived from `_metadata` prune files without opening them.
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"
_LOAD_DATE_EXPR = f"date_from_unix_date(int(unix_seconds({_MODIFICATION_TIME_COLUMN}) div 86400)) AS load_date"
_BASE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"

_FILE_STAMP_EXPR = f"length || '@' || unix_millis({_MODIFICATION_TIME_COLUMN}) AS stamp"
_TEXT_FILE_COLUMNS = [_LOAD_DATE_EXPR, "path AS file_name", _FILE_STAMP_EXPR]
_UNREAD_FILE_EXPR = "struct(path, _metadata.file_path AS uri) AS unread"
_STRIP_BOM_EXPR = "if(startswith(content, X'EFBBBF'), substring(content, 4), content)"
_BODY_EXPR = f"make_valid_utf8(cast({_STRIP_BOM_EXPR} AS string)) AS body"


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of files, or a `.parquet` table that has one row per file."""
    if _is_parquet_path(path):
        return spark.read.parquet(path)
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(_LOAD_DATE_EXPR, _BASE_NAME_EXPR, "content AS file_bytes")


def read_text_files(
    spark: SparkSession, path: str, list_empty: bool = False
) -> DataFrame:
    """Read files like `read_binary_files`, as UTF-8 text with an optional byte order mark.

    A file too large for one task has a null `body` and its location in `unread`, which every reader
    in this package uses to parse it in parts. Spark skips zero-byte files; `list_empty` includes
    them with only a name and an empty body.
    """
    if _is_parquet_path(path):
        return spark.read.parquet(path)
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    if not list_empty:
        return _decode_text_files(files)
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in files.inputFiles()]
    listing = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    empty_files = listing.join(files, "path", "left_anti").selectExpr(
        "path AS file_name", "'' AS body"
    )
    return _decode_text_files(files).unionByName(empty_files, allowMissingColumns=True)


def watch_text_files(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream text files from a folder, oldest first."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return _decode_text_files(
        reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
    )


def _decode_text_files(files: DataFrame) -> DataFrame:
    max_bytes = _LARGE_FILE_THRESHOLD_PARTS * get_part_bytes(files.sparkSession)
    small_files = files.filter(f"length <= {max_bytes}").selectExpr(
        *_TEXT_FILE_COLUMNS, _BODY_EXPR
    )
    large_files = files.filter(f"length > {max_bytes}").selectExpr(
        *_TEXT_FILE_COLUMNS, _UNREAD_FILE_EXPR
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)


def distribute_file_contents(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select `file_id`, `passthrough_columns` and the file content, partitioned to use all cores."""
    files = files if "file_id" in files.columns else assign_file_ids(files)
    return ensure_min_parallelism(
        files.select(
            "file_id", *passthrough_columns, "body", *{"unread"} & set(files.columns)
        )
    )


def assign_file_ids(files: DataFrame, first_id: int = 0) -> DataFrame:
    """Add a sequential `file_id` ordered by file name, reading and sorting only the names."""
    positions = with_group_position(files.select("file_name"), [], ["file_name"])
    ids, metrics = materialize_with_metrics(
        positions.selectExpr("file_name", f"position + {first_id} AS file_id"),
        files="count(*)",
    )
    files_with_ids = files.join(broadcast_if_small(ids, metrics["files"]), "file_name")
    return files_with_ids.select("file_id", *files.columns)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
