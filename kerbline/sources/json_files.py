"""Parse JSON envelopes and arrays of objects using Spark built-in functions.

All values are read as strings, and nested values as JSON strings. A file is corrupt if it is empty,
truncated, structured differently or nested over a thousand levels deep. A corrupt file produces one
row with a null `record_no` and none of its records.

Spark's parser would normalize `1.10` to `1.1`, so such numbers are passed as strings with a marker
prefix. It also ignores trailing content, so each file is wrapped in an object that must parse fully.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, from_json, lit, regexp_replace

from kerbline.functions.text import quoted
from kerbline.operators.columns import MAX_COLUMNS, map_to_columns, array_to_columns
from kerbline.sources.json_parts import JsonArrayFormat, JsonEnvelopeFormat
from kerbline.sources.large_files import TextFormat, parse_files

# These code points are Unicode noncharacters, reserved for internal use.
_NUMBER_MARKER = "\ufdd0number\ufdd1"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": 2**30,
}

_LOSSLESS_TOKEN_PATTERN = (
    r'"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])'
)
_LOSSY_NUMBER_PATTERN = rf"\G((?:{_LOSSLESS_TOKEN_PATTERN})*+)(-?(?:0|[1-9]\d*+)(?:\.\d+)?+(?:[eE][-+]?\d+)?+)(?!\s*:)"
_VALID_UNICODE_PATTERN = (
    r"[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\(?!u[dD][89a-fA-F])."
)
_LONE_SURROGATE_PATTERN = rf"\G((?:{_VALID_UNICODE_PATTERN})*+)\\u[dD]\p{{XDigit}}{{3}}"
_RESTORE_NUMBERS_LAMBDA = (
    f"""value -> regexp_replace(value, '"?{_NUMBER_MARKER}([^"]*)"?', '$1')"""
)


def envelope_entries(
    files: DataFrame, field: str = "data", keep_empty: bool = False
) -> DataFrame:
    """Explode each file's top-level `field` array into rows of `record_no` and `cells`.

    With `keep_empty`, a valid file without entries produces one row with `record_no` -1.
    """
    root_type = f"struct<{quoted(field)}: array<array<string>>>"
    cells_sql = (
        f"if(is_marked, transform(item, {_RESTORE_NUMBERS_LAMBDA}), item) AS cells"
    )
    return _extract_records(
        files,
        JsonEnvelopeFormat(field),
        root_type,
        f".{quoted(field)}",
        cells_sql,
        keep_empty,
    )


def json_documents(files: DataFrame) -> DataFrame:
    """Explode each file's top-level array of objects into rows of `record_no` and `document`."""
    is_last_occurrence = "(entry, at) -> at + array_position(reverse(map_keys(item)), entry.key) = size(item)"
    has_duplicate_keys = "size(array_distinct(map_keys(item))) < size(item)"
    entries = f"filter(map_entries(item), {is_last_occurrence})"
    cleaned_map = f"map_from_arrays({entries}.key, transform({entries}.value, {_RESTORE_NUMBERS_LAMBDA}))"
    document_sql = (
        f"if(is_marked OR {has_duplicate_keys}, {cleaned_map}, item) AS document"
    )
    return _extract_records(
        files, JsonArrayFormat(), "array<map<string, string>>", "", document_sql
    )


def parse_json_records(
    files: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Explode each file's top-level array of objects, extracting `keys` as the columns `names`."""
    fields_ddl = ", ".join(f"{quoted(key)}: string" for key in keys)
    array_sql = f"array({', '.join(f'item.{quoted(key)}' for key in keys)})"
    values_sql = f"if(is_marked, transform({array_sql}, {_RESTORE_NUMBERS_LAMBDA}), {array_sql}) AS _values"
    records = _extract_records(
        files, JsonArrayFormat(), f"array<struct<{fields_ddl}>>", "", values_sql
    )
    return array_to_columns(records, "_values", names)


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records, excluding placeholder rows for corrupt files."""
    return records.filter("record_no IS NOT NULL")


def filter_corrupt_records(records: DataFrame) -> DataFrame:
    """Return the placeholder rows for corrupt files."""
    return records.filter("record_no IS NULL")


def flatten_documents(
    documents: DataFrame, keep: Sequence[str] = (), max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Select the `keep` columns, then one column per `document` key (see `map_to_columns`)."""
    columns = map_to_columns(documents, "document", max_columns)
    flattened = documents.select(*keep, *(column for _, column in columns))
    return flattened.toDF(*keep, *(name for name, _ in columns))


def _extract_records(
    files: DataFrame,
    text_format: TextFormat,
    root_type: str,
    path: str,
    column: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Evaluate the SQL `column` for each `item` in the array at `path` under each file's root."""
    parse = partial(_parse, root_type=root_type, path=path, column=column)
    records = parse_files(files, text_format, parse)
    return records if keep_empty else records.filter("record_no IS DISTINCT FROM -1")


def _parse(files: DataFrame, root_type: str, path: str, column: str) -> DataFrame:
    passthrough_columns = [quoted(name) for name in files.columns if name != "body"]
    text = regexp_replace("body", _LOSSY_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    text = regexp_replace(text, _LONE_SURROGATE_PATTERN, "$1\N{REPLACEMENT CHARACTER}")
    wrapper = from_json(
        concat(lit('{"roots":['), "_text", lit(f'],"{_NUMBER_MARKER}":true}}')),
        f"roots array<{root_type}>, `{_NUMBER_MARKER}` boolean, corrupt string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "corrupt"},
    )
    items_sql = f"get(_frame.roots, 0){path}"
    is_valid = f"""_frame.`{_NUMBER_MARKER}` AND _frame.corrupt IS NULL AND size(_frame.roots) = 1
        AND forall({items_sql}, item -> item IS NOT NULL)"""
    return (
        files.select(*passthrough_columns, text.alias("_text"))
        .select(
            *passthrough_columns,
            wrapper.alias("_frame"),
            col("_text").contains(_NUMBER_MARKER).alias("is_marked"),
        )
        .selectExpr("*", f"({is_valid}) IS TRUE AS is_sound")
        .selectExpr(
            "*", f"posexplode_outer(if(is_sound, {items_sql}, NULL)) AS (at, item)"
        )
        .selectExpr(
            *passthrough_columns,
            "if(is_sound, coalesce(at, -1L), NULL) AS record_no",
            column,
        )
    )
