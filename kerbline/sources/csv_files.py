"""Parse CSV files with per-file headers using Spark built-in functions.

Spark's CSV reader applies one header to all files, and cannot distinguish empty fields from missing
ones or report extra fields. Parsing rules: CR, LF and CRLF terminate a record, and blank lines are
skipped. A quote is special only at the start of a field; in a quoted field, doubling escapes it.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, nullif, trim

from kerbline.functions.numbers import try_integer, try_number
from kerbline.functions.text import quoted
from kerbline.operators.columns import (
    MAX_COLUMNS,
    OTHER_FIELDS,
    deduplicate_names,
    select_most_used_columns,
    drop_map_keys,
)
from kerbline.operators.skew import salted_join
from kerbline.session import materialize, materialize_as_table
from kerbline.sources.large_files import (
    TextFormat,
    join_summary,
    split_large_files,
    parse_files,
)

_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf"""r',((?:{_QUOTED_PREFIX_PATTERN}"?)?+[^,]*+)'"""
_QUOTED_FIELD_PATTERN = r"""r'(?s)"((?:[^"]++|"")*+)"?(.*)'"""
_UNCLOSED_QUOTE_PATTERN = (
    rf"""r'\A(?:[^"]++|(?<=[^,\r\n])"|{_QUOTED_PREFIX_PATTERN}")*+"'"""
)
_RECORD_PATTERN = rf"""r'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED_PREFIX_PATTERN}"?|")++'"""


@dataclass(frozen=True)
class _CsvFormat(TextFormat):
    """Splits a CSV file into parts of consecutive records, each prefixed with the file's header."""

    keeps_unclosed: bool = True

    def line_end(self, sample: bytes) -> str:
        return "\r" if sample.count(b"\r") > sample.count(b"\n") + 1 else "\n"

    def ends_in_quotes(self, text: str) -> str:
        return f"""(contains({text}, '"') AND {text} RLIKE {_UNCLOSED_QUOTE_PATTERN})"""

    def first_cut(self) -> str:
        remaining_length = (
            f"""length(regexp_extract('"' || text, {_RECORD_PATTERN}, 0)) - 1"""
        )
        return f"if(in_quotes, nullif({remaining_length}, length(text)), 0)"

    def with_bodies(self, parts: DataFrame) -> DataFrame:
        headers = (
            parts.selectExpr(
                "part_of",
                "part_no",
                f"regexp_extract(text, {_RECORD_PATTERN}, 0) AS header",
            )
            .groupBy("part_of")
            .agg(
                expr("min(struct(part_no, header)) FILTER (WHERE header != '') AS top")
            )
        )
        body_sql = (
            r"if(part_no > top.part_no, top.header || '\n' || text, text) AS body"
        )
        return join_summary(parts, headers, ["part_of"], text="top.header").selectExpr(
            "*", body_sql
        )


def _split_fields_sql(record: str) -> str:
    quoted_text, suffix = (
        f"regexp_extract(field, {_QUOTED_FIELD_PATTERN}, {group})" for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({quoted_text}, '""', '"') || {suffix}, field)"""
    regex_split = f"transform(regexp_extract_all(',' || {record}, {_FIELD_PATTERN}), field -> {unquoted})"
    return f"""if(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def parse_header_names(body: str) -> Column:
    """Extract the column names from a CSV header without parsing the rest of the file."""
    header_sql = f"array(regexp_extract({body}, {_RECORD_PATTERN}, 0))"
    return expr(
        f"flatten(transform(array_remove({header_sql}, ''), line -> {_split_fields_sql('line')}))"
    )


def parse_csv_records(
    files: DataFrame,
    columns: Mapping[str, str],
    lower_case: bool = False,
    padded: Collection[str] = (),
    keep_empty: bool = False,
    keep_unclosed: bool = True,
) -> DataFrame:
    """Parse CSV files into one row per record, with a 0-based `record_no`.

    `columns` maps header names to output string columns. For duplicate header names, the last is
    used. A column is null if it is missing from the header, or from a short record; in the latter
    case, names listed in `padded` get '' instead. Unmapped fields go in the `other_fields` map, and
    fields beyond the header in `surplus_fields`; both are null if empty. With `keep_empty`, a file
    without records produces one row of nulls.

    A record is flagged `unclosed` if the file ends inside its quotes. Callers that reject such
    files can disable `keep_unclosed` to avoid loading the rest of a large file into one task.
    """
    parse = partial(_parse, columns=columns, lower_case=lower_case, padded=padded)
    records = parse_files(files, _CsvFormat(keep_unclosed), parse)
    if keep_empty:
        return records.withColumn("record_no", expr("nullif(record_no, -1)"))
    return records.filter("record_no >= 0")


def _parse(
    files: DataFrame,
    columns: Mapping[str, str],
    lower_case: bool,
    padded: Collection[str],
) -> DataFrame:
    passthrough_columns = [quoted(name) for name in files.columns if name != "body"]
    header_sql = "lower(get(_records, 0))" if lower_case else "get(_records, 0)"
    index_lambda = (
        "name -> int(size(_header) - nullif(array_position(reverse(_header), name), 0))"
    )
    records_sql = (
        "posexplode_outer(slice(_records, 2, size(_records))) AS (record_no, _record)"
    )
    other_fields_sql = (
        "map_from_arrays(_others, transform(_other_slots, slot -> get(_fields, slot)))"
    )
    surplus_sql = "slice(_fields, _width + 1, size(_fields))"

    def field_value_sql(i: int, name: str) -> str:
        value_sql = f"get(_fields, _slots[{i}])"
        return (
            f"nvl2(_slots[{i}], coalesce({value_sql}, ''), NULL)"
            if name in padded
            else value_sql
        )

    return (
        files.selectExpr(
            *passthrough_columns,
            f"regexp_extract_all(body, {_RECORD_PATTERN}, 0) AS _records",
        )
        .selectExpr(
            "*",
            f"{_split_fields_sql(header_sql)} AS _header",
            "size(_records) - 2 AS _last",
        )
        .withColumn(
            "_names", from_json(lit(json.dumps(list(columns))), "array<string>")
        )
        .selectExpr(
            "*", "array_except(_header, _names) AS _others", "size(_header) AS _width"
        )
        .selectExpr("*", f"transform(_names, {index_lambda}) AS _slots")
        .selectExpr("*", f"transform(_others, {index_lambda}) AS _other_slots")
        .selectExpr("*", records_sql)
        .selectExpr("*", f"{_split_fields_sql('_record')} AS _fields")
        .selectExpr(
            *passthrough_columns,
            "nvl(record_no, -1L) AS record_no",
            f"if(size(_fields) > _width, {surplus_sql}, NULL) AS surplus_fields",
            f"record_no = _last AND {_CsvFormat().ends_in_quotes('_record')} AS unclosed",
            *(
                f"{field_value_sql(i, name)} AS {quoted(columns[name])}"
                for i, name in enumerate(columns)
            ),
            f"if(size(_others) > 0, {other_fields_sql}, NULL) AS {OTHER_FIELDS}",
        )
    )


def csv_documents(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per record with `record_no`, `surplus_fields` and a `document` field map."""
    records = parse_csv_records(files, {}, keep_empty=keep_empty)
    return records.drop("unclosed").withColumnRenamed(OTHER_FIELDS, "document")


def scan_csv_strings(files: DataFrame, max_columns: int = MAX_COLUMNS) -> DataFrame:
    """Read all records as strings, using the union of all headers as the schema.

    The `max_columns` names found in the most files become columns; the rest go in the
    `other_fields` map.
    """
    parts = split_large_files(files, _CsvFormat())
    headers = parts.withColumn("body", parse_header_names("body"))
    if "part_no" in parts.columns:
        large_file_headers = headers.filter(
            "part_no IS NOT NULL AND size(body) > 0"
        ).dropDuplicates(["part_of"])
        headers = headers.filter("part_no IS NULL").union(large_file_headers)
    name_counts = (
        headers.selectExpr("explode(body) AS column_name")
        .groupBy("column_name")
        .count()
    )
    top_columns, all_selected = select_most_used_columns(
        name_counts, "count", max_columns
    )
    aliases = {name: f"_{i}" for i, (name, _) in enumerate(top_columns)}
    return _slots_to_columns(
        parse_csv_records(parts, aliases).drop("unclosed"), aliases, all_selected
    )


def scan_csv_inferred(
    files: DataFrame, max_columns: int = MAX_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Return all records with an inferred schema, along with the output of `infer_types`.

    The `max_columns` names found in the most records become columns; the rest go in the
    `other_fields` variant, also with inferred types. The files are parsed once, into a temporary
    table that backs both results.
    """
    documents = materialize_as_table(
        csv_documents(files, keep_empty=True).drop("surplus_fields")
    )
    types = materialize(infer_types(documents))
    top_columns, all_selected = select_most_used_columns(
        types, "record_count", max_columns
    )
    aliases = {column.column_name: f"_{i}" for i, column in enumerate(top_columns)}
    document = col("document")
    columns = {
        aliases[name]: nullif(trim(document[name]), lit("")).cast(data_type)
        for name, data_type, *_ in top_columns
    }
    records = documents.filter("record_no IS NOT NULL").withColumns(columns)
    if not all_selected:
        records = _add_variant_column(
            records.withColumn("document", drop_map_keys(document, aliases)), types
        )
    return _slots_to_columns(records.drop("document"), aliases, all_selected), types


def _add_variant_column(records: DataFrame, types: DataFrame) -> DataFrame:
    """Add `other_fields`, a variant of the `document` values cast to their inferred `types`.

    The number of column names is unbounded, so types are joined in, once per distinct header.
    """
    records = records.withColumn(
        "_header", expr("sha2(to_json(map_keys(document)), 256)")
    )
    header_types = (
        records.selectExpr("_header", "map_keys(document) AS names")
        .distinct()
        .selectExpr("_header", "explode(names) AS column_name")
        .join(types, "column_name")
        .groupBy("_header")
        .agg(
            expr(
                "map_from_entries(collect_list((column_name, inferred_type))) AS _types"
            )
        )
    )
    value_sql = "if(trim(field) = '', NULL, trim(field))"
    cast_lambda = f"""(name, field, kind) -> CASE kind
        WHEN 'bigint' THEN bigint({value_sql})::variant
        WHEN 'double' THEN double({value_sql})::variant
        ELSE {value_sql}::variant END"""
    variant = expr(f"to_variant_object(map_zip_with(document, _types, {cast_lambda}))")
    joined = salted_join(records, header_types, ["_header"], "left")
    return joined.withColumn(OTHER_FIELDS, variant).drop("_header", "_types")


def infer_types(documents: DataFrame) -> DataFrame:
    """Return one row per column with the narrowest type that fits its values, plus statistics.

    Values are trimmed of spaces, and empty values are ignored. The inferred type is bigint, double
    or string; a column without values defaults to string.
    """
    inferred_type = """
        CASE WHEN value_count = 0 OR numbers < value_count THEN 'string'
             WHEN integers < value_count THEN 'double'
             ELSE 'bigint' END"""
    return (
        documents.selectExpr("record_no", "explode(document) AS (column_name, field)")
        .selectExpr("*", "nullif(trim(field), '') AS value")
        .withColumns({"integer": try_integer("value"), "number": try_number("value")})
        .groupBy("column_name")
        .agg(
            expr("count(record_no) AS record_count"),
            expr("count(value) AS value_count"),
            expr("count(integer) AS integers"),
            expr("count(number) AS numbers"),
            expr("min(number) AS least"),
            expr("max(number) AS greatest"),
        )
        .selectExpr(
            "column_name",
            f"{inferred_type} AS inferred_type",
            "record_count",
            "value_count",
            "if(numbers = value_count, least, NULL) AS min_value",
            "if(numbers = value_count, greatest, NULL) AS max_value",
        )
    )


def _slots_to_columns(
    records: DataFrame, aliases: Mapping[str, str], all_selected: bool
) -> DataFrame:
    """Rename columns from their temporary `aliases` to their header names.

    Names that would be ambiguous in Spark get a numeric suffix: `N` and `n` become `N` and `n_2`.
    """
    reserved = sorted({*records.columns, OTHER_FIELDS}.difference(aliases.values()))
    renames = dict(
        zip(aliases.values(), deduplicate_names([*reserved, *aliases])[len(reserved) :])
    )
    records = records.drop(OTHER_FIELDS) if all_selected else records
    return records.toDF(*(renames.get(name, name) for name in records.columns))
