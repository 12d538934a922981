"""Reconcile the stored serving table against the expected table rebuilt from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbline.functions.text import quoted
from kerbline.functions.times import DateTimeLike
from kerbline.operators.containment import PolygonIndex
from kerbline.plans.datatable import build_datatable
from kerbline.schemas import SERVING_SINCE

_ROW_KEYS = ["date_r", "crash_seq"]
_COUNT_COLUMNS = ["expected_rows", "stored_rows", "expected_pairs", "stored_pairs"]


def audit_datatable(
    stored: DataFrame,
    crashes: DataFrame,
    violations: DataFrame,
    areas: PolygonIndex,
    since: DateTimeLike = SERVING_SINCE,
) -> DataFrame:
    """Return daily counts of rows and pairs in both tables, and missing, surplus or changed rows.

    Rows are matched on date and ingestion sequence number, and duplicates count as surplus. A row
    counts as changed if none of its matches equals it in every column. Row hashes are shuffled
    instead of full rows.
    """
    expected = build_datatable(crashes, violations, areas, since)
    all_cols = sorted({*stored.columns, *expected.columns})

    def hash_rows(df: DataFrame, is_stored: bool) -> DataFrame:
        value_exprs = (
            f"string({quoted(name) if name in df.columns else 'NULL'})"
            for name in all_cols
        )
        return df.selectExpr(
            *_ROW_KEYS,
            f"unhex(md5(to_json(array({', '.join(value_exprs)})))) AS digest",
            f"{is_stored} AS is_stored",
            "violation_date IS NOT NULL AS is_paired",
        )

    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    return (
        hash_rows(expected, is_stored=False)
        .union(hash_rows(stored, is_stored=True))
        .groupBy(*_ROW_KEYS, "digest")
        .agg(
            expr("count_if(NOT is_stored) AS expected_rows"),
            expr("count_if(is_stored) AS stored_rows"),
            expr("count_if(is_paired AND NOT is_stored) AS expected_pairs"),
            expr("count_if(is_paired AND is_stored) AS stored_pairs"),
        )
        .groupBy(_ROW_KEYS)
        .agg(
            *sum_exprs,
            expr("bool_or(expected_rows > 0 AND stored_rows > 0) AS is_equal"),
        )
        .groupBy("date_r")
        .agg(
            *sum_exprs,
            expr("count_if(stored_rows = 0) AS missing_rows"),
            expr("sum(greatest(stored_rows - expected_rows, 0)) AS surplus_rows"),
            expr(
                "count_if(expected_rows * stored_rows > 0 AND NOT is_equal) AS changed_rows"
            ),
        )
    )
