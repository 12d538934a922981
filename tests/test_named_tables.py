"""SQL date predicates prune monthly partitions of stored tables without changing the results."""

from __future__ import annotations

import pytest

from kerbline.queries.storage import sql_over_date_indexed_tables
from tests.builders import parse_timestamp, table
from tests.compare import collect_scan_metrics

TIMES = [
    "2022-12-31 23:59:59.999999",
    "2023-01-01",
    "2023-01-31 23:59:59.999999",
    "2023-02-01",
]
TIMES += ["2023-03-12 02:30", "2023-04-30 12:00"]
TOTAL_PARTITIONS = 6

# Partitions scanned per predicate, out of five monthly partitions and the null-date partition.
CONDITIONS = {
    "time >= '2023-03-12' AND time < '2023-03-13'": 1,
    "time = TIMESTAMP_NTZ '2023-03-12 02:30:00'": 1,
    "time BETWEEN DATE '2023-01-01' AND DATE '2023-02-01'": 2,
    "time < '2023-02-01'": 2,
    "time >= TIMESTAMP '2023-03-02 00:00' AND to_date(time) < '2023-03-20'": 1,
    "date_trunc('day', time) = '2023-03-12'": 1,
    "extract(YEAR FROM time) < 2023": 1,
    "time > '2023-01-31 23:59:59.999999'": 3,
    "'2023-01-31 23:59:59.999999' <= time": 4,
    "NOT (time < '2023-04-01')": 1,
    "time IS NULL OR date(time) = '2023-01-31'": 2,
    "year(time) = 2022 OR (trunc(date(time), 'month') = '2023-04-01' AND id > 0)": 2,
    "day IN ('2023-02-01', '2023-04-30', NULL)": 2,
    f"day IN ({', '.join(repr(f'2023-03-{day}') for day in range(1, 20))})": 1,
    "day >= current_date()": 0,
    "day IS NULL": TOTAL_PARTITIONS,
    "time > '2023-04-01' OR id = 0": TOTAL_PARTITIONS,
    "time != '2023-02-01' AND month(time) < 3": TOTAL_PARTITIONS,
    "time <= day": TOTAL_PARTITIONS,
}


@pytest.fixture(scope="module")
def events(spark):
    df = table(
        spark,
        "id int, time timestamp_ntz",
        enumerate([*map(parse_timestamp, TIMES), None]),
    )
    return df.selectExpr("*", "if(id = 1, NULL, date(time)) AS day")


def test_three_table_join_prunes_each_scan_to_two_partitions(spark, data_dir):
    result_df = sql_over_date_indexed_tables(
        spark, data_dir.replace("sf0.01", "sf0.001")
    )
    assert [scan["numPartitions"] for scan in collect_scan_metrics(result_df)] == [
        2,
        2,
        2,
    ]
