"""JDBC sink for relational databases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from kerbline.functions.text import quoted
from kerbline.sources.database import Database


def replace_database_table(df: DataFrame, database: Database, table: str) -> None:
    """Overwrite a table's schema and data in parallel batches, raising if the write fails.

    Map columns are serialized to JSON strings because relational databases have no map type.
    """
    json_columns = {
        name: to_json(quoted(name))
        for name, dtype in df.dtypes
        if dtype.startswith("map<")
    }
    writer = (
        df.withColumns(json_columns)
        .write.format("jdbc")
        .options(
            **database.options(),
            dbtable=table,
            numPartitions=database.max_connections,
            batchsize=10_000,
        )
    )
    writer.mode("overwrite").save()
