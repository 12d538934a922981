"""Read from a relational database over JDBC."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The JDBC driver must be on Spark's classpath."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = 8

    def options(self) -> dict[str, str]:
        """Return the connection settings as options for Spark's JDBC source."""
        settings = {"url": self.url, "user": self.user, "password": self.password}
        return {name: value for name, value in settings.items() if value is not None}


def read_query(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Run a query on the database, in its native SQL dialect, and return the result."""
    return _build_jdbc_reader(spark, database).option("query", query).load()


def read_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a table, optionally in parallel range partitions of the integer column `split_by`."""
    reader = _build_jdbc_reader(spark, database).option("dbtable", table)
    if split_by is None:
        return reader.load()
    bounds_query = (
        f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}'
    )
    lower_bound, upper_bound = read_query(spark, database, bounds_query).first()
    return reader.options(
        partitionColumn=split_by,
        lowerBound=lower_bound or 0,
        upperBound=upper_bound or 0,
        numPartitions=database.max_connections,
    ).load()


def _build_jdbc_reader(spark: SparkSession, database: Database) -> DataFrameReader:
    # Disable predicate pushdown for Derby: it stores text in CLOB columns, which it cannot compare.
    supports_pushdown = not database.url.startswith("jdbc:derby:")
    return spark.read.format("jdbc").options(
        **database.options(),
        preferTimestampNTZ=True,
        pushDownPredicate=supports_pushdown,
        fetchsize=10_000,
    )
