"""Access to the input tables in a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.containment import PolygonIndex
from kerbline.plans.cleaning import clean_crashes
from kerbline.plans.datatable import with_crash_place, replace_datatable
from kerbline.plans.etl import run_etl
from kerbline.schemas import SERVING_SINCE
from kerbline.session import run_concurrently, create_scratch_dir
from kerbline.sinks.store import Store
from kerbline.sources.database import Database

REVISED_LAYER = "community_revised"


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store on shared storage that lasts until the application ends."""
    return Store(spark, create_scratch_dir(spark, "store"))


class DataFolder:
    """A folder with one `<name>.parquet` for each staged feed, file table and polygon layer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def crashes(self) -> DataFrame:
        """The staged crashes."""
        return self.table("staged_crashes")

    @cached_property
    def violations(self) -> DataFrame:
        """The staged violation rows."""
        return self.table("staged_violations")

    @cached_property
    def areas(self) -> PolygonIndex:
        """The spatial index of community areas, for point-in-polygon lookups."""
        return PolygonIndex(self.table("community_areas"))

    def crashes_and_areas(self) -> list:
        """Load `crashes` and the prepared `areas` concurrently."""
        return run_concurrently(
            self.spark, lambda: self.crashes, lambda: self.areas.prepared()
        )

    def feeds_and_areas(self) -> list:
        """Load `crashes`, `violations` and the prepared `areas` concurrently."""
        return run_concurrently(
            self.spark,
            lambda: self.crashes,
            lambda: self.violations,
            lambda: self.areas.prepared(),
        )

    def served_crashes(self) -> DataFrame:
        """Return the serving table's crash columns. Pairing is skipped as it keeps every crash."""
        return clean_crashes(self.crashes, SERVING_SINCE)

    def located_crashes(self) -> DataFrame:
        """Return `served_crashes` with a `crash_place` column."""
        inputs = run_concurrently(
            self.spark, self.served_crashes, lambda: self.areas.prepared()
        )
        return with_crash_place(*inputs)

    def etl_stores(self, database: Database | None = None) -> tuple[Store, Store]:
        """Run the ETL job on the source files and return its temporary staging and serving stores."""
        staging = create_temp_store(self.spark)
        serving = create_temp_store(self.spark)
        source_paths = self.path("crash_csv_files"), self.path("violation_json_files")
        self.run_etl(staging, serving, *source_paths, database)
        return staging, serving

    def run_etl(
        self,
        staging: Store,
        serving: Store,
        crash_files: str | DataFrame,
        violation_files: str | DataFrame,
        database: Database | None = None,
    ) -> None:
        """Run the ETL job on the given source files, using the folder's revised boundaries."""
        run_etl(
            self.spark,
            crash_files=crash_files,
            violation_files=violation_files,
            boundary_files=self.path("boundary_files"),
            layer=REVISED_LAYER,
            staging_folder=staging.folder,
            serving_folder=serving.folder,
            database=database,
        )

    def serving_store(self) -> Store:
        """Build the serving table in a temporary store and return the store."""
        serving = create_temp_store(self.spark)
        *feeds, areas = run_concurrently(
            self.spark,
            lambda: self.crashes,
            lambda: self.violations,
            lambda: self.areas,
        )
        replace_datatable(serving, feeds, areas)
        return serving
