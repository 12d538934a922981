"""Individual ETL and report steps, run on full tables so each can be inspected in isolation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, when

from kerbline.functions import numbers, text, times
from kerbline.functions.coordinates import has_coordinates
from kerbline.operators import columns, summaries
from kerbline.operators.ordering import with_group_position
from kerbline.operators.pairing import join_positional
from kerbline.operators.proximity import POSITION_COLUMNS
from kerbline.plans import reports, screening
from kerbline.plans.cleaning import clean_violations, with_position
from kerbline.queries.data import DataFolder, create_temp_store
from kerbline.queries.storage import EARLIER_LOADS_FILTER, LATER_LOADS_FILTER
from kerbline.schemas import (
    SERVING_SINCE,
    DROPPED_CRASH_FIELDS,
    VIOLATION_CELLS,
    VIOLATIONS,
)
from kerbline.sources.files import distribute_file_contents
from kerbline.sources.json_files import envelope_entries, filter_valid_records


def filter_crashes_since_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged crashes since the serving table's cutoff date."""
    recent = columns.filter_since(
        DataFolder(spark, data_dir).crashes, "crash_date", SERVING_SINCE
    )
    return recent.select("crash_seq", "crash_record_id", "crash_date")


def filter_crashes_with_id_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged crashes with a non-null ID and timestamp."""
    crashes = DataFolder(spark, data_dir).crashes
    return crashes.select("crash_seq", "crash_record_id", "crash_date").dropna()


def filter_defect_crashes_in_bad_weather(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return crashes in rain or snow with a reported road defect."""
    has_defect = col("road_defect").isin(*reports.ROAD_DEFECTS)
    in_bad_weather = col("weather_condition").isin(*reports.BAD_WEATHER)
    filtered = DataFolder(spark, data_dir).crashes.filter(has_defect & in_bad_weather)
    return filtered.select("crash_seq", "road_defect", "weather_condition")


def filter_uncontrolled_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crashes at locations with no traffic control."""
    is_uncontrolled = col("traffic_control_device") == reports.NO_CONTROLS
    return (
        DataFolder(spark, data_dir)
        .crashes.filter(is_uncontrolled)
        .select("crash_seq", "crash_date")
    )


def crash_coordinate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each crash has both coordinates required for the place lookup."""
    points = with_position(
        DataFolder(spark, data_dir).crashes.select("crash_seq", *POSITION_COLUMNS)
    )
    return points.select("crash_seq", has_coordinates().alias("has_coordinates"))


def drop_unused_crash_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged crashes without the columns dropped during cleaning."""
    return columns.drop_columns(
        DataFolder(spark, data_dir).crashes, DROPPED_CRASH_FIELDS
    )


def violation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each violation row's load key and date, with a null placeholder for its place."""
    derived_cols = {
        "load_key": col("row_id"),
        "date_r": times.day_of("violation_date"),
        "violation_place": lit(None).cast("string"),
    }
    return (
        DataFolder(spark, data_dir)
        .violations.withColumns(derived_cols)
        .select("entry_seq", *derived_cols)
    )


def uppercase_violation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the staged violation column names to match the crash feed's header style."""
    return columns.uppercase_columns(DataFolder(spark, data_dir).violations)


def combine_feed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw coordinates of both feeds, prefixing colliding column names."""
    data = DataFolder(spark, data_dir)
    crashes, violations = columns.prefix_collisions(
        data.crashes.select("crash_seq", *POSITION_COLUMNS),
        data.violations.select("entry_seq", *POSITION_COLUMNS),
        "crash_",
        "violation_",
    )
    return crashes.unionByName(violations, allowMissingColumns=True)


def cast_crash_dates_and_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each crash's timestamps to dates and its speed limit to a double."""
    types = {
        "crash_date": "date",
        "date_police_notified": "date",
        "posted_speed_limit": "double",
    }
    crashes = DataFolder(spark, data_dir).crashes
    return columns.cast_schema(crashes, types).select("crash_seq", *types)


def crash_violation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's nth crash to that day's nth violation row, over the full history."""
    data = DataFolder(spark, data_dir)
    crashes = data.crashes.select(
        "crash_seq", times.day_of("crash_date").alias("date_r")
    )
    violations = data.violations.select(
        "entry_seq", "camera_id", times.day_of("violation_date").alias("date_r")
    )
    pairs = join_positional(
        crashes, violations, "date_r", "crash_seq", "entry_seq", "day_position"
    )
    return pairs.select("crash_seq", "date_r", "day_position", "entry_seq", "camera_id")


def crash_row_numbers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to crashes within each day, in arrival order."""
    crashes = DataFolder(spark, data_dir).crashes
    crash_dates = crashes.select(
        "crash_seq", times.day_of("crash_date").alias("date_r")
    )
    return with_group_position(crash_dates, ["date_r"], ["crash_seq"], "day_position")


def crashes_by_weather_and_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by weather and lighting condition, including null groups."""
    crashes = DataFolder(spark, data_dir).crashes
    grouped = crashes.groupBy("weather_condition", "lighting_condition")
    return grouped.agg(expr("count(*) AS total_crashes"))


def avg_speed_limit_by_road_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the posted speed limit across crashes for each road type."""
    grouped = DataFolder(spark, data_dir).crashes.groupBy("trafficway_type")
    return grouped.agg(expr("avg(posted_speed_limit) AS avg_speed_limit"))


def speed_limit_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum posted speed limit."""
    return summaries.value_range(
        DataFolder(spark, data_dir).crashes, "posted_speed_limit"
    )


def weather_and_light_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lighting condition's percentage of crashes per weather condition."""
    totals = crashes_by_weather_and_light(spark, data_dir)
    return summaries.with_pct_of_total(
        totals, "total_crashes", within=["weather_condition"]
    )


def weather_and_light_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up crash totals by weather, then by lighting condition."""
    totals = crashes_by_weather_and_light(spark, data_dir)
    level_cols = ["weather_condition", "lighting_condition"]
    return summaries.hierarchy_totals(
        totals, level_cols, "total_crashes", "total_crashes"
    )


def weather_and_light_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the indexed nodes of the weather-to-lighting flow graph."""
    totals = crashes_by_weather_and_light(spark, data_dir)
    node_cols = ["weather_condition", "lighting_condition"]
    return summaries.build_flow_nodes(
        totals, *node_cols, "total_crashes", [*map(asc_nulls_last, node_cols)]
    )


def weather_and_light_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edges of the weather-to-lighting flow graph, referencing nodes by index."""
    totals = crashes_by_weather_and_light(spark, data_dir)
    node_cols = ["weather_condition", "lighting_condition"]
    return summaries.build_flow_edges(
        totals, *node_cols, [*map(asc_nulls_last, node_cols)]
    )


def top_lighting_per_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most frequent lighting conditions per weather condition, including ties."""
    totals = crashes_by_weather_and_light(spark, data_dir)
    return summaries.top_ranked_per_group(
        totals, ["weather_condition"], "total_crashes", 2
    )


def sorted_weather_and_light_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the weather and lighting totals by weather, then by descending crash count."""
    return crashes_by_weather_and_light(spark, data_dir).orderBy(
        asc_nulls_last("weather_condition"),
        desc("total_crashes"),
        asc_nulls_last("lighting_condition"),
    )


def top_crash_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five street names by crash count."""
    grouped = DataFolder(spark, data_dir).crashes.groupBy("street_name")
    totals = grouped.agg(expr("count(*) AS total_crashes"))
    return summaries.top_k(
        totals, "total_crashes", reports.DEFAULT_TOP_K, ["street_name"]
    )


def violation_rows_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all staged violation rows by day of the week, starting with Monday."""
    violations = DataFolder(spark, data_dir).violations
    return reports.aggregate_by_weekday(
        violations, "violation_date", "count(*) AS violation_rows"
    )


def crash_file_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the crash timestamp of every record in the accepted CSV files."""
    return _read_accepted_crash_field(
        spark, data_dir, "crash_date", times.parse_us_timestamp
    )


def crash_file_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the speed limit of every record in the accepted CSV files."""
    return _read_accepted_crash_field(
        spark, data_dir, "posted_speed_limit", numbers.parse_int_strict
    )


def _read_accepted_crash_field(
    spark: SparkSession, data_dir: str, name: str, parse: Callable[[str], Column]
) -> DataFrame:
    """Parse one column of the accepted crash files; it is null if a file's header lacks it."""
    validation = screening.validate_crash_files(
        DataFolder(spark, data_dir).table("crash_csv_files")
    )
    parsed = when(col(name).isNotNull(), parse(name))
    return validation.accepted().select("file_id", "record_no", parsed.alias(name))


def violation_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse the date of every entry in the accepted JSON files."""
    files = DataFolder(spark, data_dir).table("violation_json_files")
    return (
        screening.validate_violation_files(files)
        .accepted()
        .select(
            "file_id",
            "record_no",
            times.parse_iso_timestamp("violation_date").alias("violation_date"),
        )
    )


def violation_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the entries of the parseable JSON files into named string columns."""
    files = DataFolder(spark, data_dir).table("violation_json_files")
    entries = filter_valid_records(envelope_entries(distribute_file_contents(files)))
    return columns.array_to_columns(entries, "cells", VIOLATION_CELLS)


def crash_injury_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's injury count, both raw and coerced to an integer as in cleaning."""
    injuries = numbers.coerce_int("injuries_total").alias("injuries")
    return DataFolder(spark, data_dir).crashes.select(
        "crash_seq", "injuries_total", injuries
    )


def crash_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's coordinates, coerced to floats as in cleaning."""
    coordinates = (numbers.coerce_float(name).alias(name) for name in POSITION_COLUMNS)
    return DataFolder(spark, data_dir).crashes.select("crash_seq", *coordinates)


def crash_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's calendar date."""
    day = times.day_of("crash_date").alias("date_r")
    return DataFolder(spark, data_dir).crashes.select("crash_seq", day)


def crash_weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's weekday as a fixed-width label."""
    label = times.weekday_name(times.weekday_no("crash_date"), padded=True).alias(
        "weekday"
    )
    return DataFolder(spark, data_dir).crashes.select("crash_seq", label)


def crash_street_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's trimmed street name."""
    street = text.strip_label("street_name").alias("street")
    return DataFolder(spark, data_dir).crashes.select("crash_seq", street)


def appended_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the earlier and then the later violation loads, and read back the table."""
    violations = DataFolder(spark, data_dir).violations
    store = create_temp_store(spark)
    for load_filter in (EARLIER_LOADS_FILTER, LATER_LOADS_FILTER):
        store.append(VIOLATIONS.name, violations.filter(load_filter))
    return store.read(VIOLATIONS.name)


def overwritten_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the staged violations with the cleaned rows, and read it back."""
    violations = DataFolder(spark, data_dir).violations
    store = create_temp_store(spark)
    for df in (violations, clean_violations(violations, SERVING_SINCE)):
        store.replace(VIOLATIONS.name, df)
    return store.read(VIOLATIONS.name)


def append_feeds_with_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both feeds to one table and read it back with the merged schema."""
    data = DataFolder(spark, data_dir)
    store = create_temp_store(spark)
    store.append("events", data.crashes)
    store.append("events", data.violations)
    return store.read("events")
