"""Field names of the two feeds and of the serving table."""

from __future__ import annotations

from dataclasses import dataclass

# Standard crash feed header, lowercased.
CRASH_FIELDS = """
    crash_record_id crash_date_est_i crash_date posted_speed_limit traffic_control_device
    device_condition weather_condition lighting_condition first_crash_type trafficway_type lane_cnt
    alignment roadway_surface_cond road_defect report_type crash_type intersection_related_i
    not_right_of_way_i hit_and_run_i damage date_police_notified prim_contributory_cause
    sec_contributory_cause street_no street_direction street_name beat_of_occurrence photos_taken_i
    statements_taken_i dooring_i work_zone_i work_zone_type workers_present_i num_units
    most_severe_injury injuries_total injuries_fatal injuries_incapacitating
    injuries_non_incapacitating injuries_reported_not_evident injuries_no_indication
    injuries_unknown crash_hour crash_day_of_week crash_month latitude longitude location
""".split()

# Field names for a violation entry's cell array, in positional order.
VIOLATION_CELLS = """
    row_id guid meta1 created_at meta2 updated_at meta3 meta4 address camera_id violation_date
    violations x_coordinate y_coordinate latitude longitude location
""".split()

# Crash fields dropped during cleaning. Any field not listed here passes through.
DROPPED_CRASH_FIELDS = """
    crash_date_est_i lane_cnt report_type intersection_related_i not_right_of_way_i
    date_police_notified street_no street_direction street_name beat_of_occurrence photos_taken_i
    statements_taken_i dooring_i work_zone_i work_zone_type workers_present_i num_units
    injuries_fatal injuries_incapacitating injuries_non_incapacitating
    injuries_reported_not_evident injuries_no_indication injuries_unknown
""".split()

# Crash fields required for cleaning: those kept as strings and those parsed as integers.
CRASH_TEXT_FIELDS = """
    crash_record_id traffic_control_device device_condition weather_condition lighting_condition
    first_crash_type trafficway_type alignment roadway_surface_cond road_defect crash_type
    prim_contributory_cause most_severe_injury
""".split()
CRASH_INTEGER_FIELDS = """
    posted_speed_limit injuries_total crash_hour crash_day_of_week crash_month
""".split()

# Serving table columns for the standard crash header, excluding crash ingestion metadata.
DATATABLE_COLUMNS = """
    crash_record_id crash_date posted_speed_limit traffic_control_device device_condition
    weather_condition lighting_condition first_crash_type trafficway_type alignment
    roadway_surface_cond road_defect crash_type hit_and_run_i damage prim_contributory_cause
    sec_contributory_cause most_severe_injury injuries_total crash_hour crash_day_of_week
    crash_month crash_latitude crash_longitude crash_place date_r address camera_id violation_date
    violations violation_latitude violation_longitude violation_place
""".split()

# Default cutoff dates: one for the serving table, one for trial cleaning and date range checks.
SERVING_SINCE = "2023-01-01"
RECENT_SINCE = "2024-01-01"

# A row staged more than this many days after its event time is considered late-arriving.
LATE_AFTER_DAYS = 30


@dataclass(frozen=True)
class Feed:
    """A staged feed's table name and its sequence, event time and record ID columns."""

    name: str
    seq: str
    time: str
    record_id: str


CRASHES = Feed(
    "crashes", seq="crash_seq", time="crash_date", record_id="crash_record_id"
)
VIOLATIONS = Feed(
    "violations", seq="entry_seq", time="violation_date", record_id="row_id"
)
