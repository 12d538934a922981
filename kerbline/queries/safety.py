"""Road-safety analyses: cameras, hotspots, conditions and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbline.models import camera_effect, enforcement, forecast, injury, place
from kerbline.plans import cameras, conditions, hotspots
from kerbline.queries.data import DataFolder, create_temp_store
from kerbline.session import create_scratch_dir

# The study region's camera sites were selected based on their crash history before this date.
SITE_SELECTION_DATE = "2023-01-01"


def camera_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each camera's location history and return the stored table."""
    history = cameras.camera_site_history(DataFolder(spark, data_dir).violations)
    return create_temp_store(spark).replace("camera_history", history)


def camera_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days in which a camera reported no data."""
    return cameras.camera_reporting_gaps(DataFolder(spark, data_dir).violations)


def camera_violation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a camera's violation count was far above its baseline."""
    return cameras.camera_violation_spikes(DataFolder(spark, data_dir).violations)


def violations_by_camera_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare violations by camera age with the camera's first weeks to see if drivers slow down."""
    return cameras.violations_by_camera_age(DataFolder(spark, data_dir).violations)


def nearest_camera_to_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crash with the nearest camera site within a kilometre."""
    data = DataFolder(spark, data_dir)
    return cameras.nearest_camera_to_crash(data.crashes, data.violations)


def crashes_before_and_after_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes and injuries near each camera in the 90 days before and after activation."""
    data = DataFolder(spark, data_dir)
    return cameras.crashes_before_and_after_camera(data.crashes, data.violations)


def grid_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hotspot score for each grid cell from the crash counts in and around it."""
    return hotspots.grid_hotspot_scores(DataFolder(spark, data_dir).crashes)


def crash_blackspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells with high crash density into black spots of arbitrary shape."""
    return hotspots.crash_blackspot_clusters(DataFolder(spark, data_dir).crashes)


def propose_camera_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose ten enforcement sites with high combined crash coverage."""
    data = DataFolder(spark, data_dir)
    return hotspots.propose_camera_sites(data.crashes, data.violations)


def crash_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten cluster centres of the city's crashes to use as patrol bases."""
    data = DataFolder(spark, data_dir)
    return hotspots.crash_cluster_centres(*data.crashes_and_areas())


def top_crash_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty street addresses with the most crashes."""
    return hotspots.top_crash_addresses(DataFolder(spark, data_dir).crashes)


def crashes_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate crashes, injuries and the mean speed limit for each hour of the week."""
    return conditions.crashes_by_weekday_and_hour(
        DataFolder(spark, data_dir).served_crashes()
    )


def injury_rates_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crash injury rates by weather, road defect and traffic control."""
    return conditions.injury_rates_by_condition(DataFolder(spark, data_dir).crashes)


def injury_condition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of conditions and measure their association with injuries."""
    return conditions.injury_condition_rules(DataFolder(spark, data_dir).crashes)


def predict_injury_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier crashes, then predict injury probability for recent ones."""
    crashes = DataFolder(spark, data_dir).crashes
    model_path = f"{create_scratch_dir(spark, 'model')}/injury"
    injury.train_injury_model(crashes, model_path)
    return injury.score_injury_risk(crashes, model_path)


def forecast_camera_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast violations one day ahead for each camera and recent day."""
    return forecast.forecast_camera_violations(DataFolder(spark, data_dir).violations)


def impute_missing_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a place for recent and unplaced crashes from street addresses and police beats."""
    data = DataFolder(spark, data_dir)
    return place.impute_missing_place(*data.crashes_and_areas())


def estimate_camera_safety_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of cameras on nearby crashes, relative to comparable control sites."""
    data = DataFolder(spark, data_dir)
    return camera_effect.estimate_camera_safety_effect(*data.feeds_and_areas())


def estimate_enforcement_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the study region's crash rate reduction by distance from an active camera."""
    data = DataFolder(spark, data_dir)
    crashes = data.table("study_crashes")
    camera_days = data.table("study_camera_days")
    return enforcement.estimate_enforcement_effect(
        crashes, camera_days, SITE_SELECTION_DATE
    )
