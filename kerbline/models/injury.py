"""Predict the probability that a crash causes injury from road, weather and collision features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kerbline.functions.numbers import try_number
from kerbline.functions.times import DateTimeLike, timestamp_ntz_literal
from kerbline.operators.columns import filter_since
from kerbline.schemas import RECENT_SINCE
from kerbline.session import materialize_with_metrics

CATEGORICAL_FEATURES = (
    "traffic_control_device",
    "device_condition",
    "weather_condition",
    "lighting_condition",
    "first_crash_type",
    "trafficway_type",
    "alignment",
    "roadway_surface_cond",
    "road_defect",
    "prim_contributory_cause",
    "num_units",
)

_NUM_HASH_FEATURES = 2**13

# L2 penalty expressed as a row count, so its effect shrinks as the training set grows.
_REGULARIZATION_ROWS = 200


def _has_injury() -> Column:
    return try_number("injuries_total") >= 1


def _hash_feature_terms() -> Column:
    """Hash each feature-value pair. This needs no vocabulary and handles null or unseen values."""
    feature_exprs = [f"upper(trim({name}))" for name in CATEGORICAL_FEATURES]
    feature_exprs += ["posted_speed_limit div 5", "hour(crash_date) div 4"]
    feature_exprs.append("weekday(date(crash_date)) > 4")
    terms = ", ".join(f"hash({i}, {expr})" for i, expr in enumerate(feature_exprs))
    return F.expr(f"array({terms}) AS terms")


def _with_features(df: DataFrame, size: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=size
    ).transform(df)


def train_injury_model(
    crashes: DataFrame, path: str, cutoff: DateTimeLike = RECENT_SINCE
) -> None:
    """Fit a logistic regression on crashes before `cutoff` and save it to a new `path`.

    Duplicate examples are aggregated into one weighted row, so the cost per iteration does not grow
    with the table. One empty example per class is added so that training still succeeds on
    single-class or empty input.
    """
    placeholder_examples = crashes.sparkSession.range(2, numPartitions=1).selectExpr(
        "array()", "id"
    )
    examples, metrics = materialize_with_metrics(
        crashes.filter(col("crash_date") < timestamp_ntz_literal(cutoff))
        .select(_hash_feature_terms(), _has_injury().cast("double").alias("label"))
        .filter("label IS NOT NULL")
        .union(placeholder_examples)
        .groupBy("terms", "label")
        .count(),
        crashes="sum(count)",
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=_REGULARIZATION_ROWS / metrics["crashes"],
        maxIter=30,
        tol=1e-3,
    )
    estimator.fit(_with_features(examples, _NUM_HASH_FEATURES)).save(path)


def score_injury_risk(
    crashes: DataFrame, path: str, since: DateTimeLike = RECENT_SINCE
) -> DataFrame:
    """Return the outcome and the saved model's injury probability for crashes from `since` on."""
    model = LogisticRegressionModel.load(path)
    recent_crashes = filter_since(crashes, "crash_date", since)
    examples = recent_crashes.select(
        "crash_seq", _has_injury().alias("injured"), _hash_feature_terms()
    )
    probability = vector_to_array(col("probability"))[1].alias("injury_probability")
    scored = model.transform(_with_features(examples, model.numFeatures))
    return scored.select("crash_seq", "injured", probability)
