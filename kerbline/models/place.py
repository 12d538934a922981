"""Predict a crash's place from its street address and police beat.

The model is a lookup table that maps each address match key (`clue`) seen in training to its most
frequent place. Each crash gets the prediction of its most specific matching key. The table grows
with the number of streets, so it is joined and never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, nullif, struct, upper

from kerbline.functions.text import strip_label
from kerbline.functions.times import DateTimeLike, timestamp_ntz_literal
from kerbline.operators.containment import PolygonIndex
from kerbline.operators.ordering import first_per_key
from kerbline.operators.skew import salted_join
from kerbline.plans.cleaning import with_place
from kerbline.schemas import RECENT_SINCE
from kerbline.session import materialize, materialize_with_metrics

# Ordered from most to least specific. The empty key is a fallback that matches every crash.
ADDRESS_MATCH_KEYS = (
    ("street", "direction", "number"),
    ("street", "direction", "number div 100"),
    ("street", "direction", "number div 400"),
    ("street", "beat"),
    ("beat",),
    ("street", "direction", "number div 1600"),
    ("street",),
    (),
)


def impute_missing_place(
    crashes: DataFrame, areas: PolygonIndex, cutoff: DateTimeLike = RECENT_SINCE
) -> DataFrame:
    """Train on crashes before `cutoff` with a known place, and predict the place of all others."""
    features = crashes.withColumns(
        {
            "address": _address(),
            "earlier": col("crash_date") < timestamp_ntz_literal(cutoff),
        }
    )
    located = with_place(features, areas, "crash_seq", "address", "earlier")
    df = materialize(
        located.selectExpr(
            "crash_seq",
            "address",
            "place",
            "earlier IS TRUE AND place IS NOT NULL AS trains",
        )
    )
    to_predict = df.filter("NOT trains")
    model, metrics = materialize_with_metrics(
        fit_place_lookup(df.filter("trains")), clues="count(*)"
    )
    matches = salted_join(
        _explode_match_keys(to_predict.select("address").distinct()),
        model,
        ["clue"],
        lookup_rows=metrics["clues"],
    )
    best_matches = first_per_key(matches, ["address"], "rank").select(
        "address", "predicted_place"
    )
    return salted_join(to_predict, best_matches, ["address"], "left").selectExpr(
        "crash_seq", "place AS known_place", "predicted_place"
    )


def fit_place_lookup(training_df: DataFrame) -> DataFrame:
    """Return the most frequent `place` for each `address` match key as `predicted_place`."""
    place_counts = (
        _explode_match_keys(training_df.select("address", "place"))
        .groupBy("clue", "place")
        .count()
    )
    most_frequent = first_per_key(place_counts, ["clue"], desc("count"), "place")
    return most_frequent.selectExpr("clue", "place AS predicted_place")


def _address() -> Column:
    def normalize(name: str) -> Column:
        return nullif(upper(strip_label(name)), lit(""))

    return struct(
        normalize("street_name").alias("street"),
        normalize("street_direction").alias("direction"),
        expr("try_cast(regexp_extract(street_no, '[0-9]+', 0) AS bigint) AS number"),
        normalize("beat_of_occurrence").alias("beat"),
    )


def _explode_match_keys(df: DataFrame) -> DataFrame:
    """Emit one row per `address` match key with no null parts, adding `rank` and hash `clue`."""

    def key_hash_sql(rank: int, match_key: tuple[str, ...]) -> str:
        parts = [str(rank), *(f"address.{part}" for part in match_key)]
        all_not_null = " AND ".join(f"{part} IS NOT NULL" for part in parts)
        return f"if({all_not_null}, xxhash64({', '.join(parts)}), NULL)"

    key_hashes = ", ".join(
        key_hash_sql(rank, key) for rank, key in enumerate(ADDRESS_MATCH_KEYS)
    )
    exploded = df.selectExpr("*", f"posexplode(array({key_hashes})) AS (rank, clue)")
    return exploded.filter("clue IS NOT NULL")
