"""Predict a trip's duration from its distance, start time and zones.

The model multiplies a typical pace by one learned factor each for the distance bucket, the hour and
the two zones. It has one coefficient per feature level regardless of trip count, so it is applied
as literals in generated code, with no join. Levels not seen in training have a factor of 1.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    str_to_map,
    try_element_at,
    zeroifnull,
)

from tripmill.errors import MissingInputError
from tripmill.functions.clock import hour_number, timestamp_ntz_lit
from tripmill.models.features import day_slot, effective_miles, log_bucket, log_pace
from tripmill.operators.cleaning import MAX_TRIP_SECONDS, MIN_TRIP_SECONDS, trip_seconds
from tripmill.operators.ranking import exact_percentiles
from tripmill.schemas import DROPOFF_ZONE, PICKUP, PICKUP_ZONE, ROUTE
from tripmill.sources.files import Folder
from tripmill.sources.tables import read_clean_trips
from tripmill.sources.workspace import checkpoint, output_folder

log = logging.getLogger(__name__)

_MODEL_FILE = "duration_model.json"
# Pseudo-count of typical-pace trips added to each level to regularize rare levels.
_PRIOR_TRIPS = 10


def _feature_levels() -> dict[str, Column]:
    return {
        "distance": log_bucket("trip_distance", 8),
        "time": day_slot(hour_number(PICKUP)),
        "pickup_zone": col(PICKUP_ZONE),
        "dropoff_zone": col(DROPOFF_ZONE),
    }


def _look_up_effect(effects: dict[str, float], level: Column) -> Column:
    serialized_effects = lit(
        ",".join(f"{key}:{effect!r}" for key, effect in effects.items())
    )
    effects_by_level = str_to_map(serialized_effects).cast("map<bigint, double>")
    return zeroifnull(try_element_at(effects_by_level, level.cast("bigint")))


@dataclass(frozen=True)
class DurationModel:
    """A trained duration model, with the training set's median duration as its baseline."""

    median_seconds: int
    typical_log_pace: float
    effects: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Aggregate trips by feature levels, then fit each feature in turn to the residuals."""
        median = (
            exact_percentiles(trips, [], trip_seconds(), {"seconds": 50})
            .first()
            .seconds
        )
        if median is None:
            raise MissingInputError("there are no clean trips to train on")
        group_keys = (level.alias(name) for name, level in _feature_levels().items())
        group_stats = checkpoint(
            trips.groupBy(*group_keys).agg(
                count("*").alias("trips"), avg(log_pace()).alias("pace")
            )
        )
        trip_count = col("trips")
        mean_log_pace = group_stats.agg(
            F.sum(trip_count * col("pace")) / F.sum(trip_count)
        ).first()[0]
        residual = col("pace") - mean_log_pace
        effects = {}
        for name in _feature_levels():
            regularized_effect = F.sum(trip_count * residual) / (
                F.sum(trip_count) + _PRIOR_TRIPS
            )
            level_effects = sorted(
                group_stats.groupBy(name).agg(regularized_effect).collect()
            )
            effects[name] = {str(level): effect for level, effect in level_effects}
            residual -= _look_up_effect(effects[name], col(name))
        return cls(median, mean_log_pace, effects)

    def predicted_seconds(self) -> Column:
        """Return the predicted duration, clamped to the valid range for a clean trip."""
        predicted_log_pace = sum(
            (
                _look_up_effect(self.effects[name], level)
                for name, level in _feature_levels().items()
            ),
            lit(self.typical_log_pace),
        )
        seconds = exp(predicted_log_pace) * effective_miles()
        return least(greatest(seconds, lit(MIN_TRIP_SECONDS)), lit(MAX_TRIP_SECONDS))

    def mean_absolute_errors(self, trips: DataFrame) -> dict[str, float | None]:
        """Return the MAE in seconds of the ``model`` and the ``baseline`` on clean trips."""
        actual = trip_seconds()
        errors = trips.agg(
            avg(F.abs(actual - self.predicted_seconds())).alias("model"),
            avg(F.abs(actual - self.median_seconds)).alias("baseline"),
        )
        return errors.first().asDict()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a folder, raising ``FileExistsError`` if it already contains one."""
        if not Folder(spark, path).create_json(_MODEL_FILE, asdict(self)):
            raise FileExistsError(f"{path} already holds a duration model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        """Load a saved model from a folder."""
        return cls(**Folder(spark, path).read_json(_MODEL_FILE))


def train_and_score(
    trips: DataFrame, model_dir: str, split_date: date = date(2016, 11, 1)
) -> DataFrame:
    """Train on pickups before ``split_date``, save the model, and score the remaining trips."""
    if trips.isEmpty():
        return _select_actual_and_predicted(trips, lit(None).cast("double"))
    is_training = col(PICKUP) < timestamp_ntz_lit(split_date)
    model = DurationModel.fit(trips.filter(is_training))
    model.save(trips.sparkSession, model_dir)
    test_trips = trips.filter(~is_training)
    log.info(
        "mean absolute error in seconds: %s", model.mean_absolute_errors(test_trips)
    )
    return _select_actual_and_predicted(test_trips, model.predicted_seconds())


def _select_actual_and_predicted(trips: DataFrame, predicted: Column) -> DataFrame:
    durations = trip_seconds().alias("actual_seconds"), predicted.alias(
        "predicted_seconds"
    )
    return trips.select(PICKUP, *ROUTE, "trip_distance", *durations)


def trip_duration_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return predicted and actual durations for the last two months of ``raw_trips``."""
    return train_and_score(
        read_clean_trips(spark, data_dir), output_folder(spark, model_dir)
    )
