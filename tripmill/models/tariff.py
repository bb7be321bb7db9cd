"""Estimate the tariff from metered fares by linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from tripmill.functions.clock import MINUTE
from tripmill.operators.cleaning import is_speeding, trip_seconds
from tripmill.schemas import SOURCE_MONTH
from tripmill.sources.tables import read_clean_trips

_STANDARD_RATE = 1
# Miles and minutes are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit each source month's base fare, per-mile rate and per-minute rate, and report the RMSE.

    Only standard-rate trips with plausible speeds are used. A single aggregation computes each
    month's means and covariances, which give the least-squares solution in closed form. The fit is
    null if the solution isn't unique.
    """
    miles = col("trip_distance")
    minutes = trip_seconds() / MINUTE
    fare = col("fare_amount")
    by_month = trips.filter(
        (col("ratecodeid") == _STANDARD_RATE) & ~is_speeding()
    ).groupBy(SOURCE_MONTH)
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    divisor = when(
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes, determinant
    )
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    residual_variance = (
        var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return by_month.agg(
        count("*").alias("trips"),
        (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        when(residual_variance < 0, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )


def monthly_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tariff per source month of ``raw_trips``; price changes show as steps between months."""
    return fit_tariffs(read_clean_trips(spark, data_dir))
