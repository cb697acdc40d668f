"""Forecast each route's daily passengers for the coming week.

The forecast is the route's level times a day-of-week index, exponentially weighted toward recent weeks.
Low-volume routes have noisy indexes and are shrunk toward the network's; high-volume routes mostly use their own.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import business_date, is_real
from farelake.marts.passengers import trip_passenger_summary

HALF_LIFE_DAYS = 42

# Shrinkage prior: a day-of-week pattern gets a weight of 0.5 at this trip count.
PATTERN_PRIOR_TRIPS = 700


def route_days(trips: DataFrame, boardings: DataFrame) -> DataFrame:
    """Count trips and passengers per valid route ID and business date. Days without trips are omitted."""
    dated_trips = trips.filter(is_real("route_id")).select(
        F.col("id").alias("trip_id"), "route_id", business_date().alias("trip_date")
    )
    return (
        dated_trips.join(trip_passenger_summary(boardings), "trip_id", "left")
        .fillna(0, ["passenger_count"])
        .groupBy("route_id", "trip_date")
        .agg(F.count("*").alias("trips"), F.sum("passenger_count").alias("passengers"))
    )


def forecast_week(
    daily_totals: DataFrame, history_start: date, forecast_start: date
) -> DataFrame:
    """Forecast seven days from `forecast_start` for each route with trips in `[history_start, forecast_start)`."""
    history_days = (forecast_start - history_start).days
    if history_days < 7:
        raise ValueError("a forecast needs at least a week of history")
    # For each forecast day, sum the decay weights of past days on the same weekday, including days without trips.
    exposure = [
        sum(
            0.5 ** (age / HALF_LIFE_DAYS)
            for age in range(7 - offset, history_days + 1, 7)
        )
        for offset in range(7)
    ]
    age = F.datediff(F.lit(forecast_start), "trip_date")
    weekday_totals = (
        daily_totals.filter(age.between(1, history_days))
        .groupBy("route_id", F.pmod(-age, F.lit(7)).alias("ahead"))
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.col("passengers") * F.pow(0.5, age / HALF_LIFE_DAYS)).alias(
                "weighted"
            ),
        )
    )
    network_indexes = _network_weekday_indexes(weekday_totals, exposure)
    week = F.arrays_zip(
        F.lit(exposure).alias("exposure"), F.lit(network_indexes).alias("index")
    )
    grid = (
        weekday_totals.select("route_id")
        .distinct()
        .select("route_id", F.posexplode(week).alias("ahead", "day"))
    )

    route_window = Window.partitionBy("route_id")
    prior_estimate = (
        F.sum("weighted").over(route_window) / sum(exposure) * F.col("day.index")
    )
    route_estimate = F.col("weighted") / F.col("day.exposure")
    weight = _shrinkage_weight(F.sum("trips").over(route_window))
    return (
        grid.join(weekday_totals, ["route_id", "ahead"], "left")
        .fillna(0, ["trips", "weighted"])
        .select(
            "route_id",
            F.date_add(F.lit(forecast_start), "ahead").alias("trip_date"),
            (weight * route_estimate + (1 - weight) * prior_estimate).alias(
                "forecast_passengers"
            ),
        )
    )


def join_actuals(forecast: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Join actual passenger counts to the forecast, using zero for days without trips."""
    actual = F.coalesce("passengers", F.lit(0)).alias("actual_passengers")
    joined = forecast.join(daily_totals, ["route_id", "trip_date"], "left")
    return joined.select("route_id", "trip_date", actual, "forecast_passengers")


def _shrinkage_weight(num_trips: Column | int) -> Column | float:
    return num_trips / (num_trips + PATTERN_PRIOR_TRIPS)


def _network_weekday_indexes(
    weekday_totals: DataFrame, exposure: list[float]
) -> list[float]:
    """Return the seven day-of-week seasonal indexes across all routes, where 1 is an average day."""
    totals = weekday_totals.groupBy("ahead").sum("weighted", "trips").collect()
    weighted_sums = {offset: passengers for offset, passengers, _ in totals}
    level = sum(weighted_sums.values()) / sum(exposure)
    if not level:
        return [1.0] * 7
    weight = _shrinkage_weight(sum(num_trips for _, _, num_trips in totals))
    return [
        weight * weighted_sums.get(offset, 0) / exposure[offset] / level + 1 - weight
        for offset in range(7)
    ]
