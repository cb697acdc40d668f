"""Business rules and record filters shared by marts, reports and models.

Apply these to current rows. Filtering the history before deduplicating could select a superseded version
of a cancelled boarding or a refunded payment.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import cleaned, is_real, seconds_between, time_literal
from farelake.operators.joins import lookup_join

# Statuses indicating that the passenger actually boarded.
BOARDED_STATUSES = ("onboarded", "alighted")


def has_status(*statuses: str) -> Column:
    return cleaned("status").isin(*statuses)


def is_ride() -> Column:
    return has_status(*BOARDED_STATUSES) & F.col("trip_id").isNotNull()


def is_collected() -> Column:
    return has_status("successful")


def rides(boardings: DataFrame) -> DataFrame:
    """Return boardings with a boarded status and a non-null trip ID."""
    return boardings.filter(is_ride())


def account_rides(boardings: DataFrame) -> DataFrame:
    """Return rides with a valid user ID and a boarding timestamp."""
    return rides(boardings).filter(
        is_real("user_id") & F.col("onboarded_at").isNotNull()
    )


def stage_to_stage_rides(boardings: DataFrame) -> DataFrame:
    """Return rides with valid boarding and alighting stage IDs."""
    return rides(boardings).filter(
        is_real("onboard_stage_id") & is_real("alight_stage_id")
    )


def collected(payments: DataFrame) -> DataFrame:
    """Return successful payments, which count as revenue."""
    return payments.filter(is_collected())


def select_by_txn_id(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` from payments, with `id` aliased to the boardings join key `payment_txn_id`."""
    return payments.select(F.col("id").alias("payment_txn_id"), *columns)


def timed_runs(trips: DataFrame) -> DataFrame:
    """Return completed trips whose arrival time is after their departure time."""
    return trips.filter(
        has_status("completed") & (F.col("arrival_time") > F.col("departure_time"))
    )


def last_change(as_of: datetime) -> Column:
    """Return the later of `created_at` and `updated_at`, ignoring timestamps after `as_of` as clock errors."""
    timestamps = [F.col("created_at"), F.col("updated_at")]
    return F.greatest(*(F.when(ts <= time_literal(as_of), ts) for ts in timestamps))


def running_minutes() -> Column:
    """Return the trip duration in minutes."""
    return seconds_between("departure_time", "arrival_time") / 60


def with_trip(
    boardings: DataFrame, trips: DataFrame, *columns: Column | str, how: str = "left"
) -> DataFrame:
    """Join trip `columns` on `trip_id`. Unmatched rows get nulls, or are dropped with `how="inner"`."""
    return lookup_join(
        boardings,
        trips.select(F.col("id").alias("trip_id"), *columns),
        "trip_id",
        how=how,
    )
