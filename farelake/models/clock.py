"""Predicates for time periods with distinct traffic patterns. Each takes a local timestamp column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions import is_weekend


def is_rush_hour(clock: Column) -> Column:
    hour = F.hour(clock)
    return ~is_weekend(clock) & (hour.between(6, 8) | hour.between(16, 18))


def is_night(clock: Column) -> Column:
    return ~F.hour(clock).between(5, 18)
