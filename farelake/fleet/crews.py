"""Bus driver working time, derived from trip records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import MICROS_PER_HOUR, is_real
from farelake.operators.ordered import OrderedGroups, sum_before
from farelake.operators.temporal import with_coverage
from farelake.records import timed_runs


def driver_duties(
    trips: DataFrame, rest_hours: float = 8, max_driving_hours: float = 9
) -> DataFrame:
    """Sessionize each bus driver's completed trips into duties, split at gaps of at least `rest_hours`.

    Overlapping trip time is counted once. `over_limit` flags duties that exceed `max_driving_hours`.
    """
    runs = (
        timed_runs(trips)
        .filter(is_real("driver_id"))
        .select("driver_id", "departure_time", "id", "arrival_time")
    )
    driver_runs = OrderedGroups.of(runs, ["driver_id"], ["departure_time", "id"])
    gap_hours = F.col("gap_micros") / MICROS_PER_HOUR
    is_new_duty = gap_hours >= rest_hours
    sessionized = (
        with_coverage(driver_runs, "arrival_time")
        .scan(rests_before=sum_before(is_new_duty.cast("int")))
        .rows
    )
    return (
        sessionized.groupBy(
            "driver_id",
            (F.col("rests_before") + is_new_duty.cast("int") + 1).alias("duty_no"),
        )
        .agg(
            F.min("departure_time").alias("started_at"),
            F.max("arrival_time").alias("ended_at"),
            F.count("*").alias("trips"),
            (F.sum("covered_micros") / MICROS_PER_HOUR).alias("driving_hours"),
            F.max(F.when(is_new_duty, 0.0).otherwise(gap_hours)).alias(
                "longest_break_hours"
            ),
        )
        .withColumn("over_limit", F.col("driving_hours") > max_driving_hours)
    )
