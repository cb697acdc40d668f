"""Data marts maintained by Structured Streaming.

A later version can retract an earlier one's contribution, which a streaming sum cannot express. Each stream
therefore keeps per-key state and emits each batch's changes, without scanning stored rows to detect them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import is_real, time_literal, week_start
from farelake.functions.times import EPOCH
from farelake.marts import passengers, revenue
from farelake.operators.joins import semi_join, lookup_join, union_by_name
from farelake.operators.versions import recency, explode_signed_rows
from farelake.plans import incremental
from farelake.records import is_collected, is_ride
from farelake.schemas import BOARDINGS, PAYMENTS
from farelake.scratch import materialize, materialize_with_metric
from farelake.sources import StoredTable
from farelake.sources.table import empty_dataframe
from farelake.sources.upsert import upsert
from farelake.streaming.live import LiveTable


def _current_batch_marker() -> Column:
    """Return the micro-batch timestamp in microseconds. Spark checkpoints it, so it is stable across replays."""
    return F.unix_micros(F.current_timestamp())


class LiveDailyRevenue(LiveTable):
    """Maintains `daily_revenue` as payments settle, change and are refunded.

    A payment's state holds the revenue line and batch marker of every version received. These give the current
    line before and after a batch, and only the dates of those lines are rewritten.
    """

    name = "daily_revenue"
    inputs = (PAYMENTS,)
    schema = (
        "franchise_id string, revenue_date date, currency string, payment_method string, "
        "revenue_type string, successful_transactions bigint, total_revenue decimal(28,2)"
    )

    def table(self) -> StoredTable:
        return incremental.daily_revenue_table(self.home)

    def transform(self, payments: DataFrame) -> DataFrame:
        revenue_line = F.when(
            is_collected(), F.struct(*revenue.revenue_labels(), "amount")
        )
        version = F.struct(
            recency(PAYMENTS).alias("recency"),
            revenue_line.alias("line"),
            _current_batch_marker().alias("batch"),
        )
        state_df = (
            payments.withColumn("delivery", version)
            .groupBy("id")
            .agg(F.collect_set("delivery").alias("all"))
        )
        old_line = F.array_max(F.filter("all", lambda x: x["batch"] != F.col("batch")))[
            "line"
        ]
        new_line = F.array_max("all")["line"]
        changed_df = state_df.withColumn("batch", _current_batch_marker()).filter(
            ~old_line.eqNullSafe(new_line)
        )
        return changed_df.select("batch", explode_signed_rows(old_line, new_line))

    def apply_batch(self, batch_df: DataFrame) -> None:
        deltas, batch_marker = materialize_with_metric(batch_df, F.max("batch"))
        mart = self.table()
        mart.create(empty_dataframe(self.spark, self.schema).schema)
        if batch_marker not in (None, mart.commit.notes.get("batch")):
            incremental.apply_payment_deltas(mart, deltas, {"batch": batch_marker})


class LiveTripPassengerRevenue(LiveTable):
    """Maintains `trip_passenger_revenue_summary`, whether a payment arrives before or after its boardings.

    Both streams feed one stateful aggregation, keyed by boarding, payment or trip. It holds the latest ride or fare
    and the days on which the key ever had a ride, so state stays small even for a pass with millions of rides. Current
    rides are stored with their fares, partitioned by day, and a batch reads only the partitions its keys refer to.
    """

    name = "trip_passenger_revenue"
    inputs = (BOARDINGS, PAYMENTS)
    schema = (
        "trip_id string, passenger_count bigint, first_boarding_time timestamp_ntz, "
        "last_boarding_time timestamp_ntz, successful_payment_transactions bigint, "
        "linked_trip_revenue decimal(28,2)"
    )
    ride_schema = (
        "id string, trip_id string, payment_txn_id string, onboarded_at timestamp_ntz, day date, "
        "fare decimal(18,2), trip_days array<date>"
    )

    def table(self) -> StoredTable:
        return self.home.table(
            "trip_passenger_revenue_summary", split_by=week_start("day")
        )

    def present(self, table: StoredTable) -> DataFrame:
        return table.read().drop("day")

    def transform(self, boardings: DataFrame, payments: DataFrame) -> DataFrame:
        # Rides with the zero trip id span all days. Partition them with the undated rides to avoid a full scan.
        event_time = F.when(
            is_real("trip_id"), F.coalesce("onboarded_at", "created_at", "updated_at")
        )
        day = F.coalesce(event_time, time_literal(EPOCH)).cast("date")
        ride = F.when(
            is_ride(),
            F.struct("trip_id", "payment_txn_id", "onboarded_at", day.alias("day")),
        )
        keys = {
            "boarding": F.col("id"),
            "trip": ride["trip_id"],
            "payment": ride["payment_txn_id"],
        }
        keyed_rides = boardings.select(
            F.inline(
                F.array(
                    *(
                        F.struct(F.lit(kind).alias("kind"), key.alias("key"))
                        for kind, key in keys.items()
                    )
                )
            ),
            ride.alias("ride"),
            recency(BOARDINGS).alias("recency"),
        ).withColumn("recency", F.when(F.col("kind") == "boarding", F.col("recency")))
        fares = payments.select(
            F.lit("payment").alias("kind"),
            F.col("id").alias("key"),
            F.when(is_collected(), F.coalesce("amount", F.lit(0))).alias("fare"),
            recency(PAYMENTS).alias("recency"),
        )
        return (
            union_by_name([keyed_rides.dropna(subset=["key"]), fares])
            .withColumn(
                "version",
                F.struct("ride", "fare", _current_batch_marker().alias("batch")),
            )
            .groupBy("kind", "key")
            .agg(
                F.max_by("version", "recency").alias("latest"),
                F.collect_set("ride.day").alias("days"),
            )
            .withColumn(
                "changed", F.col("latest.batch").eqNullSafe(_current_batch_marker())
            )
            .select("kind", "key", "latest.ride", "latest.fare", "days", "changed")
        )

    def apply_batch(self, batch_df: DataFrame) -> None:
        state_df = materialize(batch_df)
        mart = self.table()
        rides_table = self.home.table("rides", split_by=F.col("day"))
        rides_table.create(empty_dataframe(self.spark, self.ride_schema).schema)
        partitions = rides_table.parts_of(
            state_df.filter("changed OR kind = 'trip'").select(
                F.explode("days").alias("day")
            )
        )
        merged_df = materialize(
            _with_latest_states(rides_table.read_parts(partitions), state_df)
        )
        rides = merged_df.filter(F.col("replaced").isNull()).select(
            rides_table.read([]).columns
        )

        affected_rides = merged_df.filter("affected")
        affected_days = affected_rides.select(F.explode("trip_days").alias("day"))
        candidate_rides = rides.unionByName(
            rides_table.read_parts(rides_table.parts_of(affected_days) - partitions)
        )
        trip_rides = semi_join(candidate_rides, affected_rides, "trip_id").withColumn(
            "day", F.array_min("trip_days")
        )
        totals = passengers.aggregate_rides_with_fares(trip_rides, "day")
        # Write the totals first: a replayed batch needs the old rides to find trips that had a ride removed.
        upsert(
            mart,
            totals,
            ["trip_id"],
            outdated=affected_rides,
            earlier_parts=mart.parts_of(affected_days),
        )
        rides_table.replace_parts(partitions, rides)


def _with_latest_states(stored_rides: DataFrame, state_df: DataFrame) -> DataFrame:
    """Union stored and new rides, refresh `fare` and `trip_days`, and add the `replaced` and `affected` flags."""

    def select_state(kind: str, join_key: str, *columns: str) -> DataFrame:
        return state_df.filter(F.col("kind") == kind).selectExpr(
            f"key AS {join_key}", *columns
        )

    changed_boardings = select_state(
        "boarding", "id", "changed AS replaced", "ride"
    ).filter("replaced")
    new_rides = changed_boardings.filter(F.col("ride").isNotNull()).select(
        "id", "ride.*"
    )
    rides = union_by_name(
        [lookup_join(stored_rides, changed_boardings.drop("ride"), "id"), new_rides]
    )
    rides = lookup_join(
        rides,
        select_state(
            "payment", "payment_txn_id", "fare AS new_fare", "changed AS repaid"
        ),
        "payment_txn_id",
    )
    return lookup_join(
        rides, select_state("trip", "trip_id", "days"), "trip_id"
    ).withColumns(
        {
            "fare": F.when(F.col("repaid").isNull(), F.col("fare")).otherwise(
                F.col("new_fare")
            ),
            "trip_days": F.coalesce("days", "trip_days"),
            "affected": F.col("replaced") | F.col("repaid") | F.col("days").isNotNull(),
        }
    )
