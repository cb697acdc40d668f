"""Payment marts. No currency conversion is applied, so totals not grouped by currency mix currencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    business_date,
    cleaned,
    currency,
    money_total,
    payment_method,
    real_or_null,
    revenue_type,
)
from farelake.records import collected

DAILY_REVENUE_KEYS = (
    "franchise_id",
    "revenue_date",
    "currency",
    "payment_method",
    "revenue_type",
)


def revenue_labels(zone: str = "UTC") -> list[Column]:
    """Return the column expressions for `DAILY_REVENUE_KEYS`, with the date in time zone `zone`."""
    return [
        real_or_null("franchise_id").alias("franchise_id"),
        business_date(zone).alias("revenue_date"),
        currency().alias("currency"),
        payment_method().alias("payment_method"),
        revenue_type().alias("revenue_type"),
    ]


def status_label() -> Column:
    """Return the normalized status used as the grouping key of `payment_status_summary`."""
    return cleaned("status").alias("payment_status")


def build_revenue_lines(payments: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return one daily revenue line item per collected payment."""
    return collected(payments).select(
        *revenue_labels(zone),
        F.lit(1).alias("successful_transactions"),
        F.col("amount").alias("total_revenue")
    )


def aggregate_revenue_by(revenue_lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate revenue line items, or partial aggregates of them, by `keys`."""
    return revenue_lines.groupBy(*keys).agg(
        F.sum("successful_transactions").alias("successful_transactions"),
        money_total("total_revenue").alias("total_revenue"),
    )


def daily_revenue(payments: DataFrame, zone: str = "UTC") -> DataFrame:
    """Aggregate collected revenue by franchise, day, currency, payment method and revenue type."""
    return aggregate_revenue_by(
        build_revenue_lines(payments, zone), *DAILY_REVENUE_KEYS
    )


def revenue_by_type(payments: DataFrame) -> DataFrame:
    """Aggregate collected revenue by type: pass, ticket or wallet."""
    return aggregate_revenue_by(build_revenue_lines(payments), "revenue_type")


def revenue_by_franchise(payments: DataFrame) -> DataFrame:
    """Aggregate collected revenue by franchise. Payments without a franchise are grouped into one row."""
    return aggregate_revenue_by(build_revenue_lines(payments), "franchise_id")


def payment_status_summary(payments: DataFrame) -> DataFrame:
    """Return the payment count and total amount per status, including unsuccessful payments."""
    return payments.groupBy(status_label()).agg(
        F.count("*").alias("transaction_count"),
        money_total("amount").alias("total_amount"),
    )
