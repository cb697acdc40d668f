"""Column expressions shared by the jobs. All use built-in Spark functions, with no Python UDFs."""

from farelake.functions.ids import ZERO_UUID, is_real, real_or_null
from farelake.functions.labels import cleaned, currency, payment_method, revenue_type
from farelake.functions.numbers import (
    MONEY_TOTAL,
    count_total,
    finite_or_null,
    from_cents,
    is_finite,
    money_or_zero,
    money_total,
    positive_or_null,
    rounded_ratio,
    to_cents,
    whole_quotient,
)
from farelake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    business_date,
    day_of_week,
    epoch_micros,
    is_weekend,
    local_time,
    micros_between,
    month_start,
    seconds_between,
    time_literal,
    time_text,
    utc_time,
    week_start,
)

__all__ = [
    "MICROS_PER_HOUR",
    "MICROS_PER_SECOND",
    "MONEY_TOTAL",
    "ZERO_UUID",
    "business_date",
    "cleaned",
    "count_total",
    "currency",
    "day_of_week",
    "epoch_micros",
    "finite_or_null",
    "from_cents",
    "is_finite",
    "is_real",
    "is_weekend",
    "local_time",
    "micros_between",
    "money_or_zero",
    "money_total",
    "month_start",
    "payment_method",
    "positive_or_null",
    "real_or_null",
    "revenue_type",
    "rounded_ratio",
    "seconds_between",
    "time_literal",
    "time_text",
    "utc_time",
    "to_cents",
    "week_start",
    "whole_quotient",
]
