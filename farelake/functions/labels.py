"""Label normalization for report grouping. Defaults replace only nulls; blank labels remain empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.defaults import HOME_CURRENCY
from farelake.functions.columns import ColumnOrName
from farelake.functions.ids import is_real


def cleaned(label: ColumnOrName, default: str = "") -> Column:
    """Trim and lowercase a label. Tabs and non-breaking spaces are not trimmed, so they produce distinct labels."""
    return F.coalesce(F.lower(F.trim(label)), F.lit(default))


def payment_method() -> Column:
    """Return the payment method, trimmed and uppercased."""
    return F.coalesce(F.upper(F.trim("payment_method")), F.lit("UNKNOWN"))


def currency() -> Column:
    """Return the payment currency without normalizing it, so that misspellings stay visible."""
    return F.coalesce("currency", F.lit(HOME_CURRENCY))


def revenue_type() -> Column:
    """Classify a payment as pass or ticket revenue, in that order of precedence, falling back to wallet."""
    return (
        F.when(is_real("pass_id"), "pass")
        .when(is_real("ticket_id"), "ticket")
        .otherwise("wallet")
    )
