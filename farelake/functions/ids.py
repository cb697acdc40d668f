"""ID helpers. The ticketing system represents a missing ID as either null or the all-zero UUID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.columns import ColumnOrName, as_column

ZERO_UUID = "00000000-0000-0000-0000-000000000000"


def is_real(identifier: ColumnOrName) -> Column:
    """Return whether the ID is neither null nor the all-zero UUID. The result is never null."""
    identifier = as_column(identifier)
    return identifier.isNotNull() & (identifier != ZERO_UUID)


def real_or_null(identifier: ColumnOrName) -> Column:
    return F.when(is_real(identifier), as_column(identifier))
