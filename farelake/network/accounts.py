"""Find accounts that pay for each other's rides, such as families or users of shared passes and wallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import is_real
from farelake.operators.graphs import connected_components
from farelake.operators.joins import lookup_join
from farelake.records import select_by_txn_id, collected, rides


def linked_rider_accounts(boardings: DataFrame, payments: DataFrame) -> DataFrame:
    """Group accounts into connected components of the rider-payer graph.

    `group_id` is the smallest account ID in the component. Accounts linked only to themselves are excluded.
    """
    riders = (
        rides(boardings)
        .select("payment_txn_id", F.col("user_id").alias("source"))
        .dropna()
        .distinct()
    )
    payers = select_by_txn_id(collected(payments), F.col("user_id").alias("target"))
    edges = lookup_join(riders, payers, "payment_txn_id", how="inner")
    components = connected_components(
        edges.filter(is_real("source") & is_real("target"))
    )
    return components.withColumnsRenamed(
        {"node": "user_id", "component": "group_id", "size": "group_size"}
    )
