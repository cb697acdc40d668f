"""Key-based upserts into a stored table."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.joins import semi_join, anti_join
from farelake.operators.sieve import bloom_prefilter
from farelake.scratch import materialize_with_metric
from farelake.sources.table import StoredTable


def upsert(
    table: StoredTable,
    df: DataFrame,
    keys: Sequence[str],
    *,
    outdated: DataFrame | None = None,
    notes: Mapping[str, Any] | None = None,
    earlier_parts: Collection[str] | None = None,
) -> int:
    """Upsert `df` into `table`, matching on `keys`, and return the number of upserted rows.

    Keys in `outdated` but not in `df` are deleted. Only affected partitions are rewritten. Unless `earlier_parts`
    lists the partitions that may contain the replaced rows, the key columns of all partitions are scanned to find them.
    """
    if not table.commit.folders:
        return table.overwrite(df, notes)
    df, (row_count, target_partitions) = materialize_with_metric(
        df, F.struct(F.count("*"), F.collect_set(table.part))
    )
    affected_partitions = set(target_partitions)
    affected_keys = df.select(*keys)
    if outdated is not None:
        affected_keys = affected_keys.unionByName(outdated.select(*keys))
    if earlier_parts is None:
        candidates = bloom_prefilter(
            table.read_other_parts(affected_partitions), affected_keys, *keys
        )
        earlier_parts = table.parts_of(semi_join(candidates, affected_keys, *keys))
    affected_partitions.update(earlier_parts)
    unchanged_df = anti_join(
        table.read_parts(affected_partitions), affected_keys, *keys
    )
    table.replace_parts(affected_partitions, unchanged_df.unionByName(df), notes)
    return row_count
