"""Extract changed source rows into the append-only raw tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.defaults import CUTOFF
from farelake.functions import time_literal
from farelake.functions.times import to_naive_utc
from farelake.operators.joins import union_by_name
from farelake.operators.versions import filter_changed_rows
from farelake.plans.ledger import Ledger
from farelake.records import last_change
from farelake.schemas import TRAFFIC_ENTITIES, Entity
from farelake.scratch import materialize
from farelake.session import map_concurrently
from farelake.sources import RawTables, Source, Warehouse

log = logging.getLogger(__name__)

# Lookback window for incremental extracts, to capture rows that the source committed late.
LATE_ROW_OVERLAP = timedelta(hours=48)

Cutoffs = datetime | Mapping[Entity, datetime] | None


@dataclass(frozen=True)
class Load:
    """The sequence number of a load and the number of rows it appended per entity."""

    load_seq: int
    rows_loaded: Mapping[Entity, int]

    def rows(self, warehouse: Warehouse, entity: Entity) -> DataFrame:
        """Read this load's rows back from the raw table."""
        return (
            warehouse.history(entity)
            .filter(F.col("load_seq") == self.load_seq)
            .drop("load_seq")
        )


def import_history(
    tables: RawTables, warehouse: Warehouse, entities: Sequence[Entity]
) -> None:
    """Copy existing raw tables into a warehouse, preserving `load_seq`."""
    map_concurrently(
        warehouse.spark,
        lambda entity: warehouse.append_raw(entity, tables.history(entity)),
        entities,
    )


def with_version_ts(df: DataFrame, entity: Entity, run_time: datetime) -> DataFrame:
    """Add `version_ts` if the entity uses it: the first non-null of `updated_at`, `created_at` and `run_time`."""
    if not entity.stamped:
        return df
    return df.withColumn(
        "version_ts", F.coalesce("updated_at", "created_at", time_literal(run_time))
    )


def append_load(
    warehouse: Warehouse,
    batches: Mapping[Entity, DataFrame],
    run_time: datetime,
    *,
    only_changes: bool = False,
) -> Load:
    """Append batches of source rows sequentially under a single new `load_seq`."""
    load_seq = warehouse.next_load_seq()
    rows_loaded = {}
    for entity, batch in batches.items():
        df = with_version_ts(batch, entity, run_time)
        if only_changes:
            df = filter_changed_rows(
                materialize(df),
                Ledger(warehouse, entity).advance().current.read(),
                entity,
            )
        rows_loaded[entity] = warehouse.append_raw(entity, df, load_seq, run_time)
        log.info(
            "load %d: %d rows into %s", load_seq, rows_loaded[entity], entity.raw_name
        )
    return Load(load_seq, rows_loaded)


def extract(
    source: Source,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    cutoff: Cutoffs,
    run_time: datetime,
    *,
    only_changes: bool = False,
) -> Load:
    """Load the rows changed since `cutoff`, which may differ by table. Routes and buses are always loaded in full.

    Every source table is opened before the first write, so a missing table or column fails without side effects.
    Reloading a row is safe because readers deduplicate to the latest version per key, but it grows the history.
    Set `only_changes` to skip unchanged rows by comparing them against the `Ledger`.
    """
    cutoffs = cutoff if isinstance(cutoff, Mapping) else dict.fromkeys(entities, cutoff)
    batches = {entity: source.read(entity, cutoffs.get(entity)) for entity in entities}
    return append_load(warehouse, batches, run_time, only_changes=only_changes)


def next_cutoff(
    history: DataFrame,
    run_time: datetime,
    overlap: timedelta = LATE_ROW_OVERLAP,
    first: datetime = CUTOFF,
) -> datetime:
    """Return the high watermark (latest stored change time) minus `overlap`, or `first` if there is none.

    The watermark is derived from stored rows, so a failed load does not advance it. Timestamps after `run_time`
    are treated as clock errors, since they would otherwise make every later load skip rows.
    """
    watermark = history.agg(F.max(last_change(run_time))).first()[0]
    return first if watermark is None else watermark - overlap


def next_cutoffs(
    warehouse: Warehouse,
    entities: Sequence[Entity],
    run_time: datetime,
    overlap: timedelta = LATE_ROW_OVERLAP,
    first: datetime = CUTOFF,
) -> dict[Entity, datetime]:
    """Return the `next_cutoff` for each entity.

    Every append records a high watermark, so the history is scanned only if that is missing or after `run_time`.
    """

    def get_cutoff(entity: Entity) -> tuple[Entity, datetime]:
        watermark = warehouse.newest_change(entity)
        if watermark is not None and watermark <= to_naive_utc(run_time):
            return entity, watermark - overlap
        return entity, next_cutoff(warehouse.history(entity), run_time, overlap, first)

    return dict(map_concurrently(warehouse.spark, get_cutoff, entities))


def incremental_extract(
    source: Source,
    warehouse: Warehouse,
    run_time: datetime,
    overlap: timedelta = LATE_ROW_OVERLAP,
    entities: Sequence[Entity] = TRAFFIC_ENTITIES,
) -> DataFrame:
    """Load each table from its own `next_cutoff`, and report counts of loaded rows, new keys and current records."""
    cutoffs = next_cutoffs(warehouse, entities, run_time, overlap)
    load = extract(source, warehouse, entities, cutoffs, run_time)
    return union_by_name(
        warehouse.history(entity)
        .groupBy(entity.key)
        .agg(F.min("load_seq").alias("first_load"))
        .agg(
            F.lit(entity.name).alias("table_name"),
            time_literal(cutoffs[entity]).alias("cutoff"),
            F.lit(load.rows_loaded[entity]).cast("bigint").alias("rows_loaded"),
            F.count_if(F.col("first_load") == load.load_seq).alias("new_keys"),
            F.count("*").alias("current_records"),
        )
        for entity in entities
    )


def load_report(
    source: Source,
    warehouse: Warehouse,
    entities: Sequence[Entity],
    cutoffs: Sequence[datetime],
    run_time: datetime,
) -> DataFrame:
    """Run one extract per cutoff, and report the loaded and total row counts per table after each."""
    report = []
    for cutoff in cutoffs:
        load = extract(source, warehouse, entities, cutoff, run_time)
        for entity, rows_loaded in load.rows_loaded.items():
            report.append(
                (
                    cutoff.date(),
                    entity.name,
                    rows_loaded,
                    warehouse.history(entity).count(),
                )
            )
    schema = "cutoff date, table_name string, rows_loaded bigint, rows_stored bigint"
    return warehouse.spark.createDataFrame(report, schema)
