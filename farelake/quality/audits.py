"""Raw table audits: source reconciliation, load history, column profiling and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from farelake.functions import ZERO_UUID, count_total
from farelake.operators.joins import lookup_join, union_by_name
from farelake.operators.versions import fingerprint
from farelake.records import last_change
from farelake.schemas import (
    BOARDINGS,
    BUSES,
    ENTITIES,
    MEASURE,
    PAYMENTS,
    ROUTES,
    TRAFFIC_ENTITIES,
    TRIPS,
    Entity,
)
from farelake.sources import RawTables, Source
from farelake.sources.base import meets_cutoff_bound

OVERLAP_CHOICES_HOURS = (0, 1, 6, 24, 48, 96, 168)

# Foreign keys per table, as (relationship name, foreign key column, referenced entity).
FOREIGN_KEYS = {
    BOARDINGS: [
        ("boarding_trip", "trip_id", TRIPS),
        ("boarding_payment", "payment_txn_id", PAYMENTS),
    ],
    TRIPS: [("trip_route", "route_id", ROUTES), ("trip_bus", "bus_id", BUSES)],
}


def reconcile(source_df: DataFrame, current_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the records of one table that differ between the source and the warehouse."""

    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.col(entity.key).alias("record_id"),
            F.struct(*entity.columns[1:]).alias(alias),
        )

    source, raw = F.col("source"), F.col("raw")
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~source[name].eqNullSafe(raw[name]), name)
            for name in entity.columns[1:]
        ),
    )
    missing_state = F.when(raw.isNull(), "missing_in_raw").when(
        source.isNull(), "missing_in_source"
    )
    return (
        to_keyed_struct(source_df, "source")
        .join(to_keyed_struct(current_df, "raw"), "record_id", "full")
        .filter(~source.eqNullSafe(raw))
        .select(
            F.lit(entity.name).alias("table_name"),
            "record_id",
            missing_state.otherwise("differs").alias("state"),
            F.when(missing_state.isNull(), changed_columns).alias("changed_columns"),
        )
    )


def source_warehouse_reconciliation(
    source: Source, tables: RawTables, entities: Sequence[Entity] = TRAFFIC_ENTITIES
) -> DataFrame:
    """Return records that are missing on either side or differ, with the changed columns. No cutoff is applied."""
    return union_by_name(
        reconcile(source.read(entity), tables.current(entity), entity)
        for entity in entities
    )


def _earlier_loads_window(*keys: str) -> WindowSpec:
    """Return a window over earlier loads. Assumes rows are unique by `keys` and `load_seq` (one row per load)."""
    return (
        Window.partitionBy(*keys)
        .orderBy("load_seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def raw_load_audit(
    tables: RawTables, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Count each load's new keys, and its versions newer than, equal to or older than the latest already loaded."""
    history = union_by_name(
        tables.history(entity).select(
            F.lit(entity.raw_name).alias("table_name"),
            F.col(entity.key).alias("key"),
            "load_seq",
            # Wrap in a struct so that a null version sorts lowest and a null struct can mean "no earlier load".
            F.struct(entity.version.alias("time")).alias("version"),
        )
        for entity in entities
    )
    version_counts = history.groupBy("table_name", "key", "load_seq", "version").agg(
        F.count("*").alias("copies")
    )
    version = F.col("version")
    max_prior_version = F.col("held")
    return (
        version_counts.withColumn(
            "held", F.max("version").over(_earlier_loads_window("key", "table_name"))
        )
        .groupBy("table_name", "load_seq")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            F.count_if(max_prior_version.isNull()).alias("new_keys"),
            F.count_if(version > max_prior_version).alias("newer_versions"),
            F.count_if(version == max_prior_version).alias("same_versions"),
            F.count_if(version < max_prior_version).alias("older_versions"),
        )
    )


def extract_overlap_audit(
    tables: RawTables,
    run_time: datetime,
    overlap_hours: Sequence[int] = OVERLAP_CHOICES_HOURS,
) -> DataFrame:
    """Count the historical changes that an incremental extract would have missed, per table and overlap.

    A change is the first arrival of a record's content, which includes corrections with unchanged timestamps.
    It is missed if it fails its table's cutoff rule, where the cutoff is the high watermark of all earlier loads
    minus the overlap. `undated_changes` have no timestamp and count as missed for every overlap.
    Timestamps after `run_time` are clock errors: they pass every cutoff but never advance the watermark.
    """

    def get_changes(entity: Entity) -> DataFrame:
        timestamps = F.greatest("created_at", "updated_at").alias("time"), last_change(
            run_time
        ).alias("sound_time")
        changes = tables.history(entity).groupBy(
            entity.key, fingerprint(entity), *timestamps
        )
        first_loads = changes.agg(F.min("load_seq").alias("load_seq"))
        return first_loads.select(
            F.lit(entity.raw_name).alias("table_name"), "load_seq", "time", "sound_time"
        )

    all_changes = union_by_name(map(get_changes, TRAFFIC_ENTITIES))
    loads = all_changes.groupBy("table_name", "load_seq").agg(
        F.max("sound_time").alias("newest")
    )
    watermarks = loads.withColumn(
        "mark", F.max("newest").over(_earlier_loads_window("table_name"))
    )
    change_time = F.col("time")
    table = F.col("table_name")

    def is_missed(hours: int) -> Column:
        cutoff = F.col("mark") - F.make_dt_interval(hours=F.lit(hours))
        cutoff_checks = (
            F.when(
                table == entity.raw_name,
                meets_cutoff_bound(change_time, entity, cutoff),
            )
            for entity in TRAFFIC_ENTITIES
        )
        return change_time.isNull() | ~F.coalesce(*cutoff_checks)

    overlap_metrics = [
        F.struct(
            F.lit(hours).alias("overlap_hours"),
            F.count("*").alias("changes"),
            F.count_if(is_missed(hours)).alias("missed_changes"),
            F.count_if(change_time.isNull()).alias("undated_changes"),
        )
        for hours in overlap_hours
    ]
    return (
        lookup_join(all_changes, watermarks, "table_name", "load_seq")
        .groupBy("table_name")
        .agg(F.inline(F.array(*overlap_metrics)))
        .withColumn("missed_share", F.col("missed_changes") / F.col("changes"))
    )


def _profiled_text(field: StructField) -> Column:
    """Cast a column to string while preserving equality; -0.0 is normalized to 0.0."""
    value = F.col(field.name)
    if field.dataType == MEASURE:
        value = F.when(value == 0, 0.0).otherwise(value)
    return value.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Compute null, blank, zero UUID and exact distinct counts for every column in a single pass."""
    unpivoted = df.select(
        F.posexplode(F.array(*map(_profiled_text, df.schema))).alias(
            "position", "value"
        )
    )
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    profile = (
        unpivoted.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(F.trim(value) == "").alias("blank_count"),
            count_rows_where(value == ZERO_UUID).alias("zero_uuid_count"),
            F.count(value).alias("distinct_count"),
        )
    )
    column_names = df.sparkSession.createDataFrame(
        enumerate(df.columns), "position int, column_name string"
    )
    return column_names.join(profile, "position", "left").drop("position").fillna(0)


def raw_column_profile(
    tables: RawTables, entities: Sequence[Entity] = TRAFFIC_ENTITIES
) -> DataFrame:
    """Run `column_profile` on each table's current rows."""
    return union_by_name(
        column_profile(tables.current(entity).drop("load_seq")).select(
            F.lit(entity.raw_name).alias("table_name"), "*"
        )
        for entity in entities
    )


def _referenced_keys(tables: RawTables, entity: Entity) -> DataFrame:
    """Return a table's keys with a soft-delete flag."""
    if "deleted_at" in entity.fields:
        keys = tables.current(entity).select(
            entity.key, F.col("deleted_at").isNotNull()
        )
    else:
        keys = tables.keys(entity).select(entity.key, F.lit(False))
    return keys.toDF("target_id", "deleted")


def reference_integrity_audit(tables: RawTables) -> DataFrame:
    """Count null, zero UUID, dangling, soft-deleted and matched references in current rows, per foreign key."""
    references, target_keys, fk_names = [], [], []
    for entity, foreign_keys in FOREIGN_KEYS.items():
        fk_columns = [
            F.col(column).alias(fk_name) for fk_name, column, _ in foreign_keys
        ]
        references.append(
            tables.current(entity).unpivot([], fk_columns, "link", "target_id")
        )
        for fk_name, _, target in foreign_keys:
            target_keys.append(
                _referenced_keys(tables, target).withColumn("link", F.lit(fk_name))
            )
            fk_names.append((fk_name,))

    outcome = (
        F.when(F.col("target_id").isNull(), "null")
        .when(F.col("target_id") == ZERO_UUID, "zero")
        .when(F.col("deleted").isNull(), "dangling")
        .when(F.col("deleted"), "deleted")
        .otherwise("matched")
    )
    outcome_counts = [
        count_total(F.when(outcome == name, F.col("count"))).alias(f"{name}_refs")
        for name in ("null", "zero", "dangling", "deleted", "matched")
    ]
    # Pre-aggregate so that both sides of the join have one row per join key.
    reference_counts = union_by_name(references).groupBy("link", "target_id").count()
    audit = (
        reference_counts.join(union_by_name(target_keys), ["link", "target_id"], "left")
        .groupBy("link")
        .agg(F.sum("count").alias("total_rows"), *outcome_counts)
    )
    return (
        audit.sparkSession.createDataFrame(fk_names, "link string")
        .join(audit, "link", "left")
        .fillna(0)
    )
