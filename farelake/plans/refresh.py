"""Scheduled refresh pipeline: extract, publish and validate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from farelake.plans.extract import Cutoffs, Load, extract
from farelake.plans.publish import (
    Namespaces,
    export_updated_marts,
    validate_exported_marts,
    publish_marts,
)
from farelake.schemas import MART_ENTITIES, Entity
from farelake.sources import Source, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresh:
    """Result of a refresh: the rows loaded per table and the validation report."""

    load: Load
    report: DataFrame


def refresh(
    source: Source,
    warehouse: Warehouse,
    cutoff: Cutoffs,
    run_time: datetime,
    entities: Sequence[Entity] = MART_ENTITIES,
    *,
    only_changes: bool = False,
    names: Namespaces = Namespaces(),
    export_to: str | None = None,
) -> Refresh:
    """Load the marts' input tables, then rebuild and validate the marts.

    The run fails on the first error, before anything is published. It is safe to retry: appends are
    atomic, and any that completed are superseded by the same rows under the next load sequence number.

    By default, the marts are live views under `names`. With `export_to`, they are views over materialized tables
    in that database, which suits a large warehouse because only data affected by the load is recomputed.
    """
    try:
        load = extract(
            source, warehouse, entities, cutoff, run_time, only_changes=only_changes
        )
        if export_to:
            export_updated_marts(warehouse, export_to)
            report = validate_exported_marts(warehouse, export_to)
        else:
            report = publish_marts(warehouse, names)
    except Exception:
        log.error("the refresh of %s failed", warehouse.location)
        raise
    log.info("the refresh of %s finished", warehouse.location)
    return Refresh(load, report)
