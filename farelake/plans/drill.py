"""Recovery drill: inject a failure on a copy of the warehouse to verify that rerunning a refresh recovers from it."""

from __future__ import annotations

import logging
from datetime import datetime

from farelake.errors import FarelakeError
from farelake.plans.extract import Cutoffs
from farelake.plans.publish import Namespaces
from farelake.plans.refresh import Refresh, refresh
from farelake.schemas import TRIPS, Entity
from farelake.sources import Source, Warehouse

log = logging.getLogger(__name__)


class InjectedFailure(FarelakeError):
    """Raised to simulate a failure during a recovery drill."""


class _FailingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, fails_at: Entity) -> None:
        super().__init__(warehouse.spark, warehouse.location)
        self._fails_at = fails_at

    def append_raw(self, entity: Entity, *args) -> int:
        if entity is self._fails_at:
            raise InjectedFailure(f"stopped before {entity.raw_name}")
        return super().append_raw(entity, *args)


def run_restart_drill(
    source: Source,
    warehouse: Warehouse,
    cutoff: Cutoffs,
    run_time: datetime,
    namespaces: Namespaces,
    fails_at: Entity = TRIPS,
) -> Refresh:
    """Fail a refresh before it appends `fails_at`, then rerun it using only persisted state."""
    try:
        refresh(
            source,
            _FailingWarehouse(warehouse, fails_at),
            cutoff,
            run_time,
            names=namespaces,
        )
    except InjectedFailure as exc:
        log.info("%s, as planned; starting again", exc)
    else:
        raise ValueError(
            f"a refresh does not load {fails_at.name}, so it cannot stop there"
        )
    return refresh(
        source,
        Warehouse(warehouse.spark, warehouse.location),
        cutoff,
        run_time,
        names=namespaces,
    )
