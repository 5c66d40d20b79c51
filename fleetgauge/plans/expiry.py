"""Vacuum replaced data files once no reader or incremental job can still need them."""

from datetime import UTC, datetime, timedelta

from fleetgauge.plans.rebuild import (
    ARCHIVE_VERSION_KEY,
    BRONZE_VERSION_KEY,
    SILVER_VERSION_KEY,
)
from fleetgauge.sources.warehouse import Warehouse

# How long a snapshot remains readable after it has been superseded.
GRACE_PERIOD = timedelta(hours=6)


def unused_paths(
    warehouse: Warehouse, name: str, grace_period: timedelta = GRACE_PERIOD
) -> list[str]:
    """List a table's paths that are safe to delete, regardless of which run wrote them. Attached files are excluded."""
    return warehouse.open(name).unused_paths(
        datetime.now(UTC) - grace_period, _get_min_required_version(warehouse, name)
    )


def expire_own_writes(
    warehouse: Warehouse, grace_period: timedelta = GRACE_PERIOD
) -> None:
    """Delete the unused bronze, silver and gold files that this `Warehouse` instance wrote.

    In a long-running application, call this after each refresh to keep storage usage from growing.
    """
    cutoff = datetime.now(UTC) - grace_period
    for name, table in (
        {"bronze": warehouse.bronze, "silver": warehouse.silver} | warehouse.gold
    ).items():
        table.expire(cutoff, _get_min_required_version(warehouse, name))


def _get_min_required_version(warehouse: Warehouse, name: str) -> int | None:
    """Return the oldest version of a table that a dependent table was built from and will resume from."""
    version_key, dependents = {
        "bronze": (BRONZE_VERSION_KEY, [warehouse.silver]),
        "silver": (SILVER_VERSION_KEY, warehouse.gold.values()),
        "bronze_archive": (ARCHIVE_VERSION_KEY, [warehouse.bronze, warehouse.silver]),
    }.get(name, (None, []))
    return min(
        filter(None, (table.snapshot().marks.get(version_key) for table in dependents)),
        default=None,
    )
