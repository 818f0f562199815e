"""Status and ship date expressions that determine whether and when an order line counts as demand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col

from stocktide.horizon import Period


@dataclass(frozen=True)
class OrderStatuses:
    """Open and cancelled order statuses, matched exactly. Any other status, including null, is firm."""

    open: tuple[str, ...] = ("quotation", "confirming")
    cancelled: tuple[str, ...] = ("cancel", "double cancel")

    def is_firm(self) -> Column:
        status = col("status")
        return status.isNull() | ~status.isin(*self.open, *self.cancelled)

    def is_open(self) -> Column:
        return _status_in(self.open)

    def is_cancelled(self) -> Column:
        return _status_in(self.cancelled)


STATUSES = OrderStatuses()


def _status_in(statuses: tuple[str, ...]) -> Column:
    status = col("status")
    return status.isNotNull() & status.isin(*statuses)


def ship_day() -> Column:
    """Return the actual ship date, falling back to the estimated ship date."""
    return coalesce("actual_ship_date", "estimated_ship_date")


def ships_in(period: Period) -> Column:
    """Check whether the ship date is in the period. Supports predicate pushdown to file and database scans."""
    not_shipped = col("actual_ship_date").isNull()
    return period.holds("actual_ship_date") | (
        not_shipped & period.holds("estimated_ship_date")
    )
