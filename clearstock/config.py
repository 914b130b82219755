"""Business parameters of an excess-inventory campaign.

Every code, threshold and clock the computation depends on lives in one frozen
``CampaignConfig``. The defaults are the values of the standard campaign: main
warehouse ``F0``, product groups 1-6 and 11, four months of demand, tiers that
start at twelve months of cover, and receipts from 2023 blocking a tier.
"""

from __future__ import annotations

import dataclasses
from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from typing import ClassVar


def _month_index(moment: datetime) -> int:
    """Months since year 0, so that calendar months subtract as integers."""
    return moment.year * 12 + (moment.month - 1)


def _from_month_index(index: int) -> tuple[int, int]:
    return index // 12, index % 12 + 1


@dataclass(frozen=True)
class CampaignConfig:
    # Warehouse whose stock is analysed.
    warehouse: str = "F0"
    # Status code of a cancelled (void) ledger row or sales document.
    void_status: str = "9"
    # Direction code of an outflow; every other direction is an inflow.
    outbound: str = "S"
    # Movement types that count as a replenishment (purchase, production).
    receipt_types: tuple[str, ...] = ("11", "17")
    # Movement types whose recent presence removes an item from the sales campaign.
    blocking_types: tuple[str, ...] = ("11",)
    # Product groups in scope of the campaign.
    groups: tuple[int, ...] = (1, 2, 3, 4, 5, 6, 11)
    # Sales document types that count as sales (invoice, retail receipt); None means all.
    doc_types: tuple[str, ...] | None = ("01", "03")
    # Local currency code and the currency reports are expressed in.
    local_currency: str = "S"
    currency: str = "D"
    # Width of the consumption window, in months before the run month.
    lookback_months: int = 4
    # Divisor of the monthly average; also the width of the sales window.
    avg_months: int = 4
    # Months of projected demand; the first one defines the excess.
    horizons: ClassVar[tuple[int, ...]] = (12, 24, 36)
    # Floor on the monthly demand used as the divisor of months of cover.
    min_demand: Decimal = Decimal("0.01")
    # Upper end of the last tier band.
    open_band_end: int = 9999999
    # Receipts at or after this instant block a tier.
    receipt_cutoff: datetime = datetime(2023, 1, 1)
    # Demand clock (which months are averaged) and stock clock (ledger cut-off).
    run_date: datetime | None = None
    as_of: datetime | None = None
    # Let the consumption window cross a year boundary (compare year * 12 + month).
    rolling_window: bool = False
    # Raw ledger and document files may repeat re-sent rows; tables written by
    # the loaders hold each row once, and reading them with False saves the
    # de-duplicating shuffle.
    deduplicate: bool = True

    def __post_init__(self) -> None:
        for name in ("lookback_months", "avg_months"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
                raise ValueError(f"{name} must be a positive integer, got {value!r}")

    def replace(self, **changes) -> "CampaignConfig":
        return dataclasses.replace(self, **changes)

    def months_later(self, months: int) -> "CampaignConfig":
        """The same run with both clocks moved by whole months, to the month's last day at most."""
        return self.replace(
            run_date=shift_months(self.run_moment, months), as_of=shift_months(self.as_of_moment, months)
        )

    @property
    def run_moment(self) -> datetime:
        """The demand clock; now when not fixed."""
        return _as_datetime(self.run_date) if self.run_date is not None else datetime.now()

    @property
    def as_of_moment(self) -> datetime:
        """The stock clock; now when not fixed."""
        return _as_datetime(self.as_of) if self.as_of is not None else datetime.now()

    def consumption_months(self) -> tuple[int, int, int]:
        """(year, first month, last month) of the same-year consumption window.

        The window is the ``lookback_months`` months before the run month, but the
        year is always the run date's year and only the month numbers move, so in
        January it selects months 9-12 of the same year and from February to April
        the bounds are reversed and select nothing.
        """
        run = self.run_moment
        current = _month_index(run)
        first = _from_month_index(current - self.lookback_months)[1]
        last = _from_month_index(current - 1)[1]
        return run.year, first, last

    def rolling_months(self) -> tuple[int, int]:
        """Inclusive range of ``year * 12 + month - 1`` for the rolling window."""
        current = _month_index(self.run_moment)
        return current - self.lookback_months, current - 1

    def sales_window(self) -> tuple[datetime, datetime]:
        """Inclusive bounds of the sales window.

        From 00:00 on the first day of the month ``avg_months`` before the run
        month to 00:00 on the last day of the previous month; sales later on that
        last day fall outside.
        """
        run = self.run_moment
        year, month = _from_month_index(_month_index(run) - self.avg_months)
        start = datetime(year, month, 1)
        month_start = date(run.year, run.month, 1)
        last_day = date.fromordinal(month_start.toordinal() - 1)
        return start, datetime(last_day.year, last_day.month, last_day.day)


def shift_months(moment: datetime, months: int) -> datetime:
    """The same day and time some months later, or that month's last day if it is shorter."""
    year, month = _from_month_index(_month_index(moment) + months)
    return moment.replace(year=year, month=month, day=min(moment.day, monthrange(year, month)[1]))


def _as_datetime(value) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


DEFAULT_CONFIG = CampaignConfig()
