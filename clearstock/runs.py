"""Parameters of the standard campaign runs.

The standard run reviews the campaign on 2024-06-15: demand comes from the four
months before June, stock is taken at 00:00 that day. Two alternative runs
exercise an early-year review with a rolling demand window and a backdated
stock date with a six-month divisor.
"""

from __future__ import annotations

from datetime import date, datetime

from clearstock.config import CampaignConfig

REVIEW_DATE = datetime(2024, 6, 15)
STANDARD_RUN = CampaignConfig(run_date=REVIEW_DATE, as_of=REVIEW_DATE)

EARLY_YEAR_DATE = datetime(2024, 3, 10)
EARLY_YEAR_RUN = CampaignConfig(run_date=EARLY_YEAR_DATE, as_of=EARLY_YEAR_DATE, rolling_window=True)

BACKDATED_AS_OF = datetime(2023, 12, 31, 23, 59, 59)
BACKDATED_RUN = CampaignConfig(currency="S", avg_months=6, as_of=BACKDATED_AS_OF, run_date=REVIEW_DATE)

# The previous monthly review, for comparing campaigns run a month apart.
PREVIOUS_REVIEW_DATE = datetime(2024, 5, 15)
PREVIOUS_RUN = CampaignConfig(run_date=PREVIOUS_REVIEW_DATE, as_of=PREVIOUS_REVIEW_DATE)

# First and last monthly review that can be held against a full year of later consumption.
BACKTEST_MONTHS = (date(2021, 5, 1), date(2023, 6, 1))

# The item checked by hand in single-item jobs, and the pair whose sales are compared.
REVIEW_ITEM = "JT 0000001 MX"
REVIEW_PAIR = ("JT 0000001 MX", "KIT 0000002")
# A year and an inclusive month range of consumption shown for the review item.
SLICE_YEAR, SLICE_MONTHS = 2023, (6, 9)

# First month of the ledger and of consumption, and the last month that was over at the standard review.
DATA_MONTHS = (date(2021, 1, 1), date(2024, 5, 1))
# Monthly reviews at which stock is restated, and those that forecast the demand of items that rarely sell.
RESTATED_MONTHS = (date(2021, 2, 1), date(2024, 6, 1))
FORECAST_MONTHS = (date(2021, 5, 1), date(2024, 6, 1))
