"""clearstock: excess-inventory analytics on Spark.

From a stock ledger, a product catalogue, a price list and consumption or sales
history, rebuild stock at any date, work out average monthly demand and months
of cover, value the stock held beyond a year of demand, and place items in the
discount tiers of a clearance campaign.
"""

from clearstock.config import CampaignConfig

__all__ = ["CampaignConfig"]
