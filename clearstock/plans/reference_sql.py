"""DuckDB statements stating what the campaign jobs of the standard runs return.

The campaign is spelled out once as a function of its clocks and demand window
and instantiated for the standard, early-year and backdated runs. Stored values
are rounded half away from zero to the stored scales with casts.
"""

from __future__ import annotations

from clearstock.operators.reference_sql import (
    CUTOFF,
    ITEM,
    POSTED_F0,
    SALES_WINDOW,
    SIGNED,
    VALID_DOC,
    average_sales_sql,
    fixed_average,
    round_div,
)

STANDARD_AS_OF = "TIMESTAMP '2024-06-15 00:00:00'"
STANDARD_WINDOW = "year = 2024 AND month BETWEEN 2 AND 5"
SCOPE_GROUPS = "(1, 2, 3, 4, 5, 6, 11)"


def position_ctes(as_of: str, window: str, months: int) -> str:
    """CTEs ``position`` (every item) and ``scope`` (in-scope items)."""
    return f"""
pos AS (
  SELECT item_id, SUM({SIGNED}) AS stock
  FROM (SELECT DISTINCT movement_id, item_id, direction, qty FROM movements
        WHERE {POSTED_F0} AND moved_at <= {as_of})
  GROUP BY item_id),
rcpt AS (
  SELECT item_id, MAX(moved_at) AS last_receipt_at FROM movements
  WHERE warehouse_id = 'F0' AND movement_type IN ('11', '17') GROUP BY item_id),
dem AS (
  SELECT item_id, {fixed_average('SUM(qty)', months)} AS avg_qty
  FROM consumption WHERE {window} GROUP BY item_id),
position AS (
  SELECT p.item_id, p.item_name, p.line_id, l.line_name, l.group_id, g.group_name,
         CAST(COALESCE(s.stock, 0) AS DECIMAL(28,4)) AS stock,
         CAST(COALESCE(d.avg_qty, 0) AS DECIMAL(14,2)) AS avg_qty,
         r.last_receipt_at
  FROM products p
  LEFT JOIN product_lines l ON p.line_id = l.line_id
  LEFT JOIN product_groups g ON l.group_id = g.group_id
  LEFT JOIN pos s ON s.item_id = p.item_id
  LEFT JOIN dem d ON d.item_id = p.item_id
  LEFT JOIN rcpt r ON r.item_id = p.item_id),
scope AS (SELECT * FROM position WHERE group_id IN {SCOPE_GROUPS} AND stock > 0),
bands AS (
  SELECT tier_id, tier_name, discount, bonus, min_months AS band_from,
         LEAD(min_months - 1, 1, 9999999) OVER (ORDER BY min_months, tier_id) AS band_to
  FROM tiers)"""


COVER = f"CAST({round_div('stock', 'GREATEST(avg_qty, 0.01)')} AS DECIMAL(18,2))"


def campaign_ctes(as_of: str, window: str, months: int) -> str:
    """Adds ``campaign_rows``: the unrounded campaign, one row per in-scope item."""
    return (
        position_ctes(as_of, window, months)
        + f""",
calc AS (
  SELECT s.*, pr.net_price, {COVER} AS cover_months,
         s.avg_qty * 12 AS demand_12m, s.avg_qty * 24 AS demand_24m, s.avg_qty * 36 AS demand_36m,
         GREATEST(s.stock - s.avg_qty * 12, 0) AS excess_qty
  FROM scope s LEFT JOIN prices pr ON pr.item_id = s.item_id),
campaign_rows AS (
  SELECT c.*, c.net_price * CAST(c.excess_qty AS DECIMAL(23,4)) AS excess_value,
         b.tier_id, b.tier_name, b.discount, b.bonus
  FROM calc c LEFT JOIN bands b
    ON floor(c.cover_months) BETWEEN b.band_from AND b.band_to
   AND (c.last_receipt_at IS NULL OR c.last_receipt_at < {CUTOFF}))"""
    )


STORED = """
SELECT item_id, item_name, line_id, line_name, CAST(group_id AS INTEGER) AS group_id, group_name,
       CAST(stock AS DECIMAL(12,2)) AS stock, CAST(avg_qty AS DECIMAL(12,2)) AS avg_qty,
       CAST(net_price AS DECIMAL(14,4)) AS net_price, last_receipt_at,
       CAST(cover_months AS DECIMAL(12,2)) AS cover_months, CAST(demand_12m AS DECIMAL(12,2)) AS demand_12m,
       CAST(demand_24m AS DECIMAL(12,2)) AS demand_24m, CAST(demand_36m AS DECIMAL(12,2)) AS demand_36m,
       CAST(excess_qty AS DECIMAL(12,2)) AS excess_qty, CAST(excess_value AS DECIMAL(14,4)) AS excess_value,
       tier_id, tier_name, discount, bonus
FROM campaign_rows"""


def stored_campaign(as_of: str, window: str, months: int) -> str:
    return "WITH " + campaign_ctes(as_of, window, months) + STORED


EXCESS_CAMPAIGN_SQL = stored_campaign(STANDARD_AS_OF, STANDARD_WINDOW, 4)

EXCESS_CAMPAIGN_ROLLING_SQL = stored_campaign(
    "TIMESTAMP '2024-03-10 00:00:00'",
    "year BETWEEN 2023 AND 2024 AND year * 12 + month BETWEEN 2023 * 12 + 11 AND 2024 * 12 + 2",
    4,
)

CAMPAIGN_WITH_PARAMS_SQL = stored_campaign("TIMESTAMP '2023-12-31 23:59:59'", STANDARD_WINDOW, 6)


def over_campaign(select: str) -> str:
    """A statement over the stored campaign rows, exposed as CTE ``campaign``."""
    return (
        "WITH "
        + campaign_ctes(STANDARD_AS_OF, STANDARD_WINDOW, 4)
        + ",\ncampaign AS ("
        + STORED
        + ")\n"
        + select
    )


STANDARD = "WITH " + position_ctes(STANDARD_AS_OF, STANDARD_WINDOW, 4)

ITEM_POSITION_SQL = STANDARD + """
SELECT item_id, group_id, stock, avg_qty, last_receipt_at FROM position"""

IN_SCOPE_ITEMS_SQL = STANDARD + """
SELECT item_id, group_id, stock FROM scope"""

ATTACH_LIST_PRICE_SQL = STANDARD + """
SELECT s.item_id, pr.net_price FROM scope s LEFT JOIN prices pr ON pr.item_id = s.item_id"""

PROJECTED_DEMAND_SQL = STANDARD + """
SELECT item_id, avg_qty, CAST(avg_qty * 12 AS DECIMAL(17,2)) AS demand_12m,
       CAST(avg_qty * 24 AS DECIMAL(17,2)) AS demand_24m, CAST(avg_qty * 36 AS DECIMAL(17,2)) AS demand_36m
FROM scope"""

MONTHS_OF_COVER_SQL = STANDARD + f"""
SELECT item_id, stock, avg_qty, {COVER} AS cover_months FROM scope"""

EXCESS_QUANTITY_SQL = STANDARD + """
SELECT item_id, CAST(GREATEST(stock - avg_qty * 12, 0) AS DECIMAL(28,4)) AS excess_qty FROM scope"""

EXCESS_VALUE_SQL = STANDARD + """
SELECT s.item_id, pr.net_price, CAST(GREATEST(s.stock - s.avg_qty * 12, 0) AS DECIMAL(28,4)) AS excess_qty,
       CAST(pr.net_price * CAST(GREATEST(s.stock - s.avg_qty * 12, 0) AS DECIMAL(23,4)) AS DECIMAL(38,8)) AS excess_value
FROM scope s LEFT JOIN prices pr ON pr.item_id = s.item_id"""

ASSIGN_TIER_SQL = STANDARD + f""",
covered AS (SELECT item_id, {COVER} AS cover_months, last_receipt_at FROM scope)
SELECT c.item_id, c.cover_months, c.last_receipt_at, b.tier_id
FROM covered c LEFT JOIN bands b
  ON floor(c.cover_months) BETWEEN b.band_from AND b.band_to
 AND (c.last_receipt_at IS NULL OR c.last_receipt_at < {CUTOFF})"""

MATCH_TIER_EXACT_SQL = STANDARD + f""",
covered AS (SELECT item_id, {COVER} AS cover_months FROM scope)
SELECT c.item_id, c.cover_months, b.tier_id
FROM covered c JOIN bands b ON c.cover_months BETWEEN b.band_from AND b.band_to"""

RECENT = f"""
recent AS (
  SELECT DISTINCT item_id FROM movements
  WHERE movement_type = '11' AND moved_at >= {CUTOFF} AND status IS DISTINCT FROM '9')"""

EXCLUDE_RECENTLY_RECEIVED_SQL = STANDARD + "," + RECENT + """
SELECT item_id FROM scope WHERE item_id NOT IN (SELECT item_id FROM recent)"""

SALES_AVERAGES = f"""
sales AS ({average_sales_sql(VALID_DOC + ' AND ' + SALES_WINDOW)}),"""

UNFLOORED_COVER = f"CAST({round_div('s.stock', 'COALESCE(a.avg_qty, 0.01)')} AS DECIMAL(18,2))"

MONTHS_OF_COVER_UNFLOORED_SQL = STANDARD + "," + SALES_AVERAGES + RECENT + f"""
SELECT s.item_id, s.stock, a.avg_qty, {UNFLOORED_COVER} AS cover_months
FROM scope s LEFT JOIN sales a ON a.item_id = s.item_id
WHERE s.item_id NOT IN (SELECT item_id FROM recent)"""

SALES_EXCESS_CAMPAIGN_SQL = STANDARD + "," + SALES_AVERAGES + RECENT + f""",
covered AS (
  SELECT s.item_id, s.item_name, s.line_id, s.line_name, s.group_id, s.line_name AS group_name,
         CAST(s.stock AS DECIMAL(18,4)) AS stock,
         CAST(COALESCE(a.avg_qty, 0) AS DECIMAL(14,2)) AS avg_qty,
         CAST(COALESCE(a.avg_amount, 0) AS DECIMAL(14,2)) AS avg_amount,
         {UNFLOORED_COVER} AS cover_months
  FROM scope s LEFT JOIN sales a ON a.item_id = s.item_id
  WHERE s.item_id NOT IN (SELECT item_id FROM recent))
SELECT c.item_id, c.item_name, c.line_id, c.line_name, c.group_id, c.group_name, c.stock, c.avg_qty,
       c.avg_amount, c.cover_months, CAST(c.avg_qty * 12 AS DECIMAL(16,2)) AS demand_12m,
       CAST(GREATEST(c.stock - c.avg_qty * 12, 0) AS DECIMAL(18,4)) AS excess_qty,
       b.tier_name, b.discount, b.bonus
FROM covered c JOIN bands b ON c.cover_months BETWEEN b.band_from AND b.band_to"""

ITEM_DEMAND_COMPARISON_SQL = STANDARD + "," + SALES_AVERAGES + """
bal AS (SELECT item_id, SUM(stock) AS stock FROM balances WHERE warehouse_id = 'F0' GROUP BY item_id)
SELECT s.item_id, s.stock AS ledger_stock, CAST(b.stock AS DECIMAL(28,4)) AS balance_stock,
       s.avg_qty AS avg_consumption,
       CAST(COALESCE(a.avg_qty, 0) AS DECIMAL(14,2)) AS avg_sales_qty,
       CAST(COALESCE(a.avg_amount, 0) AS DECIMAL(14,2)) AS avg_sales_amount
FROM scope s LEFT JOIN bal b ON b.item_id = s.item_id LEFT JOIN sales a ON a.item_id = s.item_id"""

CAMPAIGN_WIDTH_VIOLATIONS_SQL = (
    "WITH "
    + campaign_ctes(STANDARD_AS_OF, STANDARD_WINDOW, 4)
    + """
SELECT item_id, column_name FROM (
  SELECT item_id, UNNEST([
    CASE WHEN length(item_id) > 30 THEN 'item_id' END,
    CASE WHEN length(item_name) > 100 THEN 'item_name' END,
    CASE WHEN length(line_id) > 4 THEN 'line_id' END,
    CASE WHEN length(line_name) > 80 THEN 'line_name' END,
    CASE WHEN abs(group_id) >= 1000 THEN 'group_id' END,
    CASE WHEN length(group_name) > 80 THEN 'group_name' END,
    CASE WHEN abs(round(stock, 2)) >= 10000000000 THEN 'stock' END,
    CASE WHEN abs(round(avg_qty, 2)) >= 10000000000 THEN 'avg_qty' END,
    CASE WHEN abs(round(net_price, 4)) >= 10000000000 THEN 'net_price' END,
    CASE WHEN abs(round(cover_months, 2)) >= 10000000000 THEN 'cover_months' END,
    CASE WHEN abs(round(demand_12m, 2)) >= 10000000000 THEN 'demand_12m' END,
    CASE WHEN abs(round(demand_24m, 2)) >= 10000000000 THEN 'demand_24m' END,
    CASE WHEN abs(round(demand_36m, 2)) >= 10000000000 THEN 'demand_36m' END,
    CASE WHEN abs(round(excess_qty, 2)) >= 10000000000 THEN 'excess_qty' END,
    CASE WHEN abs(round(excess_value, 4)) >= 10000000000 THEN 'excess_value' END,
    CASE WHEN abs(tier_id) >= 1000 THEN 'tier_id' END,
    CASE WHEN length(tier_name) > 50 THEN 'tier_name' END,
    CASE WHEN abs(discount) >= 1000000 THEN 'discount' END,
    CASE WHEN abs(bonus) >= 10000 THEN 'bonus' END
  ]) AS column_name FROM campaign_rows)
WHERE column_name IS NOT NULL"""
)

CAMPAIGN_LOOKUP_SQL = over_campaign(f"SELECT * FROM campaign WHERE item_id = {ITEM}")
CAMPAIGN_UNTIERED_SQL = over_campaign("SELECT * FROM campaign WHERE tier_name IS NULL")
CAMPAIGN_GROUP_LIST_SQL = over_campaign(
    "SELECT DISTINCT group_id, group_name FROM campaign ORDER BY group_id NULLS LAST, group_name NULLS LAST"
)
CAMPAIGN_REPORT_SQL = over_campaign(
    """SELECT item_id, item_name, line_id, line_name, group_id, group_name, stock, avg_qty, net_price,
       cover_months, demand_12m, demand_24m, demand_36m, excess_qty, tier_id, tier_name, discount, bonus
FROM campaign"""
)
EXCESS_VALUE_BY_GROUP_TIER_SQL = over_campaign(
    """SELECT group_id, tier_id, CAST(COUNT(*) AS BIGINT) AS n_items,
       CAST(SUM(stock) AS DECIMAL(22,2)) AS stock, CAST(SUM(excess_qty) AS DECIMAL(22,2)) AS excess_qty,
       CAST(SUM(excess_value) AS DECIMAL(24,4)) AS excess_value,
       CAST(COUNT(*) FILTER (WHERE net_price IS NULL) AS BIGINT) AS n_unpriced
FROM campaign GROUP BY group_id, tier_id"""
)

CAMPAIGN_CHANGES_SQL = f"""
WITH prev AS ({stored_campaign("TIMESTAMP '2024-05-15 00:00:00'", "year = 2024 AND month BETWEEN 1 AND 4", 4)}),
cur AS ({EXCESS_CAMPAIGN_SQL})
SELECT COALESCE(p.item_id, c.item_id) AS item_id, p.tier_id AS previous_tier_id, c.tier_id,
       p.excess_qty AS previous_excess_qty, c.excess_qty,
       CAST(COALESCE(c.excess_qty, 0) - COALESCE(p.excess_qty, 0) AS DECIMAL(13,2)) AS excess_change,
       CASE WHEN p.item_id IS NULL THEN 'entered'
            WHEN c.item_id IS NULL THEN 'left'
            WHEN p.tier_id IS NOT DISTINCT FROM c.tier_id THEN 'same tier'
            WHEN p.tier_id IS NULL THEN 'tiered'
            WHEN c.tier_id IS NULL THEN 'untiered'
            ELSE 'tier changed' END AS change
FROM prev p FULL OUTER JOIN cur c ON p.item_id = c.item_id"""

# Whole months from the last receipt to the as-of instant (2024-06-15 00:00), by
# the 31-day rule of months_between: no fraction when both fall on the same day
# of the month (the 15th is never a month's last day, the rule's other case).
AGE_MONTHS = """floor(
  (2024 - year(last_receipt_at)) * 12 + (6 - month(last_receipt_at))
  + CASE WHEN day(last_receipt_at) = 15
         THEN 0
         ELSE ((15 - 1) * 86400.0 - ((day(last_receipt_at) - 1) * 86400.0
               + epoch(last_receipt_at) - epoch(date_trunc('day', last_receipt_at)))) / (31 * 86400.0)
    END)"""

STOCK_AGE_PROFILE_SQL = over_campaign(
    f"""SELECT group_id,
       CASE WHEN last_receipt_at IS NULL THEN 'never received'
            WHEN {AGE_MONTHS} < 0 THEN 'received after as-of date'
            WHEN {AGE_MONTHS} BETWEEN 0 AND 5 THEN '0-5 months'
            WHEN {AGE_MONTHS} BETWEEN 6 AND 11 THEN '6-11 months'
            WHEN {AGE_MONTHS} BETWEEN 12 AND 23 THEN '12-23 months'
            ELSE '24+ months' END AS age_bucket,
       CAST(COUNT(*) AS BIGINT) AS n_items, CAST(SUM(stock) AS DECIMAL(22,2)) AS stock,
       CAST(SUM(excess_qty) AS DECIMAL(22,2)) AS excess_qty, CAST(SUM(excess_value) AS DECIMAL(24,4)) AS excess_value
FROM campaign GROUP BY ALL"""
)

CAMPAIGN_VERSION_TREND_SQL = f"""
WITH prev AS ({stored_campaign("TIMESTAMP '2024-05-15 00:00:00'", "year = 2024 AND month BETWEEN 1 AND 4", 4)}),
cur AS ({EXCESS_CAMPAIGN_SQL}),
reviews AS (SELECT '2024-05-15' AS review, * FROM prev UNION ALL SELECT '2024-06-15' AS review, * FROM cur)
SELECT review, group_id, tier_id, CAST(COUNT(*) AS BIGINT) AS n_items,
       CAST(SUM(stock) AS DECIMAL(22,2)) AS stock, CAST(SUM(excess_qty) AS DECIMAL(22,2)) AS excess_qty,
       CAST(SUM(excess_value) AS DECIMAL(24,4)) AS excess_value,
       CAST(COUNT(*) FILTER (WHERE net_price IS NULL) AS BIGINT) AS n_unpriced
FROM reviews GROUP BY review, group_id, tier_id"""

LEDGER_QUALITY_SQL = """
WITH m AS (
  SELECT movement_id, warehouse_id, item_id, direction, qty, status, movement_type, moved_at, recorded_at,
         COUNT(*) AS n_rows
  FROM movements GROUP BY ALL
)
SELECT warehouse_id,
  CAST(SUM(n_rows) AS BIGINT) AS n_rows,
  CAST(COUNT(*) AS BIGINT) AS n_movements,
  CAST(COUNT(*) FILTER (WHERE status IS NULL OR status IN ('9', '')) AS BIGINT) AS n_not_posted,
  CAST(COUNT(*) FILTER (WHERE direction IS NULL OR direction = '') AS BIGINT) AS n_no_direction,
  CAST(COUNT(*) FILTER (WHERE qty IS NULL) AS BIGINT) AS n_no_qty,
  CAST(COUNT(*) FILTER (WHERE qty < 0) AS BIGINT) AS n_negative_qty,
  CAST(COUNT(*) FILTER (WHERE movement_type IS NULL OR movement_type NOT IN
       (SELECT movement_type FROM movement_types WHERE movement_type IS NOT NULL)) AS BIGINT) AS n_unknown_type,
  CAST(COUNT(*) FILTER (WHERE item_id IS NULL OR item_id NOT IN
       (SELECT item_id FROM products WHERE item_id IS NOT NULL)) AS BIGINT) AS n_unknown_item,
  CAST(COUNT(*) FILTER (WHERE moved_at <= TIMESTAMP '2024-06-15 00:00:00'
       AND recorded_at > TIMESTAMP '2024-06-15 00:00:00') AS BIGINT) AS n_late_for_review
FROM m GROUP BY warehouse_id"""

EXCESS_BACKTEST_SQL = f"""
WITH reviews AS (
  SELECT CAST(r AS DATE) AS review_date, year(r) * 12 + month(r) AS review
  FROM generate_series(TIMESTAMP '2021-05-01', TIMESTAMP '2023-06-01', INTERVAL 1 MONTH) g(r)),
m AS (SELECT DISTINCT movement_id, item_id, direction, qty, moved_at FROM movements WHERE {POSTED_F0}),
stocks AS (
  SELECT review_date, review, item_id, CAST(SUM(CASE WHEN direction = 'S' THEN -qty ELSE qty END) AS DECIMAL(28,4)) AS stock
  FROM reviews JOIN m ON moved_at <= review_date GROUP BY ALL),
used AS (
  SELECT review, item_id,
    SUM(qty) FILTER (WHERE year * 12 + month BETWEEN review - 4 AND review - 1) AS before,
    SUM(qty) FILTER (WHERE year * 12 + month BETWEEN review AND review + 11) AS after
  FROM reviews, consumption GROUP BY ALL),
measured AS (
  SELECT review_date, item_id, stock,
    CAST(12 * COALESCE(CAST({round_div('before', '4')} AS DECIMAL(14,2)), 0) AS DECIMAL(17,2)) AS demand_12m,
    CAST(COALESCE(after, 0) AS DECIMAL(28,4)) AS actual_12m
  FROM stocks JOIN products USING (item_id) JOIN product_lines USING (line_id) LEFT JOIN used USING (review, item_id)
  WHERE stock > 0 AND group_id IN {SCOPE_GROUPS})
SELECT review_date, item_id, stock, demand_12m, GREATEST(stock - demand_12m, 0) AS excess_qty, actual_12m,
  GREATEST(stock - actual_12m, 0) AS actual_excess,
  GREATEST(stock - demand_12m, 0) - GREATEST(stock - actual_12m, 0) AS overstated_qty
FROM measured"""

EXCESS_PARETO_SQL = over_campaign(
    """SELECT item_id, excess_value, value_rank, running_value,
       CAST(running_value AS DOUBLE) / CAST(total AS DOUBLE) AS running_share,
       CASE WHEN 100 * (running_value - excess_value) < 80 * total THEN 'A'
            WHEN 100 * (running_value - excess_value) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT item_id, excess_value, ROW_NUMBER() OVER w AS value_rank, SUM(excess_value) OVER w AS running_value,
             SUM(excess_value) OVER () AS total
      FROM campaign WHERE excess_value > 0 WINDOW w AS (ORDER BY excess_value DESC, item_id))"""
)
BUDGETED_CAMPAIGN_SQL = over_campaign(
    """SELECT item_id, tier_id, excess_qty, excess_value, CAST(cost AS DECIMAL(28,4)) AS cost, running_cost
FROM (SELECT *, SUM(cost) OVER (ORDER BY bonus > 0, price_per_bonus DESC, item_id ROWS UNBOUNDED PRECEDING) AS running_cost,
             SUM(cost) OVER () AS total
      FROM (SELECT *, GREATEST(bonus, 0) * excess_qty AS cost,
                   CASE WHEN bonus > 0 THEN CAST(net_price AS DOUBLE) / CAST(bonus AS DOUBLE) END AS price_per_bonus
            FROM campaign WHERE tier_id IS NOT NULL AND excess_value > 0))
WHERE 4 * running_cost <= total"""
)
BUNDLE_PARTNERS_SQL = over_campaign(
    f"""SELECT item_id, partner_id, n_docs, n_docs / docs AS support, n_docs / a.n AS confidence,
       (n_docs / a.n) / (b.n / docs) AS lift
FROM (SELECT a.item_id, b.item_id AS partner_id, COUNT(*) AS n_docs
      FROM baskets a JOIN baskets b ON a.doc = b.doc AND a.item_id <> b.item_id
      WHERE a.item_id IN (SELECT item_id FROM campaign WHERE excess_qty > 0) GROUP BY ALL HAVING COUNT(*) >= 3)
JOIN counts a USING (item_id) JOIN counts b ON b.item_id = partner_id, (SELECT COUNT(DISTINCT doc) AS docs FROM baskets)"""
).replace(
    "WITH ",
    f"""WITH baskets AS (
  SELECT DISTINCT (doc_type, series, doc_no) AS doc, item_id FROM sales_doc_lines
  JOIN (SELECT DISTINCT doc_type, series, doc_no FROM sales_docs WHERE {VALID_DOC}) USING (doc_type, series, doc_no)),
counts AS (SELECT item_id, COUNT(*) AS n FROM baskets GROUP BY item_id),
""",
    1,
)

EXCESS_TRANSFERS_SQL = over_campaign(
    f"""SELECT item_id, warehouse_id, CAST(year_use AS DECIMAL(28,4)) AS year_use, CAST(need AS DECIMAL(28,4)) AS need_qty,
       CAST(GREATEST(LEAST(need, excess_qty - (upto - need)), 0) AS DECIMAL(28,4)) AS send_qty
FROM (SELECT *, SUM(need) OVER (PARTITION BY item_id ORDER BY need DESC, warehouse_id) AS upto
      FROM (SELECT item_id, warehouse_id, year_use, year_use - GREATEST(stock, 0) AS need
            FROM (SELECT item_id, warehouse_id, COALESCE(SUM({SIGNED}), 0) AS stock,
                         COALESCE(SUM(qty) FILTER (WHERE direction = 'S' AND movement_type IN ('21', '22')
                                                   AND moved_at > TIMESTAMP '2023-06-15'), 0) AS year_use
                  FROM (SELECT DISTINCT movement_id, item_id, warehouse_id, direction, qty, movement_type, moved_at
                        FROM movements WHERE status <> '9' AND status <> '' AND moved_at <= {STANDARD_AS_OF})
                  GROUP BY ALL))
      WHERE need > 0 AND warehouse_id IN (SELECT warehouse_id FROM balances WHERE warehouse_id NOT IN ('F0', ''))
        AND item_id IN (SELECT item_id FROM campaign WHERE excess_qty > 0))
JOIN campaign USING (item_id)"""
)
COVER_ALERTS_SQL = STANDARD + f""",
m AS (SELECT DISTINCT movement_id, item_id, direction, qty, recorded_at FROM movements WHERE {POSTED_F0}),
levels AS (
  SELECT movement_id, m.item_id, recorded_at, COALESCE(avg_qty, 0) AS avg_qty,
         SUM(COALESCE({SIGNED}, 0)) OVER (PARTITION BY m.item_id ORDER BY recorded_at, movement_id) AS stock
  FROM m LEFT JOIN dem ON dem.item_id = m.item_id),
covers AS (SELECT *, {COVER} AS cover_months FROM levels),
tiered AS (
  SELECT c.*, tier_id FROM covers c LEFT JOIN bands ON floor(cover_months) BETWEEN band_from AND band_to),
changes AS (
  SELECT *, LAG(tier_id) OVER (PARTITION BY item_id ORDER BY recorded_at, movement_id) AS tier_before FROM tiered)
SELECT movement_id, item_id, recorded_at, CAST(stock AS DECIMAL(28,4)) AS stock,
       CAST(cover_months AS DECIMAL(28,2)) AS cover_months, tier_before, tier_id AS tier_after
FROM changes WHERE tier_before IS DISTINCT FROM tier_id"""

REFERENCE_SQL = {
    "excess_transfers": EXCESS_TRANSFERS_SQL,
    "cover_alerts": COVER_ALERTS_SQL,
    "excess_pareto": EXCESS_PARETO_SQL,
    "budgeted_campaign": BUDGETED_CAMPAIGN_SQL,
    "bundle_partners": BUNDLE_PARTNERS_SQL,
    "excess_backtest": EXCESS_BACKTEST_SQL,
    "ledger_quality": LEDGER_QUALITY_SQL,
    "campaign_version_trend": CAMPAIGN_VERSION_TREND_SQL,
    "campaign_changes": CAMPAIGN_CHANGES_SQL,
    "campaign_version_changes": CAMPAIGN_CHANGES_SQL,
    "stock_age_profile": STOCK_AGE_PROFILE_SQL,
    "excess_campaign": EXCESS_CAMPAIGN_SQL,
    "conform_campaign": EXCESS_CAMPAIGN_SQL,
    "excess_campaign_loaded": EXCESS_CAMPAIGN_SQL,
    "campaign_refresh": EXCESS_CAMPAIGN_SQL,
    "campaign_load": EXCESS_CAMPAIGN_SQL,
    "campaign_session_table": EXCESS_CAMPAIGN_SQL,
    "campaign_clustered_write": EXCESS_CAMPAIGN_SQL,
    "excess_campaign_rolling": EXCESS_CAMPAIGN_ROLLING_SQL,
    "campaign_with_params": CAMPAIGN_WITH_PARAMS_SQL,
    "excess_campaign_item": CAMPAIGN_LOOKUP_SQL,
    "campaign_lookup": CAMPAIGN_LOOKUP_SQL,
    "campaign_untiered": CAMPAIGN_UNTIERED_SQL,
    "campaign_group_list": CAMPAIGN_GROUP_LIST_SQL,
    "campaign_report": CAMPAIGN_REPORT_SQL,
    "excess_value_by_group_tier": EXCESS_VALUE_BY_GROUP_TIER_SQL,
    "item_position": ITEM_POSITION_SQL,
    "in_scope_items": IN_SCOPE_ITEMS_SQL,
    "attach_list_price": ATTACH_LIST_PRICE_SQL,
    "projected_demand": PROJECTED_DEMAND_SQL,
    "months_of_cover": MONTHS_OF_COVER_SQL,
    "excess_quantity": EXCESS_QUANTITY_SQL,
    "excess_value": EXCESS_VALUE_SQL,
    "assign_tier": ASSIGN_TIER_SQL,
    "match_tier_exact": MATCH_TIER_EXACT_SQL,
    "exclude_recently_received": EXCLUDE_RECENTLY_RECEIVED_SQL,
    "months_of_cover_unfloored": MONTHS_OF_COVER_UNFLOORED_SQL,
    "sales_excess_campaign": SALES_EXCESS_CAMPAIGN_SQL,
    "item_demand_comparison": ITEM_DEMAND_COMPARISON_SQL,
    "campaign_width_violations": CAMPAIGN_WIDTH_VIOLATIONS_SQL,
}
