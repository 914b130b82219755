"""DuckDB statements stating what the operator jobs of the standard run return.

They read the raw input tables, registered as views under their names, and
spell out each rule independently of the Spark code: re-sent copies collapse
with DISTINCT, '' counts as a missing code, and every rounded division is done
in exact integers (DuckDB divides decimals in floating point).
"""

from __future__ import annotations

from clearstock.runs import REVIEW_ITEM, SLICE_MONTHS, SLICE_YEAR

AS_OF = "TIMESTAMP '2024-06-15 00:00:00'"
CUTOFF = "TIMESTAMP '2023-01-01 00:00:00'"
ITEM = f"'{REVIEW_ITEM}'"
POSTED_F0 = "warehouse_id = 'F0' AND status <> '9' AND status <> ''"
SIGNED = "CASE WHEN direction = 'S' THEN -qty ELSE qty END"
SIGNED_M = "CASE WHEN m.direction = 'S' THEN -m.qty ELSE m.qty END"
SALES_WINDOW = "issued_at BETWEEN TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-05-31 00:00:00'"
VALID_DOC = "status IS DISTINCT FROM '9' AND doc_type IN ('01', '03')"
DEMAND_WINDOW = "year = 2024 AND month BETWEEN 2 AND 5"


def round_div(numerator: str, denominator: str, scale: int = 4) -> str:
    """round(numerator / denominator, 2), half away from zero, in exact integers.

    Both operands are scaled by 10**scale, which makes them whole numbers n and d;
    the result in hundredths is sign(n*d) * ((200|n| + |d|) div 2|d|).
    """
    f = 10**scale
    n = f"CAST(({numerator}) * {f} AS HUGEINT)"
    d = f"CAST(({denominator}) * {f} AS HUGEINT)"
    hundredths = f"(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))))"
    return f"(CAST({hundredths} AS DECIMAL(38,0)) * 0.01)"


def fixed_average(total: str, months: int) -> str:
    """round(total / months, 2), 0 without a total."""
    return f"CAST(COALESCE({round_div(total, str(months))}, 0) AS DECIMAL(14,2))"


def convert_to_dollars(amount: str = "l.net_amount", doc: str = "d") -> str:
    """Per-line amount in dollars: unchanged, divided (local) or multiplied by the rate."""
    currency, rate = f"{doc}.currency", f"{doc}.fx_rate"
    return (
        f"CASE WHEN {currency} = 'D' THEN round({amount}, 2) "
        f"WHEN {currency} = 'S' THEN {round_div(amount, rate, 6)} "
        f"ELSE round({amount} * {rate}, 2) END"
    )


DISTINCT_DOCS = "(SELECT DISTINCT doc_type, series, doc_no, issued_at, status, currency, fx_rate FROM sales_docs)"
DISTINCT_LINES = (
    "(SELECT DISTINCT doc_type, series, doc_no, line_no, item_id, qty, net_amount FROM sales_doc_lines)"
)


def qualifying_lines(doc_filter: str, item_filter: str = "TRUE") -> str:
    return f"""(
  SELECT l.item_id, strftime(d.issued_at, '%Y-%m') AS month, l.qty,
         CAST({convert_to_dollars()} AS DECIMAL(28,2)) AS amount
  FROM {DISTINCT_LINES} l
  JOIN (SELECT * FROM {DISTINCT_DOCS} WHERE {doc_filter}) d
    ON l.doc_type = d.doc_type AND l.series = d.series AND l.doc_no = d.doc_no
  WHERE {item_filter})"""


def average_sales_sql(doc_filter: str, item_filter: str = "TRUE") -> str:
    return f"""
SELECT item_id, {fixed_average('SUM(qty)', 4)} AS avg_qty, {fixed_average('SUM(amount)', 4)} AS avg_amount
FROM (
  SELECT item_id, month, SUM(qty) AS qty, SUM(amount) AS amount
  FROM {qualifying_lines(doc_filter, item_filter)} x
  GROUP BY item_id, month) m
GROUP BY item_id"""


STOCK_AS_OF_SQL = f"""
SELECT item_id, CAST(SUM({SIGNED}) AS DECIMAL(28,4)) AS stock
FROM (SELECT DISTINCT movement_id, item_id, direction, qty FROM movements
      WHERE {POSTED_F0} AND moved_at <= {AS_OF})
GROUP BY item_id"""

POSTED_MOVEMENTS_SQL = f"""
SELECT DISTINCT movement_id, item_id, warehouse_id, NULLIF(direction, '') AS direction, qty, status,
       movement_type, moved_at
FROM movements WHERE {POSTED_F0} AND moved_at <= {AS_OF}"""

SIGNED_MOVEMENTS_SQL = f"""
SELECT DISTINCT movement_id, item_id, warehouse_id, CAST({SIGNED} AS DECIMAL(18,4)) AS signed_qty
FROM movements"""

LAST_RECEIPT_SQL = """
SELECT item_id, MAX(moved_at) AS last_receipt_at
FROM movements WHERE warehouse_id = 'F0' AND movement_type IN ('11', '17')
GROUP BY item_id"""

ITEM_LAST_RECEIPT_SQL = f"""
SELECT MAX(moved_at) AS last_receipt_at
FROM movements WHERE warehouse_id = 'F0' AND movement_type IN ('11', '17') AND item_id = {ITEM}
GROUP BY item_id"""

RECENTLY_RECEIVED_ITEMS_SQL = f"""
SELECT DISTINCT item_id FROM movements
WHERE movement_type = '11' AND moved_at >= {CUTOFF} AND status IS DISTINCT FROM '9'"""

DESCRIBED_MOVEMENTS_SQL = """
SELECT DISTINCT m.movement_id, m.item_id, NULLIF(m.warehouse_id, '') AS warehouse_id,
       NULLIF(m.direction, '') AS direction, m.qty, NULLIF(m.status, '') AS status, m.movement_type,
       t.movement_type_name, m.moved_at
FROM movements m JOIN movement_types t ON m.movement_type = t.movement_type"""

ITEM_MOVEMENT_TYPES_SQL = f"""
SELECT DISTINCT m.movement_type, t.movement_type_name
FROM movements m JOIN movement_types t ON m.movement_type = t.movement_type
WHERE m.item_id = {ITEM} AND m.moved_at >= {CUTOFF}"""

CURRENT_STOCK_SQL = """
SELECT item_id, CAST(SUM(stock) AS DECIMAL(28,4)) AS stock
FROM balances WHERE warehouse_id = 'F0' GROUP BY item_id"""

BALANCE_LOOKUP_SQL = f"""
SELECT item_id, warehouse_id, stock FROM balances WHERE item_id = {ITEM}"""

STOCK_RECONCILIATION_SQL = f"""
WITH l AS (
  SELECT item_id, SUM({SIGNED}) AS s
  FROM (SELECT DISTINCT movement_id, item_id, direction, qty FROM movements WHERE {POSTED_F0})
  GROUP BY item_id),
b AS (SELECT item_id, SUM(stock) AS s FROM balances WHERE warehouse_id = 'F0' GROUP BY item_id),
j AS (
  SELECT COALESCE(l.item_id, b.item_id) AS item_id,
         CAST(COALESCE(l.s, 0) AS DECIMAL(28,4)) AS ledger_stock,
         CAST(COALESCE(b.s, 0) AS DECIMAL(28,4)) AS balance_stock
  FROM l FULL OUTER JOIN b ON l.item_id = b.item_id)
SELECT item_id, ledger_stock, balance_stock, CAST(balance_stock - ledger_stock AS DECIMAL(29,4)) AS difference
FROM j WHERE ledger_stock <> balance_stock"""

MONTHLY_STOCK_POSITIONS_SQL = f"""
WITH mv AS (
  SELECT DISTINCT movement_id, item_id, direction, qty, moved_at FROM movements
  WHERE {POSTED_F0} AND moved_at < TIMESTAMP '2024-07-01 00:00:00'),
m AS (
  SELECT item_id, year(moved_at) * 12 + month(moved_at) - 1 AS mi, SUM({SIGNED}) AS delta, COUNT(*) AS n
  FROM mv GROUP BY ALL),
grid AS (
  SELECT item_id, UNNEST(generate_series(MIN(mi), 2024 * 12 + 5)) AS mi FROM m GROUP BY item_id)
SELECT g.item_id,
       strftime(make_date(CAST(g.mi // 12 AS INTEGER), CAST(g.mi % 12 + 1 AS INTEGER), 1), '%Y-%m') AS month,
       CAST(SUM(m.delta) OVER (PARTITION BY g.item_id ORDER BY g.mi) AS DECIMAL(28,4)) AS stock,
       CAST(COALESCE(m.n, 0) AS BIGINT) AS n_movements
FROM grid g LEFT JOIN m ON m.item_id = g.item_id AND m.mi = g.mi"""

CONSUMPTION_WINDOW_SQL = f"""
SELECT item_id, year, month, qty FROM consumption WHERE {DEMAND_WINDOW}"""

CONSUMPTION_SLICE_SQL = f"""
SELECT item_id, qty, 0 AS amount FROM consumption
WHERE item_id = {ITEM} AND year = {SLICE_YEAR} AND month BETWEEN {SLICE_MONTHS[0]} AND {SLICE_MONTHS[1]}"""

AVERAGE_CONSUMPTION_SQL = f"""
SELECT item_id, {fixed_average('SUM(qty)', 4)} AS avg_qty
FROM consumption WHERE {DEMAND_WINDOW} GROUP BY item_id"""

VALID_SALES_DOCS_SQL = f"""
SELECT doc_type, series, doc_no, issued_at, NULLIF(status, '') AS status, NULLIF(currency, '') AS currency, fx_rate
FROM {DISTINCT_DOCS} d WHERE {VALID_DOC}"""

SALES_WINDOW_SQL = f"""
SELECT doc_type, series, doc_no, issued_at, NULLIF(status, '') AS status, NULLIF(currency, '') AS currency, fx_rate
FROM {DISTINCT_DOCS} d WHERE {SALES_WINDOW}"""

SALES_DETAIL_SQL = f"""
SELECT l.doc_type, l.series, l.doc_no, l.line_no, d.issued_at, NULLIF(d.status, '') AS status,
       NULLIF(d.currency, '') AS currency, d.fx_rate, l.item_id, l.qty, l.net_amount
FROM {DISTINCT_LINES} l
JOIN {DISTINCT_DOCS} d ON l.doc_type = d.doc_type AND l.series = d.series AND l.doc_no = d.doc_no"""

CONVERTED_SALES_LINES_SQL = f"""
SELECT l.doc_type, l.series, l.doc_no, l.line_no, l.item_id, l.qty,
       CAST({convert_to_dollars()} AS DECIMAL(28,2)) AS amount
FROM {DISTINCT_LINES} l
JOIN {DISTINCT_DOCS} d ON l.doc_type = d.doc_type AND l.series = d.series AND l.doc_no = d.doc_no"""

MONTHLY_SALES_SQL = f"""
SELECT item_id, month, CAST(SUM(qty) AS DECIMAL(28,4)) AS qty, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount
FROM {qualifying_lines(VALID_DOC + ' AND ' + SALES_WINDOW)} x
GROUP BY item_id, month"""

MONTHLY_SALES_SORTED_SQL = MONTHLY_SALES_SQL + "\nORDER BY item_id NULLS LAST, month NULLS LAST"

AVERAGE_SALES_SQL = average_sales_sql(VALID_DOC + " AND " + SALES_WINDOW)

ITEM_SALES_AVERAGE_SQL = average_sales_sql(
    VALID_DOC + " AND " + SALES_WINDOW, "l.item_id IN ('JT 0000001 MX', 'KIT 0000002')"
)

ITEM_SALES_AVERAGE_ALL_DOCS_SQL = average_sales_sql(
    "status IS DISTINCT FROM '9' AND " + SALES_WINDOW, f"l.item_id = {ITEM}"
)

TIER_BANDS_SQL = """
SELECT tier_id, tier_name, min_months, discount, bonus, min_months AS band_from,
       CAST(LEAD(min_months - 1, 1, 9999999) OVER (ORDER BY min_months, tier_id) AS INTEGER) AS band_to
FROM tiers"""

TIER_LIST_SQL = """
SELECT tier_name, tier_id FROM tiers ORDER BY tier_id NULLS LAST"""

CAMPAIGN_GROUPS_SQL = """
SELECT group_id, group_name FROM product_groups WHERE group_id IN (1, 2, 3, 4, 5, 6, 11)"""

ITEM_HIERARCHY_SQL = """
SELECT p.item_id, p.item_name, p.line_id, l.line_name, l.group_id, g.group_name
FROM products p
LEFT JOIN product_lines l ON p.line_id = l.line_id
LEFT JOIN product_groups g ON l.group_id = g.group_id"""


def _key_check(table: str, keys: tuple[str, ...]) -> str:
    text = " || '|' || ".join(f"COALESCE(CAST({k} AS VARCHAR), '')" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, {text} AS key_text, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CASE WHEN {any_null} THEN 'null' ELSE 'duplicate' END AS problem
FROM {table} GROUP BY {cols} HAVING COUNT(*) > 1 OR {any_null}"""


KEY_VIOLATIONS_SQL = "\nUNION ALL".join(
    _key_check(t, k)
    for t, k in (
        ("tiers", ("tier_id",)),
        ("prices", ("item_id",)),
        ("products", ("item_id",)),
        ("product_lines", ("line_id",)),
        ("product_groups", ("group_id",)),
        ("movement_types", ("movement_type",)),
        ("movements", ("movement_id",)),
        ("sales_docs", ("doc_type", "series", "doc_no")),
        ("sales_doc_lines", ("doc_type", "series", "doc_no", "line_no")),
    )
)

TIER_NULL_VIOLATIONS_SQL = """
SELECT tier_id, 'min_months' AS column_name FROM tiers WHERE min_months IS NULL
UNION ALL SELECT tier_id, 'tier_name' FROM tiers WHERE tier_name IS NULL
UNION ALL SELECT tier_id, 'bonus' FROM tiers WHERE bonus IS NULL"""

RESTATED_STOCK_SQL = f"""
WITH m AS (
  SELECT DISTINCT movement_id, item_id, direction, qty, moved_at, recorded_at FROM movements WHERE {POSTED_F0}),
reviews AS (
  SELECT unnest(generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS review)
SELECT CAST(review AS DATE) AS review_date, item_id,
       CAST(COALESCE(SUM({SIGNED}) FILTER (WHERE recorded_at <= review), 0) AS DECIMAL(28,4)) AS stock_then,
       CAST(COALESCE(SUM({SIGNED}), 0) AS DECIMAL(28,4)) AS stock_now,
       COUNT(*) FILTER (WHERE recorded_at > review) AS n_late
FROM reviews JOIN m ON moved_at <= review GROUP BY review, item_id"""

STOCKOUT_PERIODS_SQL = f"""
WITH m AS (
  SELECT DISTINCT movement_id, item_id, direction, qty, moved_at FROM movements
  WHERE {POSTED_F0} AND moved_at <= {AS_OF}),
instants AS (SELECT item_id, moved_at, COALESCE(SUM({SIGNED}), 0) AS change FROM m GROUP BY ALL),
levels AS (
  SELECT item_id, moved_at, SUM(change) OVER (PARTITION BY item_id ORDER BY moved_at) AS stock FROM instants),
marked AS (
  SELECT *, COALESCE(stock <= 0 AND LAG(stock) OVER w <= 0, FALSE) AS still_out FROM levels
  WINDOW w AS (PARTITION BY item_id ORDER BY moved_at)),
starts AS (SELECT item_id, moved_at AS started_at FROM marked WHERE stock <= 0 AND NOT still_out),
periods AS (
  SELECT *, (SELECT MIN(moved_at) FROM levels l WHERE l.item_id = s.item_id AND moved_at > started_at AND stock > 0)
            AS ended_at FROM starts s)
SELECT item_id, started_at, ended_at,
       CAST(date_sub('day', started_at, COALESCE(ended_at, {AS_OF})) AS INTEGER) AS days,
       CAST((SELECT MIN(stock) FROM levels l WHERE l.item_id = p.item_id AND moved_at >= started_at
             AND (ended_at IS NULL OR moved_at < ended_at)) AS DECIMAL(28,4)) AS lowest_stock
FROM periods p"""

DOCUMENT_RATES_SQL = f"""
WITH lenders AS (SELECT * FROM {DISTINCT_DOCS} WHERE fx_rate > 0),
asked AS (
  SELECT * FROM {DISTINCT_DOCS} WHERE {VALID_DOC} AND fx_rate IS NULL AND currency IS DISTINCT FROM 'D'),
rated AS (
  SELECT a.*, (SELECT {{'rate': fx_rate, 'at': issued_at}} FROM lenders l WHERE l.issued_at <= a.issued_at
               ORDER BY issued_at DESC, doc_type DESC, series DESC, doc_no DESC LIMIT 1) AS lent
  FROM asked a),
d AS (SELECT * REPLACE (lent.rate AS fx_rate), lent.at AS rated_at FROM rated)
SELECT l.doc_type, l.series, l.doc_no, line_no, item_id, fx_rate AS rate, rated_at,
       CAST({convert_to_dollars()} AS DECIMAL(28,2)) AS amount
FROM {DISTINCT_LINES} l JOIN d USING (doc_type, series, doc_no)"""

ITEM_ALIASES_SQL = f"""
WITH unknown AS (
  SELECT item_id, COUNT(*) AS n_lines, CAST(SUM(qty) AS DECIMAL(28,4)) AS qty FROM {DISTINCT_LINES}
  WHERE item_id <> '' AND item_id NOT IN (SELECT item_id FROM products) GROUP BY item_id),
near AS (
  SELECT u.item_id, p.item_id AS likely, levenshtein(u.item_id, p.item_id) AS distance
  FROM unknown u, products p WHERE levenshtein(u.item_id, p.item_id) <= 2),
best AS (
  SELECT item_id, MIN(likely) AS likely, distance, COUNT(*) AS n FROM near n
  WHERE distance = (SELECT MIN(distance) FROM near o WHERE o.item_id = n.item_id) GROUP BY item_id, distance)
SELECT item_id, likely AS likely_item_id, CAST(distance AS INTEGER) AS distance, COALESCE(n, 0) AS n_nearest,
       n_lines, qty
FROM unknown LEFT JOIN best USING (item_id)"""

MONTHLY_DEMAND = """
monthly AS (
  SELECT item_id, year * 12 + month - 2021 * 12 AS m, SUM(qty) AS qty FROM consumption
  WHERE month BETWEEN 1 AND 12 AND qty IS NOT NULL AND year >= 2021 GROUP BY ALL)"""

DEMAND_SHIFTS_SQL = f"""
WITH {MONTHLY_DEMAND},
filled AS (
  SELECT i.item_id, g.m, COALESCE(qty, 0) AS qty
  FROM (SELECT DISTINCT item_id FROM monthly) i CROSS JOIN generate_series(1, 41) g(m)
  LEFT JOIN monthly USING (item_id, m)),
sums AS (
  SELECT item_id, m, SUM(qty) OVER (PARTITION BY item_id ORDER BY m) AS upto,
         SUM(qty) OVER (PARTITION BY item_id) AS total FROM filled),
cuts AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY abs(41 * upto - m * total) DESC, m) AS place
  FROM sums WHERE m <= 40)
SELECT item_id, CAST(DATE '2021-01-01' + to_months(CAST(m AS INTEGER)) AS DATE) AS shift_month,
       CAST(upto AS DOUBLE) / m AS avg_before, CAST(total - upto AS DOUBLE) / (41 - m) AS avg_after,
       CAST(total - upto AS DOUBLE) / (41 - m) - CAST(upto AS DOUBLE) / m AS shift
FROM cuts WHERE place = 1 AND 41 * upto <> m * total"""

INTERMITTENT_DEMAND_SQL = f"""
WITH RECURSIVE {MONTHLY_DEMAND},
hits AS (
  SELECT item_id, m, CAST(qty AS DOUBLE) AS qty, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY m) AS k
  FROM monthly WHERE qty > 0),
states AS (
  SELECT item_id, k, m, qty AS size, CAST(m AS DOUBLE) AS gap FROM hits WHERE k = 1
  UNION ALL
  SELECT h.item_id, h.k, h.m, size + 0.1 * (h.qty - size), gap + 0.1 * (h.m - s.m - gap)
  FROM states s JOIN hits h ON h.item_id = s.item_id AND h.k = s.k + 1),
reviews AS (
  SELECT g.r, s.* FROM generate_series(5, 42) g(r) JOIN states s ON s.m < g.r
  QUALIFY ROW_NUMBER() OVER (PARTITION BY g.r, s.item_id ORDER BY s.m DESC) = 1)
SELECT CAST(DATE '2020-12-01' + to_months(CAST(r AS INTEGER)) AS DATE) AS review_date, item_id, size, gap AS interval,
       12 * size / gap AS forecast_12m,
       CAST(12 * (SELECT {fixed_average('SUM(o.qty)', 4)} FROM monthly o
                  WHERE o.item_id = s.item_id AND o.m BETWEEN r - 4 AND r - 1) AS DECIMAL(28,2)) AS fixed_12m,
       CASE WHEN r <= 30 THEN (SELECT CAST(COALESCE(SUM(o.qty), 0) AS DECIMAL(28,4)) FROM monthly o
                               WHERE o.item_id = s.item_id AND o.m BETWEEN r AND r + 11) END AS actual_12m
FROM reviews s"""

REFERENCE_SQL = {
    "restated_stock": RESTATED_STOCK_SQL,
    "stockout_periods": STOCKOUT_PERIODS_SQL,
    "document_rates": DOCUMENT_RATES_SQL,
    "item_aliases": ITEM_ALIASES_SQL,
    "demand_shifts": DEMAND_SHIFTS_SQL,
    "intermittent_demand": INTERMITTENT_DEMAND_SQL,
    "stock_as_of": STOCK_AS_OF_SQL,
    "posted_movements": POSTED_MOVEMENTS_SQL,
    "signed_movements": SIGNED_MOVEMENTS_SQL,
    "last_receipt": LAST_RECEIPT_SQL,
    "item_last_receipt": ITEM_LAST_RECEIPT_SQL,
    "recently_received_items": RECENTLY_RECEIVED_ITEMS_SQL,
    "described_movements": DESCRIBED_MOVEMENTS_SQL,
    "item_movement_types": ITEM_MOVEMENT_TYPES_SQL,
    "current_stock": CURRENT_STOCK_SQL,
    "balance_lookup": BALANCE_LOOKUP_SQL,
    "stock_reconciliation": STOCK_RECONCILIATION_SQL,
    "monthly_stock_positions": MONTHLY_STOCK_POSITIONS_SQL,
    "consumption_window": CONSUMPTION_WINDOW_SQL,
    "consumption_slice": CONSUMPTION_SLICE_SQL,
    "average_consumption": AVERAGE_CONSUMPTION_SQL,
    "valid_sales_docs": VALID_SALES_DOCS_SQL,
    "sales_window": SALES_WINDOW_SQL,
    "sales_detail": SALES_DETAIL_SQL,
    "converted_sales_lines": CONVERTED_SALES_LINES_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "monthly_sales_sorted": MONTHLY_SALES_SORTED_SQL,
    "average_sales": AVERAGE_SALES_SQL,
    "item_sales_average": ITEM_SALES_AVERAGE_SQL,
    "item_sales_average_all_docs": ITEM_SALES_AVERAGE_ALL_DOCS_SQL,
    "tier_bands": TIER_BANDS_SQL,
    "tier_list": TIER_LIST_SQL,
    "campaign_groups": CAMPAIGN_GROUPS_SQL,
    "item_hierarchy": ITEM_HIERARCHY_SQL,
    "key_violations": KEY_VIOLATIONS_SQL,
    "tier_null_violations": TIER_NULL_VIOLATIONS_SQL,
}

LOAD_MOVEMENTS_SQL = """
SELECT DISTINCT movement_id, item_id, NULLIF(warehouse_id, '') AS warehouse_id, NULLIF(direction, '') AS direction,
       qty, NULLIF(status, '') AS status, NULLIF(movement_type, '') AS movement_type, moved_at, recorded_at, doc_ref
FROM movements"""

LOAD_CONSUMPTION_SQL = """
SELECT item_id, year, month, qty FROM consumption"""

LOAD_SALES_DOCS_SQL = """
SELECT DISTINCT doc_type, series, doc_no, issued_at, NULLIF(status, '') AS status, NULLIF(currency, '') AS currency,
       fx_rate
FROM sales_docs"""

LOAD_SALES_DOC_LINES_SQL = """
SELECT DISTINCT doc_type, series, doc_no, line_no, item_id, qty, net_amount FROM sales_doc_lines"""

TIER_TABLE_CREATE_SQL = """
SELECT tier_id, min_months, tier_name, discount, bonus FROM tiers"""

LEDGER_STOCK_STREAM_SQL = f"""
SELECT item_id, NULLIF(warehouse_id, '') AS warehouse_id, CAST(SUM({SIGNED}) AS DECIMAL(28,4)) AS stock,
       CAST(COUNT(*) AS BIGINT) AS n_movements, MAX(moved_at) AS last_moved_at
FROM (SELECT DISTINCT movement_id, item_id, warehouse_id, direction, qty, moved_at FROM movements
      WHERE status <> '9' AND status <> '')
GROUP BY item_id, NULLIF(warehouse_id, '')"""

VALUED_LEDGER_LOOKUP_SQL = f"""
SELECT m.movement_id, m.item_id, NULLIF(m.warehouse_id, '') AS warehouse_id, NULLIF(m.direction, '') AS direction,
       m.qty, NULLIF(m.status, '') AS status, NULLIF(m.movement_type, '') AS movement_type, m.moved_at,
       CAST({SIGNED_M} AS DECIMAL(18,4)) AS signed_qty,
       p.net_price,
       CAST(CAST({SIGNED_M} AS DECIMAL(18,4)) * p.net_price
            AS DECIMAL(33,8)) AS value
FROM (SELECT DISTINCT movement_id, item_id, warehouse_id, direction, qty, status, movement_type, moved_at
      FROM movements WHERE item_id = {ITEM}) m
LEFT JOIN prices p ON p.item_id = m.item_id"""

REFERENCE_SQL.update(
    {
        "valued_ledger_lookup": VALUED_LEDGER_LOOKUP_SQL,
        "load_movements": LOAD_MOVEMENTS_SQL,
        "load_consumption": LOAD_CONSUMPTION_SQL,
        "load_sales_docs": LOAD_SALES_DOCS_SQL,
        "load_sales_doc_lines": LOAD_SALES_DOC_LINES_SQL,
        "tier_table_create": TIER_TABLE_CREATE_SQL,
        "ledger_stock_stream": LEDGER_STOCK_STREAM_SQL,
    }
)
