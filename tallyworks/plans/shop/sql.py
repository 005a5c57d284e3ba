"""Reference DuckDB SQL for the shop queries, run on the input tables. Each constant is named after its query."""

_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}$"
_QUANTITY = f"try_cast(try_cast(regexp_extract(quantity_text, '{_NUMBER_PATTERN}', 1) AS DECIMAL(38, 3)) AS DECIMAL(12, 3))"


def _build_request_ctes(quantity: str) -> str:
    return f"""
WITH RECURSIVE
by_name AS (FROM products QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY product_id) = 1),
parsed AS (
    SELECT DISTINCT request_id, requested_at, requested_at::DATE AS sale_date, nullif(product_name, '') AS product_name,
           {quantity} AS quantity
    FROM sale_requests),
screened AS (
    SELECT *, CASE WHEN quantity IS NULL THEN 'bad_quantity' WHEN product_name IS NULL THEN 'no_product'
                   WHEN product_id IS NULL THEN 'unknown_product' END AS fault
    FROM parsed LEFT JOIN by_name USING (product_name))
"""


def _build_decision_ctes(quantity: str = _QUANTITY, order: str = "request_id") -> str:
    return f"""{_build_request_ctes(quantity)},
queue AS MATERIALIZED (
    SELECT request_id, sale_date, product_id, quantity, price, stock,
           row_number() OVER (PARTITION BY product_id ORDER BY {order}) AS turn
    FROM screened WHERE fault IS NULL),
walk(product_id, turn, accepted, stock_after) AS (
    SELECT product_id, 0::BIGINT, false, stock::DECIMAL(18, 3) FROM by_name
    UNION ALL
    SELECT q.product_id, q.turn, quantity <= stock_after, stock_after - if(quantity <= stock_after, quantity, 0)
    FROM walk w JOIN queue q ON q.product_id = w.product_id AND q.turn = w.turn + 1),
decisions AS (
    SELECT *, quantity::DECIMAL(20, 3) * price AS worth,
           if(accepted, row_number() OVER (PARTITION BY accepted ORDER BY {order}), NULL) AS sale_no
    FROM queue JOIN walk USING (product_id, turn))
"""


WITH_REQUESTS = _build_request_ctes(_QUANTITY)
WITH_DECISIONS = _build_decision_ctes()

_LINE_VALUE = "quantity::DECIMAL(20, 3) * unit_price"

DATED_LINES = f"""(
    SELECT *, {_LINE_VALUE} AS worth FROM sale_items JOIN receipts USING (receipt_id) JOIN products USING (product_id)
    WHERE sale_date IS NOT NULL)
"""

VALIDATE_REQUESTS = f"""{WITH_REQUESTS}
SELECT request_id, coalesce(nullif(fault, 'unknown_product'), 'valid') AS status, quantity::DOUBLE AS quantity,
       strftime(requested_at, '%Y-%m-%d') AS request_day
FROM screened
"""

RESOLVE_PRODUCTS = f"""{WITH_REQUESTS}
SELECT request_id, product_id IS NOT NULL AS known, product_id, price::DOUBLE AS price, stock::DOUBLE AS stock
FROM screened WHERE product_name IS NOT NULL
"""

_LEDGER_SELECT = """
SELECT request_id, sale_date, if(accepted, 'accepted', 'insufficient_stock') AS status, product_id,
       quantity::DOUBLE AS quantity, price::DOUBLE AS unit_price, stock_after::DOUBLE AS stock_after,
       sale_no AS receipt_id
FROM decisions
UNION ALL BY NAME SELECT request_id, sale_date, fault AS status FROM screened WHERE fault IS NOT NULL
"""

POST_SALES = WITH_DECISIONS + _LEDGER_SELECT

POST_SALES_POSITIVE_ONLY = (
    _build_decision_ctes(quantity=f"if({_QUANTITY} > 0, {_QUANTITY}, NULL)")
    + _LEDGER_SELECT
)

_DELIVERY = "CASE WHEN sale_date >= '2026-03-01' THEN 3 WHEN sale_date >= '2026-02-01' THEN 1 ELSE 2 END"

POST_SALES_LATE_REQUESTS = f"""{_build_decision_ctes(order=f"{_DELIVERY}, request_id")}
SELECT request_id, delivery, coalesce(request_id < max(request_id) OVER earlier, false) AS is_late,
       coalesce(accepted, false) AS accepted, day AS sale_date, sale_no AS receipt_id, product_id,
       quantity::DOUBLE AS quantity, stock_after::DOUBLE AS stock_after
FROM (SELECT request_id, sale_date AS day, {_DELIVERY} AS delivery FROM parsed) LEFT JOIN decisions USING (request_id)
WINDOW earlier AS (ORDER BY delivery RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

POST_SALES_RESUME = f"""{WITH_DECISIONS}
SELECT request_id,
       sale_no + (SELECT coalesce(max(receipt_id), 0)
                  FROM (SELECT receipt_id FROM receipts UNION ALL SELECT receipt_id FROM sale_items)) AS receipt_id,
       sale_no + (SELECT coalesce(max(sale_id), 0) FROM sale_items) AS sale_id,
       sale_date, product_id, quantity::DOUBLE AS quantity, price::DOUBLE AS unit_price
FROM decisions WHERE accepted
"""

ISSUE_RECEIPTS = f"""{WITH_DECISIONS}
SELECT sale_no AS receipt_id, request_id, sale_date, worth::DOUBLE AS total, round(worth, 2)::VARCHAR AS total_text
FROM decisions WHERE accepted
"""

DECREMENT_STOCK = f"""{WITH_DECISIONS}
SELECT product_id, product_name, price::DOUBLE AS price, coalesce(units, 0)::DOUBLE AS sold,
       (stock - coalesce(units, 0))::DOUBLE AS stock
FROM products
LEFT JOIN (SELECT product_id, sum(quantity) AS units FROM decisions WHERE accepted GROUP BY ALL) USING (product_id)
"""

PUBLISH_SHOP_LISTS = f"""
WITH shop AS (
    SELECT row_number() OVER (ORDER BY product_id) AS new_product_id, nullif(product_name, '') AS product_name, price,
           stock
    FROM ({DECREMENT_STOCK}) WHERE NOT EXISTS (FROM products WHERE stock < 0))
SELECT 'stock' AS list_name, * FROM shop
UNION ALL BY NAME SELECT 'available' AS list_name, new_product_id, product_name FROM shop WHERE stock > 0
"""

REFUSED_SALES = f"""{WITH_DECISIONS}
SELECT request_id, product_id, quantity::DOUBLE AS quantity, trunc(stock_after)::BIGINT AS available
FROM decisions WHERE NOT accepted
"""

LOST_SALES_BY_PRODUCT = f"""{WITH_DECISIONS}
SELECT product_id, count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_refused,
       (sum(quantity) FILTER (NOT accepted))::DOUBLE AS lost_quantity,
       (sum(worth) FILTER (NOT accepted))::DOUBLE AS lost_revenue,
       min(request_id) FILTER (NOT accepted) AS first_refused_id
FROM decisions GROUP BY ALL HAVING n_refused > 0
"""

DAILY_CLOSING_STOCK = f"""{WITH_DECISIONS}
SELECT product_id, sale_date, sum(quantity)::DOUBLE AS sold,
       (stock - sum(sum(quantity)) OVER (PARTITION BY product_id ORDER BY sale_date))::DOUBLE AS closing_stock
FROM decisions WHERE accepted GROUP BY product_id, sale_date, stock
"""

SHOP_FULL_RUN = f"""{WITH_DECISIONS}
SELECT sale_date, product_name, sum(quantity)::DOUBLE AS quantity, sum(worth)::DOUBLE AS revenue,
       (sum(sum(worth)) OVER (PARTITION BY sale_date))::DOUBLE AS day_revenue
FROM (SELECT sale_date, product_name, quantity, worth FROM {DATED_LINES}
      UNION ALL
      SELECT sale_date, product_name, quantity, worth FROM decisions JOIN products USING (product_id) WHERE accepted)
GROUP BY sale_date, product_name
"""

SHOP_SEED_CATALOG = """
SELECT row_number() OVER (ORDER BY product_id) AS new_product_id, product_name, price::DOUBLE AS price,
       dense_rank() OVER (ORDER BY first_seen) AS category_id, category, stock::DOUBLE AS stock
FROM (SELECT *, min(product_id) OVER (PARTITION BY category) AS first_seen FROM products)
WHERE NOT EXISTS (FROM products WHERE stock < 0)
"""

STOCK_SNAPSHOT_EXPORT = """
SELECT product_id, nullif(product_name, '') AS product_name, price::DOUBLE AS price, stock::DOUBLE AS stock
FROM products
"""

AVAILABLE_PRODUCTS = "SELECT product_id, product_name FROM products WHERE stock > 0"

PRODUCT_LOOKUP = """
SELECT product_name, product_id, price::DOUBLE AS price, stock::DOUBLE AS stock,
       count(*) OVER (PARTITION BY product_name) AS n_products
FROM products QUALIFY product_id = min(product_id) OVER (PARTITION BY product_name)
"""

PRODUCT_SEARCH = """
SELECT product_id, product_name, price::DOUBLE AS price, stock::DOUBLE AS stock
FROM products WHERE regexp_matches(product_name, '[Uu][Ss][Bb]-кабель')
"""

DAILY_PRODUCT_SALES = f"""
SELECT product_name, sum(quantity)::DOUBLE AS quantity, sum(worth)::DOUBLE AS revenue
FROM {DATED_LINES} WHERE sale_date = DATE '2025-11-28' GROUP BY ALL
"""

DAILY_REVENUE = f"""
SELECT day_text, coalesce(sum(worth), 0)::DOUBLE AS revenue, round(coalesce(sum(worth), 0), 2)::VARCHAR AS revenue_text
FROM (VALUES ('2025-11-28'), ('2025-05-01'), ('2025-3-5'), ('junk')) AS asked(day_text)
LEFT JOIN {DATED_LINES} ON strftime(sale_date, '%Y-%m-%d') = day_text
GROUP BY ALL
"""

SALES_REPORT_ALL_DAYS = f"""
SELECT sale_date, grouping(product_name) = 1 AS is_total, product_name, sum(quantity)::DOUBLE AS quantity,
       sum(worth)::DOUBLE AS revenue
FROM {DATED_LINES} GROUP BY sale_date, ROLLUP (product_name)
"""

REVENUE_CALENDAR = f"""
WITH days AS (SELECT sale_date, sum(worth) AS worth FROM {DATED_LINES} GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM days)
SELECT sale_date, coalesce(worth, 0)::DOUBLE AS revenue,
       coalesce(sum(worth) OVER (ORDER BY sale_date ROWS 6 PRECEDING), 0)::DOUBLE AS week_revenue,
       (sum(worth) OVER (ORDER BY sale_date))::DOUBLE AS running_revenue
FROM calendar LEFT JOIN days USING (sale_date)
"""

TOP_PRODUCTS_PER_DAY = f"""
SELECT sale_date, row_number() OVER (PARTITION BY sale_date ORDER BY sum(worth) DESC, product_name)::INT AS place,
       product_name, sum(quantity)::DOUBLE AS quantity, sum(worth)::DOUBLE AS revenue
FROM {DATED_LINES} GROUP BY sale_date, product_name QUALIFY place <= 5
"""

CATEGORY_REVENUE_BY_MONTH = f"""
SELECT month_start, category, count(DISTINCT product_id) AS n_products, sum(worth)::DOUBLE AS revenue,
       sum(quantity::DECIMAL(20, 3) * price)::DOUBLE AS revenue_at_current_price,
       sum(worth)::DOUBLE / nullif(sum(sum(worth)) OVER (PARTITION BY month_start), 0) AS month_share
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month_start FROM {DATED_LINES})
GROUP BY month_start, category
"""

RECEIPT_TOTALS = f"""
SELECT receipt_id, sale_date, count(sale_id) AS n_lines, coalesce(sum({_LINE_VALUE}), 0)::DOUBLE AS total,
       round(coalesce(sum({_LINE_VALUE}), 0), 2)::VARCHAR AS total_text
FROM receipts LEFT JOIN sale_items USING (receipt_id) GROUP BY ALL
"""

PUBLISH_SALES_BY_DAY = f"""
SELECT sale_date, count(*) AS n_lines, count(DISTINCT receipt_id) AS n_receipts, sum({_LINE_VALUE})::DOUBLE AS revenue
FROM sale_items JOIN receipts USING (receipt_id) JOIN products USING (product_id) GROUP BY ALL
"""

STOCK_COVER_DAYS = """
WITH recent AS (
    SELECT product_id, sum(quantity) AS units FROM sale_items JOIN receipts USING (receipt_id)
    WHERE sale_date > (SELECT max(sale_date) FROM receipts) - 28 GROUP BY ALL)
SELECT product_id, p.stock::DOUBLE AS stock, (p.stock::DECIMAL(20, 3) * price)::DOUBLE AS stock_value,
       coalesce(units, 0)::DOUBLE AS recent_quantity, if(units > 0, (p.stock * 28)::DOUBLE / units, NULL) AS cover_days
FROM products p LEFT JOIN recent USING (product_id)
"""

FORECAST_PRODUCT_DEMAND = f"""
WITH lines AS (SELECT *, sale_date - min(sale_date) OVER () AS day_no FROM {DATED_LINES}),
sold AS (SELECT product_id, day_no, sum(quantity)::DOUBLE AS units FROM lines GROUP BY ALL),
series AS (
    SELECT product_id, stock, day_no, coalesce(units, 0) AS units
    FROM (SELECT *, unnest(generate_series(0, (SELECT max(day_no) FROM lines))) AS day_no
          FROM products WHERE product_id IN (SELECT product_id FROM sold))
    LEFT JOIN sold USING (product_id, day_no))
SELECT product_id, stock::DOUBLE AS stock, avg(units) AS daily_mean,
       greatest(0, 7 * if(count(*) = 1, avg(units),
                          regr_intercept(units, day_no) + regr_slope(units, day_no) * (max(day_no) + 4))) AS forecast
FROM series GROUP BY product_id, series.stock
"""

PRICE_PERIODS = """
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY min(sale_id)) AS period_no,
       price::DOUBLE AS unit_price, min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id,
       count(*) AS n_lines, sum(quantity)::DOUBLE AS quantity
FROM (SELECT product_id, sale_id, quantity, unit_price AS price,
             row_number() OVER (PARTITION BY product_id ORDER BY sale_id)
             - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY sale_id) AS island
      FROM sale_items)
GROUP BY product_id, price, island
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT receipt_id, product_id FROM sale_items WHERE quantity > 0))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT receipt_id) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING n_both >= 2
"""

STOCK_SNAPSHOT = "SELECT product_id, product_name, price::DOUBLE AS price, stock::DOUBLE AS stock FROM products"

WHOLE_UNITS_ON_HAND = (
    "SELECT product_id, trunc(stock)::BIGINT AS available FROM products"
)

STOCK_VALUE_BY_CATEGORY = """
SELECT category, round(sum(stock::DECIMAL(20, 3) * price), 2)::VARCHAR AS value_text FROM products GROUP BY ALL
"""

SHARED_PRODUCT_NAMES = (
    "SELECT product_name, count(*) AS n FROM products GROUP BY ALL HAVING n > 1"
)

OPENING_CATALOG = """
SELECT product_id, product_name, price::DOUBLE AS price, category, stock::DOUBLE AS stock, 0::DOUBLE AS sold,
       NULL::BIGINT AS last_request_id
FROM products
"""

SEEDED_CATEGORIES = f"SELECT DISTINCT category_id, category FROM ({SHOP_SEED_CATALOG})"

SALE_LINES = "SELECT * REPLACE (quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price) FROM sale_items"

SALE_LINES_CSV_DUMP = SALE_LINES

REVENUE_BY_PRODUCT = f"SELECT product_id, sum({_LINE_VALUE})::DOUBLE AS revenue FROM sale_items GROUP BY ALL"

PRICES_CHARGED = """
SELECT product_id, unit_price::DOUBLE AS unit_price FROM (SELECT DISTINCT product_id, unit_price FROM sale_items)
"""

LOWEST_PRICES = "SELECT product_id, min(unit_price)::DOUBLE AS lowest_price FROM sale_items GROUP BY ALL"

LINES_AT_CURRENT_PRICES = f"""
SELECT sale_id, ({_LINE_VALUE})::DOUBLE AS total, (quantity::DECIMAL(20, 3) * price - {_LINE_VALUE})::DOUBLE AS increase
FROM sale_items JOIN products USING (product_id)
"""

DAY_REPORT = f"""
SELECT grouping(product_name) = 1 AS is_total, product_name, coalesce(sum(quantity), 0)::DOUBLE AS quantity,
       coalesce(sum(worth), 0)::DOUBLE AS revenue
FROM {DATED_LINES} WHERE sale_date = DATE '2025-11-28' GROUP BY ROLLUP (product_name)
"""

TRADING_DAYS = """
SELECT strftime(sale_date, '%Y-%m-%d') AS day_text, count(*) AS n FROM receipts WHERE sale_date IS NOT NULL GROUP BY ALL
"""

RECEIPT_SERIALS = (
    "SELECT *, row_number() OVER (ORDER BY receipt_id) AS serial FROM receipts"
)

APPEND_RECEIPTS = "SELECT * FROM receipts"

REQUESTS_PER_DAY = "SELECT requested_at::DATE AS request_day, count(*) AS n FROM sale_requests GROUP BY ALL"

TYPED_QUANTITIES = f"""
SELECT quantity_text, count(*) AS n, {_QUANTITY}::DOUBLE AS quantity FROM sale_requests GROUP BY ALL
"""

DECISIONS_DRY_RUN = f"SELECT * EXCLUDE (receipt_id) FROM ({POST_SALES})"

POSTED_SALE_LINES = f"""
SELECT receipt_id AS sale_id, receipt_id, product_id, quantity, unit_price FROM ({POST_SALES}) WHERE status = 'accepted'
"""
