"""DuckDB reference SQL for each streaming job's final table over the full input, named after the matching query."""

from tallyworks.plans.orders.sql import WITH_LOADED
from tallyworks.plans.shop.sql import DATED_LINES, WITH_DECISIONS, WITH_REQUESTS

STREAM_SALES = f"""{WITH_DECISIONS}
SELECT request_id, sale_date, product_id, quantity::DOUBLE AS quantity, price::DOUBLE AS unit_price, accepted,
       stock_after::DOUBLE AS stock_after, sale_no AS receipt_id
FROM decisions
"""

STREAM_STOCK_LEVELS = f"""{WITH_DECISIONS},
last_sales AS (
    SELECT product_id, max(request_id) AS last_request_id, arg_max(stock_after, request_id) AS remaining
    FROM decisions WHERE accepted GROUP BY ALL)
SELECT product_id, product_name, coalesce(remaining, p.stock)::DOUBLE AS stock,
       coalesce(remaining, p.stock) > 0 AS available, last_request_id
FROM products p LEFT JOIN last_sales USING (product_id)
"""

STREAM_DAILY_REVENUE = f"""{WITH_DECISIONS}
SELECT sale_date, count(*) AS n_sales, sum(worth)::DOUBLE AS revenue FROM decisions WHERE accepted GROUP BY ALL
"""

STREAM_REQUEST_QUALITY = f"""{WITH_REQUESTS}
SELECT sale_date AS request_day, hour(requested_at)::INT AS request_hour, count(*) AS n_requests,
       count(*) FILTER (fault = 'bad_quantity') AS bad_quantity, count(*) FILTER (fault = 'no_product') AS no_product,
       count(*) FILTER (fault = 'unknown_product') AS unknown_product
FROM screened GROUP BY ALL
"""

STREAM_DAILY_PRODUCT_SALES = f"""
SELECT sale_date, product_name, sum(quantity)::DOUBLE AS quantity, sum(worth)::DOUBLE AS revenue
FROM {DATED_LINES} GROUP BY ALL
"""

STREAM_ORDER_INGEST = f"""{WITH_LOADED}
SELECT client_id, count(*) AS n_orders, sum(amount)::DOUBLE AS total, count(*) FILTER (done) AS n_completed
FROM loaded GROUP BY ALL
"""

STREAM_PROGRAM_SCORES = """
SELECT title AS program, count(*) AS n, max(score) AS max_score, min(score) AS min_score, avg(score) AS avg_score
FROM students JOIN study_programs USING (program_id) GROUP BY ALL
"""
