"""Reference DuckDB SQL for the order queries, run over the raw feeds. Each constant is named after its query."""

_COMPLETED_FLAG = "CASE WHEN status_sent THEN is_completed ELSE 0 END"
_EMPLOYEE_HAS_REQUIRED_FIELDS = (
    "surname IS NOT NULL AND given_name IS NOT NULL AND position_id IS NOT NULL"
)
_ORDER_HAS_REQUIRED_FIELDS = (
    "client_id IS NOT NULL AND employee_id IS NOT NULL AND amount IS NOT NULL"
)
_ROUNDED_MEAN = """(
    (sign(sum(amount)) * (((abs(sum(amount)) * 200)::HUGEINT + count(*)) // (2 * count(*))))::DECIMAL(30, 0) * 0.01)"""

WITH_LOADED = f"""
WITH RECURSIVE
positions AS (
    FROM job_positions WHERE title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY position_id ORDER BY load_seq) = 1),
staff AS (
    FROM employees WHERE {_EMPLOYEE_HAS_REQUIRED_FIELDS}
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY load_seq) = 1),
clients AS (
    FROM client_orgs WHERE organization IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY load_seq) = 1),
order_feed AS (SELECT * REPLACE ({_COMPLETED_FLAG} AS is_completed) FROM client_orders),
loaded AS (
    SELECT *, coalesce(is_completed = 1, false) AS done FROM order_feed WHERE {_ORDER_HAS_REQUIRED_FIELDS}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_seq) = 1)
"""

_WITH_LOAD_COUNTS = f"""{WITH_LOADED},
counts(table_name, offered, kept, orphans) AS (
    SELECT 'job_positions', (SELECT count(*) FROM job_positions), count(*), 0 FROM positions
    UNION ALL SELECT 'client_orgs', (SELECT count(*) FROM client_orgs), count(*), 0 FROM clients
    UNION ALL SELECT 'employees', (SELECT count(*) FROM employees), count(*),
        count(*) FILTER (position_id NOT IN (SELECT position_id FROM positions)) FROM staff
    UNION ALL SELECT 'client_orders', (SELECT count(*) FROM client_orders), count(*),
        count(*) FILTER (client_id NOT IN (SELECT client_id FROM clients)
                         OR employee_id NOT IN (SELECT employee_id FROM staff)) FROM loaded),
verdict AS (SELECT sum(orphans) = 0 AS sound FROM counts)
"""

ORDERS_FULL_RUN = f"""{_WITH_LOAD_COUNTS}
SELECT order_id, amount::DOUBLE AS amount, completion_date, is_completed,
       nullif(organization, '') AS organization, nullif(clients.phone, '') AS client_phone,
       nullif(surname, '') AS surname, nullif(title, '') AS position
FROM loaded JOIN clients USING (client_id) JOIN staff USING (employee_id) JOIN positions USING (position_id)
WHERE (FROM verdict)
"""

ORDERS_IDEMPOTENT_LOAD = f"""{_WITH_LOAD_COUNTS}
SELECT run_no, table_name, offered, orphans::BIGINT AS orphans, sound AS committed,
       if(sound AND run_no = 1, kept, 0) AS inserted, if(sound, kept, 0) AS stored
FROM (SELECT *, unnest([1, 2]) AS run_no, (FROM verdict) AS sound FROM counts)
"""

ORDERS_INCREMENTAL_MERGE = f"""
SELECT order_id, client_id, employee_id, amount::DOUBLE AS amount, completion_date, {_COMPLETED_FLAG} AS is_completed,
       if(received_on < DATE '2025-07-01', 1, 2) AS delivery
FROM client_orders WHERE {_ORDER_HAS_REQUIRED_FIELDS}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery, load_seq) = 1
"""

ORDERS_LOAD_QUARANTINE = f"""
WITH
p AS (SELECT load_seq, position_id AS row_key, if(title IS NULL, 'missing_value', NULL) AS fault FROM job_positions),
c AS (SELECT load_seq, client_id AS row_key, if(organization IS NULL, 'missing_value', NULL) AS fault FROM client_orgs),
e AS (
    SELECT load_seq, employee_id AS row_key,
           CASE WHEN NOT ({_EMPLOYEE_HAS_REQUIRED_FIELDS}) THEN 'missing_value'
                WHEN position_id NOT IN (SELECT p.row_key FROM p WHERE p.fault IS NULL) THEN 'orphan' END AS fault
    FROM employees),
o AS (
    SELECT load_seq, order_id AS row_key,
           CASE WHEN NOT ({_ORDER_HAS_REQUIRED_FIELDS}) THEN 'missing_value'
                WHEN client_id NOT IN (SELECT c.row_key FROM c WHERE c.fault IS NULL)
                  OR employee_id NOT IN (SELECT e.row_key FROM e WHERE e.fault IS NULL) THEN 'orphan' END AS fault
    FROM client_orders),
marked AS (
    SELECT 'job_positions' AS table_name, * FROM p UNION ALL SELECT 'client_orgs', * FROM c
    UNION ALL SELECT 'employees', * FROM e UNION ALL SELECT 'client_orders', * FROM o)
SELECT table_name, load_seq, row_key, coalesce(fault, 'repeated_key') AS reason
FROM marked
QUALIFY fault IS NOT NULL OR row_number() OVER (PARTITION BY table_name, row_key, fault ORDER BY load_seq) > 1
"""

ORDER_RESEND_CONFLICTS = f"""{WITH_LOADED}
FROM (
    SELECT r.load_seq,
           unnest([if(r.client_id IS DISTINCT FROM l.client_id, 'client_id', NULL),
                   if(r.employee_id IS DISTINCT FROM l.employee_id, 'employee_id', NULL),
                   if(r.amount IS DISTINCT FROM l.amount, 'amount', NULL),
                   if(r.completion_date IS DISTINCT FROM l.completion_date, 'completion_date', NULL),
                   if(r.is_completed IS DISTINCT FROM l.is_completed, 'is_completed', NULL)]) AS column_name,
           order_id, l.load_seq AS loaded_seq
    FROM order_feed r JOIN loaded l USING (order_id) WHERE r.load_seq > l.load_seq)
WHERE column_name IS NOT NULL
"""

ORDER_HEADLINE_FIGURES = f"""{WITH_LOADED}
SELECT (SELECT count(*) FROM staff) AS employee_count, max(amount)::DOUBLE AS max_amount,
       sum(amount)::DOUBLE AS total, sum(amount)::DOUBLE / count(*) AS avg_amount, min(amount)::DOUBLE AS min_amount,
       {_ROUNDED_MEAN}::VARCHAR AS avg_text
FROM loaded
"""

HEADCOUNT_BY_POSITION = (
    f"{WITH_LOADED} SELECT position_id, count(*) AS n FROM staff GROUP BY ALL"
)

TOTAL_BY_CLIENT = f"{WITH_LOADED} SELECT client_id, sum(amount)::DOUBLE AS total FROM loaded GROUP BY ALL"

ORDERS_BY_STATUS = (
    f"{WITH_LOADED} SELECT is_completed, count(*) AS n FROM loaded GROUP BY ALL"
)

EMPLOYEE_DIRECTORY = f"""{WITH_LOADED}
SELECT employee_id, surname, given_name, title AS position FROM staff JOIN positions USING (position_id)
"""

LARGE_ORDERS = f"""{WITH_LOADED}
SELECT order_id, organization, amount::DOUBLE AS amount FROM loaded JOIN clients USING (client_id)
WHERE loaded.amount > 10000
"""

STAFF_WITH_ORDERS = f"""{WITH_LOADED}
SELECT DISTINCT surname, title AS position FROM staff JOIN positions USING (position_id)
WHERE title = 'Разработчик' AND employee_id IN (SELECT employee_id FROM loaded)
"""

EMPLOYEE_WORKLOAD = f"""{WITH_LOADED}
SELECT employee_id, surname, title AS position, count(order_id) AS n_orders, count(DISTINCT client_id) AS n_clients,
       count(*) FILTER (NOT done) AS n_open, coalesce(sum(amount), 0)::DOUBLE AS total,
       min(completion_date) FILTER (NOT done) AS first_due
FROM staff LEFT JOIN positions USING (position_id) LEFT JOIN loaded USING (employee_id)
GROUP BY ALL
"""

ORDER_VALUE_BY_POSITION = f"""{WITH_LOADED}
SELECT grouping(title) = 1 AS is_total, title AS position, count(*) AS n_orders,
       coalesce(sum(amount), 0)::DOUBLE AS total, sum(amount)::DOUBLE / count(*) AS avg_amount
FROM loaded JOIN staff USING (employee_id) JOIN positions USING (position_id)
GROUP BY ROLLUP (title)
"""

CLIENT_STATEMENTS = f"""{WITH_LOADED}
SELECT client_id, organization, count(order_id) AS n_orders, coalesce(sum(amount), 0)::DOUBLE AS total,
       coalesce(sum(amount) FILTER (done), 0)::DOUBLE AS completed_total,
       coalesce(sum(amount) FILTER (NOT done), 0)::DOUBLE AS open_total,
       rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC) AS place
FROM clients LEFT JOIN loaded USING (client_id)
GROUP BY client_id, organization
"""

CLIENT_DUPLICATE_GROUPS = f"""{WITH_LOADED},
links AS (
    SELECT a.client_id AS source, b.client_id AS target FROM clients a JOIN clients b USING (organization)
    WHERE organization <> ''
    UNION ALL
    SELECT a.client_id, b.client_id FROM clients a JOIN clients b USING (phone) WHERE regexp_matches(phone, '[1-9]')),
reach(client_id, other) AS (
    SELECT client_id, client_id FROM clients
    UNION SELECT client_id, target FROM reach JOIN links ON other = source),
totals AS (SELECT client_id AS other, sum(amount) AS total FROM loaded GROUP BY ALL)
SELECT client_id, min(other) AS group_id, count(*) AS group_size, coalesce(sum(total), 0)::DOUBLE AS group_total
FROM reach LEFT JOIN totals USING (other)
GROUP BY client_id
"""

_ORDER_COLUMNS = (
    "order_id, client_id, employee_id, amount::DOUBLE AS amount, completion_date"
)

EMPLOYEE_COUNT = f"{WITH_LOADED} SELECT count(*) AS n FROM staff"

MAX_ORDER = f"SELECT max_amount FROM ({ORDER_HEADLINE_FIGURES})"

ORDER_TOTAL = f"SELECT total FROM ({ORDER_HEADLINE_FIGURES})"

AVERAGE_ORDER = f"SELECT avg_amount FROM ({ORDER_HEADLINE_FIGURES})"

MIN_ORDER = f"SELECT min_amount FROM ({ORDER_HEADLINE_FIGURES})"

STAFF_PHONE_BOOK = f"{WITH_LOADED} SELECT employee_id, surname, given_name, phone AS work_phone FROM staff"

FREE_AND_CREDIT_ORDERS = (
    f"{WITH_LOADED} SELECT {_ORDER_COLUMNS} FROM loaded WHERE amount <= 0"
)

COMPLETED_ORDERS = f"{WITH_LOADED} SELECT {_ORDER_COLUMNS} FROM loaded WHERE done"

OVERDUE_ORDERS = f"{WITH_LOADED} SELECT {_ORDER_COLUMNS} FROM loaded WHERE NOT done AND completion_date < '2026-01-01'"

ABOVE_AVERAGE_ORDERS = f"""{WITH_LOADED}
SELECT {_ORDER_COLUMNS} FROM loaded QUALIFY loaded.amount::DECIMAL(30, 2) * count(*) OVER () > sum(loaded.amount) OVER ()
"""

LARGEST_ORDERS = f"""{WITH_LOADED}
SELECT row_number() OVER (ORDER BY loaded.amount DESC, order_id)::INT AS place, {_ORDER_COLUMNS}
FROM loaded QUALIFY place <= 10
"""

FIRST_ORDER_BY_CLIENT = f"""{WITH_LOADED}
SELECT {_ORDER_COLUMNS} FROM loaded QUALIFY load_seq = min(load_seq) OVER (PARTITION BY client_id)
"""

ORDERS_BY_SIZE = f"""{WITH_LOADED}
SELECT CASE WHEN amount < 0 THEN 'credit' WHEN amount < 10000 THEN 'small'
            WHEN amount < 100000 THEN 'medium' ELSE 'large' END AS size, count(*) AS n
FROM loaded GROUP BY ALL
"""

ORDER_INTAKE_BY_MONTH = f"""{WITH_LOADED}
SELECT date_trunc('month', received_on)::DATE AS month_start, sum(amount)::DOUBLE AS total FROM loaded GROUP BY ALL
"""

LARGEST_ORDER_BY_EMPLOYEE = f"""{WITH_LOADED}
SELECT employee_id, max(amount)::DOUBLE AS max_amount FROM loaded GROUP BY ALL
"""

MEAN_ORDER_BY_CLIENT = f"{WITH_LOADED} SELECT client_id, {_ROUNDED_MEAN}::DOUBLE AS avg_amount FROM loaded GROUP BY ALL"

ORDERS_WITH_CLIENTS = f"""{WITH_LOADED}
SELECT order_id, amount::DOUBLE AS amount, organization, phone FROM loaded JOIN clients USING (client_id)
"""

ORDER_DETAILS = f"""{WITH_LOADED}
SELECT order_id, amount::DOUBLE AS amount, completion_date, is_completed, organization,
       clients.phone AS client_phone, surname, title AS position
FROM loaded JOIN clients USING (client_id) JOIN staff USING (employee_id) JOIN positions USING (position_id)
"""

NAMED_CLIENT_TOTALS = f"""{WITH_LOADED}
SELECT client_id, organization, sum(amount)::DOUBLE AS total FROM loaded JOIN clients USING (client_id) GROUP BY ALL
"""

ACTIVE_CLIENT_NAMES = f"{WITH_LOADED} SELECT DISTINCT organization FROM clients JOIN loaded USING (client_id)"

CLIENT_SEARCH = f"""{WITH_LOADED}
SELECT client_id, organization, phone FROM clients WHERE regexp_matches(organization, '[Ww][Oo][Rr][Kk][Ss]')
"""

ORPHAN_ORDERS = f"""{WITH_LOADED}
SELECT order_id, 'client_id' AS column_name, client_id AS missing_id FROM loaded ANTI JOIN clients USING (client_id)
UNION ALL SELECT order_id, 'employee_id', employee_id FROM loaded ANTI JOIN staff USING (employee_id)
"""

LOAD_STAFF = f"""{WITH_LOADED}
SELECT * EXCLUDE (load_seq) FROM staff WHERE NOT EXISTS (FROM staff ANTI JOIN positions USING (position_id))
"""

CLIENTS_AFTER_RESTART = f"{WITH_LOADED} SELECT * EXCLUDE (load_seq) FROM clients"

EXPORT_LOADED_TABLES = (
    f"{_WITH_LOAD_COUNTS} SELECT table_name AS export, kept AS n FROM counts"
)

EXPORT_STANDARD_REPORTS = f"""
SELECT 'order_headline_figures' AS export, count(*) AS n FROM ({ORDER_HEADLINE_FIGURES})
UNION ALL SELECT 'headcount_by_position', count(*) FROM ({HEADCOUNT_BY_POSITION})
UNION ALL SELECT 'total_by_client', count(*) FROM ({TOTAL_BY_CLIENT})
UNION ALL SELECT 'orders_by_status', count(*) FROM ({ORDERS_BY_STATUS})
UNION ALL SELECT 'employee_directory', count(*) FROM ({EMPLOYEE_DIRECTORY})
UNION ALL SELECT 'large_orders', count(*) FROM ({LARGE_ORDERS})
UNION ALL SELECT 'staff_with_orders', count(*) FROM ({STAFF_WITH_ORDERS})
"""
