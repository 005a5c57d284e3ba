"""Reference DuckDB SQL for the data quality checks, run over the raw tables. Each constant is named after its query."""

TABLE_SIZES = """
SELECT 'job_positions' AS table_name, count(*) AS n FROM job_positions
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'client_orgs', count(*) FROM client_orgs
UNION ALL SELECT 'client_orders', count(*) FROM client_orders
UNION ALL SELECT 'students', count(*) FROM students
UNION ALL SELECT 'study_levels', count(*) FROM study_levels
UNION ALL SELECT 'study_programs', count(*) FROM study_programs
UNION ALL SELECT 'study_modes', count(*) FROM study_modes
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'receipts', count(*) FROM receipts
UNION ALL SELECT 'sale_items', count(*) FROM sale_items
UNION ALL SELECT 'sale_requests', count(*) FROM sale_requests
"""

CHECK_NOT_NULL = """
SELECT 'job_positions' AS table_name, load_seq, 'title' AS column_name, position_id AS row_key
FROM job_positions WHERE title IS NULL
UNION ALL SELECT 'employees', load_seq, 'surname', employee_id FROM employees WHERE surname IS NULL
UNION ALL SELECT 'employees', load_seq, 'given_name', employee_id FROM employees WHERE given_name IS NULL
UNION ALL SELECT 'employees', load_seq, 'position_id', employee_id FROM employees WHERE position_id IS NULL
UNION ALL SELECT 'client_orgs', load_seq, 'organization', client_id FROM client_orgs WHERE organization IS NULL
UNION ALL SELECT 'client_orders', load_seq, 'client_id', order_id FROM client_orders WHERE client_id IS NULL
UNION ALL SELECT 'client_orders', load_seq, 'employee_id', order_id FROM client_orders WHERE employee_id IS NULL
UNION ALL SELECT 'client_orders', load_seq, 'amount', order_id FROM client_orders WHERE amount IS NULL
"""

CHECK_UNIQUE = """
SELECT table_name, row_key, count(*) AS n
FROM (SELECT 'job_positions' AS table_name, position_id AS row_key FROM job_positions
      UNION ALL SELECT 'employees', employee_id FROM employees
      UNION ALL SELECT 'client_orgs', client_id FROM client_orgs
      UNION ALL SELECT 'client_orders', order_id FROM client_orders
      UNION ALL SELECT 'sale_requests', request_id FROM sale_requests)
GROUP BY ALL HAVING n > 1
"""

CHECK_FOREIGN_KEYS = """
SELECT 'employees' AS table_name, load_seq AS row_key, 'position_id' AS column_name, position_id AS missing_id
FROM employees ANTI JOIN job_positions USING (position_id) WHERE position_id IS NOT NULL
UNION ALL SELECT 'client_orders', load_seq, 'client_id', client_id
FROM client_orders ANTI JOIN client_orgs USING (client_id) WHERE client_id IS NOT NULL
UNION ALL SELECT 'client_orders', load_seq, 'employee_id', employee_id
FROM client_orders ANTI JOIN employees USING (employee_id) WHERE employee_id IS NOT NULL
UNION ALL SELECT 'students', student_id, 'level_id', level_id
FROM students ANTI JOIN study_levels USING (level_id) WHERE level_id IS NOT NULL
UNION ALL SELECT 'students', student_id, 'program_id', program_id
FROM students ANTI JOIN study_programs USING (program_id) WHERE program_id IS NOT NULL
UNION ALL SELECT 'students', student_id, 'mode_id', mode_id
FROM students ANTI JOIN study_modes USING (mode_id) WHERE mode_id IS NOT NULL
UNION ALL SELECT 'sale_items', sale_id, 'receipt_id', receipt_id FROM sale_items ANTI JOIN receipts USING (receipt_id)
UNION ALL SELECT 'sale_items', sale_id, 'product_id', product_id FROM sale_items ANTI JOIN products USING (product_id)
"""

CHECK_CONDITIONS = """
SELECT 'products' AS table_name, product_id AS row_key, 'stock_not_negative' AS rule, stock::DOUBLE AS bad_value
FROM products WHERE stock < 0
UNION ALL SELECT 'client_orders', load_seq, 'flag_0_or_1', is_completed
FROM client_orders WHERE is_completed NOT IN (0, 1)
UNION ALL SELECT 'sale_items', sale_id, 'quantity_1_to_1000', quantity
FROM sale_items WHERE quantity < 1 OR quantity > 1000
"""

STRICT_APPEND_TABLES = """
WITH marked(table_name, bad) AS (
    SELECT 'employees', count(*) OVER (PARTITION BY employee_id) > 1
        OR surname IS NULL OR given_name IS NULL OR position_id IS NULL FROM employees
    UNION ALL SELECT 'client_orders', count(*) OVER (PARTITION BY order_id) > 1
        OR client_id IS NULL OR employee_id IS NULL OR amount IS NULL FROM client_orders
    UNION ALL SELECT 'students', count(*) OVER (PARTITION BY student_id) > 1 FROM students
    UNION ALL SELECT 'products', count(*) OVER (PARTITION BY product_id) > 1 OR stock < 0 FROM products
    UNION ALL SELECT 'sale_items', count(*) OVER (PARTITION BY sale_id) > 1 FROM sale_items
    UNION ALL SELECT unnest(['employees', 'client_orders', 'students', 'products', 'sale_items']), NULL)
SELECT table_name, count(bad) AS offered, count(*) FILTER (bad) AS bad_rows, if(bad_rows = 0, offered, 0) AS stored
FROM marked GROUP BY table_name
"""
