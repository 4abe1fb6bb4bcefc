"""Reference SQL (DuckDB dialect) for the star-table checks in ``quality``."""

ORPHAN_LINES = """
SELECT 'sales_orders' table_name, CAST(row_id AS VARCHAR) row_key, 'customer_id' column_name, customer_id value
FROM sales_orders o WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'sales_orders', CAST(row_id AS VARCHAR), 'product_id', product_id
FROM sales_orders o WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = o.product_id)
UNION ALL
SELECT 'customers', customer_id, 'region_id', CAST(region_id AS VARCHAR)
FROM customers c WHERE region_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM regions r WHERE r.region_id = c.region_id)
"""

NAMESAKE_CUSTOMERS = """
SELECT customer_name, count(DISTINCT customer_id) ids, list_sort(list(DISTINCT customer_id)) customer_ids
FROM customers GROUP BY customer_name HAVING count(DISTINCT customer_id) >= 2
"""

DORMANT_CUSTOMERS = """
SELECT * FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.customer_id = c.customer_id)
"""
