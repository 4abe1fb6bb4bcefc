"""Reference SQL (DuckDB dialect) for change-feed, audit and customer jobs
whose result a single statement states directly; tests compare with them."""

_LINE = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, "
         "quantity, discount, profit")

DEDUPE_CHANGE_DELIVERIES = """
SELECT DISTINCT * FROM line_changes
"""

LATEST_LINE_STATE = """
WITH d AS (SELECT DISTINCT * FROM line_changes)
SELECT row_id, arg_max(op, change_seq) last_op, max(change_seq) last_change_seq,
  arg_max(changed_at, change_seq) last_changed_at, count(*) changes
FROM d GROUP BY row_id
"""

LATE_CHANGE_REPORT = """
WITH d AS (SELECT DISTINCT * FROM line_changes),
f AS (SELECT change_seq, row_id, op, changed_at, received_at,
        CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) delay_seconds,
        coalesce(min(received_at) OVER (PARTITION BY row_id ORDER BY change_seq
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) < received_at, false) overtaken
      FROM d)
SELECT * FROM f WHERE delay_seconds > 3600 OR overtaken
"""

DELETE_LINES_WHERE = f"""
SELECT {_LINE} FROM sales_orders
WHERE NOT coalesce(order_date < DATE '2020-01-01' OR sales = 0, false)
"""

DELETE_BLOCKERS = """
SELECT o.customer_id, o.row_id FROM sales_orders o
WHERE o.customer_id IN (SELECT customer_id FROM customers WHERE region_id IS NULL)
"""

AUDIT_ACTIVITY_BY_USER = """
SELECT changed_by, CAST(changed_at AS DATE) AS day, count(*) edits, count(DISTINCT row_id) lines,
  CAST(sum(CASE WHEN new_sales IS NOT NULL AND old_sales IS NOT NULL THEN new_sales - old_sales END)
       AS DECIMAL(12,4)) net_sales_change,
  count(*) FILTER (WHERE new_sales IS NULL) to_null, count(*) FILTER (WHERE old_sales IS NULL) from_null
FROM sales_audit_log GROUP BY 1, 2
"""

LINE_SALES_HISTORY = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY log_id) k,
             lead(changed_at) OVER (PARTITION BY row_id ORDER BY log_id) next_at FROM sales_audit_log)
SELECT row_id, 0 AS version, old_sales sales, NULL::TIMESTAMP valid_from, changed_at valid_to,
  NULL::VARCHAR changed_by FROM e WHERE k = 1
UNION ALL
SELECT row_id, CAST(k AS INTEGER), new_sales, changed_at, next_at, changed_by FROM e
"""

SALES_AS_OF = """
WITH a AS (SELECT row_id, arg_min_null(old_sales, log_id) old FROM sales_audit_log
           WHERE changed_at > TIMESTAMP '2022-01-01 00:00:00' GROUP BY row_id)
SELECT o.row_id, CASE WHEN a.row_id IS NOT NULL THEN a.old ELSE o.sales END sales_as_of,
  a.row_id IS NOT NULL changed_since
FROM sales_orders o LEFT JOIN a ON a.row_id = o.row_id
WHERE o.order_date < DATE '2022-01-01'
"""

AUDIT_CONSISTENCY_CHECK = """
WITH l AS (SELECT row_id, arg_max_null(new_sales, log_id) logged_sales FROM sales_audit_log GROUP BY row_id)
SELECT l.row_id, l.logged_sales, o.sales current_sales, o.row_id IS NULL missing
FROM l LEFT JOIN sales_orders o ON o.row_id = l.row_id
WHERE o.row_id IS NULL OR l.logged_sales IS DISTINCT FROM o.sales
"""

UPSERT_CUSTOMERS = """
WITH w AS (SELECT customer_id,
             arg_max({'n': customer_name, 's': segment, 'c': city, 't': state, 'p': postal_code,
                      'r': region_id}, (updated_at, update_id)) v
           FROM customer_updates GROUP BY customer_id)
SELECT c.* FROM customers c WHERE c.customer_id NOT IN (SELECT customer_id FROM w)
UNION ALL
SELECT customer_id, v.n, v.s, v.c, v.t, v.p, v.r FROM w
"""

CUSTOMER_SCD2_HISTORY = """
WITH e AS (
  SELECT *, NULL::TIMESTAMP updated_at, NULL::BIGINT update_id, 0 src FROM customers
  UNION ALL
  SELECT DISTINCT customer_id, customer_name, segment, city, state, postal_code, region_id,
    updated_at, update_id, 1 FROM customer_updates),
l AS (SELECT *, lag({'n': customer_name, 's': segment, 'c': city, 't': state, 'p': postal_code, 'r': region_id})
        OVER (PARTITION BY customer_id ORDER BY src, updated_at, update_id) prev,
        {'n': customer_name, 's': segment, 'c': city, 't': state, 'p': postal_code, 'r': region_id} img FROM e),
v AS (SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM img)
SELECT customer_id, customer_name, segment, city, state, postal_code, region_id,
  CAST(row_number() OVER w AS INTEGER) AS version, updated_at valid_from, lead(updated_at) OVER w valid_to,
  lead(src) OVER w IS NULL is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY src, updated_at, update_id)
"""
