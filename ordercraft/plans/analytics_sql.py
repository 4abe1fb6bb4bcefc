"""Reference SQL (DuckDB dialect) for the analyses in ``analytics``; tests compare
each analysis with its statement. Exact ratios use integer arithmetic, see
``reports_sql``."""

ORDER_TOTALS = """
SELECT order_id, min(order_date) order_date, min(customer_id) customer_id,
  count(DISTINCT customer_id) customers, count(*) lines, CAST(sum(quantity) AS BIGINT) total_qty,
  CAST(sum(sales) AS DECIMAL(20,4)) total_sales, CAST(sum(profit) AS DECIMAL(20,4)) total_profit
FROM sales_orders GROUP BY order_id
"""

BASKET_SIZE_DISTRIBUTION = """
WITH o AS (SELECT order_id, count(*) basket_size, sum(sales) s FROM sales_orders GROUP BY 1),
b AS (SELECT basket_size, count(*) orders, sum(s) s FROM o GROUP BY 1),
w AS (SELECT *, sum(orders) OVER () total FROM b)
SELECT basket_size, orders,
  (CAST((2 * orders * 10000 + total) // (2 * total) AS DECIMAL(38,0)) / 100)::DECIMAL(20,2) share_pct,
  CAST(round(s, 2) AS DECIMAL(20,2)) total_sales
FROM w
"""

SHIP_DELAY_BY_MODE = """
SELECT ship_mode, count(ship_date - order_date) lines,
  CAST(sum(ship_date - order_date) AS DOUBLE) / count(ship_date - order_date) avg_days,
  CAST(min(ship_date - order_date) AS INTEGER) min_days,
  CAST(max(ship_date - order_date) AS INTEGER) max_days,
  count(*) FILTER (WHERE ship_date - order_date < 0) negative_lines,
  count(*) FILTER (WHERE ship_date IS NULL) unshipped_lines
FROM sales_orders GROUP BY ship_mode
"""

CUSTOMER_COHORT_RETENTION = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
           FROM sales_orders WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, min(m) cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort_month,
        CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER) months_since,
        count(*) active_customers
      FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, months_since, active_customers, cohort_size,
  (CAST((2 * active_customers * 10000 + cohort_size) // (2 * cohort_size) AS DECIMAL(38,0)) / 100)::DECIMAL(20,2) retention_pct
FROM g JOIN s USING (cohort_month)
"""

REPEAT_PURCHASE_INTERVALS = """
WITH d AS (SELECT DISTINCT customer_id, order_date FROM sales_orders WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, order_date,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) gap FROM d),
a AS (SELECT customer_id, count(*) order_days, min(order_date) first_order, max(order_date) last_order,
        CAST(max(gap) AS INTEGER) max_gap_days FROM g GROUP BY 1),
o AS (SELECT customer_id, count(DISTINCT order_id) orders FROM sales_orders
      WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, order_days, orders, first_order, last_order,
  CAST(last_order - first_order AS DOUBLE) / (order_days - 1) avg_gap_days, max_gap_days
FROM a JOIN o USING (customer_id) WHERE order_days >= 2
"""

PARETO_CUSTOMERS = """
WITH t AS (SELECT customer_id, CAST(sum(sales) AS DECIMAL(20,4)) total_sales FROM sales_orders
           WHERE customer_id IS NOT NULL AND sales IS NOT NULL GROUP BY 1),
r AS (SELECT customer_id, row_number() OVER (ORDER BY total_sales DESC, customer_id) position, total_sales,
        sum(total_sales) OVER (ORDER BY total_sales DESC, customer_id ROWS UNBOUNDED PRECEDING) running,
        sum(total_sales) OVER () grand FROM t),
f AS (SELECT min(position) first FROM r WHERE running * 100 >= grand * 80)
SELECT customer_id, position, total_sales, CAST(running AS DOUBLE) / CAST(grand AS DOUBLE) * 100 cum_share_pct
FROM r, f WHERE position <= coalesce(f.first, position)
"""

DISCOUNT_BAND_PROFITABILITY = """
WITH g AS (SELECT discount, count(*) lines, sum(sales) s, sum(profit) p,
             count(*) FILTER (WHERE profit < 0) loss_lines FROM sales_orders GROUP BY 1),
i AS (SELECT *, CAST(p * 10000 AS HUGEINT) a, CAST(s * 10000 AS HUGEINT) b FROM g)
SELECT discount, lines, CAST(round(s, 2) AS DECIMAL(20,2)) total_sales,
  CAST(round(p, 2) AS DECIMAL(20,2)) total_profit, loss_lines,
  CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE
    (CAST(sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) / 100)::DECIMAL(20,2)
  END margin_pct
FROM i
"""

LOSS_MAKING_PRODUCTS = """
WITH g AS (
  SELECT o.product_id, p.product_name, p.category, count(*) lines, CAST(sum(o.quantity) AS BIGINT) total_qty,
    sum(o.sales) s, sum(o.profit) pr, CAST(sum(o.discount) * 100 AS HUGEINT) a, count(o.discount) n
  FROM sales_orders o JOIN products p ON o.product_id = p.product_id GROUP BY 1, 2, 3)
SELECT product_id, product_name, category, lines, total_qty, CAST(round(s, 2) AS DECIMAL(20,2)) total_sales,
  CAST(round(pr, 2) AS DECIMAL(20,2)) total_profit,
  CASE WHEN n = 0 THEN NULL ELSE
    (CAST(sign(a) * ((2 * abs(a) * 10 + n) // (2 * n)) AS DECIMAL(38,0)) / 1000)::DECIMAL(10,3) END avg_discount
FROM g WHERE pr < 0
"""

ROLLING_90DAY_SALES = """
WITH d AS (
  SELECT r.region_name, o.order_date, sum(o.sales) day_sales
  FROM sales_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN regions r ON c.region_id = r.region_id GROUP BY 1, 2)
SELECT region_name, order_date, CAST(day_sales AS DECIMAL(20,4)) day_sales,
  CAST(sum(day_sales) OVER (PARTITION BY region_name ORDER BY order_date
       RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(20,4)) rolling_sales
FROM d
"""

MOVING_AVERAGE_MONTHLY_SALES = """
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(sales) s
           FROM sales_orders GROUP BY 1),
b AS (SELECT min(month) lo, max(month) hi FROM m),
sp AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b),
f AS (SELECT sp.month, CAST(coalesce(m.s, 0) AS DECIMAL(20,4)) monthly_sales FROM sp LEFT JOIN m USING (month)),
w AS (SELECT month, monthly_sales,
        CAST(sum(monthly_sales) OVER (ORDER BY month ROWS 2 PRECEDING) * 10000 AS HUGEINT) a,
        count(*) OVER (ORDER BY month ROWS 2 PRECEDING) n FROM f)
SELECT month, monthly_sales,
  (CAST(sign(a) * ((2 * abs(a) + 100 * n) // (200 * n)) AS DECIMAL(38,0)) / 100)::DECIMAL(20,2) moving_avg_3m
FROM w
"""

TOP_PRODUCTS_PER_REGION_YEAR = """
WITH g AS (
  SELECT r.region_name, CAST(year(o.order_date) AS INTEGER) AS year, o.product_id, p.product_name, sum(o.sales) s
  FROM sales_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN regions r ON c.region_id = r.region_id JOIN products p ON o.product_id = p.product_id
  GROUP BY 1, 2, 3, 4 HAVING sum(o.sales) IS NOT NULL),
k AS (SELECT *, CAST(rank() OVER (PARTITION BY region_name, year ORDER BY s DESC) AS INTEGER) rank_in_group FROM g)
SELECT region_name, year, product_id, product_name, CAST(round(s, 2) AS DECIMAL(20,2)) total_sales, rank_in_group
FROM k WHERE rank_in_group <= 5
"""

SALES_QUANTILES_BY_CATEGORY = """
WITH j AS (SELECT p.category, o.sales FROM sales_orders o JOIN products p ON o.product_id = p.product_id
           WHERE o.sales IS NOT NULL),
r AS (SELECT category, sales, row_number() OVER (PARTITION BY category ORDER BY sales) pos,
        count(*) OVER (PARTITION BY category) n FROM j)
SELECT category, count(*) lines,
  max(sales) FILTER (WHERE pos = (n * 50 + 99) // 100) p50,
  max(sales) FILTER (WHERE pos = (n * 90 + 99) // 100) p90,
  max(sales) FILTER (WHERE pos = (n * 99 + 99) // 100) p99
FROM r GROUP BY category
"""

LINE_OUTLIERS_BY_SUB_CATEGORY = """
WITH j AS (SELECT o.row_id, p.sub_category, o.sales, CAST(o.sales AS DOUBLE) x
           FROM sales_orders o JOIN products p ON o.product_id = p.product_id WHERE o.sales IS NOT NULL),
s AS (SELECT sub_category, avg(x) mu, stddev_pop(x) sd FROM j GROUP BY 1)
SELECT j.row_id, j.sub_category, j.sales, (j.x - s.mu) / s.sd z_score
FROM j JOIN s ON j.sub_category IS NOT DISTINCT FROM s.sub_category
WHERE s.sd > 0 AND j.x > s.mu + 3 * s.sd
"""

CUSTOMER_VALUE_MIGRATION = """
WITH y AS (
  SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year, CAST(round(sum(sales), 2) AS DECIMAL(20,2)) yearly_sales
  FROM sales_orders WHERE customer_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, CASE WHEN yearly_sales >= 5000 THEN 'High Value' WHEN yearly_sales >= 1000 THEN 'Mid Value'
                     ELSE 'Low Value' END value_segment FROM y)
SELECT s.customer_id, s.year, s.yearly_sales, s.value_segment, q.value_segment prev_segment,
  coalesce(q.value_segment <> s.value_segment, false) changed
FROM s LEFT JOIN s q ON q.customer_id = s.customer_id AND q.year = s.year - 1
"""

RFM_QUINTILE_SCORES = """
WITH p AS (
  SELECT o.customer_id, max(o.order_date) r, count(DISTINCT o.order_id) f, sum(o.sales) m
  FROM sales_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1),
s AS (SELECT customer_id,
  CAST(ntile(5) OVER (ORDER BY r ASC NULLS FIRST, customer_id) AS INTEGER) r_score,
  CAST(ntile(5) OVER (ORDER BY f ASC NULLS FIRST, customer_id) AS INTEGER) f_score,
  CAST(ntile(5) OVER (ORDER BY m ASC NULLS FIRST, customer_id) AS INTEGER) m_score FROM p)
SELECT customer_id, r_score, f_score, m_score,
  CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) rfm_cell
FROM s
"""

CUSTOMER_LIFETIME_SUMMARY = """
WITH l AS (SELECT * FROM sales_orders WHERE customer_id IS NOT NULL),
b AS (SELECT customer_id, min(order_date) first_order, max(order_date) last_order,
        count(DISTINCT order_id) orders, count(*) lines, count(DISTINCT product_id) products,
        CAST(sum(sales) AS DECIMAL(20,4)) total_sales, CAST(sum(profit) AS DECIMAL(20,4)) total_profit
      FROM l GROUP BY 1),
c AS (SELECT l.customer_id, p.category, sum(l.sales) s FROM l JOIN products p ON l.product_id = p.product_id
      WHERE p.category IS NOT NULL GROUP BY 1, 2),
t AS (SELECT customer_id, category,
        row_number() OVER (PARTITION BY customer_id ORDER BY s DESC NULLS LAST, category) k FROM c)
SELECT b.*, t.category top_category FROM b LEFT JOIN t ON t.customer_id = b.customer_id AND t.k = 1
"""

SUB_CATEGORY_MARGIN_TREND = """
WITH g AS (
  SELECT p.sub_category, CAST(date_trunc('quarter', o.order_date) AS DATE) AS quarter, count(*) lines,
    sum(o.sales) s, sum(o.profit) pr
  FROM sales_orders o JOIN products p ON o.product_id = p.product_id GROUP BY 1, 2),
i AS (SELECT *, CAST(pr * 10000 AS HUGEINT) a, CAST(s * 10000 AS HUGEINT) b FROM g)
SELECT sub_category, quarter, lines, CAST(round(s, 2) AS DECIMAL(20,2)) total_sales,
  CASE WHEN b IS NULL OR b = 0 OR a IS NULL THEN NULL ELSE
    (CAST(sign(a) * sign(b) * ((2 * abs(a) * 10000 + abs(b)) // (2 * abs(b))) AS DECIMAL(38,0)) / 100)::DECIMAL(20,2)
  END margin_pct
FROM i
"""
