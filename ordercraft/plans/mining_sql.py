"""Reference SQL (DuckDB dialect) for ``mining`` and ``models`` results that a
statement can state exactly."""

PRODUCT_PAIR_AFFINITY = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM sales_orders WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) total FROM b),
p AS (SELECT product_id, count(*) c FROM b GROUP BY 1),
pairs AS (SELECT x.product_id product_a, y.product_id product_b, count(*) together
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, together, together / n.total support, together / pa.c confidence_ab,
  together / pb.c confidence_ba, together * n.total / (pa.c * pb.c) lift
FROM pairs JOIN p pa ON pa.product_id = product_a JOIN p pb ON pb.product_id = product_b, n
"""

DISCOUNT_MARGIN_REGRESSION = """
WITH j AS (SELECT p.category, CAST(o.discount AS DOUBLE) x, CAST(o.profit AS DOUBLE) / CAST(o.sales AS DOUBLE) y
           FROM sales_orders o JOIN products p ON o.product_id = p.product_id
           WHERE p.category IS NOT NULL AND o.sales > 0 AND o.profit IS NOT NULL AND o.discount IS NOT NULL)
SELECT category, count(*) n,
  CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) ELSE avg(y) END intercept,
  CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END slope,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END r2
FROM j GROUP BY category
"""
