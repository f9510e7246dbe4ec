"""Reference SQL (DuckDB dialect) for the read queries, used by the test suite.

Lists use the default page (100 rows, offset 0) and no filters; the grouped
revenue query groups by customer_segment. ``{as_of}`` is a DATE literal.
"""

from __future__ import annotations

from ledgerline.operators.marts_sql import (
    CUSTOMER_CTES,
    DIM_CUSTOMERS,
    DIM_PRODUCTS_CTES,
    FCT_ORDERS_CTES,
    ORDER_CTES,
    with_ctes,
)

ORDERS_LIST_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT order_id, customer_id, order_date, order_year, status, is_revenue_order, order_size_segment,
       total_amount, shipping_amount, net_revenue, item_count, total_units, distinct_product_count,
       customer_segment, acquisition_channel, customer_city, customer_state, customer_country
FROM fct_orders ORDER BY order_date DESC, order_id LIMIT 100""")

ORDER_SUMMARY_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE is_revenue_order = 1) AS revenue_orders,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE is_revenue_order = 1), 0) AS DECIMAL(18,2)) AS total_revenue,
       coalesce(round(avg(CAST(net_revenue AS DOUBLE)) FILTER (WHERE is_revenue_order = 1), 4), 0)
         AS avg_order_value,
       CAST(coalesce(sum(total_units) FILTER (WHERE is_revenue_order = 1), 0) AS BIGINT) AS total_units_sold,
       coalesce(round(count(*) FILTER (WHERE status = 'cancelled') / nullif(count(*), 0), 4), 0)
         AS cancellation_rate
FROM fct_orders""")

REVENUE_BY_CUSTOMER_SEGMENT_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT coalesce(CAST(customer_segment AS VARCHAR), 'unknown') AS dimension_value, count(*) AS order_count,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
       round(CAST(coalesce(sum(net_revenue), 0) AS DOUBLE) / count(*), 4) AS avg_order_value
FROM fct_orders WHERE is_revenue_order = 1 GROUP BY 1""")

CUSTOMERS_LIST_SQL = with_ctes(*CUSTOMER_CTES, DIM_CUSTOMERS, """
SELECT customer_id, full_name, email, city, state, country, acquisition_channel, customer_segment,
       total_orders, revenue_orders, lifetime_value, avg_order_value, first_order_date, most_recent_order_date,
       is_repeat_customer, is_high_value
FROM dim_customers ORDER BY lifetime_value DESC, customer_id LIMIT 100""")

CUSTOMER_SEGMENT_SUMMARY_SQL = with_ctes(*CUSTOMER_CTES, """
SELECT customer_segment, count(*) AS customer_count,
       round(avg(CAST(lifetime_value AS DOUBLE)) FILTER (WHERE lifetime_value > 0), 4) AS avg_lifetime_value,
       coalesce(round(count(*) FILTER (WHERE is_repeat_customer)
                      / nullif(count(*) FILTER (WHERE total_orders > 0), 0), 4), 0) AS repeat_rate
FROM customer_history GROUP BY customer_segment""")

PRODUCTS_LIST_SQL = with_ctes(*DIM_PRODUCTS_CTES, """
SELECT product_id, product_name, category, subcategory, status, list_price, cost, total_units_sold,
       total_revenue, avg_selling_price, gross_margin_rate, performance_tier, is_available, list_margin_rate
FROM dim_products ORDER BY total_revenue DESC, product_id LIMIT 100""")

LENIENT_ORDERS = """
lenient_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, CAST(year(o.order_date) AS INTEGER) AS order_year,
         lower(trim(o.status)) AS status,
         CASE WHEN lower(trim(o.status)) IN ('delivered', 'shipped', 'processing') THEN 1 ELSE 0 END
           AS is_revenue_order,
         CASE WHEN o.total_amount >= 500 THEN 'large' WHEN o.total_amount >= 100 THEN 'medium'
              ELSE 'small' END AS order_size_segment,
         TRY_CAST(o.total_amount AS DOUBLE) AS total_amount,
         TRY_CAST(o.total_amount AS DOUBLE) - TRY_CAST(o.shipping_amount AS DOUBLE) AS net_revenue,
         coalesce(s.item_count, 0) AS item_count, coalesce(s.total_units, 0) AS total_units,
         coalesce(s.distinct_product_count, 0) AS distinct_product_count
  FROM (SELECT * FROM shop_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1) o
  LEFT JOIN (SELECT order_id, count(*) AS item_count, CAST(sum(quantity) AS BIGINT) AS total_units,
                    count(DISTINCT product_id) AS distinct_product_count
             FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id) s ON o.order_id = s.order_id
)"""

LENIENT_ORDERS_FACT_SQL = with_ctes(*CUSTOMER_CTES, LENIENT_ORDERS, """
SELECT o.order_id, o.customer_id, o.order_date, o.order_year, o.status, o.is_revenue_order,
       o.order_size_segment, o.total_amount, o.net_revenue, o.item_count, o.total_units,
       o.distinct_product_count, h.customer_segment
FROM lenient_orders o LEFT JOIN customer_history h ON o.customer_id = h.customer_id""")

LENIENT_CUSTOMER_DIM_SQL = with_ctes(*CUSTOMER_CTES, """
SELECT customer_id, total_orders, revenue_orders, CAST(lifetime_value AS DOUBLE) AS lifetime_value,
       days_since_last_order, customer_segment
FROM customer_history""")

LENIENT_PRODUCT_DIM_SQL = with_ctes(*ORDER_CTES, """
SELECT p.product_id, coalesce(s.units, 0) AS total_units_sold, coalesce(s.revenue, 0.0) AS total_revenue,
       CASE WHEN coalesce(s.revenue, 0.0) = 0 THEN 'no_sales'
            WHEN coalesce(s.units, 0) >= 50 THEN 'top_seller'
            WHEN coalesce(s.units, 0) >= 10 THEN 'steady_seller'
            WHEN coalesce(s.units, 0) > 0 THEN 'slow_mover' ELSE 'stale' END AS performance_tier
FROM products p
LEFT JOIN (SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units,
                  sum(l.quantity * l.unit_price) AS revenue
           FROM (SELECT DISTINCT * FROM order_items) l
           JOIN orders_enriched o ON l.order_id = o.order_id AND o.is_revenue_order = 1
           GROUP BY l.product_id) s ON p.product_id = s.product_id""")
