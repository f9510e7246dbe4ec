"""Reference SQL (DuckDB dialect) for the BI reports, used by the test suite."""

from __future__ import annotations

from ledgerline.operators.marts_sql import DIM_CUSTOMERS, FCT_ORDERS_CTES, with_ctes

REVENUE_BY_MONTH_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT order_month, count(*) FILTER (WHERE is_revenue_order = 1) AS revenue_order_count,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE is_revenue_order = 1), 0) AS DECIMAL(18,2)) AS total_revenue
FROM fct_orders GROUP BY order_month""")

REVENUE_BY_MONTH_SEGMENT_CHANNEL_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT order_month, customer_segment, acquisition_channel, count(*) AS revenue_order_count,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS total_revenue
FROM fct_orders WHERE is_revenue_order = 1 GROUP BY ALL""")

LATEST_ORDERS_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT order_id, order_date, status, net_revenue, customer_segment, acquisition_channel
FROM fct_orders ORDER BY order_date DESC, order_id LIMIT 20""")

KPI_CARDS_SQL = with_ctes(*FCT_ORDERS_CTES, DIM_CUSTOMERS, """
SELECT r.total_revenue, r.revenue_order_count,
       coalesce(round(CAST(r.total_revenue AS DOUBLE) / nullif(r.revenue_order_count, 0), 4), 0)
         AS average_order_value,
       c.customer_count
FROM (SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS total_revenue,
             count(*) AS revenue_order_count FROM fct_orders WHERE is_revenue_order = 1) r,
     (SELECT count(*) AS customer_count FROM dim_customers) c""")

REVENUE_BY_FISCAL_QUARTER_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT order_year,
       CASE WHEN month(order_date) BETWEEN 2 AND 4 THEN 'Q1' WHEN month(order_date) BETWEEN 5 AND 7 THEN 'Q2'
            WHEN month(order_date) BETWEEN 8 AND 10 THEN 'Q3' ELSE 'Q4' END AS fiscal_quarter,
       count(*) AS revenue_order_count,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS total_revenue
FROM fct_orders WHERE is_revenue_order = 1 GROUP BY ALL""")

NEW_CUSTOMERS_SINCE_SQL = with_ctes(*FCT_ORDERS_CTES, DIM_CUSTOMERS, """
SELECT DATE {period_start} AS period_start,
       count(*) FILTER (WHERE first_order_date >= DATE {period_start}) AS new_customers
FROM dim_customers""")
