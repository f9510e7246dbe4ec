"""Reference SQL (DuckDB dialect) for the metric layer, used by the test suite.

Parameters match the runnable queries: semantic order and customer measures
grouped by customer_segment, product measures by category, running totals and
customer measures split by customer segment.
"""

from __future__ import annotations

from ledgerline.operators.marts_sql import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS_CTES,
    FCT_ORDERS_CTES,
    INVENTORY_CTES,
    STAGED_RUNS,
    TRUE_MARGIN_CTES,
    true_margin_ctes,
    with_ctes,
)

FCT_AND_DIM = FCT_ORDERS_CTES + [DIM_CUSTOMERS]

SEMANTIC_ORDER_MEASURES_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT CAST(customer_segment AS VARCHAR) AS group_value,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE is_revenue_order = 1), 0) AS DECIMAL(18,2)) AS total_revenue,
       count(order_id) AS order_count,
       round(avg(CAST(net_revenue AS DOUBLE)) FILTER (WHERE is_revenue_order = 1), 4) AS avg_order_value,
       CAST(coalesce(sum(total_units), 0) AS BIGINT) AS total_units_sold
FROM fct_orders GROUP BY customer_segment""")

SEMANTIC_CUSTOMER_MEASURES_SQL = with_ctes(*FCT_AND_DIM, """
SELECT CAST(customer_segment AS VARCHAR) AS group_value, count(customer_id) AS customer_count,
       round(avg(CAST(lifetime_value AS DOUBLE)), 4) AS avg_lifetime_value
FROM dim_customers GROUP BY customer_segment""")

SEMANTIC_PRODUCT_MEASURES_SQL = with_ctes(*DIM_PRODUCTS_CTES, """
SELECT CAST(category AS VARCHAR) AS group_value, count(product_id) AS product_count,
       round(avg(CAST(list_price AS DOUBLE)), 4) AS avg_list_price,
       round(avg(gross_margin_rate), 4) AS avg_gross_margin,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2)) AS total_product_revenue
FROM dim_products GROUP BY category""")

ORDER_DOMAIN_KPIS_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT count(*) AS total_orders, count(*) FILTER (WHERE is_revenue_order = 1) AS revenue_orders,
       CAST(sum(total_amount) FILTER (WHERE is_revenue_order = 1) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(net_revenue) FILTER (WHERE is_revenue_order = 1) AS DECIMAL(18,2)) AS net_revenue,
       round(CAST(sum(net_revenue) FILTER (WHERE is_revenue_order = 1) AS DOUBLE)
             / nullif(count(*) FILTER (WHERE is_revenue_order = 1), 0), 4) AS average_order_value,
       round(count(*) FILTER (WHERE status = 'cancelled') / nullif(count(*), 0), 4) AS cancellation_rate
FROM fct_orders""")

CUSTOMER_DOMAIN_KPIS_SQL = with_ctes(*FCT_AND_DIM, """
SELECT count(*) AS total_customers,
       count(*) FILTER (WHERE days_since_last_order <= 90 AND revenue_orders > 0) AS active_customers,
       round(count(*) FILTER (WHERE is_repeat_customer)
             / nullif(count(*) FILTER (WHERE revenue_orders > 0), 0), 4) AS repeat_customer_rate,
       round(avg(CAST(lifetime_value AS DOUBLE)) FILTER (WHERE lifetime_value > 0), 4) AS avg_customer_ltv
FROM dim_customers""")

PRODUCT_DOMAIN_KPIS_SQL = with_ctes(*DIM_PRODUCTS_CTES, """
SELECT count(*) AS total_products, count(*) FILTER (WHERE is_available = 1) AS active_products,
       round(avg(gross_margin_rate), 4) AS avg_gross_margin,
       count(*) FILTER (WHERE performance_tier = 'top_seller') AS top_seller_count
FROM dim_products""")

SUPPLIER_DOMAIN_KPIS_SQL = """
WITH po AS (SELECT lower(trim(status)) AS status, expected_delivery_date, actual_delivery_date
            FROM purchase_orders)
SELECT round((SELECT count(*) FILTER (WHERE actual_delivery_date <= expected_delivery_date) FROM po)
             / nullif((SELECT count(*) FILTER (WHERE status = 'received') FROM po), 0), 4) AS on_time_delivery_rate,
       round(CAST(sum(i.qty_received) AS DOUBLE) / nullif(sum(i.qty_ordered), 0), 4) AS actual_fill_rate,
       round(avg(CASE WHEN m.standard_cost > 0 THEN (i.unit_price - m.standard_cost) / m.standard_cost END), 4)
         AS supplier_cost_variance,
       CAST(sum(CAST(i.total_cost AS DECIMAL(14,2))) AS DECIMAL(18,2)) AS total_po_spend,
       (SELECT round(avg(actual_delivery_date - expected_delivery_date), 4) FROM po
        WHERE actual_delivery_date > expected_delivery_date) AS avg_days_late
FROM purchase_order_items i LEFT JOIN raw_materials m ON i.material_id = m.material_id"""

PRODUCTION_DOMAIN_KPIS_SQL = with_ctes(STAGED_RUNS, """
SELECT round(CAST(sum(r.actual_quantity) AS DOUBLE) / nullif(sum(r.planned_quantity), 0), 4) AS overall_yield_rate,
       round(CAST(sum(r.defects_found) AS DOUBLE) / nullif(sum(r.actual_quantity), 0), 4) AS actual_defect_rate,
       round(CAST(sum(coalesce(r.total_production_cost, 0))
                  + (SELECT coalesce(sum(CAST(total_material_cost AS DECIMAL(14,2))), 0) FROM production_run_inputs)
                  AS DOUBLE) / nullif(sum(r.actual_quantity), 0), 4) AS true_cost_per_unit,
       round(count(*) FILTER (WHERE r.status = 'completed') / nullif(count(*), 0), 4) AS production_completion_rate,
       round(avg(CASE WHEN r.planned_quantity > 0 THEN CAST(r.actual_quantity AS DOUBLE) / r.planned_quantity END)
             - avg(m.avg_yield_rate), 4) AS yield_variance
FROM staged_runs r LEFT JOIN manufacturers m ON r.manufacturer_id = m.manufacturer_id""")

INVENTORY_DOMAIN_KPIS_SQL = with_ctes(*INVENTORY_CTES, """
SELECT CAST(sum(inventory_value_at_cost) AS DECIMAL(18,2)) AS total_inventory_value,
       count(*) FILTER (WHERE stock_health_status = 'stockout') AS stockout_count,
       count(*) FILTER (WHERE reorder_alert = 1) AS reorder_alert_count,
       round(avg(days_of_stock_remaining), 4) AS avg_days_of_stock,
       CAST(coalesce(sum(inventory_value_at_cost) FILTER (WHERE stock_health_status = 'overstock'), 0)
            AS DECIMAL(18,2)) AS overstock_value
FROM fct_inventory_health""")

MARGIN_DOMAIN_KPIS_SQL = with_ctes(*TRUE_MARGIN_CTES, true_margin_ctes("input_line"), """
SELECT round(avg(true_margin_rate) FILTER (WHERE has_true_cost_data = 1), 4) AS avg_true_margin_rate,
       count(*) FILTER (WHERE margin_risk_flag = 1) AS margin_at_risk_count,
       round(avg(catalog_margin_rate), 4) AS avg_catalog_margin_rate,
       round(avg(margin_gap), 4) AS avg_margin_gap,
       count(*) FILTER (WHERE margin_gap > 0.05) AS catalog_overstating_count
FROM fct_true_margin""")

MONTHLY = """
spine AS (
  SELECT CAST(unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH)) AS DATE) AS order_month
  FROM fct_orders
),
monthly AS (
  SELECT s.order_month, CAST(coalesce(r.rev, 0) AS DECIMAL(18,2)) AS total_revenue
  FROM spine s LEFT JOIN (SELECT order_month, sum(net_revenue) AS rev FROM fct_orders
                          WHERE is_revenue_order = 1 GROUP BY order_month) r ON s.order_month = r.order_month
)"""

ORDER_MEASURES_BY_MONTH_SQL = with_ctes(*FCT_ORDERS_CTES, MONTHLY, """
SELECT s.order_month, coalesce(m.total_orders, 0) AS total_orders,
       coalesce(m.revenue_order_count, 0) AS revenue_order_count,
       coalesce(m.cancelled_orders, 0) AS cancelled_orders,
       coalesce(round(m.cancelled_orders / nullif(m.total_orders, 0), 4), 0) AS cancellation_rate,
       CAST(coalesce(m.rev, 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(m.gross, 0) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(coalesce(m.ship, 0) AS DECIMAL(18,2)) AS shipping_revenue,
       coalesce(round(CAST(coalesce(m.rev, 0) AS DOUBLE) / nullif(m.revenue_order_count, 0), 4), 0) AS aov,
       CAST(coalesce(m.units, 0) AS BIGINT) AS total_units_sold
FROM spine s LEFT JOIN (
  SELECT order_month, count(*) AS total_orders, count(*) FILTER (WHERE is_revenue_order = 1) AS revenue_order_count,
         count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
         sum(net_revenue) FILTER (WHERE is_revenue_order = 1) AS rev,
         sum(total_amount) FILTER (WHERE is_revenue_order = 1) AS gross,
         sum(shipping_amount) FILTER (WHERE is_revenue_order = 1) AS ship,
         sum(total_units) FILTER (WHERE is_revenue_order = 1) AS units
  FROM fct_orders GROUP BY order_month) m ON s.order_month = m.order_month""")

REVENUE_MONTH_OVER_MONTH_SQL = with_ctes(*FCT_ORDERS_CTES, MONTHLY, """
SELECT c.order_month, c.total_revenue, coalesce(p.total_revenue, 0) AS revenue_prior_month,
       coalesce(round(CAST(c.total_revenue - coalesce(p.total_revenue, 0) AS DOUBLE)
                      / nullif(CAST(coalesce(p.total_revenue, 0) AS DOUBLE), 0), 4), 0) AS mom_growth
FROM monthly c LEFT JOIN monthly p ON p.order_month = CAST(c.order_month - INTERVAL 1 MONTH AS DATE)""")

REVENUE_YEAR_OVER_YEAR_SQL = with_ctes(*FCT_ORDERS_CTES, MONTHLY, """
SELECT c.order_month, c.total_revenue, coalesce(p.total_revenue, 0) AS revenue_prior_year,
       coalesce(round(CAST(c.total_revenue - coalesce(p.total_revenue, 0) AS DOUBLE)
                      / nullif(CAST(coalesce(p.total_revenue, 0) AS DOUBLE), 0), 4), 0) AS yoy_growth
FROM monthly c LEFT JOIN monthly p ON p.order_month = CAST(c.order_month - INTERVAL 12 MONTH AS DATE)""")

REVENUE_YTD_SQL = with_ctes(*FCT_ORDERS_CTES, MONTHLY, """
SELECT order_month, total_revenue,
       CAST(sum(total_revenue) OVER (PARTITION BY year(order_month) ORDER BY order_month) AS DECIMAL(18,2))
         AS revenue_ytd
FROM monthly""")

REVENUE_RUNNING_TOTAL_BY_SEGMENT_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT customer_segment, order_date, daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY customer_segment ORDER BY order_date) AS DECIMAL(18,2))
         AS running_revenue
FROM (SELECT customer_segment, order_date, CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS daily_revenue
      FROM fct_orders WHERE is_revenue_order = 1 GROUP BY ALL)""")

CUSTOMER_MEASURES_BY_SEGMENT_SQL = with_ctes(*FCT_AND_DIM, """
SELECT customer_segment, count(*) AS customer_count,
       count(*) FILTER (WHERE total_orders > 0) AS purchasing_customers,
       coalesce(round(avg(CAST(lifetime_value AS DOUBLE)) FILTER (WHERE lifetime_value > 0), 4), 0)
         AS avg_customer_ltv,
       coalesce(round(count(*) FILTER (WHERE is_repeat_customer)
                      / nullif(count(*) FILTER (WHERE total_orders > 0), 0), 4), 0) AS repeat_customer_rate,
       count(*) FILTER (WHERE is_high_value = 1) AS high_value_customers
FROM dim_customers GROUP BY customer_segment""")

PRODUCT_MEASURES_SQL = with_ctes(*DIM_PRODUCTS_CTES, """
SELECT category, count(*) AS product_count, count(*) FILTER (WHERE is_available = 1) AS active_products,
       coalesce(round(avg(CAST(list_price AS DOUBLE)) FILTER (WHERE status = 'active'), 4), 0) AS avg_list_price,
       coalesce(round(avg(gross_margin_rate), 4), 0) AS avg_gross_margin
FROM dim_products GROUP BY category""")

REVENUE_PER_CUSTOMER_SQL = with_ctes(*FCT_AND_DIM, """
SELECT d.customer_segment, CAST(coalesce(r.rev, 0) AS DECIMAL(18,2)) AS total_revenue, d.purchasing_customers,
       coalesce(round(CAST(coalesce(r.rev, 0) AS DOUBLE) / nullif(d.purchasing_customers, 0), 4), 0)
         AS revenue_per_customer
FROM (SELECT customer_segment, count(*) FILTER (WHERE total_orders > 0) AS purchasing_customers
      FROM dim_customers GROUP BY customer_segment) d
LEFT JOIN (SELECT customer_segment, sum(net_revenue) AS rev FROM fct_orders
           WHERE is_revenue_order = 1 AND customer_id IS NOT NULL GROUP BY customer_segment) r
  ON d.customer_segment = r.customer_segment""")

DISTINCT_CUSTOMERS_BY_MONTH_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT order_month, count(DISTINCT customer_id) AS exact_customers
FROM fct_orders WHERE is_revenue_order = 1 GROUP BY order_month""")
