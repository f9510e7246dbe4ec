"""Reference SQL (DuckDB dialect) for the staged datasets, models and marts.

These statements restate each dataset's rules in plain SQL over the raw tables
(registered as views under their source names). The test suite runs them in
DuckDB and compares the results with the Spark jobs row by row; they are not
used by the jobs themselves. ``{as_of}`` is a DATE literal placeholder.

Dialect notes: DuckDB's ``dayofweek`` is 0 = Sunday (Spark: 1 = Sunday), and
``date_trunc`` returns a TIMESTAMP, hence the casts back to DATE.
"""

from __future__ import annotations


def with_ctes(*parts: str) -> str:
    """Join CTE definitions and a final SELECT into one statement."""
    *ctes, body = parts
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


CURRENT_ORDERS = """
current_orders AS (
  SELECT order_id, customer_id, order_date, lower(trim(status)) AS status,
         CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         CAST(shipping_amount AS DECIMAL(18,2)) AS shipping_amount,
         CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount,
         updated_at, _loaded_at
  FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)"""

ORDER_LINES = """
order_lines AS (
  SELECT order_item_id, order_id, product_id, quantity,
         CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
         CAST(discount_amount AS DECIMAL(18,2)) AS discount_amount,
         CAST(quantity * CAST(unit_price AS DECIMAL(18,2)) - CAST(discount_amount AS DECIMAL(18,2))
              AS DECIMAL(18,2)) AS line_total
  FROM (SELECT DISTINCT * FROM order_items)
)"""

ORDERS_ENRICHED = """
orders_enriched AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, o.shipping_amount,
         o.discount_amount AS header_discount_amount,
         s.item_count, s.total_units, s.items_subtotal, s.items_discount_total, s.distinct_product_count,
         CAST(o.total_amount - o.shipping_amount AS DECIMAL(18,2)) AS net_revenue,
         CAST(s.items_subtotal + s.items_discount_total AS DECIMAL(18,2)) AS gross_merchandise_value,
         CASE WHEN o.status IN ('delivered', 'shipped', 'processing') THEN 1 ELSE 0 END AS is_revenue_order,
         CASE WHEN o.total_amount >= 500 THEN 'large' WHEN o.total_amount >= 100 THEN 'medium'
              ELSE 'small' END AS order_size_segment,
         CAST(date_trunc('month', o.order_date) AS DATE) AS order_month,
         CAST(date_trunc('week', o.order_date) AS DATE) AS order_week,
         CAST(year(o.order_date) AS INTEGER) AS order_year,
         CAST(dayofweek(o.order_date) + 1 AS INTEGER) AS order_day_of_week
  FROM current_orders o
  LEFT JOIN (
    SELECT order_id, count(order_item_id) AS item_count, CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(sum(line_total) AS DECIMAL(18,2)) AS items_subtotal,
           CAST(sum(discount_amount) AS DECIMAL(18,2)) AS items_discount_total,
           count(DISTINCT product_id) AS distinct_product_count
    FROM order_lines GROUP BY order_id
  ) s ON o.order_id = s.order_id
)"""

STAGED_CUSTOMERS = """
staged_customers AS (
  SELECT customer_id, lower(trim(email)) AS email,
         trim(split_part(full_name, ' ', 1)) AS first_name,
         trim(split_part(full_name, ' ', 2)) AS last_name,
         full_name, city, state, country, postal_code,
         CASE WHEN contains(lower(acquisition_channel), 'organic') THEN 'organic_search'
              WHEN contains(lower(acquisition_channel), 'paid') THEN 'paid_search'
              WHEN contains(lower(acquisition_channel), 'social') THEN 'social_media'
              WHEN contains(lower(acquisition_channel), 'email') THEN 'email'
              WHEN contains(lower(acquisition_channel), 'referral') THEN 'referral'
              ELSE 'unknown' END AS acquisition_channel,
         is_active, created_at, updated_at
  FROM customers
)"""

CUSTOMER_HISTORY = """
customer_history AS (
  SELECT c.customer_id,
         coalesce(h.total_orders, 0) AS total_orders,
         coalesce(h.revenue_orders, 0) AS revenue_orders,
         coalesce(h.cancelled_orders, 0) AS cancelled_orders,
         CAST(coalesce(h.lifetime_value, 0) AS DECIMAL(18,2)) AS lifetime_value,
         h.avg_order_value, h.first_order_date, h.most_recent_order_date,
         CAST(DATE {as_of} - h.most_recent_order_date AS INTEGER) AS days_since_last_order,
         CASE WHEN coalesce(h.revenue_orders, 0) = 0 THEN 'no_purchases'
              WHEN DATE {as_of} - h.most_recent_order_date <= 30 AND h.revenue_orders >= 3 THEN 'champion'
              WHEN DATE {as_of} - h.most_recent_order_date <= 90 AND h.revenue_orders >= 2 THEN 'loyal'
              WHEN DATE {as_of} - h.most_recent_order_date <= 30 THEN 'new_customer'
              WHEN DATE {as_of} - h.most_recent_order_date BETWEEN 91 AND 180 THEN 'at_risk'
              WHEN DATE {as_of} - h.most_recent_order_date > 180 THEN 'churned'
              ELSE 'one_time' END AS customer_segment,
         coalesce(h.revenue_orders, 0) >= 2 AS is_repeat_customer
  FROM customers c
  LEFT JOIN (
    SELECT customer_id, count(*) AS total_orders,
           count(*) FILTER (WHERE is_revenue_order = 1) AS revenue_orders,
           count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
           sum(net_revenue) FILTER (WHERE is_revenue_order = 1) AS lifetime_value,
           round(avg(CAST(net_revenue AS DOUBLE)) FILTER (WHERE is_revenue_order = 1), 4) AS avg_order_value,
           min(order_date) AS first_order_date, max(order_date) AS most_recent_order_date
    FROM orders_enriched WHERE customer_id IS NOT NULL GROUP BY customer_id
  ) h ON c.customer_id = h.customer_id
)"""

FCT_ORDERS = """
fct_orders AS (
  SELECT e.order_id, e.customer_id, e.order_date, e.order_month, e.order_year, e.status,
         e.order_size_segment, e.total_amount, e.shipping_amount, e.net_revenue, e.item_count,
         e.total_units, e.distinct_product_count, e.is_revenue_order,
         c.first_name AS customer_first_name, c.last_name AS customer_last_name,
         c.city AS customer_city, c.state AS customer_state, c.country AS customer_country,
         c.acquisition_channel, h.customer_segment
  FROM orders_enriched e
  LEFT JOIN staged_customers c ON e.customer_id = c.customer_id
  LEFT JOIN customer_history h ON e.customer_id = h.customer_id
)"""

DIM_CUSTOMERS = """
dim_customers AS (
  SELECT c.customer_id, c.email, c.first_name, c.last_name, c.first_name || ' ' || c.last_name AS full_name,
         c.acquisition_channel, h.customer_segment, h.total_orders, h.revenue_orders, h.lifetime_value,
         h.avg_order_value, h.days_since_last_order,
         CASE WHEN h.total_orders > 0 THEN 1 ELSE 0 END AS has_purchased,
         CASE WHEN h.lifetime_value >= 1000 THEN 1 ELSE 0 END AS is_high_value,
         CASE WHEN c.created_at >= CAST(DATE {as_of} - 30 AS TIMESTAMP) AT TIME ZONE 'UTC' THEN 'new'
              WHEN c.created_at >= CAST(DATE {as_of} - 365 AS TIMESTAMP) AT TIME ZONE 'UTC' THEN 'established'
              ELSE 'long_term' END AS account_tenure,
         c.city, c.state, c.country, h.first_order_date, h.most_recent_order_date, h.is_repeat_customer
  FROM staged_customers c JOIN customer_history h ON c.customer_id = h.customer_id
)"""

PRODUCT_REVENUE = """
staged_products AS (
  SELECT product_id, product_name, sku, lower(trim(category)) AS category,
         lower(trim(subcategory)) AS subcategory, CAST(price AS DECIMAL(18,2)) AS list_price,
         CAST(cost AS DECIMAL(18,2)) AS cost, stock_quantity AS catalog_stock_quantity,
         lower(trim(status)) AS status
  FROM products
),
product_sales AS (
  SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.line_total) AS revenue,
         round(avg(CAST(l.unit_price AS DOUBLE)), 4) AS avg_selling_price,
         CAST(sum(l.quantity) FILTER (WHERE o.order_date >= DATE {as_of} - 30) AS BIGINT) AS recent_units
  FROM order_lines l JOIN orders_enriched o ON l.order_id = o.order_id AND o.is_revenue_order = 1
  GROUP BY l.product_id
),
dim_products AS (
  SELECT p.product_id, p.product_name, p.category, p.subcategory, p.status, p.list_price, p.cost,
         coalesce(s.units, 0) AS total_units_sold,
         CAST(coalesce(s.revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         s.avg_selling_price,
         coalesce(s.recent_units, 0) AS units_last_30_days,
         CASE WHEN coalesce(s.revenue, 0) > 0 THEN round(CAST(s.revenue - coalesce(s.units, 0) * p.cost AS DOUBLE)
              / CAST(s.revenue AS DOUBLE), 4) END AS gross_margin_rate,
         CASE WHEN coalesce(s.revenue, 0) = 0 THEN 'no_sales'
              WHEN coalesce(s.recent_units, 0) >= 50 THEN 'top_seller'
              WHEN coalesce(s.recent_units, 0) >= 10 THEN 'steady_seller'
              WHEN coalesce(s.recent_units, 0) > 0 THEN 'slow_mover' ELSE 'stale' END AS performance_tier,
         CASE WHEN p.list_price <> 0 THEN round(CAST(p.list_price - p.cost AS DOUBLE)
              / CAST(p.list_price AS DOUBLE), 4) END AS list_margin_rate,
         CASE WHEN p.status = 'active' AND p.catalog_stock_quantity > 0 THEN 1 ELSE 0 END AS is_available,
         CASE WHEN p.catalog_stock_quantity > 0 THEN 1 ELSE 0 END AS is_in_stock
  FROM staged_products p LEFT JOIN product_sales s ON p.product_id = s.product_id
)"""

MOVEMENTS = """
staged_movements AS (
  SELECT movement_id, product_id, lower(trim(movement_type)) AS movement_type, quantity_change,
         reference_id, movement_date, CAST(unit_cost AS DECIMAL(10,2)) AS unit_cost, notes
  FROM (SELECT DISTINCT * FROM inventory_movements)
)"""

STAGED_RUNS = """
staged_runs AS (
  SELECT production_run_id, manufacturer_id, product_id, planned_quantity, actual_quantity,
         planned_start_date, actual_end_date, lower(trim(status)) AS status,
         CAST(cost_per_unit AS DECIMAL(10,2)) AS cost_per_unit, defects_found, quality_passed,
         CASE WHEN planned_quantity > 0 AND actual_quantity IS NOT NULL
              THEN round(CAST(actual_quantity AS DOUBLE) / planned_quantity, 4) END AS actual_yield_rate,
         CAST(round(actual_quantity * CAST(cost_per_unit AS DECIMAL(10,2)), 2) AS DECIMAL(18,2))
              AS total_production_cost
  FROM production_runs
)"""

FCT_INVENTORY_HEALTH = """
inventory_position AS (
  SELECT p.product_id,
         CAST(coalesce(m.net, 0) + p.stock_quantity AS BIGINT) AS on_hand,
         coalesce(m.sold30, 0) AS sold30,
         coalesce(r.pending, 0) AS pending,
         CAST(p.cost AS DECIMAL(18,2)) AS cost
  FROM products p
  LEFT JOIN (SELECT product_id, sum(quantity_change) AS net,
                    CAST(sum(abs(quantity_change)) FILTER (WHERE movement_type = 'sale'
                         AND movement_date >= DATE {as_of} - 30) AS BIGINT) AS sold30
             FROM staged_movements GROUP BY product_id) m ON p.product_id = m.product_id
  LEFT JOIN (SELECT product_id, CAST(sum(planned_quantity) AS BIGINT) AS pending FROM staged_runs
             WHERE status = 'in_progress' GROUP BY product_id) r ON p.product_id = r.product_id
),
fct_inventory_health AS (
  SELECT product_id, on_hand AS current_stock_on_hand, sold30 AS units_sold_last_30_days,
         sold30 / 30.0 AS avg_daily_sales_rate, pending AS pending_units_in_production,
         CAST(round(on_hand * cost, 2) AS DECIMAL(18,2)) AS inventory_value_at_cost,
         CASE WHEN sold30 > 0 THEN round(on_hand / (sold30 / 30.0), 1) END AS days_of_stock_remaining,
         CASE WHEN on_hand <= 0 OR (sold30 > 0 AND on_hand / (sold30 / 30.0) < 30) THEN 1 ELSE 0 END
              AS reorder_alert,
         CASE WHEN on_hand <= 0 THEN 'stockout'
              WHEN sold30 > 0 AND on_hand / (sold30 / 30.0) < 7 THEN 'critical'
              WHEN sold30 > 0 AND on_hand / (sold30 / 30.0) < 30 THEN 'low'
              WHEN sold30 > 0 AND on_hand / (sold30 / 30.0) > 120 THEN 'overstock'
              WHEN sold30 > 0 THEN 'healthy' ELSE 'no_velocity' END AS stock_health_status,
         coalesce(on_hand <= 0 OR (sold30 > 0 AND on_hand / (sold30 / 30.0) < 30), false) AND pending = 0
              AS needs_immediate_reorder
  FROM inventory_position
)"""

FCT_INVENTORY_MOVEMENTS = """
fct_inventory_movements AS (
  SELECT m.movement_id, m.product_id, m.movement_date,
         CAST(date_trunc('month', m.movement_date) AS DATE) AS movement_month,
         CAST(year(m.movement_date) AS INTEGER) AS movement_year, m.movement_type, m.quantity_change,
         abs(m.quantity_change) AS quantity_absolute,
         CASE WHEN m.quantity_change > 0 THEN 'inbound' WHEN m.quantity_change < 0 THEN 'outbound'
              ELSE 'neutral' END AS movement_direction,
         m.unit_cost, CAST(round(abs(m.quantity_change) * m.unit_cost, 2) AS DECIMAL(18,2)) AS movement_value,
         m.reference_id, m.notes, p.product_name, lower(trim(p.category)) AS category
  FROM staged_movements m LEFT JOIN products p ON m.product_id = p.product_id
)"""

SUPPLIER_PERFORMANCE = """
staged_pos AS (
  SELECT purchase_order_id, supplier_id, order_date, expected_delivery_date, actual_delivery_date,
         lower(trim(status)) AS status FROM purchase_orders
),
supplier_perf AS (
  SELECT s.supplier_id,
         coalesce(d.total_pos, 0) AS total_pos, coalesce(d.received_pos, 0) AS received_pos,
         coalesce(d.on_time, 0) AS on_time_deliveries, coalesce(d.late, 0) AS late_deliveries,
         d.avg_days_late,
         CASE WHEN coalesce(d.received_pos, 0) > 0 THEN round(d.on_time / d.received_pos, 4) END
              AS on_time_delivery_rate,
         CASE WHEN coalesce(f.ordered, 0) > 0 THEN round(f.received / f.ordered, 4) END AS actual_fill_rate,
         f.variance AS avg_cost_variance_pct,
         s.quoted_fill_rate, s.quality_rating
  FROM suppliers s
  LEFT JOIN (SELECT supplier_id, count(*) AS total_pos,
                    count(*) FILTER (WHERE status = 'received') AS received_pos,
                    count(*) FILTER (WHERE actual_delivery_date <= expected_delivery_date) AS on_time,
                    count(*) FILTER (WHERE actual_delivery_date > expected_delivery_date) AS late,
                    avg(actual_delivery_date - expected_delivery_date)
                        FILTER (WHERE actual_delivery_date > expected_delivery_date) AS avg_days_late
             FROM staged_pos GROUP BY supplier_id) d ON s.supplier_id = d.supplier_id
  LEFT JOIN (SELECT po.supplier_id, sum(i.qty_ordered) AS ordered, sum(coalesce(i.qty_received, 0)) AS received,
                    avg(CASE WHEN m.standard_cost > 0 THEN (i.unit_price - m.standard_cost) / m.standard_cost END)
                        AS variance
             FROM purchase_order_items i JOIN staged_pos po ON i.purchase_order_id = po.purchase_order_id
             LEFT JOIN raw_materials m ON i.material_id = m.material_id
             WHERE po.status IN ('received', 'partially_received')
             GROUP BY po.supplier_id) f ON s.supplier_id = f.supplier_id
),
dim_suppliers AS (
  SELECT supplier_id, total_pos, received_pos, on_time_deliveries, late_deliveries, avg_days_late,
         on_time_delivery_rate, actual_fill_rate, avg_cost_variance_pct, score AS supplier_score,
         CASE WHEN total_pos = 0 THEN 'unrated' WHEN score >= 85 THEN 'gold' WHEN score >= 70 THEN 'silver'
              WHEN score >= 55 THEN 'bronze' ELSE 'probation' END AS performance_tier
  FROM (SELECT *, round(coalesce(on_time_delivery_rate, quoted_fill_rate) * 40
                  + coalesce(actual_fill_rate, quoted_fill_rate) * 35 + quality_rating / 5 * 15
                  + CASE WHEN avg_cost_variance_pct IS NULL THEN 5 WHEN avg_cost_variance_pct <= 0 THEN 10
                         WHEN avg_cost_variance_pct <= 0.05 THEN 8 WHEN avg_cost_variance_pct <= 0.15 THEN 5
                         ELSE 2 END, 1) AS score
        FROM supplier_perf)
)"""

MANUFACTURER_PERFORMANCE = """
manufacturer_perf AS (
  SELECT m.manufacturer_id, m.avg_yield_rate, m.defect_rate, m.cost_per_unit_labor,
         coalesce(r.total_runs, 0) AS total_runs, coalesce(r.completed_runs, 0) AS completed_runs,
         CASE WHEN r.planned > 0 THEN round(r.actual / r.planned, 4) END AS overall_yield_rate,
         CASE WHEN r.actual > 0 THEN round(r.defects / r.actual, 6) END AS actual_defect_rate,
         CAST(coalesce(r.labor, 0) AS DECIMAL(18,2)) AS total_labor_cost,
         CAST(coalesce(mc.material, 0) AS DECIMAL(18,2)) AS total_material_cost,
         CASE WHEN r.actual > 0 THEN round(CAST(coalesce(r.labor, 0) + coalesce(mc.material, 0) AS DOUBLE)
              / r.actual, 4) END AS true_cost_per_unit
  FROM manufacturers m
  LEFT JOIN (SELECT manufacturer_id, count(*) AS total_runs,
                    count(*) FILTER (WHERE status = 'completed') AS completed_runs,
                    sum(planned_quantity) AS planned, sum(coalesce(actual_quantity, 0)) AS actual,
                    sum(coalesce(defects_found, 0)) AS defects,
                    sum(coalesce(total_production_cost, 0)) AS labor
             FROM staged_runs GROUP BY manufacturer_id) r ON m.manufacturer_id = r.manufacturer_id
  LEFT JOIN (SELECT r.manufacturer_id, sum(CAST(i.total_material_cost AS DECIMAL(14,2))) AS material
             FROM production_run_inputs i JOIN staged_runs r ON i.production_run_id = r.production_run_id
             GROUP BY r.manufacturer_id) mc ON m.manufacturer_id = mc.manufacturer_id
),
dim_manufacturers AS (
  SELECT manufacturer_id, total_runs, completed_runs, overall_yield_rate, actual_defect_rate,
         total_labor_cost, total_material_cost, true_cost_per_unit,
         round(overall_yield_rate - avg_yield_rate, 4) AS yield_variance,
         CASE WHEN total_runs = 0 THEN 'unrated'
              WHEN overall_yield_rate >= 0.92 AND actual_defect_rate <= 0.02 THEN 'tier_1'
              WHEN overall_yield_rate >= 0.85 AND actual_defect_rate <= 0.03 THEN 'tier_2'
              WHEN overall_yield_rate >= 0.75 THEN 'tier_3' ELSE 'under_review' END AS manufacturer_tier
  FROM manufacturer_perf
),
manufacturer_efficiency_score AS (
  SELECT manufacturer_id, round(
    CASE WHEN overall_yield_rate IS NULL THEN 20 WHEN overall_yield_rate >= avg_yield_rate THEN 40
         WHEN overall_yield_rate >= avg_yield_rate - 0.05 THEN 32
         WHEN overall_yield_rate >= avg_yield_rate - 0.10 THEN 24 ELSE 12 END
  + CASE WHEN actual_defect_rate IS NULL THEN 15 WHEN actual_defect_rate <= defect_rate THEN 30
         WHEN actual_defect_rate <= defect_rate * 1.5 THEN 21 WHEN actual_defect_rate <= defect_rate * 2 THEN 12
         ELSE 3 END
  + CASE WHEN true_cost_per_unit IS NULL THEN 10 WHEN true_cost_per_unit <= cost_per_unit_labor THEN 20
         WHEN true_cost_per_unit <= cost_per_unit_labor * 1.1 THEN 16
         WHEN true_cost_per_unit <= cost_per_unit_labor * 1.25 THEN 10 ELSE 4 END
  + CASE WHEN total_runs = 0 THEN 5 ELSE completed_runs * 10.0 / total_runs END, 1) AS efficiency_score
  FROM manufacturer_perf
)"""


def true_margin_ctes(grain: str) -> str:
    if grain == "input_line":
        material = """
material AS (
  SELECT r.product_id, CASE WHEN sum(coalesce(r.actual_quantity, 0)) > 0 THEN
         round(CAST(sum(CAST(i.total_material_cost AS DECIMAL(14,2))) AS DOUBLE)
               / sum(coalesce(r.actual_quantity, 0)), 4) END AS material_cost_per_unit
  FROM production_run_inputs i JOIN staged_runs r ON i.production_run_id = r.production_run_id
  WHERE r.status = 'completed' GROUP BY r.product_id
)"""
    else:
        material = """
material AS (
  SELECT r.product_id, CASE WHEN sum(coalesce(r.actual_quantity, 0)) > 0 THEN
         round(CAST(sum(i.cost) AS DOUBLE) / sum(coalesce(r.actual_quantity, 0)), 4) END AS material_cost_per_unit
  FROM (SELECT production_run_id, sum(CAST(total_material_cost AS DECIMAL(14,2))) AS cost
        FROM production_run_inputs GROUP BY production_run_id) i
  JOIN staged_runs r ON i.production_run_id = r.production_run_id
  WHERE r.status = 'completed' GROUP BY r.product_id
)"""
    return material + """,
labor AS (
  SELECT product_id, avg(CAST(cost_per_unit AS DOUBLE)) AS avg_labor_cost_per_unit
  FROM staged_runs WHERE status = 'completed' GROUP BY product_id
),
material_price AS (
  SELECT i.material_id, avg(i.unit_price) AS avg_purchase_price
  FROM purchase_order_items i JOIN purchase_orders po ON i.purchase_order_id = po.purchase_order_id
  WHERE lower(trim(po.status)) IN ('received', 'partially_received') GROUP BY i.material_id
),
logistics AS (
  SELECT r.product_id, avg(mp.avg_purchase_price * 0.08) AS logistics_cost_per_unit
  FROM production_run_inputs i JOIN staged_runs r ON i.production_run_id = r.production_run_id
  LEFT JOIN material_price mp ON i.material_id = mp.material_id
  WHERE r.status = 'completed' GROUP BY r.product_id
),
margin_base AS (
  SELECT p.product_id, p.product_name, d.avg_selling_price, CAST(p.cost AS DECIMAL(18,2)) AS catalog_cost,
         CAST(p.price AS DECIMAL(18,2)) AS list_price,
         ma.material_cost_per_unit, l.avg_labor_cost_per_unit,
         coalesce(lg.logistics_cost_per_unit, 0) AS logistics_cost_per_unit,
         coalesce(ma.material_cost_per_unit, 0) + coalesce(l.avg_labor_cost_per_unit, 0)
           + coalesce(lg.logistics_cost_per_unit, 0) AS true_landed_cost,
         CASE WHEN ma.material_cost_per_unit IS NOT NULL AND l.avg_labor_cost_per_unit IS NOT NULL
              THEN 1 ELSE 0 END AS has_true_cost_data
  FROM products p
  LEFT JOIN dim_products d ON p.product_id = d.product_id
  LEFT JOIN material ma ON p.product_id = ma.product_id
  LEFT JOIN labor l ON p.product_id = l.product_id
  LEFT JOIN logistics lg ON p.product_id = lg.product_id
),
margin_rates AS (
  SELECT *,
         CASE WHEN list_price > 0 THEN round(CAST(list_price - catalog_cost AS DOUBLE) / CAST(list_price AS DOUBLE), 4)
              END AS catalog_margin_rate,
         CASE WHEN avg_selling_price > 0 AND true_landed_cost > 0
              THEN round((avg_selling_price - true_landed_cost) / avg_selling_price, 4) END AS true_margin_rate
  FROM margin_base
),
fct_true_margin AS (
  SELECT product_id, product_name, avg_selling_price, catalog_cost, material_cost_per_unit, avg_labor_cost_per_unit,
         logistics_cost_per_unit, true_landed_cost, has_true_cost_data, catalog_margin_rate, true_margin_rate,
         round(catalog_margin_rate - true_margin_rate, 4) AS margin_gap,
         CASE WHEN catalog_cost > 0 THEN round((true_landed_cost - catalog_cost) / catalog_cost, 4) END
           AS cost_variance_pct,
         CASE WHEN true_margin_rate IS NULL THEN 'unknown' WHEN true_margin_rate < 0 THEN 'negative'
              WHEN true_margin_rate < 0.10 THEN 'critical' WHEN true_margin_rate < 0.20 THEN 'at_risk'
              WHEN true_margin_rate < 0.35 THEN 'acceptable' WHEN true_margin_rate < 0.50 THEN 'good'
              ELSE 'excellent' END AS margin_health,
         CASE WHEN true_margin_rate < 0.20 THEN 1 ELSE 0 END AS margin_risk_flag
  FROM margin_rates
)"""


ORDER_CTES = [CURRENT_ORDERS, ORDER_LINES, ORDERS_ENRICHED]
CUSTOMER_CTES = ORDER_CTES + [STAGED_CUSTOMERS, CUSTOMER_HISTORY]
FCT_ORDERS_CTES = CUSTOMER_CTES + [FCT_ORDERS]
DIM_CUSTOMERS_CTES = CUSTOMER_CTES + [DIM_CUSTOMERS]
DIM_PRODUCTS_CTES = ORDER_CTES + [PRODUCT_REVENUE]
INVENTORY_CTES = [MOVEMENTS, STAGED_RUNS, FCT_INVENTORY_HEALTH]

STAGED_ORDERS_SQL = with_ctes(CURRENT_ORDERS, "SELECT * FROM current_orders")
STAGED_CUSTOMERS_SQL = with_ctes(STAGED_CUSTOMERS, "SELECT * FROM staged_customers")
STAGED_ORDER_ITEMS_SQL = with_ctes(ORDER_LINES, "SELECT * FROM order_lines")
STAGED_PRODUCTS_SQL = with_ctes(
    PRODUCT_REVENUE.split("),\nproduct_sales")[0] + ")",
    "SELECT product_id, product_name, sku, category, subcategory, list_price, cost, "
    "catalog_stock_quantity, status FROM staged_products",
)
STAGED_PURCHASE_ORDER_ITEMS_SQL = """
SELECT po_item_id, purchase_order_id, material_id, qty_ordered, qty_received,
       CAST(unit_price AS DECIMAL(10,4)) AS unit_price, CAST(total_cost AS DECIMAL(14,2)) AS total_cost,
       CASE WHEN qty_ordered > 0 AND qty_received IS NOT NULL
            THEN round(CAST(qty_received AS DOUBLE) / qty_ordered, 4) END AS line_fill_rate
FROM purchase_order_items"""
STAGED_PRODUCTION_RUNS_SQL = with_ctes(STAGED_RUNS, "SELECT * FROM staged_runs")
ORDERS_ENRICHED_SQL = with_ctes(*ORDER_CTES, "SELECT * FROM orders_enriched")
CUSTOMER_ORDER_HISTORY_SQL = with_ctes(*CUSTOMER_CTES, "SELECT * FROM customer_history")
FCT_ORDERS_SQL = with_ctes(*FCT_ORDERS_CTES, "SELECT * FROM fct_orders")
DIM_CUSTOMERS_SQL = with_ctes(
    *DIM_CUSTOMERS_CTES,
    "SELECT customer_id, email, first_name, last_name, full_name, acquisition_channel, customer_segment, "
    "total_orders, revenue_orders, lifetime_value, avg_order_value, days_since_last_order, has_purchased, "
    "is_high_value, account_tenure FROM dim_customers",
)
DIM_PRODUCTS_SQL = with_ctes(
    *DIM_PRODUCTS_CTES,
    "SELECT product_id, category, status, list_price, cost, total_units_sold, total_revenue, "
    "avg_selling_price, units_last_30_days, gross_margin_rate, performance_tier, list_margin_rate, "
    "is_available FROM dim_products",
)
FCT_INVENTORY_HEALTH_SQL = with_ctes(*INVENTORY_CTES, "SELECT * FROM fct_inventory_health")
FCT_INVENTORY_MOVEMENTS_SQL = with_ctes(MOVEMENTS, FCT_INVENTORY_MOVEMENTS, "SELECT * FROM fct_inventory_movements")
DIM_SUPPLIERS_SQL = with_ctes(SUPPLIER_PERFORMANCE, "SELECT * FROM dim_suppliers")
DIM_MANUFACTURERS_SQL = with_ctes(STAGED_RUNS, MANUFACTURER_PERFORMANCE, "SELECT * FROM dim_manufacturers")
MANUFACTURER_EFFICIENCY_SCORE_SQL = with_ctes(
    STAGED_RUNS, MANUFACTURER_PERFORMANCE, "SELECT * FROM manufacturer_efficiency_score"
)
TRUE_MARGIN_CTES = DIM_PRODUCTS_CTES + [STAGED_RUNS]
TRUE_MARGIN_COLUMNS_SQL = (
    "SELECT product_id, avg_selling_price, catalog_cost, material_cost_per_unit, avg_labor_cost_per_unit, "
    "logistics_cost_per_unit, true_landed_cost, has_true_cost_data, catalog_margin_rate, true_margin_rate, "
    "margin_gap, margin_health, margin_risk_flag FROM fct_true_margin"
)
FCT_TRUE_MARGIN_SQL = with_ctes(*TRUE_MARGIN_CTES, true_margin_ctes("input_line"), TRUE_MARGIN_COLUMNS_SQL)
FCT_TRUE_MARGIN_RUN_GRAIN_SQL = with_ctes(*TRUE_MARGIN_CTES, true_margin_ctes("run"), TRUE_MARGIN_COLUMNS_SQL)
TRUE_MARGIN_FLAGS_SQL = with_ctes(*TRUE_MARGIN_CTES, true_margin_ctes("input_line"), """
SELECT product_id, product_name, true_landed_cost, catalog_cost, cost_variance_pct, margin_gap,
       CASE WHEN cost_variance_pct > 0.10 THEN 1 ELSE 0 END AS has_significant_cost_overrun,
       CASE WHEN margin_gap > 0.05 THEN 1 ELSE 0 END AS catalog_overstates_margin
FROM fct_true_margin""")
SUPPLIER_RISK_FLAGS_SQL = with_ctes(SUPPLIER_PERFORMANCE, """
SELECT d.supplier_id, s.supplier_name, d.performance_tier, d.supplier_score, d.avg_days_late,
       CASE WHEN d.performance_tier IN ('gold', 'silver') THEN 1 ELSE 0 END AS is_high_performing,
       CASE WHEN d.performance_tier = 'probation' THEN 1 ELSE 0 END AS is_at_risk,
       CASE WHEN d.avg_days_late > 5 THEN 1 ELSE 0 END AS is_chronically_late
FROM dim_suppliers d JOIN suppliers s ON d.supplier_id = s.supplier_id""")
MANUFACTURER_RISK_FLAGS_SQL = with_ctes(STAGED_RUNS, MANUFACTURER_PERFORMANCE, """
SELECT d.manufacturer_id, m.manufacturer_name, d.manufacturer_tier, d.actual_defect_rate, d.yield_variance,
       CASE WHEN d.manufacturer_tier IN ('tier_1', 'tier_2') THEN 1 ELSE 0 END AS is_preferred_manufacturer,
       CASE WHEN d.actual_defect_rate > m.defect_rate * 1.5 THEN 1 ELSE 0 END AS has_elevated_defects,
       CASE WHEN d.yield_variance < -0.05 THEN 1 ELSE 0 END AS has_yield_shortfall
FROM dim_manufacturers d JOIN manufacturers m ON d.manufacturer_id = m.manufacturer_id""")
INVENTORY_ALERT_FLAGS_SQL = with_ctes(*INVENTORY_CTES, """
SELECT product_id, stock_health_status, needs_immediate_reorder,
       current_stock_on_hand + pending_units_in_production AS total_available_stock,
       CASE WHEN stock_health_status = 'stockout' THEN 1 ELSE 0 END AS is_stockout,
       CASE WHEN stock_health_status = 'critical' THEN 1 ELSE 0 END AS is_critical,
       CASE WHEN stock_health_status = 'overstock' THEN 1 ELSE 0 END AS is_overstock
FROM fct_inventory_health""")
PRODUCT_LIST_MARGINS_SQL = with_ctes(*DIM_PRODUCTS_CTES, """
SELECT product_id, list_price, cost, CAST(round(list_price - cost, 2) AS DECIMAL(18,2)) AS list_margin_dollars,
       list_margin_rate, is_in_stock, is_available
FROM dim_products""")
