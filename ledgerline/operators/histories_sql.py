"""DuckDB reference SQL of the history, purchasing and behaviour models, from the raw tables."""

CURRENT_ORDERS = """
current_orders AS (
    SELECT * REPLACE (lower(trim(status)) AS status) FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
revenue_orders AS (SELECT * FROM current_orders WHERE status IN ('delivered', 'shipped', 'processing'))
"""

SUPPLIER_PURCHASE_HISTORY_SQL = """
WITH po AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM purchase_orders),
spend AS (
    SELECT supplier_id, sum(total_cost::DECIMAL(18,2)) AS spend FROM purchase_order_items JOIN po USING (purchase_order_id)
    WHERE status IN ('received', 'partially_received') GROUP BY 1)
SELECT s.supplier_id, any_value(payment_terms_days) AS payment_terms_days,
    count(*) FILTER (po.status = 'cancelled') AS cancelled_pos,
    count(*) FILTER (po.status IN ('received', 'partially_received')) AS fulfilled_po_count,
    min(order_date) AS first_po_date, max(order_date) AS most_recent_po_date,
    coalesce(any_value(spend), 0) AS total_po_spend, any_value(avg_lead_time_days) AS quoted_lead_time_days,
    avg(date_diff('day', order_date, actual_delivery_date)) AS avg_actual_lead_time_days
FROM suppliers s LEFT JOIN po USING (supplier_id) LEFT JOIN spend ON spend.supplier_id = s.supplier_id
GROUP BY 1
"""

MANUFACTURER_RUN_HISTORY_SQL = """
WITH runs AS (SELECT * REPLACE (lower(trim(status)) AS status) FROM production_runs),
inputs AS (
    SELECT manufacturer_id, sum(total_material_cost::DECIMAL(18,2)) AS material, count(DISTINCT material_id) AS materials
    FROM production_run_inputs JOIN runs USING (production_run_id) GROUP BY 1),
made AS (
    SELECT manufacturer_id, count(*) FILTER (status = 'cancelled') AS cancelled, count(*) FILTER (status = 'in_progress') AS going,
        sum(planned_quantity) AS planned, sum(actual_quantity) AS actual, sum(defects_found) AS defects,
        avg(date_diff('day', planned_start_date, actual_end_date)) AS days,
        sum(actual_quantity * cost_per_unit::DECIMAL(10,2)) AS labor, min(planned_start_date) AS first_day,
        max(coalesce(actual_end_date, planned_start_date)) AS last_day, count(DISTINCT product_id) AS products
    FROM runs GROUP BY 1)
SELECT m.manufacturer_id, production_capacity_units, coalesce(cancelled, 0) AS cancelled_runs,
    coalesce(going, 0) AS in_progress_runs, coalesce(planned, 0) AS total_planned_units,
    coalesce(actual, 0) AS total_actual_units, coalesce(defects, 0) AS total_defects, days AS avg_run_duration_days,
    coalesce(labor, 0) + coalesce(material, 0) AS total_manufacturing_cost,
    CASE WHEN actual > 0 THEN round(coalesce(labor, 0)::DOUBLE / actual, 4) END AS avg_labor_cost_per_unit,
    first_day AS first_run_date, last_day AS most_recent_run_date, products AS distinct_products_made,
    coalesce(materials, 0) AS distinct_materials_used
FROM manufacturers m LEFT JOIN made USING (manufacturer_id) LEFT JOIN inputs ON inputs.manufacturer_id = m.manufacturer_id
"""

PRODUCT_SALES_HISTORY_SQL = "WITH " + CURRENT_ORDERS + """,
sold AS (SELECT i.*, order_date FROM (SELECT DISTINCT ON (order_item_id) * FROM order_items) i JOIN revenue_orders USING (order_id))
SELECT p.product_id, count(s.order_item_id) AS total_line_items,
    coalesce(sum(s.discount_amount::DECIMAL(18,2)), 0) AS total_discounts_given,
    min(order_date) AS first_sold_date, max(order_date) AS last_sold_date,
    count(*) FILTER (order_date >= DATE {as_of} - 30) AS orders_last_30_days
FROM products p LEFT JOIN sold s USING (product_id) GROUP BY 1
"""

MONTH_END_INVENTORY_VALUE_SQL = """
WITH moves AS (SELECT DISTINCT ON (movement_id) * FROM inventory_movements),
ends AS (
    SELECT last_day(m::DATE) AS month_end
    FROM generate_series((SELECT date_trunc('month', min(movement_date))::TIMESTAMP FROM moves), {as_of}::TIMESTAMP, INTERVAL 1 MONTH) t(m)
    WHERE last_day(m::DATE) <= DATE {as_of})
SELECT product_id, month_end,
    coalesce(sum(quantity_change) FILTER (last_day(movement_date) = month_end), 0) AS net_change,
    any_value(stock_quantity) + coalesce(sum(quantity_change), 0) AS units_on_hand,
    round((any_value(stock_quantity) + coalesce(sum(quantity_change), 0)) * any_value(cost)::DECIMAL(18,2), 2) AS inventory_value
FROM products CROSS JOIN ends LEFT JOIN moves USING (product_id)
WHERE movement_date IS NULL OR movement_date <= month_end
GROUP BY 1, 2
UNION ALL
SELECT product_id, month_end, 0, stock_quantity, round(stock_quantity * cost::DECIMAL(18,2), 2)
FROM products p CROSS JOIN ends
WHERE EXISTS (FROM moves m WHERE m.product_id = p.product_id)
    AND NOT EXISTS (FROM moves m WHERE m.product_id = p.product_id AND movement_date <= month_end)
"""

SUPPLIER_MATERIAL_COVERAGE_SQL = """
SELECT s.supplier_id, count(DISTINCT material_id) AS materials_supplied,
    count(*) FILTER (is_primary_supplier) AS primary_material_count, avg(quoted_unit_price) AS avg_quoted_price
FROM suppliers s LEFT JOIN supplier_materials USING (supplier_id) GROUP BY 1
"""

CHEAPEST_MATERIAL_SOURCE_SQL = """
WITH offers AS (
    SELECT * FROM supplier_materials SEMI JOIN suppliers USING (supplier_id)
    WHERE quoted_unit_price IS NOT NULL AND DATE {as_of} BETWEEN contract_start_date AND coalesce(contract_end_date, DATE '9999-12-31')),
best AS (FROM offers QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY quoted_unit_price, lead_time_days, supplier_id) = 1),
counts AS (
    SELECT material_id, count(DISTINCT supplier_id) AS n, min(quoted_unit_price) FILTER (is_primary_supplier) AS primary_price
    FROM offers GROUP BY 1)
SELECT r.material_id, coalesce(n, 0) AS supplier_count, b.supplier_id AS cheapest_supplier_id,
    b.quoted_unit_price AS cheapest_unit_price, b.lead_time_days AS cheapest_lead_time_days,
    primary_price AS primary_unit_price, primary_price - b.quoted_unit_price AS saving_per_unit
FROM raw_materials r LEFT JOIN best b USING (material_id) LEFT JOIN counts c ON c.material_id = r.material_id
"""

PURCHASE_PRICES_AGAINST_QUOTES_SQL = """
WITH lines AS (
    SELECT i.*, supplier_id, order_date FROM purchase_order_items i JOIN purchase_orders USING (purchase_order_id)
    WHERE lower(trim(status)) IN ('received', 'partially_received')),
priced AS (
    SELECT l.*, c.quoted_unit_price AS quote FROM lines l LEFT JOIN supplier_materials c
        ON c.supplier_id = l.supplier_id AND c.material_id = l.material_id AND c.quoted_unit_price IS NOT NULL
        AND order_date BETWEEN contract_start_date AND coalesce(contract_end_date, DATE '9999-12-31')
    QUALIFY row_number() OVER (PARTITION BY po_item_id ORDER BY contract_start_date DESC, supplier_material_id DESC) = 1)
SELECT supplier_id, material_id, count(*) AS line_count, sum(total_cost::DECIMAL(18,2)) AS total_spend,
    count(quote) AS quoted_line_count,
    coalesce(sum(total_cost::DECIMAL(18,2)) FILTER (quote IS NULL), 0) AS off_contract_spend,
    sum(qty_ordered * (unit_price::DECIMAL(10,4) - quote::DECIMAL(10,4))) AS overpaid_amount
FROM priced GROUP BY 1, 2
"""

ORDER_VERSION_HISTORY_SQL = """
SELECT order_id, row_number() OVER w AS version_number, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
    lead(updated_at) OVER w IS NULL AS is_current, customer_id, order_date, lower(trim(status)) AS status,
    total_amount, shipping_amount, discount_amount
FROM (SELECT DISTINCT ON (order_id, updated_at) * FROM shop_orders)
WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH " + CURRENT_ORDERS + """,
months AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month,
        min(date_trunc('month', order_date)::DATE) OVER (PARTITION BY customer_id) AS cohort
    FROM revenue_orders WHERE customer_id IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS size FROM months GROUP BY 1)
SELECT cohort AS cohort_month, date_diff('month', cohort, month) AS months_since_first, any_value(size) AS cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / any_value(size) AS retention_rate,
    coalesce(sum(total_amount::DECIMAL(18,2) - shipping_amount::DECIMAL(18,2)), 0) AS net_revenue
FROM months JOIN sizes USING (cohort) GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH " + CURRENT_ORDERS + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM order_items SEMI JOIN revenue_orders USING (order_id)),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
    p.n::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""
