"""Reference SQL (DuckDB dialect) for the data-quality tests, used by the test suite.

The generic tests are generated from the same declarations the Spark jobs use
(keys, references, accepted values), one SELECT per table glued with UNION ALL.
"""

from __future__ import annotations

from ledgerline.operators.marts_sql import (
    CURRENT_ORDERS,
    DIM_CUSTOMERS,
    FCT_ORDERS_CTES,
    MOVEMENTS,
    with_ctes,
)
from ledgerline.operators.quality import NOT_NULL_COLUMNS
from ledgerline.sources.schemas import ACCEPTED_VALUES, REFERENCES, SOURCES, key_column

ORPHAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT order_item_id, order_id, product_id,
       'order_item references non-existent order_id' AS failure_reason
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)"""

ORDERS_WITHOUT_ITEMS_SQL = with_ctes(CURRENT_ORDERS, """
SELECT order_id, status, order_date, total_amount, 'revenue order has no line items' AS failure_reason
FROM current_orders o
WHERE status IN ('delivered', 'shipped', 'processing')
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)""")

REVENUE_CUSTOMERS_WITHOUT_ORDERS_SQL = with_ctes(*FCT_ORDERS_CTES, """
SELECT h.customer_id, h.revenue_orders, CAST(0 AS BIGINT) AS fct_revenue_rows
FROM customer_history h
WHERE h.revenue_orders > 0
  AND NOT EXISTS (SELECT 1 FROM fct_orders f WHERE f.customer_id = h.customer_id AND f.is_revenue_order = 1)""")

REVENUE_RECONCILES_SQL = with_ctes(*FCT_ORDERS_CTES, DIM_CUSTOMERS, """
SELECT fct_revenue, dim_ltv, CAST(fct_revenue - dim_ltv AS DECIMAL(18,2)) AS difference
FROM (SELECT CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18,2)) AS fct_revenue
      FROM fct_orders WHERE is_revenue_order = 1) f,
     (SELECT CAST(coalesce(sum(lifetime_value), 0) AS DECIMAL(18,2)) AS dim_ltv FROM dim_customers) d
WHERE abs(fct_revenue - dim_ltv) > 1.00""")

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(key_value AS VARCHAR) AS key_value, CAST(sum(n) AS BIGINT) AS occurrences,
       count(*) AS distinct_rows
FROM (SELECT {key_column(t)} AS key_value, count(*) AS n FROM {t} WHERE {key_column(t)} IS NOT NULL GROUP BY ALL)
GROUP BY key_value HAVING sum(n) > 1"""
    .replace(f"SELECT {key_column(t)} AS key_value, count(*) AS n FROM {t}",
             f"SELECT {key_column(t)} AS key_value, * EXCLUDE ({key_column(t)}), count(*) AS n FROM {t}")
    for t in SOURCES
)

NULL_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t, columns in NOT_NULL_COLUMNS.items() for c in columns
)

BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col}' AS child, {col} AS missing_value, count(*) AS child_rows
FROM (SELECT DISTINCT * FROM {child}) c
WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key_column(parent)} = c.{col})
GROUP BY {col}"""
    for child, col, parent in REFERENCES
)

UNACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}.{c}' AS column_name, lower(trim({c})) AS bad_value, count(*) AS rows FROM {t}
WHERE {c} IS NOT NULL AND lower(trim({c})) NOT IN ({", ".join(f"'{v}'" for v in allowed)})
GROUP BY 2"""
    for t, c, allowed in ACCEPTED_VALUES
)

QUARANTINE_BAD_MOVEMENTS_SQL = with_ctes(MOVEMENTS, """
SELECT movement_id, product_id, movement_type, quantity_change, movement_date, reason FROM (
  SELECT m.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = m.product_id) THEN 'unknown_product'
    WHEN movement_type IS NULL OR movement_type NOT IN
         ('production_receipt', 'sale', 'return', 'adjustment', 'damaged_write_off') THEN 'bad_type'
    WHEN (movement_type IN ('sale', 'damaged_write_off') AND quantity_change > 0)
      OR (movement_type IN ('production_receipt', 'return') AND quantity_change < 0) THEN 'wrong_sign'
    WHEN movement_date > DATE {as_of} THEN 'future_date' END AS reason
  FROM staged_movements m) WHERE reason IS NOT NULL""")

