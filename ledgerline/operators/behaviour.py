"""How customers come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import MONEY, month_start
from ledgerline.operators.intermediate import is_revenue_status


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the month of their first revenue order, and how many order again later.

    ``orders`` are staged current orders. They are reduced to one row per customer and
    month before anything looks at a customer's months together.
    """
    months = (
        orders.where(is_revenue_status("status") & F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum(F.col("total_amount") - F.col("shipping_amount")).alias("net"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", since.alias("months_since_first")).agg(
        F.count("*").alias("active_customers"), F.coalesce(F.sum("net"), F.lit(0)).cast(MONEY).alias("net_revenue"))
    # All of a cohort's customers are active in its first month.
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since_first", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"), "net_revenue")


def products_bought_together(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every pair of products that share a revenue order, and their lift over chance.

    ``orders`` are staged current orders. An order holds a product once, however many
    lines name it. The work grows with the pairs within each order, not within a product.
    """
    revenue = orders.where(is_revenue_status("status")).select("order_id")
    baskets = order_items.select("order_id", "product_id").distinct().join(revenue, "order_id").checkpoint()
    total = baskets.select(F.countDistinct("order_id")).first()[0]
    sold = baskets.where("product_id IS NOT NULL")
    a, b = (sold.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b") \
        .agg(F.count("*").alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(sold.groupBy(F.col("product_id").alias(f"product_{x}")).agg(F.count("*").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
