"""What the goods sold have cost, first in first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_start
from ledgerline.operators.joins import left_join_spreading_null_keys

STRETCH_ROWS = 100_000
OPENING_DATE = "0001-01-01"  # before every movement


def run_unit_costs(runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """What a unit of each production run has cost: its labour, and its materials spread over the units made."""
    materials = inputs.groupBy("production_run_id").agg(F.sum("total_material_cost").cast("double").alias("materials"))
    made = runs.where("actual_quantity > 0").join(materials, "production_run_id", "left")
    return made.select("production_run_id", (F.col("cost_per_unit").cast("double")
                                             + F.coalesce("materials", F.lit(0.0)) / F.col("actual_quantity")).alias("run_cost"))


def _number_units(moves: DataFrame) -> DataFrame:
    """Give each movement the range of unit numbers it moves, counted per product and direction.

    Days are summed first and numbered from these sums, so that only one day of a product is
    ever put in order as single movements. ``width`` is how many units of the product make
    a stretch of about ``STRETCH_ROWS`` movements.
    """
    day = ["product_id", "incoming", "movement_date"]
    earlier = Window.partitionBy("product_id", "incoming").orderBy("movement_date").rowsBetween(Window.unboundedPreceding, -1)
    product = Window.partitionBy("product_id")
    stretches = F.ceil(F.sum("day_rows").over(product) / STRETCH_ROWS)
    days = moves.groupBy(*day).agg(F.sum("units").alias("day_units"), F.count("*").alias("day_rows")).select(
        *day, F.coalesce(F.sum("day_units").over(earlier), F.lit(0)).alias("before"),
        F.ceil(F.sum("day_units").over(product) / stretches).alias("width"))
    same_day = Window.partitionBy(*day).orderBy("movement_id").rowsBetween(Window.unboundedPreceding, 0)
    return moves.join(days, day).withColumn("end", F.col("before") + F.sum("units").over(same_day)) \
        .withColumn("start", F.col("end") - F.col("units"))


def fifo_cost_of_sales(products: DataFrame, movements: DataFrame, runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Units sold per product and month, at the cost of exactly those units.

    The n-th unit that leaves a product's stock is the n-th that came in, opening stock
    first. Units from a production run cost what the run has cost, others what their
    movement says. Units that never came in, or without a cost, are counted as uncosted.

    All arguments are staged datasets. Both directions number their units; the numbers are cut into
    stretches, and each stretch of a product is matched on its own, in one pass over its movements.
    """
    opening = products.where("catalog_stock_quantity > 0").select(
        "product_id", F.lit("").alias("movement_id"), F.lit("opening").alias("movement_type"), F.lit(OPENING_DATE).cast("date").alias("movement_date"),
        F.col("catalog_stock_quantity").alias("quantity_change"), F.lit(None).cast("string").alias("reference_id"), F.col("cost").alias("unit_cost"))
    moves = movements.where("quantity_change <> 0").select(opening.columns).unionByName(opening).select(
        "product_id", "movement_id", "movement_type", "movement_date", "unit_cost",
        (F.col("quantity_change") > 0).alias("incoming"), F.abs(F.col("quantity_change").cast("bigint")).alias("units"),
        F.when((F.col("movement_type") == "production_receipt") & (F.col("quantity_change") > 0), F.col("reference_id")).alias("production_run_id"))
    costs = run_unit_costs(runs, inputs).withColumn("from_run", F.lit(True))
    moves = left_join_spreading_null_keys(_number_units(moves), costs, "production_run_id", spread_by="movement_id")
    sold = (F.col("movement_type") == "sale") & ~F.col("incoming")
    moves = moves.select(
        "product_id", "incoming", "start", "end", "width", F.when(sold, month_start("movement_date")).alias("sale_month"),
        F.when(F.col("from_run"), F.col("run_cost")).otherwise(F.col("unit_cost").cast("double")).alias("cost"))

    covered = F.sequence(F.expr("start div width"), F.expr("(end - 1) div width"))
    parts = moves.withColumn("stretch", F.explode(covered)) \
        .withColumn("start", F.greatest("start", F.col("stretch") * F.col("width"))) \
        .withColumn("end", F.least("end", (F.col("stretch") + 1) * F.col("width")))
    in_order = Window.partitionBy("product_id", "stretch").orderBy("start")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)

    def latest(chosen, value: str):
        return F.last(F.when(chosen, F.struct("end", value)), ignorenulls=True).over(so_far)

    # Between two starts, all units came in with one movement and left with one.
    runs_of_units = parts.select(
        "product_id", "start", F.lead("start").over(in_order).alias("next"),
        latest(F.col("incoming"), "cost").alias("came"), latest(~F.col("incoming"), "sale_month").alias("went")
    ).where("went.sale_month IS NOT NULL")
    units = F.greatest(F.least("next", "went.end") - F.col("start"), F.lit(0))
    known = F.when(F.col("came.cost").isNotNull(), F.greatest(F.least("next", "went.end", "came.end") - F.col("start"), F.lit(0))).otherwise(0)
    return runs_of_units.select("product_id", F.col("went.sale_month").alias("sale_month"), units.alias("units"), known.alias("known"), F.col("came.cost").alias("cost")) \
        .where("units > 0").groupBy("product_id", "sale_month").agg(
            F.sum("units").cast("bigint").alias("units_sold"),
            F.coalesce(F.sum(F.col("known") * F.col("cost")), F.lit(0.0)).alias("cost_of_sales"),
            F.sum(F.col("units") - F.col("known")).cast("bigint").alias("uncosted_units"))
