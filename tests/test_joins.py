"""Join helpers: the null-spreading left join equals the plain one; one-row aggregates combine exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.joins import left_join_spreading_null_keys, side_by_side


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_string_keys_match_plain_left_join(spark):
    left = spark.createDataFrame(
        [("o1", "c1", 10), ("o2", None, 20), ("o3", None, 30), ("o4", "c9", 40), ("o5", "c2", None),
         ("o6", "c1", 60), ("o6", "c1", 60)],
        "order_id string, customer_id string, amount int",
    )
    # A right-side key that equals a salt value must still not match a null-key row.
    salt_like = left.where(F.col("order_id") == "o2").select(F.xxhash64("order_id").cast("string")).first()[0]
    right = spark.createDataFrame(
        [("c1", "north"), ("c2", None), ("c2", "south"), (None, "nowhere"), (salt_like, "salted")],
        "customer_id string, region string",
    )
    got = left_join_spreading_null_keys(left, right, "customer_id", "order_id")
    want = left.join(right, "customer_id", "left")
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)
    assert got.where(F.col("customer_id").isNull()).where(F.col("region").isNotNull()).count() == 0


def test_integral_keys_match_plain_left_join(spark):
    left = spark.createDataFrame(
        [(1, 5), (2, None), (3, 7), (4, None)], "order_id int, customer_id int"
    )
    right = spark.createDataFrame([(5, "a"), (7, "b"), (8, "c")], "customer_id int, name string")
    got = left_join_spreading_null_keys(left, right, "customer_id", "order_id")
    assert _rows(got) == _rows(left.join(right, "customer_id", "left"))


def test_other_key_types_are_refused(spark):
    left = spark.createDataFrame([(1, None)], "order_id int, customer_id date")
    right = spark.createDataFrame([], "customer_id date, name string")
    with pytest.raises(TypeError):
        left_join_spreading_null_keys(left, right, "customer_id", "order_id")


def test_side_by_side_places_one_row_aggregates_in_one_row(spark):
    orders = spark.createDataFrame([(1, 10.0), (2, None), (3, 5.5)], "order_id int, amount double")
    empty = spark.createDataFrame([], "customer_id string")
    combined = side_by_side(
        orders.agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")),
        empty.agg(F.count(F.lit(1)).alias("customers"), F.max("customer_id").alias("last_customer")),
    )
    assert combined.columns == ["orders", "amount", "customers", "last_customer"]
    assert [tuple(r) for r in combined.collect()] == [(3, 15.5, 0, None)]
    assert dict(combined.dtypes) == {"orders": "bigint", "amount": "double", "customers": "bigint",
                                     "last_customer": "string"}
    with pytest.raises(ValueError):
        side_by_side(orders.agg(F.count(F.lit(1)).alias("n")), empty.agg(F.count(F.lit(1)).alias("n")))
