"""Join helpers: keys that are often missing, and one-row aggregates side by side.

A left join on a nullable key sends every left row whose key is null to the
single partition the null hash lands in, although none of them can match. When
a large share of the rows lack the key (orders placed without a customer
account, say), that one reduce task holds all of them.
``left_join_spreading_null_keys`` joins on (key or a salt, key-is-missing):
rows with a key join as before, rows without one carry a salt taken from
another column of their own (spreading them over all partitions) and a flag the
right side never has, so they still match nothing and keep null right-side
columns. The result equals ``left.join(right, key, "left")``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

_JOIN_KEY = "_join_key"
_KEY_MISSING = "_key_missing"


def _salt(spread_by: str, key_type) -> Column:
    """A value of the key's type derived from ``spread_by``; it only decides the partition."""
    h = F.xxhash64(F.col(spread_by))
    if isinstance(key_type, StringType):
        return h.cast("string")
    if isinstance(key_type, IntegralType):
        return F.pmod(h, F.lit(127)).cast(key_type)
    raise TypeError(f"null-key spreading supports string and integral keys, not {key_type.simpleString()}")


def left_join_spreading_null_keys(left: DataFrame, right: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``left.join(right, key, "left")`` with null-key rows of ``left`` spread by ``spread_by``.

    Output columns are those of the plain using-join: ``key``, the other left
    columns, then the other right columns.
    """
    key_type = left.schema[key].dataType
    salted = left.select(
        "*",
        F.coalesce(F.col(key), _salt(spread_by, key_type)).alias(_JOIN_KEY),
        F.col(key).isNull().alias(_KEY_MISSING),
    )
    others = [c for c in right.columns if c != key]
    keyed = right.select(F.col(key).alias(_JOIN_KEY), F.lit(False).alias(_KEY_MISSING), *others)
    joined = salted.join(keyed, [_JOIN_KEY, _KEY_MISSING], "left")
    left_rest = [c for c in left.columns if c != key]
    return joined.select(key, *left_rest, *others)


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into a single row, without a join.

    Each frame must be a global aggregate (exactly one row) and the frames
    must not share column names. The frames are stacked with the columns they
    lack set to null, and one global aggregate keeps each column's only value.
    """
    names = [c for df in one_row_frames for c in df.columns]
    if len(names) != len(set(names)):
        raise ValueError(f"one-row frames share column names: {sorted(names)}")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row_frames)
    return stacked.agg(*[F.max(c).alias(c) for c in names])
