"""Mix the sources of a corpus to target weights.

Each source gets a target number of words; its documents are then copied
``target / size`` times. That number has a fraction, which dependent (pivotal)
rounding turns into whole copies: two documents with fractional copies move mass,
counted in words, from one to the other until one of them is whole. Every step keeps
each document's expected copies and the source's total.

A document with over 1/``LARGE`` of its source's words could not be offset by a single
other one. These few (under ``LARGE`` a source) go first, the largest ahead, and each
trades with all documents after it at once: their common rate takes up the difference.
A source so ends within 1/``LARGE`` of its size from its target, unless its smallest
documents are larger than that.

Rounding runs as a reduction tree. Documents are dealt into blocks of about
``BLOCK`` by a hash; a block leaves one fractional document, and the leftovers of
``BLOCK`` blocks form a block of the next level. No task holds more than a block of a
source, however large the source is. Random choices come from hashes of the seed and
the ids, so reruns agree. Works on DataFrame functions alone.

Documents without words get whole copies by a hash of their own. Rows that agree in
id, source and size are decided together. A null source is a source like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
LARGE = 128
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for the sources in code-point order, null last: the cycle, repeated.

    The window runs over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.select("source").distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, cap: float = 3.0) -> DataFrame:
    """Share the words of all sources by weight, none above ``cap`` times its own size.

    What a capped source cannot take goes to the others by weight. With sources ordered
    by the level at which they reach their cap, the final level follows from running
    sums. ``weights`` has (source, weight) with positive weights; a source without one
    gets nothing. Returns (source, source_size, documents, weight, target).
    """
    totals = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("documents"))
    weighted = weights.select(F.col("source").alias("weighted_source"), F.col("weight").cast("double"))
    totals = (
        totals.join(weighted, F.col("source").eqNullSafe(F.col("weighted_source")), "left")
        .drop("weighted_source").withColumn("cap", F.col("source_size") * F.lit(float(cap)))
    )
    ordered = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_first(), F.col("source"))
    before, everything = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = F.try_divide(
        F.sum("source_size").over(everything)
        - F.coalesce(F.sum(F.when(F.col("weight") > 0, F.col("cap"))).over(before), F.lit(0.0)),
        F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)))
    levels = totals.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    target = F.coalesce(F.least("cap", reached * F.col("weight"), "cap"), F.lit(0.0))
    return levels.select("source", "source_size", "documents", "weight",
                         F.when(F.col("weight") > 0, target).otherwise(0.0).alias("target"))


def _unit(*parts: Column | int) -> Column:
    """A number in [0, 1) from a hash."""
    columns = [F.lit(p) if isinstance(p, int) else p for p in parts]
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _pair(state: Column, item: Column, seed: int) -> Column:
    """Settle the held document or the next one; the other is held on."""
    held = state["held"]
    a, s, b, t = held["part"], held["mass"], item["part"], item["mass"]
    up, down = F.least((1 - a) * s, b * t), F.least(a * s, (1 - b) * t)
    raised = _unit(seed, held["order"], item["order"]) * (up + down) < down
    moved = F.when(raised, up).otherwise(-down)
    held_settles = F.when(raised, (1 - a) * s <= b * t).otherwise(a * s <= (1 - b) * t)

    def with_part(x: Column, part: Column) -> Column:
        return x.withField("part", F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)))

    return F.struct(
        F.when(held_settles, with_part(item, b - moved / t)).otherwise(with_part(held, a + moved / s)).alias("held"),
        F.concat(state["settled"], F.array(
            F.when(held_settles, held.withField("part", F.when(raised, 1.0).otherwise(0.0)))
            .otherwise(item.withField("part", F.when(raised, 0.0).otherwise(1.0))))).alias("settled"),
    )


def _round_blocks(items: DataFrame, seed: int) -> DataFrame:
    """Round each (source, block) group: ``settled`` documents and the one still ``held``."""
    listed = items.groupBy("source", "block").agg(F.array_sort(F.collect_list("item")).alias("items"))
    first = F.struct(F.get("items", F.lit(0)).alias("held"), F.slice("items", 1, 0).alias("settled"))
    rest = F.slice(F.col("items"), F.lit(2), F.size("items"))
    return listed.select("source", "block", F.aggregate(rest, first, lambda s, x: _pair(s, x, seed)).alias("r")) \
        .select("source", "block", "r.held", "r.settled")


def _settle_large(rows: DataFrame, targets: DataFrame, cap: float, seed: int) -> DataFrame:
    """Per source the copies of its large documents, and the rate left for all others."""
    item = F.struct((-F.col("size") * F.col("rows")).alias("order"), F.xxhash64(F.lit(seed), "id").alias("draw"), "id", "size", "rows")
    listed = rows.where(F.col("size") * F.col("rows") * LARGE > F.col("source_size")).groupBy("source") \
        .agg(F.array_sort(F.collect_list(item)).alias("large")).withColumnRenamed("source", "of")

    def rate(need: Column, pool: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(float(cap)), F.coalesce(F.try_divide(need, pool), F.lit(0.0))))

    def settle(state: Column, x: Column) -> Column:
        now = rate(state["need"], state["pool"])
        copies = F.floor(now + _unit(seed, x["draw"]))  # up with the probability of the fraction
        return F.struct(
            (state["need"] + x["order"] * copies).alias("need"), (state["pool"] + x["order"]).alias("pool"),
            F.concat(state["settled"], F.array(F.struct(
                x["id"].alias("id"), x["size"].alias("size"), x["rows"].alias("rows"), copies.alias("copies")))).alias("settled"))

    id_type = rows.schema["id"].dataType.simpleString()
    nothing = F.array().cast(f"array<struct<id:{id_type},size:bigint,rows:bigint,copies:bigint>>")
    start = F.struct(F.col("target").alias("need"), F.col("source_size").cast("double").alias("pool"), nothing.alias("settled"))
    return (
        targets.join(listed, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        .withColumn("s", F.when(F.col("large").isNull(), start).otherwise(F.aggregate("large", start, settle)))
        .select("source", "source_size", "documents", "target", rate(F.col("s.need"), F.col("s.pool")).alias("rate"), "s.settled")
    )


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, cap: float = 3.0, seed: int = 7,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has (source, weight); without it the sources weigh 1, 2, 3 in turn.
    Returns one row per input row: the id, ``source``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``copies`` and ``taken`` (size times
    copies). No document is taken more than ``cap`` times, rounded up.
    """
    sizes = (
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .groupBy("id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    )

    def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        return rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    targets = source_targets(sizes, cyclic_weights(sizes) if weights is None else weights, cap).checkpoint()
    sources = _settle_large(with_source(sizes, targets.select("source", "source_size")), targets, cap, seed).checkpoint()
    part = F.col("rate") - F.floor("rate")
    small = with_source(sizes, sources.drop("target", "settled")) \
        .where(F.col("size") * F.col("rows") * LARGE <= F.col("source_size"))

    item = F.struct(F.xxhash64(F.lit(seed), "id", "size").alias("order"), "id", "size", "rows",
                    (F.col("size") * F.col("rows")).cast("double").alias("mass"), part.alias("part"))
    fractional = (F.col("size") > 0) & (part > 0)
    block = F.pmod(F.xxhash64(F.lit(seed + 1), "id", "size"), F.ceil(F.col("documents") / BLOCK))
    level = _round_blocks(small.where(fractional).select("source", block.alias("block"), item.alias("item")), seed).checkpoint()
    settled = [level.select("source", F.inline("settled"))]
    most = targets.agg(F.max("documents")).first()[0] or 0
    left = -(-most // BLOCK)
    while left > 1:
        left = -(-left // BLOCK)
        level = _round_blocks(level.select("source", F.floor(F.col("block") / BLOCK).alias("block"),
                                           F.col("held").alias("item")), seed).checkpoint()
        settled.append(level.select("source", F.inline("settled")))
    settled.append(level.select("source", "held.*"))
    settled.append(small.where(~fractional).select("source", F.inline(F.array(item))))
    paired = settled[0]
    for rows in settled[1:]:
        paired = paired.unionByName(rows)
    up = _unit(seed, F.col("id"), F.col("size")) < F.col("part")  # certain for a settled document
    paired = with_source(paired, sources.select("source", "rate")) \
        .select("source", "id", "size", "rows", (F.floor("rate") + up.cast("long")).alias("copies"))
    return (
        with_source(paired.unionByName(sources.select("source", F.inline("settled"))), targets.select("source", "source_size", "target"))
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                (F.col("size") * F.col("copies")).alias("taken"))
    )


def take_mix(docs: DataFrame, weights: DataFrame | None = None, cap: float = 3.0, seed: int = 7,
             id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it, all columns kept."""
    mix = mix_sources(docs, weights, cap, seed, id_col, source_col, text_col).where("copies > 0").distinct()
    mix = mix.select(F.struct(F.col(id_col).alias("id"), "source", "size", "copies").alias("__mix"))
    same = (
        F.col(f"`{id_col}`").eqNullSafe(F.col("__mix.id")) & F.col(f"`{source_col}`").eqNullSafe(F.col("__mix.source"))
        & (word_count(F.col(text_col)) == F.col("__mix.size"))
    )
    return (
        docs.join(mix, same)
        .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__mix.copies"))))
        .drop("__mix", "__copy")
    )
