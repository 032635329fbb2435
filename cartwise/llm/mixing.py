"""Mixing sources to target weights by pivotal dependent rounding.

Every source has a target size in words.  A document of a source is to be
taken ``target / source size`` times: its whole copies are certain, the rest
is a copy probability.  Pivotal rounding turns probabilities into decisions
without losing the target: two documents of a source meet, mass (size times
probability) moves from one to the other until one of them is decided, and the
other goes on to meet the next.  The direction is random and fair, so each
document is taken with its own probability, while the source's total does not
move until a single undecided document is left.

The meetings form a reduction tree.  Documents are dealt into small groups by a
hash; each group is settled down to one undecided document, and these are dealt
into groups again, until one is left per source.  In the first groups all
documents have the same probability, so the largest can meet all smaller ones
at once, as one partner of their joint size; it is decided first, and what is
left over in the end is small.  All of it is DataFrame expressions: a group is
an array of bounded length and its meetings are a fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.text import count_words, read_table, unused_name
from cartwise.session import freeze

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
GROUP_ROWS = 256
SEED = 29


def source_targets(units: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_no``, ``n_rows``, ``source_size``, ``target``.

    Sources in code point order, null last, get the weights in turn.  They
    divide ``share`` times the total size by weight; a target stops at
    ``max_copies`` times its source, and what it leaves goes to the others by
    weight.  So each target is the smaller of its limit and ``level * weight``
    for one common level, found by filling up sources in the order in which
    they reach their limit.
    """
    if share > max_copies:
        raise ValueError("share may not exceed max_copies")
    # One row per source: the windows below see a summary, not documents.
    sizes = units.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    table = (sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
             .withColumn("weight", F.get(turn, F.col("source_no") % len(weights)))
             .withColumn("limit", F.col("source_size") * float(max_copies)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, rest = (filled.rowsBetween(Window.unboundedPreceding, -1),
                    filled.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    table = table.withColumn("level", level)
    # The level holds from the first source on that does not reach its limit.
    found = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"),
                         F.struct(F.col("limit") / F.col("weight"), "source_no", "level")))
    common = F.coalesce(found.over(everything)["level"], F.lit(float("inf")))
    return table.select("source", "source_no", "n_rows", "source_size",
                        F.least("limit", common * F.col("weight")).alias("target"))


def _meet(state: Column, new: Column) -> Column:
    """One meeting: ``state`` holds the undecided document and the decisions so far."""
    old = state["open"]
    ratio = new["size"] / old["size"]
    up = F.least(1 - old["p"], new["p"] * ratio)          # the old one gains, the new one loses
    down = F.least(old["p"], (1 - new["p"]) * ratio)      # the other way round
    gains = F.coalesce(new["u"] < F.try_divide(down, up + down), F.lit(False))
    old_ends = F.when(gains, 1 - old["p"] <= new["p"] * ratio).otherwise(
        old["p"] <= (1 - new["p"]) * ratio)
    moved = F.when(gains, F.when(old_ends, new["p"] - (1 - old["p"]) / ratio)
                   .otherwise(old["p"] + new["p"] * ratio)).otherwise(
        F.when(old_ends, new["p"] + old["p"] / ratio).otherwise(old["p"] - (1 - new["p"]) * ratio))
    stays, ends = F.when(old_ends, new).otherwise(old), F.when(old_ends, old).otherwise(new)
    taken = gains == old_ends  # the old one ends full if it gains, the new one if it does not lose
    return F.struct(
        _document(stays["size"], stays["u"], stays["key"], _within_one(moved)).alias("open"),
        F.concat(state["decided"], F.array(F.struct(ends["key"].alias("key"), ends["size"].alias("size"),
                                                    taken.alias("taken")))).alias("decided"))


def _meet_smaller(state: Column, new: Column) -> Column:
    """The next largest document meets all smaller ones, which share the probability ``p``."""
    p, rest = state["p"], state["rest"] - new["size"]
    ratio = rest / new["size"]
    up, down = F.least(1 - p, p * ratio), F.least(p, (1 - p) * ratio)
    gains = F.coalesce(new["u"] < F.try_divide(down, up + down), F.lit(False))
    ends = F.when(gains, 1 - p <= p * ratio).otherwise(p <= (1 - p) * ratio)
    settled = (p <= 0) | (p >= 1)
    stays_open = ~settled & ((rest <= 0) | ~ends)
    own = F.when(rest <= 0, p).when(gains, p + p * ratio).otherwise(p - (1 - p) * ratio)
    others = F.when(settled | (rest <= 0), p).when(~ends, F.when(gains, 0.0).otherwise(1.0)).when(
        gains, p - (1 - p) / ratio).otherwise(p + p / ratio)
    decision = F.struct(new["key"].alias("key"), new["size"].alias("size"),
                        F.when(settled, p >= 1).otherwise(gains).alias("taken"))
    return F.struct(
        _within_one(others).alias("p"), rest.alias("rest"),
        F.when(stays_open, _document(new["size"], new["u"], new["key"], _within_one(own)))
        .otherwise(state["open"]).alias("open"),
        F.when(stays_open, state["decided"]).otherwise(
            F.concat(state["decided"], F.array(decision))).alias("decided"))


def _within_one(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def _document(size: Column, u: Column, key: Column, p: Column) -> Column:
    return F.struct(size.alias("size"), u.alias("u"), key.alias("key"), p.alias("p"))


def _uniform(seed: int, *keys: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def round_by_pivots(units: DataFrame, largest: int, seed: int = SEED,
                    group_rows: int = GROUP_ROWS) -> DataFrame:
    """Decide every unit of ``units``: ``source_no``, ``key``, ``size``, ``taken`` (boolean).

    ``units`` has ``source_no``, ``n_rows`` (of its source), ``key``, ``size``
    above 0 and ``p`` strictly between 0 and 1, the same for all units of a
    source; ``largest`` is the greatest ``n_rows``.
    """
    first = F.element_at("documents", 1)
    none = F.expr("cast(array() as array<struct<key: bigint, size: double, taken: boolean>>)")
    nobody = F.expr("cast(null as struct<size: double, u: double, key: bigint, p: double>)")
    total = F.aggregate("documents", F.lit(0.0), lambda t, x: t + x["size"])
    smaller = F.aggregate("documents", F.struct(first["p"].alias("p"), total.alias("rest"),
                                                nobody.alias("open"), none.alias("decided")),
                          _meet_smaller)
    in_turn = F.aggregate(F.slice("documents", 2, 1 << 30),
                          F.struct(first.alias("open"), none.alias("decided")), _meet)
    decided, left, groups, level = [], units, largest, 0
    while True:
        level += 1
        groups = -(-groups // group_rows)
        # Groups of this level per source: its rows, divided once for every level so far.
        per_source = F.greatest(F.ceil(F.col("n_rows") / float(group_rows) ** level), F.lit(1))
        dealt = left.select(
            "source_no", "n_rows",
            F.pmod(F.xxhash64(F.lit(seed + level), "key"), per_source).alias("group"),
            _document(F.col("size").cast("double"), _uniform(seed, F.lit(level), "key"),
                      F.col("key"), F.col("p")).alias("document"))
        settled = freeze(
            dealt.groupBy("source_no", "n_rows", "group")
            .agg(F.sort_array(F.collect_list("document"), asc=False).alias("documents"))
            .select("source_no", "n_rows", (smaller if level == 1 else in_turn).alias("state")),
            "settled")
        decided.append(settled.select("source_no", F.inline("state.decided")))
        left = settled.where("state.open is not null").select("source_no", "n_rows", "state.open.*")
        if groups <= 1:
            break
    last = left.select("source_no", "key", "size",
                       (_uniform(seed, F.lit("last"), "key") < F.col("p")).alias("taken"))
    return reduce(DataFrame.union, [*decided, last])


def copy_counts(units: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How often each unit enters the mix, for ``units`` with ``key``, ``source``, ``size``.

    Returns ``key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, one
    row per row of ``units``.  Units of size 0 add nothing and are taken as
    often as is certain.  A null source is a source like any other.  Equal runs
    give equal results.
    """
    units = freeze(units.select(F.col("key").cast("bigint"), F.col("source").cast("string"),
                                F.col("size").cast("bigint")), "units")
    sources = freeze(source_targets(units, weights, share, max_copies), "targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (units.join(sources.withColumnRenamed("source", "name"),
                       F.col("source").eqNullSafe(F.col("name")))
            .withColumn("whole", F.floor(ratio).cast("bigint")).withColumn("p", ratio - F.floor(ratio)))
    is_open = (F.col("p") > 0) & (F.col("size") > 0)
    largest = sources.agg(F.max("n_rows")).first()[0] or 0
    rounded = round_by_pivots(plan.where(is_open), largest, seed).select(
        "source_no", "key", F.col("size").cast("bigint").alias("size"), F.col("taken").cast("bigint").alias("extra"))
    settled = plan.where(~is_open).select("source_no", "key", "size", F.lit(0).cast("bigint").alias("extra"))
    return (rounded.union(settled).join(sources, "source_no")
            .select("key", "source", "size", "source_size", "target",
                    (F.floor(ratio).cast("bigint") + F.col("extra")).alias("copies")))


def mix_documents(docs: DataFrame, seed: int = SEED, **options) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; columns are unchanged.

    Rows that are equal in id, source and text are one unit and share their
    number of copies.  Rows without words are left out unless their source is
    taken whole.
    """
    unit, origin, times, copy = (unused_name(docs, n) for n in ("unit", "origin", "times", "copy"))
    text, source = F.col("text").cast("string"), F.col("source").cast("string")
    own_key = F.xxhash64(F.col("doc_id").cast("bigint"), source, text)
    units = (docs.select(own_key.alias("key"), source.alias("source"), count_words(text).alias("size"))
             .groupBy("key", "source").agg(F.sum("size").alias("size")))
    taken = freeze(copy_counts(units, seed=seed, **options).where("copies > 0").select(
        F.col("key").alias(unit), F.col("source").alias(origin), F.col("copies").alias(times)), "copies")
    keyed = docs.withColumn(unit, own_key)
    return (keyed.join(taken, (keyed[unit] == taken[unit]) & source.eqNullSafe(taken[origin]))
            .withColumn(copy, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(times))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    units = docs.select(F.col("doc_id").alias("key"), "source", count_words(F.col("text")).alias("size"))
    return copy_counts(units).select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
