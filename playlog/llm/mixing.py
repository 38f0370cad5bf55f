"""Mix text sources to target weights within a token budget.

The sources are the leaves of a tree, such as domain, language, source. A
node's budget is dealt to its children by weight. A child that has less text
than its share is used up, and what it lacks goes to its siblings first; only
what the whole family can't fill goes to the relatives of its parent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import saved

# Documents of a leaf are put in order in parts of about this many.
PART_ROWS = 20_000


def word_count(text: str = "text") -> Column:
    """Words of a text, the default measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    given = weights.get(level, {})
    if not given:
        return F.lit(1.0)
    pairs = [F.lit(x) for name, weight in given.items() for x in (name, float(weight))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(level)), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], total: float) -> DataFrame:
    """Add ``budget`` to ``leaves`` (the ``levels`` and ``capacity``).

    Under one parent with budget b, every child gets its capacity or its weight
    times one common rate, whichever is less; the rate makes the sum b. Sorted
    by capacity per weight, the children that are used up come first."""
    for level in levels:
        leaves = leaves.withColumn(f"_{level}", _weight(level, weights)).where(F.col(f"_{level}") > 0)
    budgets = None
    for depth, level in enumerate(levels):
        above, own = list(levels[:depth]), list(levels[: depth + 1])
        nodes = leaves.groupBy(*own).agg(F.sum("capacity").alias("capacity"), F.first(f"_{level}").alias("weight"))
        nodes = nodes.withColumn("budget", F.lit(float(total))) if budgets is None else nodes.join(budgets, above)
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        upto = family.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, 0)
        rest = F.sum("weight").over(family) - F.sum("weight").over(upto)
        used_up = F.col("budget") >= F.sum("capacity").over(upto) + F.col("capacity") / F.col("weight") * rest
        nodes = nodes.withColumn("used_up", used_up)
        left = F.col("budget") - F.sum(F.when(F.col("used_up"), F.col("capacity")).otherwise(0.0)).over(family)
        open_weight = F.sum(F.when(F.col("used_up"), 0.0).otherwise(F.col("weight"))).over(family)
        share = F.when(F.col("used_up"), F.col("capacity")).otherwise(
            F.least("capacity", left * F.col("weight") / F.greatest(open_weight, F.lit(1e-300)))
        )
        budgets = nodes.withColumn("share", share).select(*own, F.col("share").alias("budget"))
    return budgets


def mix_sources(
    documents: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    total_share: float = 1.0,
    max_epochs: int = 4,
    tokens: Column | None = None,
    seed: int = 1,
) -> DataFrame:
    """Choose documents so that the token counts match the target weights.

    ``levels`` are columns from the root of the tree to its leaves; a null
    counts as the value "(none)". ``weights`` holds, for each level, the weight
    of a value among its siblings; a missing one is 1 and 0 leaves the branch
    out. The budget is ``total_share`` of all tokens; a leaf is repeated
    ``max_epochs`` times at most.

    A leaf's documents are put in a seeded order of their own for each epoch;
    whole epochs are followed by the longest prefix that stays within the
    budget. Returns one row per chosen document and epoch: ``doc_id``, the
    levels, ``n_tokens`` and ``epoch`` (from 1). Texts without tokens fit any
    budget but a leaf without any tokens isn't chosen. Repeated rows count as
    documents of their own.

    A leaf of any size is ordered in parts: sums per part place each part in
    the leaf, so no task ever holds a whole leaf.
    """
    levels = list(levels)
    slim = saved(
        documents.select(
            "doc_id",
            *(F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in levels),
            (word_count() if tokens is None else tokens).alias("n_tokens"),
        ),
        "tokens",
    )
    leaves = saved(slim.groupBy(*levels).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")).where("tokens > 0"), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    capacities = leaves.select(*levels, (F.col("tokens") * float(max_epochs)).alias("capacity"))
    plan = leaves.join(leaf_budgets(capacities, levels, weights, total * total_share), levels).select(
        *levels,
        # A budget is a sum of floating-point shares: whole epochs may miss by a hair.
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("whole"),
        (F.col("budget") + F.col("tokens") * 1e-9).alias("budget"),
        "tokens",
        F.ceil(F.col("n") / PART_ROWS).alias("parts"),
    )
    order = F.xxhash64("doc_id", F.lit(seed), "whole")
    placed = slim.join(saved(plan, "budgets"), levels).withColumn("order", order).withColumn("part", F.pmod("order", "parts"))
    before = Window.partitionBy(*levels).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(*levels, "part")
        .agg(F.sum("n_tokens").alias("sum"))
        .select(*levels, "part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy(*levels, "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("start") + F.sum("n_tokens").over(within)
    last = (F.col("whole") * F.col("tokens") + end <= F.col("budget")).cast("int")
    return (
        placed.join(starts, [*levels, "part"])
        .withColumn("times", F.least(F.col("whole") + last, F.lit(max_epochs)))
        .where("times > 0")
        .select("doc_id", *levels, "n_tokens", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch"))
    )
