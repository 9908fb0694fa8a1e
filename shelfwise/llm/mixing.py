"""Mix a corpus to target weights over a tree such as domain, language and source.

A token budget flows down the tree.  Each node divides its budget among its
children by weight; a child that holds too little, even when repeated, takes
what it has, and its siblings share the rest.  A node never gets more than all
its leaves hold together, so a shortage moves to other branches only when its
own branch is used up.

A leaf's documents form seeded epochs: each epoch is the leaf in another
pseudo-random order.  The leaf gives whole epochs and then the prefix of one
more that fills its budget.  The prefix's end is found by sums over hash
intervals, so a leaf with a third of all documents is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from shelfwise.llm.common import store

#: Plans with up to this many leaves are sent to every task; larger ones are joined by shuffle.
BROADCAST_LEAVES = 100_000
_INTERVAL_SHIFT = 52


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str | None, ...], float],
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Choose documents so that tokens follow ``weights``; returns all their columns and ``mix_epoch``, which replaces one of that name.

    ``levels`` names the tree's levels from the top, each with an expression
    over ``documents``.  ``weights`` maps a path such as ``("web", "en")`` to
    its weight among its siblings; a node that is not named weighs its share of
    the siblings' tokens.  ``budget`` is the size of the result as a share of
    the tokens of ``documents``, and ``max_epochs`` how often a document may
    occur.  Tokens are words between white space, at least one per document.

    A document is repeated once per epoch, numbered from 0.  A leaf passes its
    budget by less than one document.  NULL is a value of its own at every
    level, rows that repeat a ``doc_id`` are chosen together, and an empty
    table gives no rows.
    """
    plan = mixture_plan(documents, levels, weights, budget, max_epochs, seed)
    rows = _with_plan(documents, levels, plan)
    last = _order(seed) <= F.col("mix_last")
    copies = F.col("mix_full") + F.when(last, 1).otherwise(0)
    epochs = F.explode(F.filter(F.sequence(F.lit(-1), copies - 1), lambda e: e >= 0))
    return rows.select("document", epochs.alias("mix_epoch")).select("document.*", "mix_epoch")


def mixture_plan(
    documents: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str | None, ...], float],
    budget: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Per leaf its tokens, its budget, the whole epochs in it and where the prefix of the next epoch ends."""
    keys = [f"mix_{name}" for name in levels]
    tokens = F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("bigint")
    rows = store(
        documents.select(
            "doc_id", tokens.alias("tokens"), *(c.cast("string").alias(k) for k, c in zip(keys, levels.values()))
        ),
        "document-tokens",
    )
    leaves = store(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")), "mixture-leaves")
    planned = store(
        _allocate(leaves, keys, weights, budget, max_epochs).select(
            *keys,
            "tokens",
            "budget",
            F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("mix_full"),
            (F.col("budget") % F.col("tokens")).alias("rest"),
        ),
        "mixture-budgets",
    )
    return store(_prefix_ends(rows, planned, keys, seed), "mixture-plan")


def _allocate(
    leaves: DataFrame, keys: list[str], weights: Mapping[tuple[str | None, ...], float], budget: float, max_epochs: int
) -> DataFrame:
    """Divide the budget level by level; a full child keeps its capacity and the others share what it leaves."""
    parents = leaves.agg((F.sum("tokens") * F.lit(float(budget))).alias("budget"))
    for depth in range(1, len(keys) + 1):
        path, above = keys[:depth], keys[: depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        siblings = W.partitionBy(*above) if above else W.partitionBy(F.lit(0))
        weight = F.col("tokens") / F.sum("tokens").over(siblings)
        for named, value in weights.items():
            if len(named) == depth:
                here = F.lit(True)
                for key, part in zip(path, named):
                    here = here & F.col(key).eqNullSafe(F.lit(part))
                weight = F.when(here, F.lit(float(value))).otherwise(weight)
        nodes = nodes.withColumn("weight", weight).withColumn("holds", F.col("tokens") * F.lit(float(max_epochs)))
        nodes = _same(nodes, parents, above) if above else nodes.crossJoin(F.broadcast(parents))
        # In order of capacity per weight, the full children come first.
        by_need = siblings.orderBy(F.when(F.col("weight") > 0, F.col("holds") / F.col("weight")).asc_nulls_last(), *path)
        before = F.coalesce(F.sum("holds").over(by_need.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
        behind = F.sum("weight").over(by_need.rowsBetween(0, W.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.try_divide(F.col("budget") - before, behind))
        open_rate = F.max(F.when(F.col("rate") * F.col("weight") < F.col("holds"), F.col("rate"))).over(siblings)
        share = F.when(F.col("weight") <= 0, 0.0).otherwise(
            F.least(F.col("holds"), F.coalesce(open_rate * F.col("weight"), F.col("holds")))
        )
        parents = nodes.withColumn("share", share).select(*path, "tokens", F.col("share").alias("budget"))
        if depth < len(keys):
            parents = parents.drop("tokens")
    return parents


def _prefix_ends(rows: DataFrame, planned: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Add ``mix_last``: the place in the order of the unfinished epoch up to which a leaf's documents are taken."""
    placed = _same(rows, planned.select(*keys, "mix_full", "rest"), keys, small=planned).where("rest > 0")
    placed = placed.withColumn("place", _order(seed)).withColumn("interval", F.shiftright("place", _INTERVAL_SHIFT))
    sums = placed.groupBy(*keys, "interval", "rest").agg(F.sum("tokens").alias("tokens"))
    upto = W.partitionBy(*keys).orderBy("interval").rowsBetween(W.unboundedPreceding, 0)
    edges = (
        sums.withColumn("before", F.sum("tokens").over(upto) - F.col("tokens"))
        .where("before < rest and rest <= before + tokens")
        .select(*keys, "interval", "before")
    )
    near = _same(placed, edges, [*keys, "interval"], small=planned)
    by_place = near.groupBy(*keys, "place", "rest", "before").agg(F.sum("tokens").alias("tokens"))
    earlier = W.partitionBy(*keys).orderBy("place").rowsBetween(W.unboundedPreceding, -1)
    ends = (
        by_place.withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .where("start < rest")
        .groupBy(*keys)
        .agg(F.max("place").alias("mix_last"))
    )
    return _same(planned, ends, keys, how="left").drop("rest")


def _order(seed: int) -> Column:
    """A document's place in the order of its leaf's unfinished epoch."""
    return F.xxhash64(F.lit(seed), F.col("mix_full"), F.col("doc_id"))


def _with_plan(documents: DataFrame, levels: Mapping[str, Column], plan: DataFrame) -> DataFrame:
    """Each document, as one column so that its own columns may have any name, with its leaf's part of the plan."""
    keys = [f"mix_{name}" for name in levels]
    document = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "mix_epoch"]).alias("document")
    named = documents.select(document, "doc_id", *[c.cast("string").alias(k) for k, c in zip(keys, levels.values())])
    return _same(named, plan.select(*keys, "mix_full", "mix_last"), keys, small=plan)


def _same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", small: DataFrame | None = None) -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; a plan ``small`` enough is sent to every task."""
    names = {k: f"{k}_right" for k in keys}
    right = right.withColumnsRenamed(names)
    if small is not None and small.count() <= BROADCAST_LEAVES:
        right = F.broadcast(right)
    on = F.lit(True)
    for k, r in names.items():
        on = on & left[k].eqNullSafe(right[r])
    return left.join(right, on, how).drop(*names.values())
