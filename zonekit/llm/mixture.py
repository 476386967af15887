"""Mixing sources to target weights, through a tree of domains, languages and sources.

A token budget is handed down the tree: each node's children share its budget by
their weights.  A leaf can give at most its own tokens times the allowed epochs.
What a child can't use goes to its brothers and sisters, by weight again, and only
what all of them can't use goes back up to be shared out among their parent's.
The tree is small (its leaves, not their documents) and is settled as rows of one
list.

Each leaf then gives whole epochs of its documents and the beginning of one more,
in an order drawn from the seed.  Where that beginning ends is found from token
sums over slices of the order, then inside one slice: no task sees a whole leaf.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.workspace import written

#: Slices of a leaf's order.
SLICES = 1024


def _filled(total: float, most: Mapping, weights: Mapping) -> dict:
    """Share ``total`` by weight, no child above its most; shortages go to the others."""
    given = dict.fromkeys(most, 0.0)
    open_ = {k for k in most if weights[k] > 0 and most[k] > 0}
    while open_ and total > 1e-9:
        scale = total / sum(weights[k] for k in open_)
        full = {k for k in open_ if most[k] - given[k] <= scale * weights[k]}
        if not full:
            for k in open_:
                given[k] += scale * weights[k]
            break
        for k in full:
            total -= most[k] - given[k]
            given[k] = most[k]
        open_ -= full
    return given


def leaf_budgets(budget: float, tokens: Mapping[tuple, int], weights: Mapping[tuple, float], epochs: float) -> dict:
    """The budget of each leaf.

    ``tokens`` has the tokens at hand for each leaf, a path from the root.
    ``weights`` has weights of paths of any length; a path without one weighs 1.
    """
    most: dict[tuple, float] = {}
    children: dict[tuple, set] = {}
    for leaf, n in tokens.items():
        # What lies under a weight of 0 can't be taken, so it is no supply of those above.
        if any(weights.get(leaf[:size], 1.0) <= 0 for size in range(1, len(leaf) + 1)):
            n = 0
        for size in range(len(leaf), -1, -1):
            most[leaf[:size]] = most.get(leaf[:size], 0.0) + n * epochs
            if size:
                children.setdefault(leaf[: size - 1], set()).add(leaf[:size])
    given = {(): min(float(budget), most.get((), 0.0))}
    for size in range(max(map(len, tokens), default=0)):
        for node in [n for n in children if len(n) == size]:
            own = sorted(children[node], key=repr)
            given |= _filled(given[node], {k: most[k] for k in own}, {k: weights.get(k, 1.0) for k in own})
    return {leaf: given[leaf] for leaf in tokens}


def mix_sources(
    docs: DataFrame,
    path: list[str],
    tokens: str,
    budget_share: float,
    weights: Mapping[tuple, float],
    epochs: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """``(id_col, *path, tokens, copies)`` for each document that the mixture takes.

    The budget is ``budget_share`` of all tokens.  ``path`` names the columns that
    lead from the root to a leaf; NULL is a value like any other there.  ``copies``
    says how often the document is read.  The document in which a leaf's budget ends
    is taken whole.  Documents without tokens, or without an id, are not taken.
    """
    rows = docs.select(F.col(id_col).alias("id"), *[F.col(c).alias(f"p{k}") for k, c in enumerate(path)], F.col(tokens).alias("n"))
    leaf = [f"p{k}" for k in range(len(path))]
    turn = F.xxhash64(F.lit(seed), "id")
    rows = written(
        rows.where("n > 0 and id is not null").withColumn("turn", turn).withColumn("slice", F.pmod("turn", F.lit(SLICES))),
        "mixture",
    )
    slices = written(rows.groupBy(*leaf, "slice").agg(F.sum("n").alias("held")), "slices")
    at_hand = {tuple(r)[:-1]: r["held"] for r in slices.groupBy(*leaf).agg(F.sum("held").alias("held")).collect()}
    given = leaf_budgets(budget_share * sum(at_hand.values()), at_hand, weights, epochs)
    shares = [(*k, int(given[k] // n), float(given[k] % n)) for k, n in at_hand.items()]
    schema = [*docs.select(*path).schema.fields]
    spark = docs.sparkSession
    kinds = ", ".join(f"p{k} {f.dataType.simpleString()}" for k, f in enumerate(schema))
    shares = spark.createDataFrame(shares, f"{kinds}, whole long, rest double")

    same_leaf = lambda a, b: [a[c].eqNullSafe(b[c]) for c in leaf]
    before = F.coalesce(F.sum("held").over(Window.partitionBy(*leaf).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = slices.withColumn("before", before)
    placed = placed.join(F.broadcast(shares), same_leaf(placed, shares)).select(
        *[placed[c] for c in leaf], "slice", "held", "before", "whole", "rest"
    )
    cut = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") > F.col("rest"))
    placed = placed.select(*leaf, "slice", "whole", (F.col("rest") - F.col("before")).alias("left"), cut.alias("cut"))
    joined = rows.join(placed, [*same_leaf(rows, placed), rows["slice"] == placed["slice"]]).select(
        "id", *[rows[c] for c in leaf], "n", "turn", rows["slice"], "whole", "left", "cut"
    )
    inside = Window.partitionBy(*leaf, "slice").orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, -1)
    ended = joined.where("cut").withColumn("more", F.coalesce(F.sum("n").over(inside), F.lit(0)) < F.col("left"))
    clear = joined.where("not cut").withColumn("more", F.col("left") > 0)
    taken = clear.unionByName(ended).withColumn("copies", F.col("whole") + F.col("more").cast("long"))
    return taken.where("copies > 0").select(
        F.col("id").alias(id_col), *[F.col(f"p{k}").alias(c) for k, c in enumerate(path)], F.col("n").alias("tokens"), "copies"
    )
