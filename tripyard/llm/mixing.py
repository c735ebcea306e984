"""Mixing sources to target weights by hierarchical budgeting, in built-in functions only.

The token budget flows down a tree, by default domain, language and source. At each node it is
shared out by weight. What a child cannot supply goes to its siblings, and only what all of them
together cannot supply is made up higher in the tree. Each leaf is then read as a stream of seeded
epochs, and the start of that stream is taken until the leaf's budget is reached.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.frames import AliasedInput, word_count
from tripyard.operators.relational import join_lookup, with_pushdown_barrier
from tripyard.scratch import materialize

# The end of a leaf's prefix is narrowed down by so many leading bits of the draws, step by step.
# Only the last stretch, one in 65,536 of the leaf's rows, is ever sorted.
HASH_PREFIX_BITS = (8, 16)


@dataclass(frozen=True)
class Recipe:
    """What to mix.

    `levels` are the columns of the tree from the top down. `weights` says how a node counts against
    its siblings: under a level's name by the node's value, or under the node's whole path, which
    wins. Unlisted nodes weigh 1, and weight 0 leaves a subtree out. The budget is `tokens`, or else
    `share_of_corpus` of all tokens there are. No document is used more than `max_epochs` times.
    """

    weights: Mapping[str | tuple, Mapping[str, float] | float] = field(
        default_factory=dict
    )
    levels: tuple[str, ...] = ("domain", "lang", "source")
    tokens: int | None = None
    share_of_corpus: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        for key, given in self.weights.items():
            if isinstance(key, str) and key not in self.levels:
                raise ValueError(f"{key!r} is none of the levels {self.levels}")
            values = given.values() if isinstance(key, str) else [given]
            if not all(0 <= value < math.inf for value in values):
                raise ValueError(
                    f"The weights of {key!r} must be finite and not negative"
                )
        if not self.levels or self.max_epochs < 1:
            raise ValueError("A recipe needs at least one level and one epoch")
        if min(self.tokens or 0, self.share_of_corpus) < 0:
            raise ValueError("A budget cannot be negative")

    def weight(self, path: Column, depth: int) -> Column:
        """The weight of the node that the first `depth` values of a path name."""
        weight = F.lit(1.0)
        if by_value := self.weights.get(self.levels[depth - 1]):
            table = F.map_from_arrays(
                F.lit(list(by_value)), F.lit(list(by_value.values()))
            )
            weight = F.coalesce(F.try_element_at(table, path[depth - 1]), weight)
        for key, value in self.weights.items():
            if isinstance(key, tuple) and len(key) == depth:
                is_meant = F.slice(path, 1, depth) == F.lit(list(key))
                weight = F.when(is_meant, value).otherwise(weight)
        return weight


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tokens_column: str | None = None,
) -> DataFrame:
    """One row for each use of a document, with `n_tokens`, `epoch` and its order there, `draw`.

    Tokens are words, unless `tokens_column` holds a count. Documents stay whole, so a leaf exceeds
    its budget by less than its last document. A null in a level is a node like any other. Documents
    without tokens are never used. Rows equal in id and text draw the same place, and are taken or
    left together. The selection depends on the seed alone, and texts are not shuffled as long as
    the leaves fit a broadcast.
    """
    given = AliasedInput(docs)
    rows = _with_token_counts(given, recipe, id_column, text_column, tokens_column)
    sizes = materialize(rows.select("path", "identity", "n_tokens"))
    budgets = materialize(
        _compute_leaf_budgets(sizes, recipe).select(
            "path",
            F.expr("budget DIV available").cast("int").alias("full_epochs"),
            (F.col("budget") % F.col("available")).alias("rest"),
        )
    )
    last_draws = _find_sampling_cutoffs(
        join_lookup(sizes, budgets, ["path"]).filter("rest > 0"), recipe
    )
    plan = materialize(budgets.join(last_draws, "path", "left"))

    in_last_epoch = F.when(
        _sampling_hash(recipe, "full_epochs") <= F.col("last_draw"), 1
    ).otherwise(0)
    uses = F.array_repeat(F.lit(0), F.col("full_epochs") + in_last_epoch)
    used = join_lookup(rows, plan, ["path"]).select(
        "*", F.posexplode(uses).alias("epoch", "use")
    )
    return given.restore(
        used, "n_tokens", "epoch", draw=_sampling_hash(recipe, "epoch")
    )


def plan_budgets(
    docs: DataFrame,
    recipe: Recipe,
    *,
    text_column: str = "text",
    tokens_column: str | None = None,
) -> DataFrame:
    """Each leaf's levels, its `available` tokens and the `budget` that `mix_sources` fills."""
    rows = _with_token_counts(
        AliasedInput(docs), recipe, text_column, text_column, tokens_column
    )
    levels = (
        F.col("path")[depth].alias(name) for depth, name in enumerate(recipe.levels)
    )
    return _compute_leaf_budgets(rows, recipe).select(*levels, "available", "budget")


def _with_token_counts(
    given: AliasedInput,
    recipe: Recipe,
    id_column: str,
    text_column: str,
    tokens_column: str | None,
) -> DataFrame:
    text = given[text_column].cast("string")
    tokens = given[tokens_column].cast("bigint") if tokens_column else word_count(text)
    path = F.array(*(given[level].cast("string") for level in recipe.levels))
    rows = given.rows.withColumns(
        {"path": path, "identity": F.xxhash64(given[id_column], text)}
    )
    return with_pushdown_barrier(rows, n_tokens=tokens).filter("n_tokens > 0")


def _sampling_hash(recipe: Recipe, epoch: str) -> Column:
    return F.xxhash64(F.lit(recipe.seed), epoch, "identity")


def _compute_leaf_budgets(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Sum what each subtree can supply, then hand the budget down level by level."""
    path = F.col("path")
    depths = range(1, len(recipe.levels) + 1)
    leaves = materialize(
        sizes.groupBy("path").agg(F.sum("n_tokens").alias("available"))
    )
    wanted = F.array_min(F.array(*(recipe.weight(path, depth) for depth in depths))) > 0
    supply = F.sum(F.col("available") * recipe.max_epochs).alias("supply")

    share = F.round(F.sum("available") * recipe.share_of_corpus)
    total = share if recipe.tokens is None else F.max(F.lit(recipe.tokens))
    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("node")).agg(
        total.cast("bigint")
    )
    for depth in depths:
        nodes = (
            leaves.filter(wanted)
            .groupBy(F.slice(path, 1, depth).alias("node"))
            .agg(supply)
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice("node", 1, depth - 1),
                "weight": recipe.weight(F.col("node"), depth),
            }
        )
        budgets = _allocate_parent_budgets(
            nodes.join(budgets.toDF("parent", "pot"), "parent")
        )
    return leaves.join(budgets.toDF("path", "budget"), "path")


def _allocate_parent_budgets(nodes: DataFrame) -> DataFrame:
    """Divide each parent's `pot` by `weight`, giving no node more than its `supply`.

    Siblings are ordered by how soon they run dry. If the first few give all they have, the others
    share what is left at some rate per weight. The right number of dry ones maximises that rate.
    Rounding the running sum keeps the whole-token budgets equal to the pot.
    """
    family = Window.partitionBy("parent")
    lasts = F.col("supply") / F.col("weight")
    order = family.orderBy(lasts, "node")
    left = F.col("pot") - F.sum("supply").over(order) + F.col("supply")
    sharers = F.sum("weight").over(family.orderBy(F.desc(lasts), F.desc("node")))
    nodes = nodes.withColumn("rate", left / sharers)
    nodes = nodes.withColumn(
        "due", F.least("supply", F.max("rate").over(family) * F.col("weight"))
    )
    nodes = nodes.withColumn("so_far", F.round(F.sum("due").over(order)).cast("bigint"))
    budget = F.least("supply", F.col("so_far") - F.lag("so_far", 1, 0).over(order))
    return nodes.select("node", budget.alias("budget"))


def _find_sampling_cutoffs(rows: DataFrame, recipe: Recipe) -> DataFrame:
    """For each leaf, the draw at which its unfinished epoch reaches the `rest` of the budget."""
    rows = rows.withColumn("draw", _sampling_hash(recipe, "full_epochs"))

    def crossing(steps: DataFrame, order: str) -> DataFrame:
        steps = steps.groupBy("path", "rest", order).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        through = F.sum("n_tokens").over(Window.partitionBy("path").orderBy(order))
        steps = steps.withColumn("rest", F.col("rest") - through + F.col("n_tokens"))
        return steps.filter("rest BETWEEN 1 AND n_tokens").select("path", order, "rest")

    for bits in HASH_PREFIX_BITS:
        rows = rows.withColumn("stretch", F.shiftright("draw", 64 - bits))
        stretches = materialize(crossing(rows, "stretch"))
        rows = join_lookup(rows.drop("rest"), stretches, ["path", "stretch"]).filter(
            "rest > 0"
        )
    return crossing(rows, "draw").select("path", F.col("draw").alias("last_draw"))
