"""Gradient-boosted binary classifier, fitted by aggregation and scored as a SQL expression.

Features are small integers. Rows with identical features are pre-aggregated. Each tree level then
costs one aggregation, which sums the gradients per node, feature and value. Only that histogram is
collected, and its size does not depend on the number of rows.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, expr, posexplode, rint

from tillmark.sources.scratch import materialize, scratch_scope

# Gradients are summed as fixed-point integers so that splits do not depend on row order.
_FIXED_POINT_SCALE = 1 << 20


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. ``penalty`` is the L2 term, which shrinks leaves with few rows."""

    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0


class _GradientStats(NamedTuple):
    """The gradient and Hessian of the logistic loss, summed over a set of rows."""

    gradient: float
    curvature: float


class _Split(NamedTuple):
    """A candidate split. Rows whose ``feature`` is at most ``threshold`` go left."""

    gain: float
    feature: str
    threshold: float
    left: _GradientStats
    right: _GradientStats


@dataclass
class Tree:
    """A decision tree. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def descend(self, leaf_exprs: Mapping[int, str], node: int = 1) -> str:
        """Build SQL that routes a row to a leaf and evaluates its entry in ``leaf_exprs``."""
        if node not in self.splits:
            return leaf_exprs.get(node, "NULL")
        feature, threshold = self.splits[node]
        left = self.descend(leaf_exprs, 2 * node)
        right = self.descend(leaf_exprs, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold!r}D, {left}, {right})"

    def credit(self, feature: str, node: int) -> float:
        """Return the part of a node's value attributable to ancestor splits on ``feature``."""
        if node == 1:
            return 0.0
        parent = node // 2
        delta = self.values[node] - self.values.get(parent, 0.0)
        return self.credit(feature, parent) + delta * (
            self.splits[parent][0] == feature
        )


class BoostedTrees(NamedTuple):
    """A tree ensemble whose positive-class log odds are ``bias`` plus one leaf value per tree."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        tree_exprs = (
            tree.descend({node: f"{value!r}D" for node, value in tree.values.items()})
            for tree in self.trees
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.bias!r}D", *tree_exprs]))))

    def contributions(self) -> dict[str, Column]:
        """Return per-feature decision path contributions, which sum with ``bias`` to the log odds."""
        terms = defaultdict(list)
        for tree in self.trees:
            for feature in {feature for feature, _ in tree.splits.values()}:
                attributions = {
                    node: f"{tree.credit(feature, node)!r}D" for node in tree.values
                }
                terms[feature].append(tree.descend(attributions))
        return {feature: expr(" + ".join(terms[feature])) for feature in sorted(terms)}


@scratch_scope()
def fit_boosted_trees(
    rows: DataFrame, features: Sequence[str], label: str, settings: BoostingSettings
) -> BoostedTrees:
    """Fit a model on all rows, minimizing the logistic loss with one Newton step per tree.

    ``label`` is boolean, and neither it nor a feature may be null. Fitting stops early when no split
    has positive gain, so single-class or empty input gives just the smoothed log odds.
    """
    count_exprs = (F.count("*").alias("_rows"), count_if(label).alias("_positives"))
    counts_df = materialize(rows.groupBy(*features).agg(*count_exprs))
    count, positives = (
        n or 0 for n in counts_df.agg(F.sum("_rows"), F.sum("_positives")).first()
    )
    model = BoostedTrees(math.log((positives + 1) / (count - positives + 1)))
    for _ in range(settings.trees):
        tree = _grow_tree(_with_derivatives(counts_df, model), features, settings)
        if not tree.splits:
            break
        model = BoostedTrees(model.bias, (*model.trees, tree))
    return model


def _with_derivatives(counts_df: DataFrame, model: BoostedTrees) -> DataFrame:
    probability = col("_chance")
    count = col("_rows")
    derivatives = {
        "_gradient": count * probability - col("_positives"),
        "_curvature": count * probability * (1 - probability),
    }
    scaled = {
        name: rint(value * _FIXED_POINT_SCALE).cast("long")
        for name, value in derivatives.items()
    }
    return counts_df.withColumn("_chance", model.probability()).withColumns(scaled)


def _grow_tree(
    stats_df: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> Tree:
    tree, frontier = Tree(), [1]
    while frontier and frontier[0] < 2**settings.depth:
        histograms = _build_histograms(stats_df, features, tree, frontier)
        frontier = []
        for node, feature_bins in histograms.items():
            best = max(
                _iter_candidate_splits(feature_bins, settings.penalty), default=None
            )
            if best is None or best.gain <= 0:
                continue
            tree.splits[node] = (best.feature, best.threshold)
            for child, stats in ((2 * node, best.left), (2 * node + 1, best.right)):
                step = -stats.gradient / (stats.curvature + settings.penalty)
                tree.values[child] = settings.learning_rate * step
                frontier.append(child)
    return tree


def _build_histograms(
    stats_df: DataFrame, features: Sequence[str], tree: Tree, nodes: Sequence[int]
) -> dict[int, dict[str, list]]:
    """Collect ``(value, gradient, hessian)`` bins per node and feature, in ascending value order."""
    exploded_df = stats_df.select(
        expr(tree.descend({node: str(node) for node in nodes})).alias("node"),
        posexplode(array(*features)).alias("feature", "value"),
        "_gradient",
        "_curvature",
    )
    bins_df = (
        exploded_df.dropna()
        .groupBy("node", "feature", "value")
        .sum("_gradient", "_curvature")
    )
    histograms = defaultdict(lambda: defaultdict(list))
    # Coalesce because there are few bins: one task per shuffle partition would leave most idle.
    for node, feature, value, *sums in sorted(
        bins_df.coalesce(len(features)).collect()
    ):
        histograms[node][features[feature]].append(
            (value, *(x / _FIXED_POINT_SCALE for x in sums))
        )
    return histograms


def _iter_candidate_splits(
    feature_bins: Mapping[str, list], penalty: float
) -> Iterator[_Split]:
    """Yield a split and its gain for every pair of adjacent values of each feature."""

    def leaf_score(stats: _GradientStats) -> float:
        return stats.gradient**2 / (stats.curvature + penalty)

    for feature, bins in feature_bins.items():
        _, gradients, hessians = zip(*bins)
        total = _GradientStats(sum(gradients), sum(hessians))
        left = _GradientStats(0, 0)
        for (value, gradient, hessian), (next_value, _, _) in zip(bins, bins[1:]):
            left = _GradientStats(left.gradient + gradient, left.curvature + hessian)
            right = _GradientStats(
                total.gradient - left.gradient, total.curvature - left.curvature
            )
            gain = leaf_score(left) + leaf_score(right) - leaf_score(total)
            yield _Split(gain, feature, (value + next_value) / 2, left, right)
