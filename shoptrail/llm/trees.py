"""Tree ensembles trained with MLlib and exported for scoring in SQL or inside a Python task."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, expr, lit, xxhash64

from shoptrail.workspace import cached

# A tree's toDebugString lists its splits and leaves in preorder, with the <= branch first.
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """An internal node: rows whose feature is at most ``limit`` go to ``low``. Leaves are floats."""

    feature: int
    limit: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class TreeEnsemble:
    """Decision trees over named features. A row's score is the sum of the leaves it reaches."""

    features: tuple[str, ...]
    trees: tuple[Split | float, ...]

    def column(self) -> Column:
        """Return the score as an expression over numeric columns named after the features."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            condition = f"`{self.features[node.feature]}` <= {node.limit!r}D"
            return f"IF({condition}, {to_sql(node.low)}, {to_sql(node.high)})"

        leaves = array(*(expr(to_sql(tree)) for tree in self.trees))
        return aggregate(leaves, lit(0.0), lambda total, leaf: total + leaf)

    def scores(self, feature_values: np.ndarray) -> np.ndarray:
        """Score each example, given an array of shape ``(n_features, n_examples)``."""
        totals = np.zeros(feature_values.shape[1])
        all_rows = np.arange(len(totals))
        stack = [(tree, all_rows) for tree in self.trees]
        while stack:
            node, rows = stack.pop()
            if not isinstance(node, Split):
                totals[rows] += node
            elif len(rows):
                is_low = feature_values[node.feature][rows] <= node.limit
                stack += [(node.low, rows[is_low]), (node.high, rows[~is_low])]
        return totals


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` into one partition, in content-hash order for reproducible fits."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows).coalesce(1)


def fit_boosted(
    examples: DataFrame, features: Sequence[str], trees: int, depth: int
) -> TreeEnsemble:
    """Fit gradient-boosted trees whose score is the log-odds that the boolean ``label`` is true."""
    estimator = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.4, minInstancesPerNode=5
    )
    model = _fit(estimator, examples, features)
    return _export_ensemble(
        model.trees, [2 * weight for weight in model.treeWeights], features
    )


def fit_forest(
    examples: DataFrame, features: Sequence[str], trees: int, depth: int
) -> TreeEnsemble:
    """Fit a random forest whose score is the fraction of trees voting that ``label`` is true."""
    estimator = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.4"
    )
    return _export_ensemble(
        _fit(estimator, examples, features).trees, [1 / trees] * trees, features
    )


def _fit(
    estimator: GBTClassifier | RandomForestClassifier,
    df: DataFrame,
    features: Sequence[str],
):
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df
    )
    with cached(vectors.select("features", col("label").cast("double"))) as examples:
        if examples.agg(F.max("label") - F.min("label")).first()[0] != 1:
            raise ValueError(
                "the examples must include both positive and negative ones"
            )
        return estimator.setSeed(0).fit(examples)


def _export_ensemble(
    trees: Sequence, weights: Sequence[float], features: Sequence[str]
) -> TreeEnsemble:
    def parse_tree(nodes: Iterator[re.Match], weight: float) -> Split | float:
        feature, threshold, leaf = next(nodes).groups()
        if leaf is not None:
            return weight * float(leaf)
        return Split(
            int(feature),
            float(threshold),
            parse_tree(nodes, weight),
            parse_tree(nodes, weight),
        )

    nodes_per_tree = (_TREE_NODE_PATTERN.finditer(tree.toDebugString) for tree in trees)
    return TreeEnsemble(
        tuple(features), tuple(map(parse_tree, nodes_per_tree, weights))
    )
