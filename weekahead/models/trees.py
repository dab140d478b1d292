"""Train MLlib trees individually on caller-supplied samples, then score and save them as a single ensemble.

PySpark exposes neither the individual tree training steps nor the ensemble constructor. This is the only module that
calls MLlib internals for them, so it requires a classic (non-Connect) Spark 4.1 session.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import cache, cached_property
from math import sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from weekahead.functions.numeric import double
from weekahead.models.fitting import training_rows
from weekahead.models.histograms import TreeNodes
from weekahead.operators.frames import with_columns
from weekahead.operators.matrices import as_matrix, vector_expr
from weekahead.operators.samples import Samples
from weekahead.sources.shared import materialize, scratch_folder
from weekahead.sources.tables import create_small_dataframe
from weekahead.study import LABEL_COLUMN

JavaTree = JavaObject

_ML_PACKAGE = "org.apache.spark.ml"
_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass(frozen=True)
class TreeEnsemble:
    """A model that predicts ``baseline`` plus a weighted sum of regression trees."""

    features: Sequence[str]
    baseline: float
    ensemble: GBTRegressionModel

    @property
    def tree_count(self) -> int:
        return self.ensemble.getNumTrees

    @property
    def importances(self) -> list[float]:
        """Each feature's share of the total squared error reduction across all trees."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        return importances + [0.0] * (len(self.features) - len(importances))

    @property
    def depths(self) -> list[int]:
        """The depth of each tree, as the number of splits on its longest path."""
        return [tree.depth() for tree in get_java_trees(self.ensemble)]

    def nodes(self) -> DataFrame:
        """Return ``is_leaf``, ``row_count`` and ``prediction`` per ``tree_number`` (1-based) and ``node``.

        Nodes are numbered in preorder. For internal nodes, ``split`` holds the feature, threshold, gain and child IDs.
        """
        spark = SparkSession.active()
        with scratch_folder(spark) as temp_dir:
            self.ensemble.save(temp_dir)
            nodes_df = spark.read.parquet(f"{temp_dir}/data").select(
                "treeID", "nodeData.*"
            )
            node_exprs = (
                "treeID + 1 AS tree_number",
                "id AS node",
                "leftChild < 0 AS is_leaf",
                "rawCount AS row_count",
            )
            split_expr = "struct(split.featureIndex, get(split.leftCategoriesOrThreshold, 0), gain, leftChild, rightChild)"
            return materialize(
                nodes_df.selectExpr(*node_exprs, "prediction", f"{split_expr} AS split")
            )

    @cached_property
    def members(self) -> list[TreeNodes]:
        """The trees as Python objects, for vectorized scoring on executors."""
        trees = [TreeNodes([], []) for _ in range(self.tree_count)]
        for node in sorted(self.nodes().collect()):
            tree = trees[node.tree_number - 1]
            tree.values.append(node.prediction)
            tree.counts.append(node.row_count)
            if not node.is_leaf:
                tree.splits[node.node] = tuple(node.split)
        return trees

    def shifts(self, replacements: Mapping[str, float]) -> Column:
        """Return an array of each row's prediction deltas from replacing the given features one at a time."""
        weighted_trees = list(zip(self.members, self.ensemble.treeWeights))
        indices = {name: index for index, name in enumerate(self.features)}
        overrides = {
            indices[name]: (i, replacements[name])
            for i, name in enumerate(replacements)
            if name in indices
        }

        @arrow_udf("array<double>")
        def compute_deltas(vectors: pa.Array) -> pa.Array:
            columns = list(np.ascontiguousarray(as_matrix(vectors).T, float))
            deltas = np.zeros((len(replacements), len(vectors)))
            for tree, weight in weighted_trees:
                base_predictions = tree.predict(columns)
                for index in overrides.keys() & {
                    feature for feature, *_ in tree.splits.values()
                }:
                    output_index, value = overrides[index]
                    perturbed = [
                        *columns[:index],
                        np.full(len(vectors), value),
                        *columns[index + 1 :],
                    ]
                    deltas[output_index] += weight * (
                        tree.predict(perturbed) - base_predictions
                    )
            offsets = np.arange(0, deltas.size + 1, len(deltas), np.int32)
            return pa.ListArray.from_arrays(offsets, deltas.T.ravel())

        return compute_deltas(expr(vector_expr(self.features)))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        temp_cols = {
            self.ensemble.featuresCol: "tree_inputs",
            self.ensemble.predictionCol: "tree_sum",
        }
        scored_df = self.ensemble.transform(
            assemble_features(df, self.features, "tree_inputs"), temp_cols
        )
        return with_columns(
            scored_df, **{output_col: f"{double(self.baseline)} + tree_sum"}
        ).drop(*temp_cols.values())

    def save(self, path: str) -> dict:
        self.ensemble.save(f"{path}/trees")
        return {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name != "ensemble"
        }

    @classmethod
    def load(cls, path: str, parameters: dict) -> Self:
        return cls(**parameters, ensemble=GBTRegressionModel.load(f"{path}/trees"))


def assemble_features(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the features into an MLlib vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=output_col).transform(df)


def get_java_trees(
    model: RandomForestRegressionModel | GBTRegressionModel,
) -> list[JavaTree]:
    """Return Py4J references to the model's trees, which stay in the JVM."""
    return list(model._java_obj.trees())


class TreeGrower:
    """Trains trees on many samples like ``regressor.fit``, without repeating its three setup passes.

    Those passes count the rows and find candidate split thresholds. They run once, on ``df``, so each tree
    costs one pass per level. Trees can be trained concurrently from multiple threads.
    """

    def __init__(
        self,
        df: DataFrame,
        regressor: DecisionTreeRegressor,
        features_per_split: int | str = "all",
    ):
        spark = df.sparkSession
        self._java = cache(lambda name: getattr(spark._jvm, name))
        self._mllib = cache(
            lambda name: getattr(self._java(f"{_ML_PACKAGE}.{name}$"), "MODULE$")
        )
        self._none = self._java("scala.Option").empty()
        self._offered = str(features_per_split)
        self._unit_weights = getattr(
            self._mllib("tree.impl.BaggedPoint"), "convertToBaggedRDD$default$5"
        )()
        self._no_thresholds = spark.sparkContext._gateway.new_array(
            self._java(f"{_ML_PACKAGE}.tree.Split"), 0
        )

        regressor._transfer_params_to_java()
        self._regressor = regressor
        self._strategy = regressor._java_obj.getOldStrategy(
            self._java("PythonUtils").toScalaMap({})
        )
        instances = self._instances(df)
        build_metadata = self._mllib("tree.impl.DecisionTreeMetadata").buildMetadata
        self._counts = build_metadata(instances, self._strategy, 1, self._offered)
        self._learner = self._mllib("tree.impl.RandomForest")
        self._thresholds = self._learner.findSplits(
            instances, self._counts, regressor.getSeed()
        )
        self._shared_thresholds = spark._jsc.broadcast(self._thresholds)

    def grow(
        self, sample_df: DataFrame, seed: int, excluded_features: Sequence[int] = ()
    ) -> JavaTree:
        """Train one tree without splitting on the feature indices in ``excluded_features``.

        The sample may relabel or duplicate rows of the original DataFrame, but must not be empty.
        """
        metadata = self._counts
        thresholds = self._thresholds
        if excluded_features:
            clone = self._java("org.apache.commons.lang3.SerializationUtils").clone
            metadata = clone(metadata)
            thresholds = clone(thresholds)
        for feature in excluded_features:
            # MLlib treats a feature with no thresholds as constant.
            thresholds[feature] = self._no_thresholds
            metadata.setNumSplits(feature, 0)

        binned = self._mllib("tree.impl.TreePoint").convertToTreeRDD(
            self._instances(sample_df), thresholds, metadata
        )
        # Use a single subsample that contains every row exactly once.
        bagged = self._mllib("tree.impl.BaggedPoint").convertToBaggedRDD(
            binned, 1.0, 1, False, self._unit_weights, seed
        )
        bagged.persist(
            self._java("org.apache.spark.storage.StorageLevel").MEMORY_AND_DISK()
        )
        try:
            tree_args = (self._strategy, 1, self._offered, seed)
            # MLlib defaults: no instrumentation, pruning enabled, no parent and no size limit.
            default_args = (self._none, True, self._none, 0)
            return self._learner.runBagged(
                bagged, metadata, self._shared_thresholds, *tree_args, *default_args
            )[0]
        finally:
            bagged.unpersist(False)

    def thresholds(self) -> list[np.ndarray]:
        """Return each feature's candidate split thresholds in ascending order."""
        return [
            np.array([split.threshold() for split in splits])
            for splits in self._thresholds
        ]

    def _instances(self, df: DataFrame) -> JavaObject:
        return self._mllib("util.DatasetUtils").extractInstances(
            self._regressor._java_obj, df._jdf, self._none
        )


def get_split_thresholds(samples: Samples, seed: int) -> list[np.ndarray]:
    """Return the training set's :meth:`TreeGrower.thresholds`, cached by seed since no other setting affects them."""

    def compute_thresholds() -> list[np.ndarray]:
        train_df = assemble_features(
            training_rows(samples), samples.features
        ).selectExpr("features", f"{LABEL_COLUMN} AS label")
        return TreeGrower(train_df, DecisionTreeRegressor(seed=seed)).thresholds()

    return samples.shared(("split thresholds", seed), compute_thresholds)


def build_ensemble(trees: Sequence[JavaTree], weight: float) -> GBTRegressionModel:
    """Build an additive ensemble with each tree scaled by ``weight``."""
    return GBTRegressionModel(_build_java_ensemble(trees, weight))


def build_ensemble_from_binned(
    trees: Sequence[TreeNodes], weight: float, thresholds: Sequence[np.ndarray]
) -> GBTRegressionModel:
    """Like :func:`build_ensemble`, for trees trained on binned features. Converts them via MLlib's file format.

    Node variance is not computed and is stored as NaN. Neither predictions nor importances use it.
    """
    spark = SparkSession.active()

    def build_metadata(class_name: str, **extra_fields: int) -> str:
        header = {
            "class": f"{_ML_PACKAGE}.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "tree_sum",
        }
        return json.dumps(
            {
                **header,
                "paramMap": {"impurity": "variance"},
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    model_rows = [
        (
            build_metadata(
                "GBTRegressionModel", numFeatures=len(thresholds), numTrees=len(trees)
            ),
        )
    ]
    tree_rows = [
        (tree_id, build_metadata("DecisionTreeRegressionModel"), float(weight))
        for tree_id in range(len(trees))
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    with scratch_folder(spark) as temp_dir:
        create_small_dataframe(spark, model_rows, "value string").coalesce(
            1
        ).write.text(f"{temp_dir}/metadata")
        create_small_dataframe(spark, tree_rows, _TREE_METADATA_SCHEMA).coalesce(
            1
        ).write.parquet(f"{temp_dir}/treesMetadata")
        create_small_dataframe(spark, node_rows, _NODE_DATA_SCHEMA).coalesce(
            1
        ).write.parquet(f"{temp_dir}/data")
        return GBTRegressionModel.load(temp_dir)


def with_ensemble_prediction(
    df: DataFrame, trees: Sequence[JavaTree], weight: float
) -> DataFrame:
    """Add the ``prediction`` of the :func:`build_ensemble` model without creating a single-use Python wrapper."""
    return DataFrame(
        _build_java_ensemble(trees, weight).transform(df._jdf), df.sparkSession
    )


def staged_rmse(trees: Sequence[JavaTree], weight: float, df: DataFrame) -> list[float]:
    """Return the ensemble's RMSE against ``label`` after each tree is added."""
    return [
        sqrt(mse)
        for mse in _build_java_ensemble(trees, weight).evaluateEachIteration(
            df._jdf, "squared"
        )
    ]


def _serialize_nodes(
    tree: TreeNodes, thresholds: Sequence[np.ndarray]
) -> Iterator[tuple]:
    def traverse_preorder(node: int) -> Iterator[int]:
        yield node
        for child in tree.splits.get(node, ())[-2:]:
            yield from traverse_preorder(child)

    node_ids = {node: node_id for node_id, node in enumerate(traverse_preorder(0))}
    for node, node_id in node_ids.items():
        count = tree.counts[node]
        value = tree.values[node]
        split = (-1.0, -1, -1, (-1, [], -1))
        if node in tree.splits:
            feature, split_bin, gain, left, right = tree.splits[node]
            split = (
                gain,
                node_ids[left],
                node_ids[right],
                (feature, [thresholds[feature][split_bin]], -1),
            )
        yield node_id, value, np.nan, [count, count * value, np.nan], count, *split


def _build_java_ensemble(trees: Sequence[JavaTree], weight: float) -> JavaObject:
    gateway = SparkSession.active().sparkContext._gateway
    java_trees = gateway.new_array(
        getattr(gateway.jvm, f"{_ML_PACKAGE}.regression.DecisionTreeRegressionModel"),
        len(trees),
    )
    for index, tree in enumerate(trees):
        java_trees[index] = tree
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    getattr(gateway.jvm, "java.util.Arrays").fill(weights, float(weight))
    return getattr(gateway.jvm, f"{_ML_PACKAGE}.regression.GBTRegressionModel")(
        "tree_sum", java_trees, weights
    )
