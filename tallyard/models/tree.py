"""Gini decision tree for a binary label, using mean-imputed and ordinal-encoded features.

The model is trained as an MLlib regression tree. For a 0/1 label the variance is half the Gini
impurity, so the splits are identical. MLlib's classifier is avoided because it prunes splits
whose children predict the same class, which would distort the feature importances.

Candidate split thresholds are precomputed from all training rows: one between each pair of
adjacent category codes, and as many as the resolution allows for each numeric feature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
)

from tallyard.models.encoding import (
    UNSEEN_CODE,
    Features,
    LevelTable,
    impute_means,
    imputed,
)
from tallyard.operators.columns import nullify_non_finite, require_columns
from tallyard.operators.ranking import with_position
from tallyard.runtime import (
    create_local_dataframe,
    measure,
    run_concurrently,
    make_scratch_path,
)
from tallyard.sources.commits import FULL, CommitLog

# Maximum bins per numeric feature. Splits are exact up to this many distinct values.
RESOLUTION = 512

# MLlib finds split candidates in a sample of maxBins squared rows, and that square must fit in
# 32 bits. At this setting the sample covers every row, up to two billion distinct rows. A feature
# with more values than bins is split across several inputs, so values are never merged.
_MAX_BINS = 46_000


@dataclass(frozen=True)
class TreeModel:
    """A tree with its means, thresholds and category codes; `tree` is None if untrained."""

    features: Features
    means: dict[str, float]
    thresholds: dict[str, list[float]]
    codes: LevelTable
    tree: DecisionTreeRegressionModel | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by `save`."""
        folders = CommitLog(spark, path).live_folders()
        if not folders:
            raise FileNotFoundError(f"no tree is saved at {path}")
        codes_df = spark.read.parquet(f"{folders[0]}/codes")
        metadata = codes_df.schema["feature"].metadata
        features = Features(tuple(metadata["numbers"]), tuple(metadata["texts"]))
        tree = (
            DecisionTreeRegressionModel.load(f"{folders[0]}/tree")
            if metadata["has_tree"]
            else None
        )
        return cls(
            features,
            metadata["means"],
            metadata["thresholds"],
            LevelTable(codes_df, "code"),
            tree,
        )

    def save(self, path: str) -> None:
        """Save the features, means, codes and tree, atomically replacing any existing model."""
        metadata = {
            "numbers": self.features.numbers,
            "texts": self.features.texts,
            "means": self.means,
            "thresholds": self.thresholds,
            "has_tree": self.tree is not None,
        }
        codes_df = self.codes.table.withMetadata("feature", metadata)

        def write_model(folder: str, commit_number: int) -> None:
            writers = [lambda: codes_df.write.parquet(f"{folder}/codes")]
            if self.tree is not None:
                writers.append(lambda: self.tree.save(f"{folder}/tree"))
            run_concurrently(self._spark, *writers)

        CommitLog(self._spark, path).commit(write_model, FULL)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the majority class of each row's leaf, or 0 on a tie or if there is no tree."""
        encoded_df = self.encode(df)
        if self.tree is None:
            return df.withColumn(output_col, lit(0))
        majority_class = expr("if(_rate > 0.5, 1, 0)")
        return self.tree.transform(encoded_df).select(
            *df.columns, majority_class.alias(output_col)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `_features` vector column used as the tree's input."""
        require_columns(df, self.features.names, "the scoring input")
        code_cols = {name: f"_code_{name}" for name in self.features.texts}
        encoded_df = self.codes.look_up(df, code_cols, UNSEEN_CODE)
        for name in self.features.numbers:
            # Bucketizer requires at least two buckets.
            splits = [-math.inf, *(self.thresholds[name] or [0.0]), math.inf]
            bucketizer = Bucketizer(
                splits=splits, inputCol="_number", outputCol=f"_code_{name}"
            )
            imputed_df = encoded_df.withColumn(
                "_number", imputed(name, self.means[name])
            )
            encoded_df = bucketizer.transform(imputed_df)
        inputs = (
            greatest(
                least(f"_code_{name}", lit(min_code + _MAX_BINS - 1)), lit(min_code)
            )
            for name, min_code in self._inputs()
        )
        vector = array_to_vector(array(*inputs).cast("array<double>"))
        return encoded_df.select(*df.columns, vector.alias("_features"))

    def importances(self) -> DataFrame:
        """Return each feature's share of the impurity decrease, ranked in ascending order."""
        totals = dict.fromkeys(self.features.names, 0.0)
        if self.tree is not None:
            input_importances = self.tree.featureImportances.toArray().tolist()
            for (name, _), importance in zip(
                self._inputs(), input_importances, strict=True
            ):
                totals[name] += importance
        ranked = enumerate(
            sorted((importance, name) for name, importance in totals.items()), 1
        )
        return create_local_dataframe(
            self._spark,
            [(name, importance, position) for position, (importance, name) in ranked],
            "feature string, importance double, position int",
        )

    def accuracy_by_depth(
        self, df: DataFrame, label_col: str, keys: Sequence[str]
    ) -> DataFrame:
        """Return `row_count`, `correct` and `accuracy` per group and `max_depth` up to this tree's.

        A shallower greedy tree is a truncation of this one, so rows are counted once per leaf
        and every depth is scored from those counts.
        """
        leaves_df = self.tree.transform(self.encode(df), {self.tree.leafCol: "_leaf"})
        counts_df = leaves_df.groupBy(
            *keys, col("_leaf").cast("int").alias("_leaf"), label_col
        ).count()
        # Small enough to broadcast: at most 2 ** depth rows.
        paths_df = create_local_dataframe(
            self._spark, enumerate(self._paths()), "_leaf int, _path array<int>"
        )
        correct_count = when(col("_class") == col(label_col), col("count")).otherwise(0)
        return (
            counts_df.join(broadcast(paths_df), "_leaf")
            .select("*", posexplode("_path").alias("_index", "_class"))
            .groupBy(*keys, expr("_index + 1 AS max_depth"))
            .agg(
                F.sum("count").alias("row_count"), F.sum(correct_count).alias("correct")
            )
            .withColumn("accuracy", expr("correct / row_count"))
        )

    @property
    def _spark(self) -> SparkSession:
        return self.codes.table.sparkSession

    def _inputs(self) -> list[tuple[str, int]]:
        """Return the feature name and lowest code covered by each tree input."""
        max_codes = {name: len(self.thresholds[name]) for name in self.features.numbers}
        max_codes |= {name: self.codes.count(name) for name in self.features.texts}
        stride = _MAX_BINS - 1
        return [
            (name, min_code)
            for name, max_code in max_codes.items()
            for min_code in range(0, max_code or 1, stride)
        ]

    def _paths(self) -> list[list[int]]:
        """Return the predicted class at each depth on the path to each leaf, left to right."""
        # MLlib exposes tree nodes to Python only through the saved model.
        scratch_path = make_scratch_path(self._spark, "tree")
        self.tree.save(scratch_path)
        tree_df = self._spark.read.parquet(f"{scratch_path}/data")
        nodes_df = tree_df.select("id", "prediction", "leftChild", "rightChild")
        nodes = {row[0]: row[1:] for row in nodes_df.collect()}
        max_depth = self.tree.getMaxDepth()
        paths, stack = [], [(0, [])]
        while stack:
            node_id, parent_path = stack.pop()
            positive_rate, left, right = nodes[node_id]
            path = [*parent_path, int(positive_rate > 0.5)]
            if left < 0:
                paths.append(path[1:] + path[-1:] * (max_depth - len(parent_path)))
            else:
                stack += [(right, path), (left, path)]
        return paths


@dataclass(frozen=True)
class TreeInput:
    """Weighted training rows, deduplicated and encoded once for reuse across tree depths."""

    untrained: TreeModel
    rows: DataFrame | None
    label: str

    @classmethod
    def of(
        cls,
        train_df: DataFrame,
        features: Features,
        label_col: str,
        codes: LevelTable,
        resolution: int = RESOLUTION,
    ) -> "TreeInput":
        """Fit means and thresholds, using at most `resolution` bins per numeric feature."""
        if resolution < 2:
            raise ValueError("the resolution must be at least 2")
        columns = [*features.names, label_col]
        cleaned_df = nullify_non_finite(train_df.select(*columns))
        weighted = measure(
            cleaned_df.groupBy(*columns).agg(count("*").alias("_weight")),
            **{name: _weighted_mean(name) for name in features.numbers},
        )
        imputed_df = impute_means(weighted.frame, weighted.metrics)
        thresholds = _compute_split_thresholds(imputed_df, features.numbers, resolution)
        model = TreeModel(features, weighted.metrics, thresholds, codes, None)
        return cls(
            model, model.encode(weighted.frame) if weighted.rows else None, label_col
        )

    def grow(self, max_depth: int) -> TreeModel:
        """Train a tree up to `max_depth`. The result depends only on the set of training rows."""
        if self.rows is None:
            return self.untrained
        regressor = DecisionTreeRegressor(
            featuresCol="_features",
            labelCol=self.label,
            weightCol="_weight",
            predictionCol="_rate",
            maxDepth=max_depth,
            maxBins=_MAX_BINS,
            seed=0,
        )
        return replace(self.untrained, tree=regressor.fit(self.rows))


def _compute_split_thresholds(
    df: DataFrame, numeric_cols: Sequence[str], resolution: int
) -> dict[str, list[float]]:
    """Return midpoints between up to `resolution` quantile bins of each column's unique values."""
    if not numeric_cols:
        return {}
    distinct_values = measure(
        df.unpivot([], list(numeric_cols), "feature", "value").distinct(),
        **{name: count_if(col("feature") == name) for name in numeric_cols},
    )
    bins_df = distinct_values.frame.select("feature", "value", "value")
    if max(distinct_values.metrics.values()) > resolution:
        counts = create_map(
            *(lit(item) for pair in distinct_values.metrics.items() for item in pair)
        )
        bin_index = floor((col("position") - 1) * resolution / counts[col("feature")])
        ranked_df = with_position(
            distinct_values.frame, ["value"], ["feature"]
        ).withColumn("run", bin_index)
        bins_df = (
            ranked_df.groupBy("feature", "run")
            .agg(F.min("value"), F.max("value"))
            .drop("run")
        )
    thresholds = {name: [] for name in numeric_cols}
    for (name, _, lower), (next_name, upper, _) in pairwise(sorted(bins_df.collect())):
        if name == next_name:
            thresholds[name].append(
                max(lower / 2 + upper / 2, math.nextafter(lower, upper))
            )
    return thresholds


def _weighted_mean(name: str) -> Column:
    """Return the weighted mean, rounded to single precision to mask summation-order effects."""
    weight = when(isnotnull(name), col("_weight").cast("double"))
    mean = F.sum(col(name) * weight) / F.sum(weight)
    return coalesce(mean.cast("float").cast("double"), lit(0.0))
