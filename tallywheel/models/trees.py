"""Spark ML gradient-boosted trees and random forests on numeric features and one categorical feature."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywheel.models.encoding import NotEnoughData, OneHot
from tallywheel.models.grid import Grid
from tallywheel.models.leaves import MAX_INDEXED_DEPTH, LeafIndex
from tallywheel.operators.frames import replicate_rows
from tallywheel.operators.metrics import PREDICTED
from tallywheel.session import (
    run_concurrently,
    materialize,
    materialize_as_table,
    scratch_folder,
)

FEATURES_COL = "_features"
WEIGHT_COL = "_weight"
ENSEMBLES = {
    model_cls.__name__: model_cls
    for model_cls in (GBTRegressionModel, RandomForestRegressionModel)
}

# Each task adds a set of histograms to every shuffle, so task count and task size both scale with the square root
# of the row count: 1 task for 10,000 rows, 8 for a million, 250 for a billion.
ROOT_ROWS_PER_TASK = 128

# Spark ML broadcasts a model for scoring. Hyperparameters bound a boosted model, but a forest grows with the data.
MAX_FOREST_NODES = 20_000_000


@dataclass(frozen=True)
class TreeInputs:
    """Feature layout: the numeric features, then a one-hot indicator for each category seen in training."""

    numeric: list[str]
    one_hot: OneHot

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.one_hot.names]

    def array(self) -> Column:
        numeric_values = F.array(*(F.col(name).cast("double") for name in self.numeric))
        return F.concat(numeric_values, self.one_hot.flags().cast("array<double>"))

    def vector(self) -> Column:
        return array_to_vector(self.array())

    def grid(self, nodes: DataFrame) -> Grid:
        """Build a split grid from saved tree nodes. An ensemble has fewer than ``max_bins`` thresholds per feature."""
        splits_df = nodes.filter("leftChild >= 0").selectExpr(
            "split.featureIndex", "split.leftCategoriesOrThreshold[0]"
        )
        splits = sorted(splits_df.distinct().collect())
        thresholds = {
            name: [value for index, value in splits if index == i]
            for i, name in enumerate(self.numeric)
        }
        return Grid(thresholds, self.one_hot)

    def training_rows(
        self, train_df: DataFrame, target_col: str, min_draws: int | None = None
    ) -> DataFrame:
        """Build the training set, partitioned and sorted by value so Spark ML's positional sampling is reproducible.

        If ``min_draws`` is set, rows are combined by ``aggregate_weighted_rows``, using buckets small enough to
        leave roughly that many rows or more.
        """
        columns = [*self.numeric, self.one_hot.column, target_col]
        if not (row_count := train_df.count()):
            raise NotEnoughData("There are no training rows.")
        weighted_df = train_df.withColumn(WEIGHT_COL, F.lit(1))
        if min_draws and (bucket_size := row_count // min_draws) > 1:
            weighted_df = materialize_as_table(
                aggregate_weighted_rows(train_df, columns[:-1], target_col, bucket_size)
            )
            row_count = weighted_df.count()
        num_partitions = 1 + math.isqrt(row_count) // ROOT_ROWS_PER_TASK
        sorted_df = weighted_df.repartition(
            num_partitions, *columns
        ).sortWithinPartitions(*columns, WEIGHT_COL)
        label = F.col(target_col).cast("double").alias("label")
        return materialize(
            sorted_df.select(self.vector().alias(FEATURES_COL), label, WEIGHT_COL)
        )


def aggregate_weighted_rows(
    df: DataFrame, features: Sequence[str], target_col: str, bucket_size: int
) -> DataFrame:
    """Hash rows with identical features into buckets of about ``bucket_size``, each with its count and mean target.

    No split can separate these rows, and under squared error, gains and leaf values depend only on their count and
    sum. Training on a set of buckets is therefore equivalent to training on their rows. Bucket assignment is
    pseudo-random and depends only on row values.
    """
    counts_df = df.groupBy(*features, target_col).agg(F.count("*").alias("_copies"))
    counts_df = materialize_as_table(
        counts_df.withColumn("_pattern", F.xxhash64(*features))
    )
    bucket_counts = counts_df.groupBy("_pattern").agg(
        F.ceil(F.sum("_copies") / bucket_size).alias("_bundles")
    )
    expanded_df = replicate_rows(
        counts_df.join(materialize_as_table(bucket_counts), "_pattern"),
        "_copies",
        "_copy_no",
    )
    bucketed_df = expanded_df.withColumn(
        "_bundle",
        F.pmod(F.xxhash64("_pattern", target_col, "_copy_no"), F.col("_bundles")),
    )
    # Sum as decimals because a sum of doubles depends on row order.
    mean = F.sum(F.col(target_col).cast("decimal(38, 18)")).cast("double") / F.count(
        "*"
    )
    return (
        bucketed_df.groupBy(*features, "_bundle")
        .agg(mean.alias(target_col), F.count("*").alias(WEIGHT_COL))
        .drop("_bundle")
    )


def _read_tree_nodes(spark: SparkSession, *model_dirs: str) -> DataFrame:
    return spark.read.parquet(
        *(f"{model_dir}/data" for model_dir in model_dirs)
    ).select("treeID", "nodeData.*")


def _extract_tree_nodes(
    spark: SparkSession, gbt_model: GBTRegressionModel
) -> DataFrame:
    temp_dir = scratch_folder(spark)
    gbt_model.save(temp_dir)
    return _read_tree_nodes(spark, temp_dir)


def _can_index(ensemble: GBTRegressionModel | RandomForestRegressionModel) -> bool:
    return (
        isinstance(ensemble, GBTRegressionModel)
        and ensemble.getMaxDepth() <= MAX_INDEXED_DEPTH
    )


@dataclass(frozen=True)
class TreeModel:
    """A single boosted ensemble, or a set of sub-forests whose predictions are averaged, weighted by tree count.

    Forest predictions are clipped to the training target ``bounds``, even if a tree's bootstrap sample was empty.
    Spark ML exposes split thresholds only in saved model files, so only a loaded model has a ``grid``.
    Shallow boosted trees are scored with the ``leaves`` index; all other models are scored by Spark ML.
    """

    inputs: TreeInputs
    ensembles: list[GBTRegressionModel | RandomForestRegressionModel]
    bounds: list[float] | None = None
    grid: Grid | None = None
    leaves: LeafIndex | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column without a shuffle."""
        if self.leaves:
            return df.withColumn(PREDICTED, self.leaves.prediction(self.inputs.array()))
        tree_counts = {
            ensemble.getPredictionCol(): ensemble.getNumTrees
            for ensemble in self.ensembles
        }
        scored_df = df.withColumn(FEATURES_COL, self.inputs.vector())
        for ensemble in self.ensembles:
            scored_df = ensemble.transform(scored_df)
        mean = sum(
            F.col(prediction_col) * count
            for prediction_col, count in tree_counts.items()
        ) / sum(tree_counts.values())
        if self.bounds:
            mean = F.least(
                F.greatest(mean, F.lit(self.bounds[0])), F.lit(self.bounds[1])
            )
        return scored_df.withColumn(PREDICTED, mean).drop(FEATURES_COL, *tree_counts)

    def predict_by_cell(self, df: DataFrame) -> DataFrame:
        """Score each non-empty ``grid`` cell once and join the predictions back. The input is scanned twice."""
        keyed_df = self.grid.with_cell(df.drop(PREDICTED))
        keys = self.grid.keys
        # Cells are small but expensive to score, so set the partition count to stop AQE from coalescing them.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cells = (
            keyed_df.select(*keys)
            .distinct()
            .repartitionByRange(num_partitions, *keys)
            .sortWithinPartitions(*keys)
        )
        predictions = materialize_as_table(
            self.predict(self.grid.with_inputs(cells)).select(*keys, PREDICTED)
        )
        return keyed_df.join(predictions, keys, "left").drop(*keys)

    def split_gains(self, spark: SparkSession) -> list[tuple[str, int, float]]:
        """Return the split count and total squared error reduction for each feature of a boosted model."""
        [gbt_model] = self.ensembles
        nodes = _extract_tree_nodes(spark, gbt_model).filter("leftChild >= 0")
        # The first tree has full weight. Later trees are fitted to twice the residual and scaled by the step size.
        gain_scale = F.when(F.col("treeID") == 0, 1.0).otherwise(
            gbt_model.getStepSize() * (1 - gbt_model.getStepSize())
        )
        row_count = F.col("impurityStats")[0]
        totals = nodes.groupBy("split.featureIndex").agg(
            F.count("*"), F.sum(gain_scale * (F.col("gain") * row_count))
        )
        stats_by_feature = {
            index: (split_count, gain) for index, split_count, gain in totals.collect()
        }
        return [
            (name, *stats_by_feature.get(index, (0, 0.0)))
            for index, name in enumerate(self.inputs.names)
        ]

    def save(self, model_dir: str) -> dict:
        """Write the ensembles in Spark ML format and return the metadata required by ``load``."""
        for index, ensemble in enumerate(self.ensembles):
            ensemble.save(f"{model_dir}/trees-{index}")
        class_names = [type(ensemble).__name__ for ensemble in self.ensembles]
        return {**asdict(self.inputs), "ensembles": class_names, "bounds": self.bounds}

    @classmethod
    def load(cls, model_dir: str, metadata: dict) -> TreeModel:
        classes_by_path = {
            f"{model_dir}/trees-{index}": ENSEMBLES[name]
            for index, name in enumerate(metadata["ensembles"])
        }
        inputs = TreeInputs(metadata["numeric"], OneHot(**metadata["one_hot"]))
        ensembles = [
            model_cls.load(path) for path, model_cls in classes_by_path.items()
        ]
        nodes = _read_tree_nodes(SparkSession.active(), *classes_by_path)
        leaf_index = (
            LeafIndex.of(nodes, ensembles[0].treeWeights)
            if _can_index(ensembles[0])
            else None
        )
        return cls(
            inputs, ensembles, metadata["bounds"], inputs.grid(nodes), leaf_index
        )


@dataclass(frozen=True)
class Boosting:
    """Squared-error gradient boosting. Each tree after the first fits the residuals, scaled by ``learning_rate``.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` the fraction of features per split.
    Features are binned into at most ``max_bins`` quantiles. If a feature has no more distinct values than that, every
    possible split is considered.

    Each level of each tree requires a pass over the data. With at least twice ``min_draws`` rows, those with identical
    features are therefore pre-aggregated into small buckets that are sampled as a unit. Every row still contributes
    and is sampled with probability ``row_share``. Set ``min_draws=None`` to sample rows individually.
    """

    trees: int = 600
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    max_bins: int = 256
    seed: int = 0
    min_draws: int | None = 100_000

    def fit(
        self,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        category_col: str,
        target_col: str,
    ) -> TreeModel:
        inputs = TreeInputs(list(numeric_cols), OneHot.fit(train_df, category_col))
        estimator = GBTRegressor(
            featuresCol=FEATURES_COL,
            weightCol=WEIGHT_COL,
            predictionCol="_vote",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            # Spark ML fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=self.max_bins,
            seed=self.seed,
            # Every task is serialized with all trees built since the last checkpoint.
            checkpointInterval=5,
        )
        gbt_model = estimator.fit(
            inputs.training_rows(train_df, target_col, self.min_draws)
        )
        leaf_index = (
            LeafIndex.of(
                _extract_tree_nodes(train_df.sparkSession, gbt_model),
                gbt_model.treeWeights,
            )
            if _can_index(gbt_model)
            else None
        )
        return TreeModel(inputs, [gbt_model], leaves=leaf_index)


@dataclass(frozen=True)
class Forest:
    """A random forest where each tree is trained on its own bootstrap sample and considers all features.

    See ``Boosting`` for ``max_bins``. The trees are independent, so groups of them are trained concurrently.
    Spark ML limits depth to 30. The defaults suit up to seven years of a single hourly series; increase
    ``min_leaf_rows`` for larger datasets.
    """

    trees: int = 300
    max_depth: int = 30
    min_leaf_rows: int = 2
    max_bins: int = 256
    trees_per_group: int = 50
    seed: int = 0

    def fit(
        self,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        category_col: str,
        target_col: str,
    ) -> TreeModel:
        inputs = TreeInputs(list(numeric_cols), OneHot.fit(train_df, category_col))
        assembled_df = inputs.training_rows(train_df, target_col)
        rng = random.Random(self.seed)
        row_count, *bounds = assembled_df.agg(
            F.count("*"), F.min("label"), F.max("label")
        ).first()
        max_nodes = (
            self.trees * 2 * min(row_count // self.min_leaf_rows, 2**self.max_depth)
        )
        if max_nodes > MAX_FOREST_NODES:
            raise ValueError(
                f"This forest could have {max_nodes} nodes, too many to broadcast; raise min_leaf_rows."
            )
        estimators = [
            RandomForestRegressor(
                featuresCol=FEATURES_COL,
                predictionCol=f"_vote_{offset}",
                numTrees=min(self.trees_per_group, self.trees - offset),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                bootstrap=True,
                featureSubsetStrategy="all",
                maxBins=self.max_bins,
                seed=rng.getrandbits(31),
                cacheNodeIds=True,
            )
            for offset in range(0, self.trees, self.trees_per_group)
        ]
        return TreeModel(
            inputs,
            run_concurrently(
                train_df.sparkSession,
                lambda estimator: estimator.fit(assembled_df),
                estimators,
            ),
            bounds,
        )
