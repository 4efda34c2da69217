"""Model evaluation metrics. Every metric is an aggregation, so none requires pairwise row comparisons."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywheel.functions.numeric import ratio_or_zero, sum_or_zero
from tallywheel.operators.frames import (
    explode_rows,
    unpivot_finite_values,
    alias_columns,
)
from tallywheel.operators.ordering import with_running_totals
from tallywheel.operators.profiling import RANK_ACCURACY, fill_missing_column_rows
from tallywheel.operators.splits import SPLIT, TEST, TRAIN

ACTUAL = "actual"
PREDICTED = "predicted"

# Number of quantiles per class used to estimate ROC AUC; this bounds the error at about 0.001.
CLASS_QUANTILES = 1000


def regression_metrics(
    predictions: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute row count, extra aggregates, and RMSE, MAE and R-squared of ``predicted`` vs. ``actual`` per group.

    R-squared is null where ``actual`` is constant.
    """
    error = F.col(ACTUAL).cast("double") - F.col(PREDICTED)
    mse = F.avg(error * error)
    return predictions.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        *alias_columns(extra_aggs),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min(ACTUAL) < F.max(ACTUAL), 1 - F.try_divide(mse, F.var_pop(ACTUAL))
        ).alias("r2"),
    )


def split_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group with the row counts and ``regression_metrics`` of the train and test splits."""

    def metric_for(metric: str, split: str) -> Column:
        return F.max(F.when(F.col(SPLIT) == split, F.col(metric)))

    row_counts = (
        F.coalesce(metric_for("row_count", split), F.lit(0)).alias(f"{split}_rows")
        for split in (TRAIN, TEST)
    )
    metrics = (
        metric_for(name, split).alias(f"{name}_{split}")
        for name in ("rmse", "mae", "r2")
        for split in (TRAIN, TEST)
    )
    return (
        regression_metrics(predictions, [*by, SPLIT])
        .groupBy(*by)
        .agg(*row_counts, *metrics)
    )


def residual_summary(predictions: DataFrame, by: str) -> DataFrame:
    """Compute the mean and sample standard deviation of residuals (actual - predicted) per group to reveal bias."""
    residual = F.col(ACTUAL) - F.col(PREDICTED)
    return predictions.groupBy(by).agg(
        F.count("*").alias("row_count"),
        F.avg(ACTUAL).alias("mean_actual"),
        F.avg(PREDICTED).alias("mean_predicted"),
        F.avg(residual).alias("mean_residual"),
        F.stddev_samp(residual).alias("std_residual"),
    )


def confusion_counts(predictions: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the counts of true and false positives and negatives."""
    cells = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    return predictions.agg(
        *(
            F.count_if(
                (F.col(label_col) == actual) & (F.col(PREDICTED) == predicted)
            ).alias(name)
            for name, (actual, predicted) in cells.items()
        )
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Reshape confusion counts into one row per true class and one column per predicted class."""
    return counts.selectExpr(
        "stack(2, 0, tn, fp, 1, fn, tp) AS (actual, predicted_0, predicted_1)"
    )


def decision_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. The last three are 0 where undefined."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    return counts.withColumns(
        {
            "accuracy": F.try_divide(tp + tn, tp + fp + tn + fn),
            **_precision_recall_f1(tp, fp, fn),
        }
    )


def class_report(
    counts: DataFrame, negative_label: str, positive_label: str
) -> DataFrame:
    """Compute precision, recall, F1 and support for both classes, plus macro and support-weighted averages."""
    tp, fp, tn, fn = map(F.col, ("tp", "fp", "tn", "fn"))
    negatives = tn + fp
    positives = tp + fn
    total = tp + fp + tn + fn
    neg_metrics = _precision_recall_f1(tn, fn, fp)
    pos_metrics = _precision_recall_f1(tp, fp, fn)
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: ratio_or_zero(
            neg_metrics[name] * negatives + pos_metrics[name] * positives, total
        )
        for name in pos_metrics
    }
    return counts.select(
        explode_rows(
            [
                {"label": F.lit(negative_label), **neg_metrics, "support": negatives},
                {"label": F.lit(positive_label), **pos_metrics, "support": positives},
                {"label": F.lit("macro"), **macro, "support": total},
                {"label": F.lit("weighted"), **weighted, "support": total},
            ]
        )
    )


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def roc_curve(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Compute true and false positive rates at each distinct score in descending order. Point 0 is the origin."""
    return ThresholdSweep(_count_classes_by_score(df, label_col, [score_col])).curve()


class ThresholdSweep:
    """Cumulative ``positives`` and ``negatives`` at each score ``value``, computed once in descending order.

    The ROC curve, its AUC and the confusion counts at any threshold are all derived from these running totals.
    """

    def __init__(self, class_counts: DataFrame):
        origin = class_counts.sparkSession.range(0, 1, 1, 1).selectExpr(
            "double(NULL)", "0", "0", "0"
        )
        points = class_counts.selectExpr(
            "value", "positives", "negatives", "1 AS points"
        ).union(origin)
        sum_cols = ["points", "positives", "negatives"]
        order_by = [F.desc_nulls_first("value")]
        self._swept = with_running_totals(
            points.withColumn("curve", F.lit(0)), ["curve"], order_by, sum_cols
        )

    @classmethod
    def of_counts(
        cls, counts: DataFrame, label_col: str, score_col: str, count_col: str
    ) -> ThresholdSweep:
        """Build a sweep from pre-aggregated rows, where ``count_col`` holds each row's frequency."""
        class_filters = {
            "positives": F.col(label_col) == 1,
            "negatives": F.col(label_col) == 0,
        }
        sums = {
            name: F.sum(F.col(count_col) * in_class.cast("int"))
            for name, in_class in class_filters.items()
        }
        return cls(
            counts.groupBy(F.col(score_col).alias("value")).agg(*alias_columns(sums))
        )

    def curve(self) -> DataFrame:
        return self._swept.select(
            F.col("running_points").alias("point_no"),
            F.col("value").alias("threshold"),
            F.try_divide("running_negatives", "total_negatives").alias("fpr"),
            F.try_divide("running_positives", "total_positives").alias("tpr"),
        )

    def summary(self, threshold: float) -> DataFrame:
        """Return one row of ``decision_metrics`` and ``roc_auc``, predicting 1 for scores >= ``threshold``."""
        positives = F.col("positives")
        negatives = F.col("negatives")
        meets_threshold = F.col("value") >= threshold
        cells = {
            "tp": F.when(meets_threshold, positives),
            "fp": F.when(meets_threshold, negatives),
            "tn": F.when(~meets_threshold, negatives),
            "fn": F.when(~meets_threshold, positives),
        }
        auc = _auc_expr(
            positives,
            negatives,
            F.col("total_negatives") - F.col("running_negatives") + negatives,
        )
        totals = {name: sum_or_zero(cell) for name, cell in cells.items()}
        return decision_metrics(
            self._swept.agg(
                *alias_columns(totals),
                F.coalesce(auc, F.lit(math.nan)).alias("roc_auc"),
            )
        )


def roc_auc(df: DataFrame, label_col: str, score_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of each score column, counting ties as half. The AUC is NaN if a class is empty."""
    cumulative = with_running_totals(
        _count_classes_by_score(df, label_col, score_cols),
        ["column_name"],
        ["value"],
        ["negatives"],
    )
    auc_df = cumulative.groupBy("column_name").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        _auc_expr(
            F.col("positives"), F.col("negatives"), F.col("running_negatives")
        ).alias("auc"),
    )
    return _fill_missing_scores(auc_df, score_cols)


def estimate_roc_auc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Estimate ``roc_auc`` from evenly spaced quantiles of each class, in one pass without shuffling raw scores."""
    midpoints = ", ".join(
        f"{(index + 0.5) / CLASS_QUANTILES}D" for index in range(CLASS_QUANTILES)
    )
    quantiles = F.expr(f"percentile_approx(value, array({midpoints}), {RANK_ACCURACY})")
    is_positive = F.col(label_col) == 1
    quantile_counts = (
        _unpivot_labelled_scores(df, label_col, score_cols)
        .groupBy("column_name", label_col)
        .agg(F.count("*").alias("class_size"), quantiles.alias("quantiles"))
        .select(
            "column_name",
            label_col,
            "class_size",
            F.explode("quantiles").alias("value"),
        )
        .groupBy("column_name", "value")
        .agg(
            F.max(F.when(is_positive, F.col("class_size"))).alias("positives"),
            F.max(F.when(~is_positive, F.col("class_size"))).alias("negatives"),
            F.count_if(is_positive).alias("high"),
            F.count_if(~is_positive).alias("low"),
        )
        .withColumn(
            "running_low",
            F.sum("low").over(Window.partitionBy("column_name").orderBy("value")),
        )
    )
    auc_df = quantile_counts.groupBy("column_name").agg(
        F.max("positives").alias("positives"),
        F.max("negatives").alias("negatives"),
        _auc_expr(F.col("high"), F.col("low"), F.col("running_low")).alias("auc"),
    )
    return _fill_missing_scores(auc_df, score_cols).withColumnRenamed(
        "auc", "auc_estimate"
    )


def _unpivot_labelled_scores(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    return unpivot_finite_values(
        df.filter(F.col(label_col).isin(0, 1)), score_cols, keep=[label_col]
    )


def _count_classes_by_score(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    by_score = _unpivot_labelled_scores(df, label_col, score_cols).groupBy(
        "column_name", "value"
    )
    return by_score.agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )


def _auc_expr(
    positives: Column, negatives: Column, running_negatives: Column
) -> Column:
    """Compute AUC as the fraction of positive-negative pairs where the positive scores higher; ties count as half."""
    u_statistic = F.sum(positives * (running_negatives - negatives / 2))
    return F.try_divide(u_statistic, F.sum(positives).cast("double") * F.sum(negatives))


def _fill_missing_scores(auc_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    filled = fill_missing_column_rows(auc_df, score_cols).fillna(
        {"positives": 0, "negatives": 0, "auc": math.nan}
    )
    return filled.withColumnRenamed("column_name", "score_column")
