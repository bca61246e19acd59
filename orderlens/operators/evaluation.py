"""Exact classification metrics.

``scored`` DataFrames contain ``delay_probability``, the label ``is_delayed`` and a ``lines`` count used as
the sample weight. ``by`` lists low-cardinality grouping columns, such as model or fold, to compute metrics by.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from orderlens.functions.numbers import ratio, ratio_or_zero, total
from orderlens.operators.delay_models import DelayModel, score_delays
from orderlens.operators.features import LABEL, line_counts
from orderlens.operators.ranking import with_running_totals
from orderlens.operators.sampling import FOLDS
from orderlens.session import checkpointed, run_concurrently

Trainer = Callable[[DataFrame, DataFrame], DelayModel]

CLASS_NAMES = ("On Time", "Delayed")


def _count_lines_where(condition: Column) -> Column:
    return total(when(condition, col("lines")))


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve with one point per distinct score, numbered in descending score order.

    Point 0 is the origin. Lines scoring at least ``threshold`` are predicted positive. ``area`` is the
    trapezoidal area between a point and the previous one. Division by zero returns 0.
    """
    threshold_counts = scored.groupBy(
        *by, col("delay_probability").alias("threshold")
    ).agg(
        lit(1).alias("step"),
        _count_lines_where(col(LABEL) == 1).alias("hits"),
        _count_lines_where(col(LABEL) == 0).alias("misses"),
    )
    tp = col("running_hits")
    fp = col("running_misses")
    metrics = {
        "true_positives": tp,
        "false_positives": fp,
        "tpr": ratio_or_zero(tp, "total_hits"),
        "fpr": ratio_or_zero(fp, "total_misses"),
        "precision_score": ratio_or_zero(tp, tp + fp),
        "area": ratio_or_zero("misses", "total_misses")
        * ratio_or_zero(tp - col("hits") / 2, "total_hits"),
    }
    points = with_running_totals(
        threshold_counts, [desc("threshold")], ["step", "hits", "misses"], by
    ).select(
        *by,
        col("running_step").alias("point"),
        "threshold",
        *(v.alias(k) for k, v in metrics.items()),
    )
    origins = points.groupBy(*by).agg(
        *(lit(0).alias(name) for name in ("point", *metrics))
    )
    return points.unionByName(origins, allowMissingColumns=True)


def roc_auc(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the AUC and the total and delayed line counts of each ``roc_curve``. Tied scores get half credit."""
    return curve.groupBy(*by).agg(
        F.max(col("true_positives") + col("false_positives")).alias("test_rows"),
        F.max("true_positives").alias("test_delayed"),
        F.sum("area").alias("auc"),
    )


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute per-class precision, recall and F1, their macro and support-weighted averages, and accuracy.

    A line is predicted delayed when its probability exceeds ``threshold``. Undefined metrics are 0.
    """
    prediction = (col("delay_probability") > threshold).cast("int")

    def build_class_counts(label: int) -> Column:
        actual = col(LABEL) == label
        predicted = prediction == label
        return struct(
            lit(CLASS_NAMES[label]).alias("name"),
            _count_lines_where(actual).alias("support"),
            _count_lines_where(predicted).alias("predicted"),
            _count_lines_where(actual & predicted).alias("correct"),
        )

    class_counts = scored.agg(
        ratio_or_zero(
            _count_lines_where(col(LABEL) == prediction), F.sum("lines")
        ).alias("accuracy"),
        array(build_class_counts(0), build_class_counts(1)).alias("classes"),
    ).select("accuracy", inline("classes"))
    metrics = {
        "precision_score": ratio_or_zero("correct", "predicted"),
        "recall_score": ratio_or_zero("correct", "support"),
        "f1_score": ratio_or_zero(
            2 * col("correct"), col("predicted") + col("support")
        ),
    }
    weight = when(col("label") == "weighted avg", col("support")).otherwise(1)
    return (
        class_counts.withColumn(
            "label", explode(array("name", lit("macro avg"), lit("weighted avg")))
        )
        .groupBy("label")
        .agg(
            *(F.sum(name).alias(name) for name in ("support", "predicted", "correct")),
            *(
                ratio_or_zero(F.sum(weight * metric), F.sum(weight)).alias(name)
                for name, metric in metrics.items()
            ),
            F.max("accuracy").alias("accuracy"),
        )
    )


def score_by_delay_rate(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return line counts with a baseline score: the observed delay rate of each ``columns`` group."""
    group_window = Window.partitionBy(*columns)
    delay_rate = ratio(
        F.sum(col("lines") * col(LABEL)).over(group_window),
        F.sum("lines").over(group_window),
    )
    return line_counts(lines, columns).withColumn("delay_probability", delay_rate)


def score_with_models(counts: DataFrame, models: Mapping[str, DelayModel]) -> DataFrame:
    """Score ``counts`` with each model and union the results, with the model name in ``model``."""
    scored = (
        score_delays(counts, model).withColumn("model", lit(name))
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored)


def cross_validated_auc(
    counts: DataFrame, codes: DataFrame, trainers: Mapping[str, Trainer], k: int = FOLDS
) -> DataFrame:
    """Run k-fold cross-validation on the ``fold`` column and return each model's per-fold and mean AUC."""

    def score_fold(name: str, fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        model = trainers[name](counts.filter(~is_held_out), codes)
        return checkpointed(
            score_with_models(counts.filter(is_held_out), {name: model})
        )

    fold_tasks = (
        partial(score_fold, name, fold) for name in trainers for fold in range(1, k + 1)
    )
    scored = reduce(
        DataFrame.unionByName, run_concurrently(counts.sparkSession, fold_tasks)
    )
    by = ["model", "fold"]
    mean_auc = avg("auc").over(Window.partitionBy("model"))
    return roc_auc(roc_curve(scored, by), by).select(
        *by, "test_rows", "auc", mean_auc.alias("mean_auc")
    )
