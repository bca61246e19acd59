"""Training, evaluation and scoring for the late-delivery classifiers.

Both models train on an export's shipped lines. ``logistic`` is a class-balanced logistic regression and
``boosted`` an ensemble of gradient-boosted trees. Boosting dominates the runtime, so its model can be reused:
``delay_boosted_model`` saves it, and the reports accept its folder as ``model``. The train/test split is the
same across reports as long as they read the same export.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlens.functions.text import is_blank
from orderlens.operators import delay_models, evaluation, features, sampling
from orderlens.operators.cleansing import dated_lines, delay_flag, shipped_lines
from orderlens.operators.delay_models import NUM_TREES, DelayModel
from orderlens.operators.explore import delay_overview
from orderlens.operators.features import LABEL, FEATURE_INPUT_COLUMNS, TEXT_FEATURES
from orderlens.session import checkpointed, in_background, create_local_table
from orderlens.sources.csv_files import csv_sink, read_csv_export
from orderlens.sources.tables import (
    resolve_output_folder,
    read_export,
    read_facts,
    replace_table,
    replace_tables,
)
from orderlens.sources.versions import Versions

_SCORED_COLUMNS = (
    "row_id",
    "order_id",
    "customer_name",
    "ship_mode",
    "region",
    "category",
    "sub_category",
)
_UNSHIPPED_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_mode",
    "segment",
    "region",
    "category",
    "sub_category",
)


class _TrainTestSplit(NamedTuple):
    """Line counts with a stratified 80/20 train/test split, and label encodings built from all lines."""

    counts: DataFrame
    codes: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.counts.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.counts.filter(col("split") == "test")


def _read_shipped_lines(
    spark: SparkSession, source: str, *more_columns: str
) -> DataFrame:
    return features.with_order_month(
        shipped_lines(
            read_export(spark, source), "row_id", *TEXT_FEATURES, *more_columns
        )
    )


def _read_labelled_facts(spark: SparkSession, source: str) -> DataFrame:
    return delay_flag(read_facts(spark, source)).select("row_id", LABEL)


def _split_train_test(lines: DataFrame) -> _TrainTestSplit:
    counts = checkpointed(
        sampling.split_counts(
            lines,
            LABEL,
            FEATURE_INPUT_COLUMNS,
            draw_by=("row_id", "order_date", "ship_date"),
        )
    )
    return _TrainTestSplit(counts, features.label_codes(counts))


def _build_trainers(trees: int) -> dict[str, evaluation.Trainer]:
    return {
        "boosted": partial(delay_models.fit_boosted_trees, trees=trees),
        "logistic": delay_models.fit_logistic,
    }


def _load_or_fit_boosted(
    split: _TrainTestSplit, trees: int, model_path: str | None
) -> DelayModel:
    if model_path is not None:
        return DelayModel.load(split.counts.sparkSession, model_path)
    return delay_models.fit_boosted_trees(split.train, split.codes, trees)


def _load_or_fit_models(
    split: _TrainTestSplit, trees: int, model_path: str | None
) -> dict[str, DelayModel]:
    with in_background(split.counts.sparkSession) as submit:
        logistic_future = submit(delay_models.fit_logistic, split.train, split.codes)
        return {
            "boosted": _load_or_fit_boosted(split, trees, model_path),
            "logistic": logistic_future.result(),
        }


def _compute_roc_curves(
    split: _TrainTestSplit, models: dict[str, DelayModel]
) -> DataFrame:
    return evaluation.roc_curve(
        evaluation.score_with_models(split.test, models), ["model"]
    )


def _select_roc_points(curves: DataFrame) -> DataFrame:
    return curves.select("model", "point", "threshold", "fpr", "tpr")


def _compare_models(split: _TrainTestSplit, curves: DataFrame) -> DataFrame:
    train_rows = split.train.agg(F.sum("lines")).scalar().alias("train_rows")
    return evaluation.roc_auc(curves, ["model"]).select(
        "model", train_rows, "test_rows", "test_delayed", "auc"
    )


def _cross_validate(lines: DataFrame, trees: int) -> DataFrame:
    counts = checkpointed(sampling.fold_counts(lines, LABEL, FEATURE_INPUT_COLUMNS))
    return evaluation.cross_validated_auc(
        counts, features.label_codes(counts), _build_trainers(trees)
    )


def _publish_model(spark: SparkSession, model: DelayModel, output: str) -> str:
    return Versions(spark, f"{output}/delay_model").publish(model.save)


def _export_scores(scored: DataFrame, output: str) -> DataFrame:
    scored = scored.select(
        *_SCORED_COLUMNS, "delivery_days", LABEL, "delay_probability"
    )
    return read_csv_export(
        scored.sparkSession, csv_sink(scored, output, "scored_lines_csv"), scored.schema
    )


def delay_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the seven numeric features and the delay label for each shipped line."""
    return features.delay_features(_read_shipped_lines(spark, source))


def label_codes(spark: SparkSession, source: str) -> DataFrame:
    """Return the label encodings of the five categorical features, for interpreting tree splits and coefficients."""
    return features.label_codes(_read_shipped_lines(spark, source))


def stratified_split(
    spark: SparkSession, source: str, *, seed: int = sampling.SEED
) -> DataFrame:
    """Split the facts 80/20 into ``train`` and ``test`` deterministically, preserving exact class proportions."""
    return sampling.stratified_split(
        _read_labelled_facts(spark, source), LABEL, seed=seed
    )


def stratified_folds_and_weights(spark: SparkSession, source: str) -> DataFrame:
    """Assign each fact an unshuffled, stratified cross-validation fold and a balanced class weight."""
    return sampling.with_class_weights(
        sampling.stratified_folds(_read_labelled_facts(spark, source), LABEL), LABEL
    )


def baseline_delay_roc(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ROC curve and AUC of scoring by historical delay rate, as a baseline for the trained models."""
    group_columns = ("ship_mode", "region", "sub_category", "order_month")
    scored = evaluation.score_by_delay_rate(
        _read_shipped_lines(spark, source), group_columns
    )
    curve = checkpointed(evaluation.roc_curve(scored))
    return curve.withColumn(
        "auc", evaluation.roc_auc(curve).select("auc").scalar()
    ).drop("area")


def delay_logistic_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit the logistic model on all shipped lines and return its odds ratios, or no rows if a class is missing."""
    counts = checkpointed(features.line_counts(_read_shipped_lines(spark, source)))
    if counts.select(LABEL).distinct().count() < 2:
        return create_local_table(spark, delay_models.ODDS_RATIO_SCHEMA)
    return delay_models.odds_ratios(
        delay_models.fit_logistic(counts, features.label_codes(counts))
    )


def delay_model_comparison(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Compare the ROC AUC of both models on the same test set."""
    split = _split_train_test(_read_shipped_lines(spark, source))
    return _compare_models(
        split, _compute_roc_curves(split, _load_or_fit_models(split, trees, model))
    )


def delay_roc_curves(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Compute the ROC curves of both models on the test set."""
    split = _split_train_test(_read_shipped_lines(spark, source))
    return _select_roc_points(
        _compute_roc_curves(split, _load_or_fit_models(split, trees, model))
    )


def delay_cross_validation(
    spark: SparkSession, source: str, *, trees: int = NUM_TREES
) -> DataFrame:
    """Compute the five-fold cross-validated AUC of both models over all shipped lines."""
    return _cross_validate(_read_shipped_lines(spark, source), trees)


def delay_feature_importance(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Rank the boosted model's features by importance to identify the main driver of late delivery."""
    boosted = (
        DelayModel.load(spark, model)
        if model
        else _load_or_fit_boosted(
            _split_train_test(_read_shipped_lines(spark, source)), trees, None
        )
    )
    return delay_models.feature_importance(boosted)


def delay_classification_report(
    spark: SparkSession,
    source: str,
    *,
    model: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Compute precision, recall and F1 for the boosted model on the test set."""
    split = _split_train_test(_read_shipped_lines(spark, source))
    return evaluation.classification_report(
        delay_models.score_delays(split.test, _load_or_fit_boosted(split, trees, model))
    )


def delay_boosted_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Fit and save the boosted model, and publish its splits and leaf values as ``tree_nodes`` for auditing."""
    output = resolve_output_folder(spark, source, output)
    split = _split_train_test(_read_shipped_lines(spark, source))
    model_path = _publish_model(
        spark, delay_models.fit_boosted_trees(split.train, split.codes, trees), output
    )
    return replace_table(
        delay_models.tree_nodes(spark, model_path), output, "tree_nodes"
    )


def score_unshipped_lines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    trees: int = NUM_TREES,
) -> DataFrame:
    """Write ``unshipped_lines`` with each line's delay probability so that likely delays can be prioritized.

    ``model`` is the folder of a saved boosted model. If omitted, a model is trained on all shipped lines and saved.
    """
    output = resolve_output_folder(spark, source, output)
    if model is None:
        counts = checkpointed(features.line_counts(_read_shipped_lines(spark, source)))
        model = _publish_model(
            spark,
            delay_models.fit_boosted_trees(counts, features.label_codes(counts), trees),
            output,
        )
    unshipped = read_export(spark, source).filter(is_blank("ship_date"))
    lines = features.with_order_month(
        dated_lines(unshipped, "row_id", "order_id", *TEXT_FEATURES)
    )
    scored = delay_models.score_delays(lines, DelayModel.load(spark, model))
    return replace_table(
        scored.select(*_UNSHIPPED_COLUMNS, "delay_probability"),
        output,
        "unshipped_lines",
    )


def delay_prediction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | None = None,
    trees: int = NUM_TREES,
    cross_validate: bool = False,
) -> DataFrame:
    """Train both models, write evaluation reports, and export all shipped lines scored by the boosted model.

    ``cross_validate`` adds the cross-validated AUC, which requires five more fits per model. If there are no shipped
    lines, training and evaluation are skipped and the export is empty.
    """
    output = resolve_output_folder(spark, source, output)
    lines = _read_shipped_lines(spark, source, "order_id", "customer_name")
    split = _split_train_test(lines)
    if split.counts.isEmpty():
        return _export_scores(
            lines.withColumn("delay_probability", lit(None).cast("double")), output
        )
    models = _load_or_fit_models(split, trees, model)
    boosted = models["boosted"]
    curves = _compute_roc_curves(split, models)
    reports = {
        "delay_rates": delay_overview(split.counts),
        "model_comparison": _compare_models(split, curves),
        "roc_curves": _select_roc_points(curves),
        "feature_importance": delay_models.feature_importance(boosted),
        "classification_report": evaluation.classification_report(
            delay_models.score_delays(split.test, boosted)
        ),
    }
    if cross_validate:
        reports["cross_validation"] = _cross_validate(lines, trees)
    with in_background(spark) as submit:
        submit(replace_tables, spark, reports, output)
        return _export_scores(
            delay_models.score_by_profile(lines, split.counts, boosted), output
        )
