import math
from functools import partial

import numpy as np
import pandas as pd
import pytest

from orderlens.errors import DataQualityError
from orderlens.operators import delay_models, features
from orderlens.operators.cleansing import shipped_lines
from orderlens.plans import delay, refresh
from orderlens.session import run_concurrently
from orderlens.sources.tables import read_export
from tests.support import (
    assert_same_rows,
    append_parquet_file,
    raw_line,
    collect_rows,
    write_empty_tables,
)


def _auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def _lookup_auc(lines: pd.DataFrame, columns: list[str]) -> float:
    return _auc(
        lines.is_delayed,
        lines.groupby(columns, dropna=False).is_delayed.transform("mean"),
    )


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a logistic regression on unaggregated rows and return the intercept and coefficients."""
    design = np.column_stack([np.ones(len(labels)), inputs])
    ridge = penalty * np.diag([0.0] + [1.0] * inputs.shape[1])
    coefs = np.zeros(design.shape[1])
    for _ in range(40):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (design * (weights * probs * (1 - probs))[:, None]) + ridge
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - labels)) + ridge @ coefs
        )
    return coefs


def _log_loss(labels: np.ndarray, probs: np.ndarray) -> float:
    return -np.log(np.where(labels == 1, probs, 1 - probs)).mean()


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_logistic_fit_matches_reference_solver(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lines = delay.delay_features(spark, folder).toPandas()
    labels = lines.is_delayed.to_numpy()
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    coefs = _fit_logistic_regression(
        lines[list(features.FEATURES.values())].to_numpy(), labels, weights, penalty=1
    )
    expected = dict(zip(["intercept", *features.FEATURES], np.exp(coefs)))
    assert dict(collect_rows(delay.delay_logistic_fit(spark, folder))) == pytest.approx(
        expected, rel=1e-6
    )


def test_single_class_input_returns_no_odds_ratios(spark, tmp_path):
    assert (
        delay.delay_logistic_fit(
            spark, append_parquet_file(tmp_path, "raw_order_lines", [raw_line()])
        ).collect()
        == []
    )


def test_training_on_empty_input_raises_data_quality_error(spark, tmp_path):
    with pytest.raises(DataQualityError, match="no lines to train"):
        delay.delay_feature_importance(spark, write_empty_tables(tmp_path))


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_refresh_risk_model_minimizes_log_loss(spark, request, tables):
    lines = refresh.etl_delay_scoring(spark, request.getfixturevalue(tables)).toPandas()
    labels = lines.is_delayed.to_numpy()
    inputs = pd.get_dummies(
        lines[list(delay_models.RISK_PREDICTORS)], dummy_na=True
    ).to_numpy(float)
    coefs = _fit_logistic_regression(inputs, labels, np.ones(len(labels)), penalty=1e-6)
    min_loss = _log_loss(labels, 1 / (1 + np.exp(-coefs[0] - inputs @ coefs[1:])))
    assert _log_loss(labels, lines.delay_probability.to_numpy()) == pytest.approx(
        min_loss, abs=2e-4
    )


def test_prediction_job_outperforms_lookup_baseline_and_writes_reports(
    spark, sample_tables, tmp_path
):
    lines = delay.delay_prediction(spark, sample_tables, str(tmp_path)).toPandas()
    assert len(lines) == shipped_lines(read_export(spark, sample_tables)).count()
    assert lines.delay_probability.between(0, 1).all()
    assert lines.delay_probability.mean() == pytest.approx(
        lines.is_delayed.mean(), abs=0.02
    )
    assert _auc(lines.is_delayed, lines.delay_probability) > _lookup_auc(
        lines, ["ship_mode", "region"]
    )

    def read_report(name: str) -> pd.DataFrame:
        return spark.read.parquet(str(tmp_path / name)).toPandas()

    comparison = read_report("model_comparison").set_index("model")
    holdout_counts = (lines.is_delayed.value_counts() / 5).round()
    split_sizes = (
        comparison[["train_rows", "test_rows", "test_delayed"]]
        .drop_duplicates()
        .to_numpy()
        .tolist()
    )
    assert split_sizes == [
        [len(lines) - holdout_counts.sum(), holdout_counts.sum(), holdout_counts[1]]
    ]
    assert _lookup_auc(lines, ["ship_mode"]) < comparison.auc["boosted"] < 0.9
    assert _lookup_auc(lines, ["ship_mode"]) - 0.05 < comparison.auc["logistic"] < 0.9
    assert comparison.auc.min() > 0.68
    assert (
        read_report("classification_report").accuracy.min()
        >= holdout_counts.max() / holdout_counts.sum() - 0.03
    )
    for model, curve in read_report("roc_curves").sort_values("point").groupby("model"):
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(
            comparison.auc[model]
        )
    importance = read_report("feature_importance").sort_values("importance_rank")
    assert importance.feature.iloc[
        0
    ] == "ship_mode" and importance.importance.sum() == pytest.approx(1)
    assert (
        read_report("classification_report").set_index("label").support["Delayed"]
        == holdout_counts[1]
    )
    assert set(read_report("delay_rates").dimension) == {
        "all",
        "ship_mode",
        "region",
        "category",
    }


def test_cross_validation_auc_is_comparable_to_lookup_baseline(spark, sample_tables):
    baseline_auc = _lookup_auc(
        delay.delay_features(spark, sample_tables).toPandas(), ["ship_mode_code"]
    )
    mean_aucs = dict(
        collect_rows(
            delay.delay_cross_validation(spark, sample_tables), "model", "mean_auc"
        )
    )
    assert len(mean_aucs) == 2 and all(
        baseline_auc - 0.03 <= auc < 0.9 for auc in mean_aucs.values()
    )


def test_predictions_are_empty_without_shipped_lines(spark, tmp_path):
    scored = delay.delay_prediction(
        spark,
        append_parquet_file(tmp_path, "raw_order_lines", [raw_line(ship_date=None)]),
    )
    assert scored.collect() == [] and scored.dtypes[-1] == (
        "delay_probability",
        "double",
    )


def test_trees_isolate_one_category_of_high_cardinality_feature(spark, tmp_path):
    lines = [
        raw_line(
            n,
            sub_category=f"S{n % 1000:03}",
            ship_date="9/3/2017" if n % 1000 == 501 else "2/3/2017",
        )
        for n in range(10_000)
    ]
    scored = delay.delay_prediction(
        spark, append_parquet_file(tmp_path, "raw_order_lines", lines), trees=3
    )
    scores = dict(collect_rows(scored, "sub_category", "delay_probability"))
    assert scores["S501"] > 0.8 and max(scores["S500"], scores["S502"]) < 0.2


def test_saved_and_retrained_models_produce_same_reports(
    spark, awkward_tables, tmp_path
):
    delay.delay_boosted_model(spark, awkward_tables, str(tmp_path), trees=2)
    model_path = str(next(tmp_path.glob("delay_model/version=*")))

    def assert_reports_match(report) -> None:
        saved = report(spark, awkward_tables, model=model_path)
        retrained = report(spark, awkward_tables, trees=2)
        assert_same_rows(collect_rows(saved), collect_rows(retrained))

    names = (
        "model_comparison",
        "roc_curves",
        "feature_importance",
        "classification_report",
        "prediction",
    )
    run_concurrently(
        spark,
        (
            partial(assert_reports_match, getattr(delay, f"delay_{name}"))
            for name in names
        ),
    )


def test_published_trees_reproduce_model_probabilities(spark, awkward_tables, tmp_path):
    published = delay.delay_boosted_model(spark, awkward_tables, str(tmp_path), trees=4)
    nodes = {(row.tree, row.node): row for row in published.collect()}
    model = delay_models.DelayModel.load(
        spark, str(next(tmp_path.glob("delay_model/version=*")))
    )
    lines = features.with_order_month(
        shipped_lines(read_export(spark, awkward_tables), *features.TEXT_FEATURES)
    )

    def get_leaf_value(tree_id: int, line) -> float:
        node = nodes[tree_id, 0]
        while node.feature:
            goes_left = line[features.FEATURES[node.feature]] <= node.threshold
            node = nodes[tree_id, node.left_node if goes_left else node.right_node]
        return node.leaf_value

    for line in features.with_features(
        delay_models.score_delays(lines, model), model.codes
    ).collect():
        log_odds = sum(get_leaf_value(tree_id, line) for tree_id in range(1, 5))
        assert line.delay_probability == pytest.approx(1 / (1 + math.exp(-log_odds)))


def _make_shipping_history(is_delayed) -> list[dict]:
    """Build 500 shipped order lines with alternating ship modes."""
    modes = ["Standard Class", "Same Day"]
    return [
        raw_line(
            n,
            ship_mode=modes[n % 2],
            ship_date="9/3/2017" if is_delayed(n) else "2/3/2017",
        )
        for n in range(500)
    ]


def test_saved_model_scores_unshipped_lines_including_unseen_and_null_categories(
    spark, tmp_path
):
    unshipped = [
        raw_line(1001, ship_date=None),
        raw_line(1001, ship_date=" "),
        raw_line(1002, ship_date=None, ship_mode="Same Day"),
        raw_line(1003, ship_date=None, ship_mode="By Drone", region=None),
        raw_line(1004, ship_date="pending"),
        raw_line(1005, ship_date=None, order_date="soon"),
    ]
    source = append_parquet_file(
        tmp_path / "in",
        "raw_order_lines",
        _make_shipping_history(lambda n: n % 2 == 0) + unshipped,
    )
    scored = delay.score_unshipped_lines(spark, source, str(tmp_path), trees=3)
    scores = sorted(collect_rows(scored, "row_id", "delay_probability"))
    assert [row_id for row_id, _ in scores] == [1001, 1001, 1002, 1003]
    assert scores[0][1] == scores[1][1] > 0.5 > scores[2][1] and 0 < scores[3][1] < 1

    no_history = append_parquet_file(tmp_path / "today", "raw_order_lines", unshipped)
    rescored = delay.score_unshipped_lines(
        spark, no_history, model=str(next(tmp_path.glob("delay_model/version=*")))
    )
    assert sorted(collect_rows(rescored, "row_id", "delay_probability")) == scores


@pytest.fixture
def separable(tmp_path) -> str:
    return append_parquet_file(
        tmp_path, "raw_order_lines", _make_shipping_history(lambda n: n % 2 == 0)
    )


def test_both_models_have_perfect_auc_on_separable_data(spark, separable):
    comparison = sorted(
        collect_rows(delay.delay_model_comparison(spark, separable, trees=2))
    )
    assert comparison == [
        ("boosted", 400, 100, 50, 1.0),
        ("logistic", 400, 100, 50, 1.0),
    ]
    curves = delay.delay_roc_curves(spark, separable, trees=2).orderBy("model", "point")
    assert (
        collect_rows(curves, "point", "fpr", "tpr")
        == [(0, 0, 0), (1, 0, 1), (2, 1, 1)] * 2
    )


def test_single_predictive_feature_has_full_importance_and_perfect_metrics(
    spark, separable
):
    importance = collect_rows(delay.delay_feature_importance(spark, separable, trees=2))
    assert importance[:3] == [
        ("ship_mode", 1.0, 1),
        ("category", 0.0, 2),
        ("month", 0.0, 3),
    ]
    report = delay.delay_classification_report(spark, separable, trees=2)
    assert collect_rows(report, "f1_score", "accuracy") == [(1.0, 1.0)] * 4


def test_cross_validation_excludes_test_fold_from_training(spark, tmp_path):
    # Labels are inverted in the first fold, so a model trained on the other folds misclassifies all of its rows.
    source = append_parquet_file(
        tmp_path,
        "raw_order_lines",
        _make_shipping_history(lambda n: n % 2 == (n < 100)),
    )
    folds = sorted(collect_rows(delay.delay_cross_validation(spark, source, trees=2)))
    models = ("boosted", "logistic")
    assert folds == [
        (model, fold, 100, float(fold > 1), 0.8)
        for model in models
        for fold in range(1, 6)
    ]
