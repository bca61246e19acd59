import random

import pytest

from orderlens.operators import evaluation
from orderlens.session import create_local_table
from tests.support import assert_same_rows, collect_rows

_SCORED_SCHEMA = "is_delayed int, delay_probability double, lines long"


def test_tied_scores_share_one_roc_point_and_count_half_in_auc(spark):
    curve = evaluation.roc_curve(
        create_local_table(
            spark, _SCORED_SCHEMA, [(0, 0.1, 1), (0, 0.5, 1), (1, 0.5, 1), (1, 0.9, 1)]
        )
    )
    points = collect_rows(curve.orderBy("point"), "point", "threshold", "fpr", "tpr")
    assert points == [
        (0, None, 0, 0),
        (1, 0.9, 0, 0.5),
        (2, 0.5, 0.5, 1),
        (3, 0.1, 1, 1),
    ]
    assert collect_rows(evaluation.roc_auc(curve)) == [(4, 2, 0.875)]


def test_auc_equals_fraction_of_concordant_pairs(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    rows = [
        (name, label, round(rng.random() + label / 4, 2), rng.randint(1, 9))
        for name in "ab"
        for label in (0, 1) * 150
    ]

    def compute_pairwise_auc(model: str) -> float:
        positives, negatives = (
            [row[2:] for row in rows if row[:2] == (model, label)] for label in (1, 0)
        )
        concordant_pairs = sum(
            m * n * ((x > y) + (x == y) / 2) for x, m in positives for y, n in negatives
        )
        return (
            concordant_pairs
            / sum(m for _, m in positives)
            / sum(n for _, n in negatives)
        )

    curves = evaluation.roc_curve(
        create_local_table(spark, f"model string, {_SCORED_SCHEMA}", rows), ["model"]
    )
    auc_by_model = dict(
        collect_rows(evaluation.roc_auc(curves, ["model"]), "model", "auc")
    )
    assert auc_by_model == pytest.approx(
        {model: compute_pairwise_auc(model) for model in "ab"}
    )


def test_classification_report_matches_known_confusion_matrix(spark):
    scored = create_local_table(
        spark, _SCORED_SCHEMA, [(0, 0.5, 70), (0, 0.6, 10), (1, 0.2, 5), (1, 0.9, 15)]
    )
    on_time = (70 / 75, 70 / 80, 140 / 155)
    delayed = (15 / 25, 15 / 20, 30 / 45)
    expected = [
        ("On Time", 80, 75, 70, *on_time, 0.85),
        ("Delayed", 20, 25, 15, *delayed, 0.85),
        (
            "macro avg",
            100,
            100,
            85,
            *((a + b) / 2 for a, b in zip(on_time, delayed)),
            0.85,
        ),
        (
            "weighted avg",
            100,
            100,
            85,
            *(0.8 * a + 0.2 * b for a, b in zip(on_time, delayed)),
            0.85,
        ),
    ]
    assert_same_rows(collect_rows(evaluation.classification_report(scored)), expected)


def test_never_predicted_class_has_zero_precision_recall_and_f1(spark):
    report = evaluation.classification_report(
        create_local_table(spark, _SCORED_SCHEMA, [(0, 0.1, 3), (1, 0.3, 1)])
    )
    assert collect_rows(report.filter("label = 'Delayed'")) == [
        ("Delayed", 1, 0, 0, 0, 0, 0, 0.75)
    ]
