"""Late-delivery classifiers, fitted with MLlib on weighted line counts (see ``features.line_counts``)."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct, when

from orderlens.errors import DataQualityError
from orderlens.operators.cleansing import blank_to_null
from orderlens.operators.features import (
    FEATURES,
    LABEL,
    FEATURE_INPUT_COLUMNS,
    line_counts,
    with_features,
)
from orderlens.operators.joins import join_lookup_tables
from orderlens.operators.sampling import SEED, with_class_weights
from orderlens.session import checkpointed, materialize, create_local_table

NUM_TREES = 200
TREE_DEPTH = 4
LEARNING_RATE = 0.05
MAX_ITERATIONS = 500

ODDS_RATIO_SCHEMA = "term string, odds_ratio double"

RISK_CATEGORIES = ("ship_mode", "region", "category")
RISK_PREDICTORS = (*RISK_CATEGORIES, "order_month")

# Training runs hundreds of short jobs, so scale the task count with the row count to limit overhead.
_ROWS_PER_TASK = 8_000
_MIN_BINS = 256


@dataclass(frozen=True)
class DelayModel:
    """A fitted classifier and the label encodings used to build its features."""

    classifier: GBTClassificationModel | LogisticRegressionModel
    codes: DataFrame

    def save(self, model_dir: str) -> None:
        """Save the classifier and encodings to ``model_dir``, which must not already contain a model."""
        self.classifier.save(f"{model_dir}/classifier")
        self.codes.write.parquet(f"{model_dir}/codes")

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        classifier_cls: type = GBTClassificationModel,
    ) -> "DelayModel":
        """Load a saved model whose classifier is of type ``classifier_cls``."""
        return cls(
            classifier_cls.load(f"{model_dir}/classifier"),
            spark.read.parquet(f"{model_dir}/codes"),
        )


def _with_feature_vector(df: DataFrame, codes: DataFrame) -> DataFrame:
    feature_array = array(*FEATURES.values()).cast("array<double>")
    return with_features(df, codes).select(
        *df.columns, array_to_vector(feature_array).alias("features")
    )


def _prepare_training_set(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Repartition to suit the row count, sort deterministically and checkpoint to survive executor loss."""
    df = checkpointed(df)
    row_count = df.count()
    if row_count == 0:
        raise DataQualityError("there are no lines to train a delay model on")
    return checkpointed(
        df.repartition(
            math.ceil(row_count / _ROWS_PER_TASK), *keys
        ).sortWithinPartitions(*keys, LABEL)
    )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*FEATURE_INPUT_COLUMNS, LABEL).agg(
        F.sum("lines").alias("lines")
    )


def _delay_probability() -> Column:
    return vector_to_array("probability")[1].alias("delay_probability")


def fit_logistic(
    counts: DataFrame, codes: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DelayModel:
    """Fit a class-balanced logistic regression, treating all features as numeric.

    Minimizes the weighted sum of log losses plus an L2 penalty of half the sum of squared coefficients.
    """
    train = _prepare_training_set(
        _with_feature_vector(
            with_class_weights(_merge_counts(counts), LABEL, "lines"), codes
        ),
        FEATURE_INPUT_COLUMNS,
    )
    # MLlib minimizes the mean loss, so the penalty is divided by the total weight as well.
    reg_param = 1 / train.agg(F.sum("lines")).first()[0]
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        family="binomial",
        regParam=reg_param,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-10,
    )
    return DelayModel(estimator.fit(train), codes)


def _compute_max_bins(train: DataFrame, codes: DataFrame) -> int:
    """Return enough bins to split between any two codes. MLlib samples only ``maxBins ** 2`` rows to find splits."""
    max_code = codes.agg(F.max("code")).first()[0]
    return max(_MIN_BINS, max_code + 2, math.isqrt(train.count()) + 1)


def fit_boosted_trees(
    counts: DataFrame, codes: DataFrame, trees: int = NUM_TREES
) -> DelayModel:
    """Fit gradient-boosted trees, weighting every order line equally."""
    train = _prepare_training_set(
        _with_feature_vector(_merge_counts(counts), codes), FEATURE_INPUT_COLUMNS
    )
    estimator = GBTClassifier(
        labelCol=LABEL,
        weightCol="lines",
        maxIter=trees,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        maxBins=_compute_max_bins(train, codes),
        checkpointInterval=5,
        seed=SEED,
    )
    return DelayModel(estimator.fit(train), codes)


def score_delays(df: DataFrame, model: DelayModel) -> DataFrame:
    """Add ``delay_probability`` to ``df``. Requires the ``FEATURE_INPUT_COLUMNS``, which may hold any values."""
    return model.classifier.transform(_with_feature_vector(df, model.codes)).select(
        *df.columns, _delay_probability()
    )


def score_by_profile(
    lines: DataFrame, feature_inputs: DataFrame, model: DelayModel
) -> DataFrame:
    """Score a large dataset by running ``score_delays`` on distinct ``feature_inputs`` and joining back to ``lines``."""
    join_key = struct(*FEATURE_INPUT_COLUMNS).alias("_profile")
    scored = score_delays(
        feature_inputs.select(*FEATURE_INPUT_COLUMNS).distinct(), model
    )
    score_lookup = materialize(scored.select(join_key, "delay_probability"))
    return join_lookup_tables(
        lines.select("*", join_key), {"_profile": score_lookup}, "left"
    ).drop("_profile")


def odds_ratios(model: DelayModel) -> DataFrame:
    """Return a logistic model's delay odds ratio for a one-unit increase in each term."""
    terms = {
        "intercept": model.classifier.intercept,
        **dict(zip(FEATURES, model.classifier.coefficients)),
    }
    ratios = [(term, math.exp(coefficient)) for term, coefficient in terms.items()]
    return create_local_table(model.codes.sparkSession, ODDS_RATIO_SCHEMA, ratios)


def feature_importance(model: DelayModel, n: int | None = None) -> DataFrame:
    """Rank features by their share of the boosted trees' impurity reduction, keeping the top ``n`` if given."""
    importances = model.classifier.featureImportances.toArray().tolist()
    if not any(importances):
        importances = [1 / len(importances)] * len(importances)
    ranked = sorted(zip(FEATURES, importances), key=lambda pair: (-pair[1], pair[0]))[
        :n
    ]
    rows = [(*pair, rank) for rank, pair in enumerate(ranked, 1)]
    return create_local_table(
        model.codes.sparkSession,
        "feature string, importance double, importance_rank int",
        rows,
    )


def tree_nodes(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return all split and leaf nodes of the boosted model saved in ``model_dir``.

    Traversal starts at node 0 of each tree and takes the left child when the feature value is at most the
    threshold. Summing ``leaf_value`` over the leaves an order line reaches gives its log odds of a delay.
    """
    nodes = spark.read.parquet(f"{model_dir}/classifier/data").select(
        "treeID", "nodeData.*"
    )
    weights = spark.read.parquet(f"{model_dir}/classifier/treesMetadata").toDF(
        "treeID", "metadata", "weight"
    )
    is_split = col("leftChild") >= 0
    return nodes.join(weights, "treeID").select(
        (col("treeID") + 1).alias("tree"),
        col("id").alias("node"),
        when(is_split, get(lit(list(FEATURES)), "split.featureIndex")).alias("feature"),
        when(is_split, get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        when(is_split, col("leftChild")).alias("left_node"),
        when(is_split, col("rightChild")).alias("right_node"),
        when(is_split, col("gain")).alias("gain"),
        F.round(get("impurityStats", 0)).cast("long").alias("line_count"),
        # MLlib's trees predict half the log odds.
        when(~is_split, 2 * col("weight") * col("prediction")).alias("leaf_value"),
    )


def fit_risk_model(lines: DataFrame) -> PipelineModel:
    """Fit an unregularized logistic regression on one-hot encoded ship mode, region and category, plus numeric month.

    The pipeline needs no customer attributes and includes its own encoders, so it can score a stream. Nulls
    and values unseen during training share a separate category.
    """
    counts = line_counts(blank_to_null(lines, RISK_CATEGORIES), RISK_PREDICTORS)
    index_columns = [f"_{name}_index" for name in RISK_CATEGORIES]
    one_hot_columns = [f"_{name}_flags" for name in RISK_CATEGORIES]
    stages = [
        StringIndexer(
            inputCols=list(RISK_CATEGORIES),
            outputCols=index_columns,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=index_columns, outputCols=one_hot_columns, dropLast=False
        ),
        VectorAssembler(
            inputCols=[*one_hot_columns, "order_month"], outputCol="features"
        ),
        LogisticRegression(
            labelCol=LABEL, weightCol="lines", family="binomial", maxIter=MAX_ITERATIONS
        ),
    ]
    return Pipeline(stages=stages).fit(_prepare_training_set(counts, RISK_PREDICTORS))


def score_risk(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``delay_probability`` to a batch or streaming DataFrame using a model from ``fit_risk_model``."""
    return model.transform(lines).select(*lines.columns, _delay_probability())


def etl_delay_score(lines: DataFrame) -> DataFrame:
    """Fit the risk model on enriched lines and append each line's ``delay_probability``."""
    if lines.isEmpty():
        return lines.withColumn("delay_probability", lit(None).cast("double"))
    return score_risk(lines, fit_risk_model(lines))
