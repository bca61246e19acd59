"""Streaming delay risk scoring for incoming order lines."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from orderlens.operators.cleansing import dated_lines, delay_flag
from orderlens.operators.delay_models import RISK_CATEGORIES, fit_risk_model, score_risk
from orderlens.operators.features import with_order_month
from orderlens.operators.star import join_dimensions
from orderlens.schema import StarSchema
from orderlens.sources.tables import read_if_present
from orderlens.sources.versions import Versions
from orderlens.streaming.runner import checkpointed_writer

_SCORED_LINES = (
    "row_id long, order_id string, ship_mode string, region string, category string, "
    "order_month int, delay_probability double"
)


def load_or_fit_risk_model(star: StarSchema, output: str) -> PipelineModel:
    """Load the saved model, or fit one on the warehouse and save it, so scores are consistent across restarts."""
    model_versions = Versions(star.fact_orders.sparkSession, f"{output}/risk_model")
    if (version := model_versions.current()) is not None:
        return PipelineModel.load(model_versions.path(version))
    model = fit_risk_model(
        with_order_month(delay_flag(join_dimensions(star, "region", "category")))
    )
    model_versions.publish(model.save)
    return model


def delay_scoring_writer(
    raw_df: DataFrame, model: PipelineModel, output: str
) -> DataStreamWriter:
    """Append every dated line to ``scored_lines`` with its delay probability, exactly once."""
    lines = with_order_month(
        dated_lines(raw_df, "row_id", "order_id", *RISK_CATEGORIES)
    )
    scored = score_risk(lines, model).drop("order_date")
    return (
        checkpointed_writer(scored, output)
        .format("parquet")
        .option("path", f"{output}/scored_lines")
    )


def read_scored_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines scored so far."""
    return read_if_present(spark, f"{output}/scored_lines", _SCORED_LINES)
