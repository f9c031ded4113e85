"""Queries for models trained on order history."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs.models import predict_carriers, recommend_tests
from shedflow.plans.trial import open_scratch_store


def carrier_prediction(spark: SparkSession, path: str) -> DataFrame:
    """Predict the probability that each recent test is positive, based on the keeper's stated genetics."""
    return predict_carriers(open_scratch_store(spark, path)).table(
        "carrier_predictions"
    )


def test_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Return the five tests that each customer is most likely to order next."""
    return recommend_tests(open_scratch_store(spark, path)).table("recommendations")
