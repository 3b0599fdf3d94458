"""Models trained on the stored Silver tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadtoll.models.forecast import forecast_monthly_accidents
from roadtoll.plans import models as jobs
from roadtoll.sources.inputs import Inputs
from roadtoll.sources.scratch import new_layer


def commune_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into five segments by accident profile and return each commune's segment."""
    inputs = Inputs(spark, data_dir)
    return jobs.segment_communes(
        inputs.silver, inputs.communes, new_layer(spark, "models")
    )


def injury_severity_model(
    spark: SparkSession, data_dir: str, scored_from: date = date(2020, 1, 1)
) -> DataFrame:
    """Train on data before `scored_from`, then predict the probability of death or hospitalisation for the rest."""
    return jobs.train_and_score_severity(
        Inputs(spark, data_dir).silver, scored_from, new_layer(spark, "models")
    )


def monthly_accident_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest year's monthly accident counts per department, with forecasts based on earlier years."""
    return forecast_monthly_accidents(Inputs(spark, data_dir).silver.accidents)
