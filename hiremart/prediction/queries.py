"""Prediction entry points. `folder` contains either Parquet extracts or a built warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremart.model import open_model
from hiremart.operators.rows import union_by_name
from hiremart.prediction import forecast, outcomes
from hiremart.prediction.forecast import DEFAULT_ASSUMPTIONS, ForecastAssumptions
from hiremart.prediction.scoring import DEFAULT_PERIODS, Periods, evaluate_scores
from hiremart.session import run_concurrently


def offer_propensity(
    spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the predicted offer probability for every interviewed application."""
    return outcomes.predict_offer_propensity(open_model(spark, folder), periods)


def fall_off_risk(
    spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return the predicted fall-off probability for every placement, including those still at risk."""
    return outcomes.predict_fall_off_risk(open_model(spark, folder), periods)


def prediction_accuracy(
    spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return calibration and ranking metrics for both models, on the training split and the later splits."""
    scores = run_concurrently(
        spark,
        lambda scorer: scorer(spark, folder, periods),
        [offer_propensity, fall_off_risk],
    )
    return union_by_name(
        evaluate_scores(df).select(F.lit(scorer.__name__).alias("model"), "*")
        for scorer, df in scores.items()
    )


def income_forecast(
    spark: SparkSession,
    folder: str,
    horizon: int = 6,
    assumed: ForecastAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Forecast monthly billing and refunds for the current recruitment pipeline from historical yields."""
    return forecast.income_forecast(
        open_model(spark, folder), horizon=horizon, assumed=assumed
    )


def income_forecast_backtest(
    spark: SparkSession,
    folder: str,
    days_ago: int = 365,
    assumed: ForecastAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare the forecast as of `days_ago` days before the reporting date with actual income."""
    model = open_model(spark, folder)
    return forecast.backtest(
        model, model.settings.as_of - timedelta(days=days_ago), assumed=assumed
    )
