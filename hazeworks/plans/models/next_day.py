"""Next-day PM2.5 forecasts and limit exceedance probabilities per station.

Levels are noisy around a slowly moving baseline, so both models are linear in the log of the
previous day's level and in its deviation from the station's rolling means. The models have no
station-specific parameters, so they apply equally to stations not seen in training.
"""

import logging
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    unix_date,
)

from hazeworks.plans.reports.totals import PM25, filter_by_pollutant
from hazeworks.sources.scratch import checkpoint
from hazeworks.sources.tables import table_path, write_table

logger = logging.getLogger(__name__)

LEVEL_MODEL = "level_model"
EXCEEDANCE_MODEL = "exceedance_model"

# Days on or after this date form the holdout set: they are scored but excluded from training.
HOLDOUT_START_DATE = date(2024, 12, 1)

FEATURES = ("log_previous", "week_gap", "month_gap", "spike")

# Cap on the absolute predicted log change, so extreme features cannot blow up the forecast.
_MAX_LOG_CHANGE = 10.0


def _build_features(facts: DataFrame, level_agg: Column) -> DataFrame:
    """Build lagged features for each station-day that has a level for the previous day.

    All window frames end on the previous day to avoid target leakage.
    """

    def trailing_mean(days: int, value: Column) -> Column:
        station_window = Window.partitionBy("location_id").orderBy("day_number")
        return avg(value).over(station_window.rangeBetween(-days, -1))

    log_previous = log("previous")
    week_gap = col("week_gap")
    return checkpoint(
        filter_by_pollutant(facts, PM25)
        .filter(col("value") > 0)
        .groupBy("location_id", "measurement_date")
        .agg(level_agg.alias("actual"))
        .withColumn("day_number", unix_date("measurement_date"))
        .withColumn("previous", trailing_mean(1, col("actual")))
        .withColumns(
            {
                "log_previous": log_previous,
                "week_gap": trailing_mean(7, log("actual")) - log_previous,
                "month_gap": trailing_mean(30, log("actual")) - log_previous,
            }
        )
        .withColumn("spike", week_gap - _clip(week_gap, 1.0))
        .filter(col("previous").isNotNull())
    )


def _clip(value: Column, bound: float) -> Column:
    return least(greatest(value, lit(-bound)), lit(bound))


def _fit_coefficients(
    estimator: Estimator, examples: DataFrame, label: Column
) -> DataFrame:
    """Fit the estimator and return its `intercept` and feature coefficients as a single row.

    All values are 0 if there are no training examples.
    """
    training_df = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        label.cast("double").alias("label"),
    )
    coefficients = dict.fromkeys(("intercept", *FEATURES), 0.0)
    if not training_df.isEmpty():
        model = estimator.fit(training_df)
        coefficients = dict(
            zip(coefficients, (model.intercept, *model.coefficients.toArray()))
        )
    single_row_df = examples.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        *(lit(float(value)).alias(name) for name, value in coefficients.items())
    )


def load_score_expression(spark: SparkSession, output: str, model_name: str) -> Column:
    """Load a saved model and return its linear score as an expression over the feature columns."""
    coefficients = spark.read.parquet(table_path(output, model_name)).first()
    return sum(
        (coefficients[name] * col(name) for name in FEATURES),
        lit(coefficients["intercept"]),
    )


def _report_holdout_metrics(
    holdout_df: DataFrame, output: str, model_name: str, **errors: Column
) -> None:
    mean_errors = (avg(error).alias(name) for name, error in errors.items())
    metrics = write_table(
        holdout_df.agg(count("*").alias("days"), *mean_errors),
        output,
        f"{model_name}_error",
    )
    logger.info("Held-out error of %s: %s", model_name, metrics.first().asDict())


def forecast_levels(
    facts: DataFrame, output: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save the level model, forecast the holdout set and report error metrics."""
    examples = _build_features(facts, avg("value"))
    is_holdout = col("measurement_date") >= holdout_start
    log_change = log("actual") - col("log_previous")
    regression = LinearRegression(solver="normal", regParam=1e-3)
    write_table(
        _fit_coefficients(regression, examples.filter(~is_holdout), log_change),
        output,
        LEVEL_MODEL,
    )

    change_factor = exp(
        _clip(
            load_score_expression(facts.sparkSession, output, LEVEL_MODEL),
            _MAX_LOG_CHANGE,
        )
    )
    actual = col("actual")
    previous = col("previous")
    forecasts = examples.filter(is_holdout).select(
        "location_id",
        "measurement_date",
        actual,
        previous,
        (previous * change_factor).alias("predicted"),
    )
    _report_holdout_metrics(
        forecasts,
        output,
        LEVEL_MODEL,
        model_absolute_error=F.abs(col("predicted") - actual),
        previous_day_absolute_error=F.abs(previous - actual),
    )
    return forecasts


def predict_exceedances(
    facts: DataFrame,
    pollutants: DataFrame,
    output: str,
    holdout_start: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Train and save the exceedance model, score the holdout set and report error metrics.

    A station-day counts as an exceedance if any of its sensors is above the daily limit.
    """
    daily_limit = (
        filter_by_pollutant(pollutants, PM25).agg(F.max("daily_limit")).first()[0]
    )

    def exceeds_limit(column_name: str) -> Column:
        return coalesce(col(column_name) > lit(daily_limit), lit(False))

    examples = _build_features(facts, F.max("value"))
    is_holdout = col("measurement_date") >= holdout_start
    regression = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5)
    coefficients = _fit_coefficients(
        regression, examples.filter(~is_holdout), exceeds_limit("actual")
    )
    write_table(coefficients, output, EXCEEDANCE_MODEL)

    log_odds = load_score_expression(facts.sparkSession, output, EXCEEDANCE_MODEL)
    predictions = examples.filter(is_holdout).select(
        "location_id",
        "measurement_date",
        exceeds_limit("actual").alias("exceeded"),
        exceeds_limit("previous").alias("exceeded_before"),
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )
    label = col("exceeded").cast("double")
    _report_holdout_metrics(
        predictions,
        output,
        EXCEEDANCE_MODEL,
        model_squared_error=F.pow(col("probability") - label, 2),
        previous_day_squared_error=F.pow(
            col("exceeded_before").cast("double") - label, 2
        ),
    )
    return predictions
