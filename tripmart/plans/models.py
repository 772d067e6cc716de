"""Models over trips: a metered-fare regression and a next-day demand forecast.

Both are trained and scored with Spark (MLlib estimators and DataFrame
aggregates); nothing is collected to the driver but model coefficients and
summary numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripmart.functions.dates import parse_day
from tripmart.functions.timestamps import seconds_between
from tripmart.operators.spread import spread_rows
from tripmart.session import run_folder
from tripmart.sources.trips import DROPOFF, DROPOFF_ZONE, PICKUP, PICKUP_ZONE, raw_trips

ONE_DAY = dt.timedelta(days=1)

FEATURES = ("trip_distance", "duration_minutes", "pickup_hour", "pickup_weekday",
            "PULocationID", "DOLocationID")
# Training keeps all rows in memory, some 240 bytes each, and reads those of a task many times.
TRAINING_ROWS_PER_TASK = 500_000


def fare_training_rows(raw: DataFrame, start: str = "2024-01-01",
                       end: str = "2024-04-01") -> DataFrame:
    """Standard-rate trips with plausible duration and distance, and the model's features."""
    minutes = seconds_between(PICKUP, DROPOFF) / 60.0
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return (raw.where((F.col("RatecodeID") == 1) & (F.col(PICKUP) >= lo) & (F.col(PICKUP) < hi)
                      & (F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100)
                      & (F.col("fare_amount") > 0))
            .withColumn("duration_minutes", minutes)
            .where(F.col("duration_minutes").between(1, 180))
            .select(F.col("trip_distance").cast("double"), "duration_minutes",
                    F.hour(PICKUP).cast("double").alias("pickup_hour"),
                    F.weekday(PICKUP).cast("double").alias("pickup_weekday"),
                    # A missing zone id is its own value, -1.
                    F.coalesce(F.col(PICKUP_ZONE), F.lit(-1)).cast("double").alias(PICKUP_ZONE),
                    F.coalesce(F.col(DROPOFF_ZONE), F.lit(-1)).cast("double")
                    .alias(DROPOFF_ZONE),
                    F.col(PICKUP).alias("pickup_time"), F.col("fare_amount").alias("label")))


def fare_pipeline(seed: int = 7) -> Pipeline:
    """Gradient-boosted trees over distance, duration, hour, weekday and both zones."""
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features",
                               handleInvalid="keep")
    trees = GBTRegressor(featuresCol="features", labelCol="label", maxIter=25, maxDepth=5,
                         stepSize=0.2, seed=seed)
    return Pipeline(stages=[assemble, trees])


def _rmse(scored: DataFrame, baseline: float) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(baseline) - F.col("label")) ** 2)).alias("baseline_rmse"))


def fare_amount_model(raw: DataFrame, model_path: str,
                      test_start: str = "2024-03-01") -> DataFrame:
    """Train on pick-ups before ``test_start``, test on the rest; save the model.

    Returns ``(split, rows, rmse, baseline_rmse)`` where the baseline predicts
    the training mean.
    """
    rows = fare_training_rows(raw)
    cut = F.lit(test_start).cast("timestamp_ntz")
    train = rows.where(F.col("pickup_time") < cut)
    test = rows.where(F.col("pickup_time") >= cut)
    model = fare_pipeline().fit(spread_rows(train, TRAINING_ROWS_PER_TASK))
    model.write().overwrite().save(model_path)
    mean = train.agg(F.avg("label")).first()[0]
    return (_rmse(model.transform(train), mean).select(F.lit("train").alias("split"), "*")
            .unionByName(_rmse(model.transform(test), mean)
                         .select(F.lit("test").alias("split"), "*")))


def load_fare_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def zone_demand_forecast(raw: DataFrame, last_day: str = "2024-03-31",
                         weeks: int = 4) -> DataFrame:
    """Next-day pick-ups per zone from past daily counts.

    The forecast for ``last_day + 1`` blends the zone's mean daily count over
    the last 7 days with its mean on the same weekday over the last ``weeks``
    weeks. Days without trips count as zero without materialising a zone x day
    grid: the means are sums divided by the number of days. Only zones with a
    pick-up in the window get a row.
    """
    last = parse_day(last_day)
    target = last + ONE_DAY
    first = last - dt.timedelta(days=7 * weeks - 1)
    day = F.to_date(PICKUP)
    recent = day > F.lit(last - 7 * ONE_DAY)
    same_weekday = F.weekday(day) == F.lit(target.weekday())
    per_zone = (raw.where(day.between(F.lit(first), F.lit(last)))
                .groupBy(PICKUP_ZONE)
                .agg(F.count_if(recent).alias("_recent"),
                     F.count_if(same_weekday).alias("_weekday")))
    recent_mean = F.col("_recent") / 7.0
    weekday_mean = F.col("_weekday") / float(weeks)
    return per_zone.select(
        F.lit(target).alias("forecast_date"), PICKUP_ZONE,
        recent_mean.alias("recent_daily_mean"), weekday_mean.alias("same_weekday_mean"),
        (0.5 * recent_mean + 0.5 * weekday_mean).alias("forecast_trips"))


def forecast_backtest(raw: DataFrame, days: list[str], weeks: int = 4) -> DataFrame:
    """Mean absolute error of the forecast rule over several held-out days."""
    errors = []
    for d in days:
        target = parse_day(d)
        fc = zone_demand_forecast(raw, (target - ONE_DAY).isoformat(), weeks)
        actual = (raw.where(F.to_date(PICKUP) == F.lit(target)).groupBy(PICKUP_ZONE)
                  .agg(F.count(F.lit(1)).alias("actual")))
        joined = fc.join(actual, PICKUP_ZONE, "full")
        errors.append(joined.select(
            F.lit(target).alias("forecast_date"),
            F.abs(F.coalesce(F.col("forecast_trips"), F.lit(0.0))
                  - F.coalesce(F.col("actual"), F.lit(0))).alias("abs_error")))
    out = errors[0]
    for e in errors[1:]:
        out = out.unionByName(e)
    return out.groupBy("forecast_date").agg(F.avg("abs_error").alias("mae"))


def run_fare_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_amount_model(raw_trips(spark, data_dir), run_folder(spark, "fare_model"))


def run_zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_demand_forecast(raw_trips(spark, data_dir))
