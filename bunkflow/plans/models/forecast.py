"""Forecast daily arrivals per hostel several weeks ahead.

A single hostel has too few arrivals to estimate seasonality, so the forecast is top-down. A Poisson regression on
chain-wide daily totals fits the trend and the yearly and weekly seasonality. The predicted total is then allocated to
hostels by their share of arrivals. Both steps weight past days with exponential decay.
"""

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    sin,
    weekday,
    when,
    zeroifnull,
)

from bunkflow.defaults import NOW
from bunkflow.operators.joins import join_parent
from bunkflow.sources.folders import materialize, materialize_with_metrics
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, open_tables

HORIZON_DAYS = 28

# The baseline forecast is each hostel's daily mean over this many days before the cutoff.
BASELINE_DAYS = 28

HALF_LIFE_DAYS = 180

_DAYS_PER_YEAR = 365.25

# L2 regularisation strength, expressed as a number of arrivals. It shrinks trend and seasonality towards zero when the
# history is too short or sparse to separate them, and has little effect otherwise.
_PRIOR_ARRIVALS = 20

# Days are down-weighted until cumulative arrivals reach this fraction of the total. Empty days after an early outlier
# date only mean that data collection had not started, so they get near-zero weight.
_HISTORY_START_FRACTION = 0.05


def forecast_checkins(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = NOW.date() - timedelta(days=HORIZON_DAYS),
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each hostel's daily arrivals starting at `cutoff`, training only on earlier arrivals.

    Returns the `forecast` and `actual` arrivals for every hostel with historical data. Writes the mean squared error of
    the forecast and of the baseline to `forecast_quality`.
    """
    tables = open_tables(spark, source)
    hostel_rooms = join_parent(
        tables.rooms, tables.hostels, "hostel_id", "left_semi"
    ).select("room_id", "hostel_id")
    stays = join_parent(tables.stays, hostel_rooms, "room_id")
    arrival_counts, history_metrics = materialize_with_metrics(
        _aggregate_arrivals(
            stays.filter(col("start_date") < cutoff + timedelta(days=horizon_days)),
            cutoff,
        ),
        days=zeroifnull(datediff(lit(cutoff), F.min("past_day"))),
        arrivals=F.sum(when(isnotnull("past_day"), col("actual"))),
        recent_arrivals=F.sum(when(isnotnull("past_day"), col("recent_arrivals"))),
    )
    hostel_shares = arrival_counts.filter(
        col("hostel_id").isNotNull() & col("day").isNull()
    ).select(
        "hostel_id",
        "baseline",
        (col("recent_arrivals") / history_metrics["recent_arrivals"]).alias("share"),
    )
    history_df = arrival_counts.filter(col("past_day").isNotNull())
    daily_totals = history_df.select(
        col("past_day").alias("day"), col("actual").alias("label")
    )
    chain_forecast = _forecast_chain(
        daily_totals, cutoff, horizon_days, history_metrics
    )
    forecast_df = (
        hostel_shares.select(
            "*", posexplode(lit(chain_forecast)).alias("days_ahead", "chain")
        )
        .withColumn("day", date_add(lit(cutoff), col("days_ahead")))
        .join(
            arrival_counts.select("hostel_id", "day", "actual"),
            ["hostel_id", "day"],
            "left",
        )
        .withColumns(
            {"actual": zeroifnull("actual"), "forecast": col("share") * col("chain")}
        )
    )

    store = Store(spark, target)
    published_df = store.publish(
        "checkin_forecast",
        forecast_df.select("hostel_id", "day", "actual", "forecast", "baseline"),
    )
    mse_exprs = (
        avg((col(name) - col("actual")) ** 2).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    )
    store.report(
        "forecast_quality",
        published_df.agg(zeroifnull(F.sum("actual")).alias("arrivals"), *mse_exprs),
    )
    return published_df.drop("baseline")


def _aggregate_arrivals(stays: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate arrivals in one pass: chain-wide by `past_day`, and per hostel by forecast `day` and over its history."""
    start_date = col("start_date")
    age_in_days = datediff(lit(cutoff), start_date)
    return (
        stays.withColumns(
            {
                "past_day": when(age_in_days > 0, start_date),
                "day": when(age_in_days <= 0, start_date),
            }
        )
        .groupingSets(
            [["past_day"], ["hostel_id", "day"]], "past_day", "hostel_id", "day"
        )
        .agg(
            count("*").alias("actual"),
            F.sum(_recency_weight(age_in_days)).alias("recent_arrivals"),
            (count_if(age_in_days <= BASELINE_DAYS) / BASELINE_DAYS).alias("baseline"),
        )
    )


def _forecast_chain(
    daily_totals: DataFrame, cutoff: date, horizon_days: int, history_metrics: dict
) -> list[float]:
    """Fit a Poisson regression on one row per day and return the predicted chain-wide arrivals for each horizon day."""
    if not history_metrics["days"]:
        return [0.0] * horizon_days
    calendar = _build_calendar_features(
        daily_totals.sparkSession, cutoff, history_metrics["days"], horizon_days
    )
    training_df = (
        calendar.filter(col("is_past"))
        .join(daily_totals, "day", "left")
        .fillna(0, "label")
    )
    penalty = _PRIOR_ARRIVALS / max(history_metrics["recent_arrivals"], 1)
    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=penalty, tol=1e-4
    )
    cumulative_share = (
        F.sum("label").over(Window.partitionBy("is_past").orderBy("offset"))
        / history_metrics["arrivals"]
    )
    weight = (
        _recency_weight(-col("offset"))
        * least(cumulative_share / _HISTORY_START_FRACTION, lit(1)) ** 4
    )
    model = regression.fit(materialize(training_df.withColumn("weight", weight)))
    predictions = model.transform(calendar.filter(~col("is_past"))).select(
        "offset", "prediction"
    )
    return [prediction for _, prediction in sorted(predictions.collect())]


def _build_calendar_features(
    spark: SparkSession, cutoff: date, history_days: int, horizon_days: int
) -> DataFrame:
    """Return one row per `day` of the history and horizon, with its `offset` from the cutoff and `features` vector."""
    years = col("offset") / _DAYS_PER_YEAR
    features = {
        f"weekday_{day}": (weekday("day") == day).cast("double") for day in range(1, 7)
    }
    features["growth"] = years
    for harmonic in (1, 2):
        features[f"sine_{harmonic}"] = sin(2 * math.pi * harmonic * years)
        features[f"cosine_{harmonic}"] = cos(2 * math.pi * harmonic * years)
    offsets = spark.range(-history_days, horizon_days, numPartitions=1).select(
        col("id").cast("int").alias("offset")
    )
    features_df = offsets.withColumn(
        "day", date_add(lit(cutoff), col("offset"))
    ).withColumns(features)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df)
    return assembled_df.select(
        "offset", (col("offset") < 0).alias("is_past"), "day", "features"
    )


def _recency_weight(age_in_days: Column) -> Column:
    """Return an exponential decay weight, floored above zero so that shares stay defined for very old histories."""
    return greatest(F.pow(0.5, age_in_days / HALF_LIFE_DAYS), lit(1e-12))
