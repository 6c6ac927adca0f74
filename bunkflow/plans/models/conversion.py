"""Predict the probability that a reservation converts to a stay.

The model is a logistic regression on a few binned features: booking length, start weekday, booking age, and historical
conversion for the comfort class and the client. Binning lets a single aggregation reduce the training set to a bounded
number of weighted rows, so the cost of an optimiser iteration is independent of the input size.
"""

import math
from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    rint,
    struct,
    weekday,
    when,
    zeroifnull,
)

from bunkflow.defaults import NOW, TRAINING_CUTOFF
from bunkflow.operators.joins import join_parent
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.operators.summaries import create_metrics_df
from bunkflow.plans.lodging import with_conversion
from bunkflow.sources.folders import materialize, materialize_with_metrics
from bunkflow.sources.store import Store
from bunkflow.sources.tables import Source, open_tables

_RIDGE_PENALTY = 1e-4


def predict_reservation_conversion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
    now: datetime = NOW,
) -> DataFrame:
    """Train on the reservations that ended before `cutoff`, and score those that start on or after it.

    Returns each distinct scored reservation with its `converted` label and predicted `probability`. Stays on or after
    the cutoff cannot leak into the prediction. Writes the coefficients to `conversion_model`, and evaluation metrics
    for the reservations that have ended by `now` to `conversion_quality`.
    """
    tables = open_tables(spark, source)
    bookings = tables.reservations.filter(col("start_date") <= col("end_date"))
    outcomes = (
        with_conversion(bookings, tables.stays)
        .select(*bookings.columns, "converted")
        .distinct()
    )
    beds = join_parent(tables.seats, tables.rooms, "room_id").select(
        "seat_id", "comfort_id"
    )
    labelled_df = materialize(
        join_parent(outcomes, beds, "seat_id", "left", origin=bookings)
    )
    features_df = _with_features(labelled_df, cutoff)
    intercept, weights = _fit_logistic_regression(
        features_df.filter(col("end_date") < cutoff)
    )
    log_odds = sum(
        (col("features")[name] * weight for name, weight in weights.items()),
        lit(intercept),
    )
    scored_df = features_df.filter(col("start_date") >= cutoff).withColumn(
        "probability", 1 / (1 + exp(-log_odds))
    )

    store = Store(spark, target)
    scores = store.publish(
        "conversion_scores", scored_df.select(*outcomes.columns, "probability")
    )
    run_in_parallel(
        spark,
        lambda: store.report(
            "conversion_model",
            create_metrics_df(spark, {"intercept": intercept, **weights}),
        ),
        lambda: store.report(
            "conversion_quality",
            evaluate_predictions(scores.filter(col("end_date") < now.date())),
        ),
    )
    return scores


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Return one row of metrics: `reservations` (count), `converted_share`, `mean_probability` and `area_under_roc`."""
    labelled_df = scores.withColumn("label", col("converted").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    has_both_classes = F.min("label") < F.max("label")
    return labelled_df.agg(
        count("*").alias("reservations"),
        avg("label").alias("converted_share"),
        avg("probability").alias("mean_probability"),
        when(has_both_classes, auc).alias("area_under_roc"),
    )


def _with_features(bookings: DataFrame, cutoff: date) -> DataFrame:
    """Add a `features` struct column, using only the outcomes of bookings that ended before the cutoff."""
    is_training = col("end_date") < cutoff
    enriched_df = bookings
    for entity in ("client", "comfort"):
        history_df = (
            bookings.filter(is_training)
            .groupBy(f"{entity}_id")
            .agg(count("*"), count_if("converted"))
        )
        history_df = history_df.toDF(
            f"{entity}_id", f"{entity}_booked", f"{entity}_kept"
        )
        enriched_df = join_parent(
            enriched_df, history_df, f"{entity}_id", "left", origin=bookings
        )

    def quantize(value: Column, step: float) -> Column:
        return rint(value / step) * step

    def log_odds(conversion_count: Column, booking_count: Column) -> Column:
        return log((conversion_count + 1) / (booking_count - conversion_count + 1))

    # Leave-one-out encoding: exclude each training row from its own client's history to avoid target leakage.
    booking_count = zeroifnull("client_booked") - is_training.cast("int")
    conversion_count = zeroifnull("client_kept") - (
        is_training & col("converted")
    ).cast("int")
    years_ago = datediff(lit(cutoff), "start_date") / 365
    log_length = quantize(log1p(datediff("end_date", "start_date")), 0.25)
    features = struct(
        log_length.alias("length"),
        (log_length**2).alias("length_squared"),
        quantize(
            log_odds(zeroifnull("comfort_kept"), zeroifnull("comfort_booked")), 0.1
        ).alias("comfort_record"),
        quantize(log_odds(conversion_count, booking_count), 0.5).alias("client_record"),
        quantize(log1p(booking_count), 1.0).alias("client_bookings"),
        quantize(log1p(greatest(years_ago, lit(0))), 0.75).alias("age"),
        *(
            (weekday("start_date") == day).cast("double").alias(f"weekday_{day}")
            for day in range(1, 7)
        ),
    )
    return enriched_df.withColumn("features", features)


def _fit_logistic_regression(training_df: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit the model and return its log-odds intercept and the weight of each feature.

    If the training data lacks either class, skip fitting and return the log odds of the smoothed conversion rate as the
    intercept, with no weights.
    """
    feature_names = training_df.select("features.*").columns
    label = col("converted").cast("double").alias("label")
    weighted_df, metrics = materialize_with_metrics(
        training_df.select("features.*", label)
        .groupBy(*feature_names, "label")
        .count(),
        bookings=zeroifnull(F.sum("count")),
        converted=zeroifnull(F.sum(col("count") * col("label"))),
    )
    if not 0 < metrics["converted"] < metrics["bookings"]:
        return (
            math.log(
                (metrics["converted"] + 1)
                / (metrics["bookings"] - metrics["converted"] + 1)
            ),
            {},
        )
    regression = LogisticRegression(
        weightCol="count", regParam=_RIDGE_PENALTY, tol=1e-5
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector(array(*feature_names)))
    )
    return model.intercept, dict(zip(feature_names, model.coefficients.tolist()))
