"""Predict the probability that an order is cancelled and therefore never settled."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import basket_value, coalesce_zero
from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.learning.effects import linear_score, with_key_effect
from tiffinhouse.model.documents import get_latest_orders
from tiffinhouse.model.periods import HOLDOUT_START
from tiffinhouse.runtime.scratch import materialize, materialize_with_metrics
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import CANCELLED, CLOSED

# Prior precision (inverse variance) of the restaurant and user effects on the log-odds.
_KEY_PRIOR_PRECISION = 4.0


def predict_cancellation(
    spark: SparkSession, source_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the cancellation probability of each finished order from `holdout_start` onwards.

    Fits a logistic regression on hour and basket features, then adds per-restaurant and per-user
    effects. Uses only features that are available when an order is placed.
    """
    orders_df = get_latest_orders(
        Sources.in_folder(spark, source_dir)["order_docs"],
        "order_status",
        "restaurant_key",
        "user_key",
        "order_ts",
        F.round(F.log1p(F.greatest(basket_value(), F.lit(0))), 1).alias("log_value"),
        F.round(F.log1p(coalesce_zero(F.array_size("order_items.price"))), 1).alias(
            "log_items"
        ),
    )
    labeled_df = orders_df.where(F.col("order_status").isin(CLOSED, CANCELLED)).select(
        "order_key",
        "restaurant_key",
        "user_key",
        "log_value",
        "log_items",
        F.hour("order_ts").alias("hour"),
        (F.col("order_status") == CANCELLED).alias("cancelled"),
        (F.col("order_ts") < timestamp_literal(holdout_start)).alias("for_training"),
    )
    labeled_df = materialize(labeled_df.dropna(subset=["hour"]))
    labeled_df = labeled_df.withColumn(
        "score", _fit_log_odds(labeled_df.where("for_training"))
    )

    train_df = labeled_df.where("for_training")
    holdout_df = labeled_df.where("not for_training")
    probability = 1 / (1 + F.exp(-F.col("score")))
    residual = F.col("cancelled").cast("double") - probability
    weight = probability * (1 - probability)
    for key_col in ("restaurant_key", "user_key"):
        holdout_df = with_key_effect(
            holdout_df, train_df, key_col, residual, weight, _KEY_PRIOR_PRECISION
        )
    return holdout_df.select("order_key", "cancelled", probability.alias("probability"))


def _feature_columns() -> Sequence[Column]:
    indicators = [
        F.col("log_value") == 0,
        *(F.col("hour") == hour for hour in range(24)),
    ]
    return [
        F.col("log_value"),
        F.col("log_items"),
        *(indicator.cast("double") for indicator in indicators),
    ]


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit the log-odds, aggregating identical examples into weighted rows to keep iterations cheap."""
    grouped_df, class_counts = materialize_with_metrics(
        train_df.groupBy("hour", "log_value", "log_items", "cancelled").count(),
        {
            "cancelled": coalesce_zero(
                F.sum(F.when(F.col("cancelled"), F.col("count")))
            ),
            "closed": coalesce_zero(F.sum(F.when(~F.col("cancelled"), F.col("count")))),
        },
    )
    if not all(class_counts.values()):
        return F.lit(
            math.log((class_counts["cancelled"] + 1) / (class_counts["closed"] + 1))
        )
    features_df = grouped_df.select(
        array_to_vector(F.array(*_feature_columns())).alias("features"),
        F.col("cancelled").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        features_df
    )
    return linear_score(model, _feature_columns())
