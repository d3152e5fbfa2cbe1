"""Predict the ratings of completed deliveries, which determine courier tiers."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.times import (
    SECONDS_PER_MINUTE,
    timestamp_literal,
    seconds_between,
)
from tiffinhouse.learning.effects import linear_score, with_key_effect
from tiffinhouse.model.documents import get_deliveries_with_valid_times
from tiffinhouse.model.periods import HOLDOUT_START
from tiffinhouse.runtime.scratch import materialize, materialize_with_metrics
from tiffinhouse.sources.extracts import Sources

WORST, BEST = 1, 5
# Knots of the piecewise linear rating curve, in minutes of wait time. It is flat after the last knot.
_KNOTS = (20, 40, 60, 80, 100, 120, 180)
# Shrinkage strength: a courier's mean residual gets half weight at this many deliveries.
_COURIER_PRIOR_PRECISION = 3.0


def predict_delivery_rate(
    spark: SparkSession, source_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the rating of each rated delivery from `holdout_start` onwards.

    Fits a piecewise linear regression on wait time, then adds a per-courier effect.
    """
    records_df = Sources.in_folder(spark, source_dir)["delivery_records"]
    deliveries_df = get_deliveries_with_valid_times(
        records_df, "courier_id", "rate"
    ).dropna()
    wait_minutes = F.floor(
        seconds_between("order_ts", "delivery_ts") / SECONDS_PER_MINUTE
    )
    rated_df = materialize(
        deliveries_df.where(F.col("rate").between(WORST, BEST)).select(
            F.col("delivery_id").alias("delivery_key"),
            F.col("courier_id").alias("courier_key"),
            "rate",
            F.least(wait_minutes, F.lit(_KNOTS[-1])).alias("minutes"),
            (F.col("order_ts") < timestamp_literal(holdout_start)).alias(
                "for_training"
            ),
        )
    )
    rated_df = rated_df.withColumn(
        "score", _fit_rating_curve(rated_df.where("for_training"))
    )

    train_df = rated_df.where("for_training")
    holdout_df = rated_df.where("not for_training")
    residual = F.col("rate") - F.col("score")
    holdout_df = with_key_effect(
        holdout_df,
        train_df,
        "courier_key",
        residual,
        F.lit(1),
        _COURIER_PRIOR_PRECISION,
    )
    prediction = F.greatest(F.lit(WORST), F.least(F.lit(BEST), "score")).cast("double")
    return holdout_df.select(
        "delivery_key", "courier_key", "rate", prediction.alias("predicted_rate")
    )


def _feature_columns() -> Sequence[Column]:
    return [F.least("minutes", F.lit(knot)).cast("double") for knot in _KNOTS]


def _fit_rating_curve(train_df: DataFrame) -> Column:
    grouped_df, rating_range = materialize_with_metrics(
        train_df.groupBy("minutes", "rate").count(),
        {"worst": F.min("rate"), "best": F.max("rate")},
    )
    if rating_range["worst"] == rating_range["best"]:
        return F.lit(float(rating_range["best"] or (WORST + BEST) / 2))
    features_df = grouped_df.withColumn(
        "features", array_to_vector(F.array(*_feature_columns()))
    )
    model = LinearRegression(labelCol="rate", weightCol="count", regParam=1e-4).fit(
        features_df
    )
    return linear_score(model, _feature_columns())
