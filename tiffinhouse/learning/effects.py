"""Per-key random intercepts on top of a fitted model.

User, restaurant and courier keys have too high a cardinality to one-hot encode in a feature
vector. Instead, a small base model is fitted first, and each key's offset is then estimated from
its residuals with an aggregation and a join.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffinhouse.operators.joins import lookup_join


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return a model's linear predictor as a column expression, so scoring needs no feature vectors."""
    terms = (
        feature * float(coefficient)
        for feature, coefficient in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def with_key_effect(
    scored_df: DataFrame,
    train_df: DataFrame,
    key_col: str,
    residual: Column,
    weight: Column,
    prior_precision: float,
) -> DataFrame:
    """Add the effect of `key_col` to the `score` column of `scored_df`.

    The effect is one Newton step for an intercept under a normal prior, computed per key on
    `train_df` as `sum(residual) / (sum(weight) + prior_precision)`. Unseen keys get a zero effect.
    """
    effect = F.sum(residual) / (F.sum(weight) + prior_precision)
    effects_df = train_df.groupBy(key_col).agg(effect.alias("effect"))
    adjusted_score = F.col("score") + F.coalesce("effect", F.lit(0.0))
    return (
        lookup_join(scored_df, effects_df, key_col)
        .withColumn("score", adjusted_score)
        .drop("effect")
    )
