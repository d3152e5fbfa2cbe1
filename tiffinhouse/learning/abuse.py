"""Anomaly detection to flag bonus accounts for manual review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import basket_value, coalesce_zero, total
from tiffinhouse.learning.scaling import materialize_and_standardize
from tiffinhouse.model.documents import get_latest_orders
from tiffinhouse.model.payments import get_effective_payments
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.surrogates import with_row_number
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import CANCELLED

# Smoothing priors: normal activity added to every account, so one unusual order cannot rank it first.
_PRIOR_ORDERS = 5
_PRIOR_VALUE = 5000
_PRIOR_POINTS = 250


def detect_bonus_abuse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank every account that has a payment by anomaly score, and report its `main_signal`.

    Each signal is a rate, standardised across all accounts. The score is the L2 norm of the
    positive z-scores, so both a single extreme signal and several elevated ones score highly.
    """
    activity_df = _aggregate_account_activity(Sources.in_folder(spark, source_dir))
    activity_df, z_scores = materialize_and_standardize(
        activity_df, _build_abuse_signals()
    )
    clipped_scores = {
        name: F.greatest(z_score, F.lit(0.0)) for name, z_score in z_scores.items()
    }
    top_signal = F.greatest(
        *(
            F.struct(x.alias("excess"), F.lit(name).alias("name"))
            for name, x in clipped_scores.items()
        )
    )
    # Round to six decimals so floating-point summation order in the means cannot change the ranking.
    score = F.round(F.sqrt(sum(x * x for x in clipped_scores.values())), 6)
    scored_df = activity_df.withColumns(
        {
            "score": score,
            "main_signal": F.when(score > 0, top_signal["name"]),
            "calm": -score,
        }
    )
    ranked_df = with_row_number(scored_df, ["calm", "account_id"], "place")
    return ranked_df.select(
        "place", "account_id", "score", "main_signal", *activity_df.columns[1:]
    )


def _build_abuse_signals() -> dict[str, Column]:
    def smoothed_rate(numerator: Column | str, denominator: str, prior: int) -> Column:
        return coalesce_zero(numerator).cast("double") / (
            F.greatest(denominator, F.lit(0)) + prior
        )

    return {
        "cancels often": smoothed_rate("void_orders", "orders_count", _PRIOR_ORDERS),
        "earns on void orders": smoothed_rate(
            "earned_on_void", "earned", _PRIOR_POINTS
        ),
        "earns at a high rate": smoothed_rate("earned", "order_value", _PRIOR_VALUE),
        "spends more than earned": smoothed_rate(
            F.expr("spent - earned"), "earned", _PRIOR_POINTS
        ),
        "books others' orders": smoothed_rate(
            "foreign_orders", "orders_count", _PRIOR_ORDERS
        ),
    }


def _aggregate_account_activity(sources: Sources) -> DataFrame:
    """Aggregate orders and bonus points per account. An order is void if it is cancelled or missing."""
    payments_df = (
        get_effective_payments(sources["bonus_outbox"], "account_id")
        .dropna(subset=["account_id"])
        .groupBy("order_key", "account_id")
        .agg(
            F.sum("bonus_grant").alias("earned"), F.sum("bonus_payment").alias("spent")
        )
    )
    order_value = basket_value().alias("value")
    orders_df = get_latest_orders(
        sources["order_docs"], "order_status", "user_key", order_value
    )
    owners_df = sources["bonus_users"].toDF("account_id", "owner")
    enriched_df = lookup_join(
        lookup_join(payments_df, orders_df, "order_key"), owners_df, "account_id"
    )

    is_void = F.col("value").isNull() | (F.col("order_status") == CANCELLED)
    return enriched_df.groupBy("account_id", F.col("owner").alias("user_key")).agg(
        F.count("*").alias("orders_count"),
        F.count_if(is_void).alias("void_orders"),
        F.count_if(F.col("user_key") != F.col("owner")).alias("foreign_orders"),
        total("value").alias("order_value"),
        total("earned").alias("earned"),
        total(F.when(is_void, F.col("earned"))).alias("earned_on_void"),
        total("spent").alias("spent"),
    )
