"""Audits that reconcile the bonus system's balances and grants against its events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TOTAL_TYPE, coalesce_zero, total
from tiffinhouse.model.payments import (
    get_effective_payments,
    explode_payment_entries,
    parse_events,
)
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.running import aggregate_as_of
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import BALANCE_EVENT, RANK_EVENT

_EVENT_COLUMNS = ["event_id", "account_id", "event_ts"]


def bonus_balance_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each reported balance with the account's points earned minus spent as of that time."""
    outbox = Sources.in_folder(spark, source_dir)["bonus_outbox"]
    balances = parse_events(outbox, [BALANCE_EVENT], "user_id", "balance")
    balances = balances.select(
        *_EVENT_COLUMNS, F.col("balance").alias("reported")
    ).dropna()
    point_deltas = (
        get_effective_payments(outbox, "account_id", "event_ts")
        .dropna(subset=["account_id"])
        .withColumn("points", F.col("bonus_grant") - F.col("bonus_payment"))
    )
    audited = aggregate_as_of(
        balances, point_deltas, ["account_id"], "event_ts", {"points": F.sum}
    )
    computed = coalesce_zero("points").cast(MONEY_TOTAL_TYPE)
    return audited.select(
        *balances.columns,
        computed.alias("computed"),
        (F.col("reported") - computed).cast(MONEY_TOTAL_TYPE).alias("difference"),
    )


def bonus_grant_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transactions whose granted points do not match the account's rank at the time.

    Points accrue only on the amount paid with money. Accounts start at the rank with the lowest id.
    """
    sources = Sources.in_folder(spark, source_dir)
    outbox = sources["bonus_outbox"]
    ranks = sources["bonus_ranks"]
    entries = explode_payment_entries(
        outbox, "product_cost", "bonus_payment", "bonus_grant"
    )
    cash_amount = (F.col("product_cost") - F.col("bonus_payment")).alias("in_money")
    entries = materialize(
        entries.select(*_EVENT_COLUMNS, cash_amount, "bonus_grant").dropna()
    )

    rank_changes = parse_events(outbox, [RANK_EVENT], "user_id", "rank_id").select(
        *_EVENT_COLUMNS, "rank_id"
    )
    rank_changes = rank_changes.dropna().withColumn(
        "held", F.struct("event_ts", "event_id", "rank_id")
    )
    latest_rank_agg = {"held": F.max}
    ranked = aggregate_as_of(
        entries,
        rank_changes,
        ["account_id"],
        "event_ts",
        latest_rank_agg,
        inclusive=False,
    )
    default_rank_id = ranks.agg(F.min("id")).scalar()
    ranked = ranked.withColumn("rank_id", F.coalesce("held.rank_id", default_rank_id))

    bonus_rates = ranks.select(F.col("id").alias("rank_id"), "bonus_percent")
    expected_grant = F.expr("in_money * bonus_percent * 0.01").cast(MONEY_TOTAL_TYPE)
    return (
        lookup_join(ranked, bonus_rates, "rank_id")
        .groupBy("event_id", "account_id", "rank_id")
        .agg(
            total("bonus_grant").alias("granted"),
            total(expected_grant).alias("expected"),
        )
        .where(F.col("granted") != F.col("expected"))
    )
