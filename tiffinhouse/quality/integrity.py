"""Checks for constraint violations, duplicate keys and orphaned foreign keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import MONEY_TOTAL_TYPE
from tiffinhouse.model import tables
from tiffinhouse.model.documents import get_latest_deliveries, get_latest_documents
from tiffinhouse.model.marts import COURIER_MONTH_KEY, LEDGER_RULES
from tiffinhouse.model.payments import parse_events
from tiffinhouse.model.views import open_model
from tiffinhouse.operators.constraints import find_duplicate_keys, explode_errors
from tiffinhouse.operators.joins import union_all
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.sources.schemas import TRANSACTION_EVENT
from tiffinhouse.storage.spec import ForeignKey


def check_constraints(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each violation that excludes a courier-month from the ledger, with the invalid value."""
    courier_months = open_model(spark, source_dir, warehouse_dir).courier_months
    rule = F.col("problem")
    value = F.coalesce(
        *(
            F.when(rule == name, F.col(name).cast(MONEY_TOTAL_TYPE))
            for name in LEDGER_RULES
        )
    )
    return explode_errors(courier_months).select(
        *COURIER_MONTH_KEY, rule.alias("rule"), value.alias("bad_value")
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate logins, users with multiple accounts, and orders booked or delivered twice."""
    sources = Sources.in_folder(spark, source_dir)
    transactions = parse_events(
        sources["bonus_outbox"], [TRANSACTION_EVENT], "order_id"
    )
    deliveries = get_latest_deliveries(sources["delivery_records"], "order_id")
    keys_by_check = {
        "user_login": get_latest_documents(sources["user_docs"], "login").select(
            "login"
        ),
        "account_user": sources["bonus_users"].select("order_user_id"),
        "transaction_order": transactions.select("order_key"),
        "delivery_order": deliveries.select("order_id"),
    }
    all_keys = union_all(
        df.toDF("key_value").withColumn("check_name", F.lit(name))
        for name, df in keys_by_check.items()
    )
    return find_duplicate_keys(all_keys, "check_name", "key_value")


def check_foreign_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find foreign keys of staged orders and deliveries that are null or unmatched in the model."""
    model = open_model(spark, source_dir, warehouse_dir)
    orders = _find_orphaned_keys(
        model.checked_orders,
        "order_key",
        order_restaurant=tables.RESTAURANT_FK,
        order_user=tables.USER_FK,
    )
    deliveries = _find_orphaned_keys(
        model.checked_deliveries,
        "delivery_id",
        delivery_order=tables.ORDER_FK,
        delivery_courier=tables.COURIER_FK,
        delivery_time=tables.TIMESTAMP_FK,
    )
    return orders.union(deliveries)


def _find_orphaned_keys(
    child_df: DataFrame, key: str, **foreign_keys: ForeignKey
) -> DataFrame:
    def build_check(relation: str, fk: ForeignKey) -> Column:
        return F.struct(
            F.lit(relation).alias("relation"),
            F.col(key).alias("child_key"),
            F.col(fk.key).cast("string").alias("parent_key"),
            F.col(fk.surrogate).isNull().alias("dangles"),
        )

    checks = child_df.select(
        F.inline(F.array(*(build_check(*item) for item in foreign_keys.items())))
    )
    return checks.where("dangles").drop("dangles")
