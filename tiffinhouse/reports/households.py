"""Groups of users linked by shared delivery addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.model.documents import get_latest_deliveries, get_latest_orders
from tiffinhouse.operators.components import connected_components
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.extracts import Sources


def linked_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group users into connected components by shared address, keyed by the minimum user key.

    A group is a household or, if its members hold bonus accounts, possibly a single person.
    """
    sources = Sources.in_folder(spark, source_dir)
    deliveries = get_latest_deliveries(
        sources["delivery_records"], "order_id", "address"
    ).select(F.col("order_id").alias("order_key"), F.trim("address").alias("address"))
    orders = get_latest_orders(sources["order_docs"], "user_key").dropna(
        subset=["user_key"]
    )
    user_addresses = lookup_join(
        deliveries.where(F.col("address") != ""), orders, "order_key", how="inner"
    )
    user_addresses = materialize(
        user_addresses.select("user_key", "address").distinct()
    )

    # Link all users at an address to one representative to avoid generating every pair.
    representatives = user_addresses.groupBy("address").agg(
        F.min("user_key").alias("b")
    )
    edges = lookup_join(user_addresses, representatives, "address").select(
        F.col("user_key").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "user_key")

    users = user_addresses.groupBy("user_key").agg(F.count("*").alias("addresses"))
    users = users.join(components, "user_key", "left")
    users = materialize(
        users.withColumn("component", F.coalesce("component", "user_key"))
    )
    groups = users.groupBy("component").agg(
        F.min("user_key").alias("group_key"), F.count("*").alias("group_size")
    )
    return lookup_join(users, groups, "component").drop("component")
