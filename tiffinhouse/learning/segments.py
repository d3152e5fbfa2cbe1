"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffinhouse.functions.money import basket_value, total
from tiffinhouse.learning.scaling import materialize_and_standardize
from tiffinhouse.model.documents import get_closed_orders
from tiffinhouse.sources.extracts import Sources


def segment_users(
    spark: SparkSession, source_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each paying customer's recency, order count, total spend and k-means segment."""
    order_docs_df = Sources.in_folder(spark, source_dir)["order_docs"]
    users_df = (
        get_closed_orders(
            order_docs_df, "user_key", "order_ts", basket_value().alias("value")
        )
        .groupBy("user_key")
        .agg(
            F.unix_date(F.to_date(F.max("order_ts"))).alias("last_day"),
            F.count("*").alias("orders_count"),
            total("value").alias("spent"),
        )
    )
    features = {
        "recency": -F.col("last_day"),
        "frequency": F.log("orders_count"),
        "spending": F.log1p(F.greatest("spent", F.lit(0))),
    }
    users_df, z_scores = materialize_and_standardize(users_df, features)
    latest_order_day = users_df.agg(F.max("last_day")).first()[0]

    features_df = users_df.withColumn(
        "features", array_to_vector(F.array(*z_scores.values()))
    )
    if latest_order_day is None:
        segmented_df = features_df.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(
            k=segments, seed=seed, predictionCol="segment", maxIter=50, tol=0.01
        )
        segmented_df = kmeans.fit(features_df).transform(features_df)
    recency_days = (F.lit(latest_order_day).cast("int") - F.col("last_day")).alias(
        "recency_days"
    )
    return segmented_df.select(
        "user_key", recency_days, "orders_count", "spent", "segment"
    )
