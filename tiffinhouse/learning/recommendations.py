"""Collaborative filtering: recommend restaurants a customer has not tried but similar customers have."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffinhouse.functions.times import timestamp_literal
from tiffinhouse.model.documents import get_closed_orders
from tiffinhouse.model.periods import HOLDOUT_START
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.surrogates import with_row_number
from tiffinhouse.runtime.scratch import materialize
from tiffinhouse.sources.extracts import Sources

_FACTORS = 16
_MAX_COHORTS = 1 << 10
_POSITIONS_PER_TASK = 1 << 12
# Smoothing prior: inactive members added to every cohort, so tiny cohorts do not get inflated shares.
_PRIOR_MEMBERS = 10
_GLOBAL_COHORT = -1


def recommend_restaurants(
    spark: SparkSession,
    source_dir: str,
    holdout_start: date = HOLDOUT_START,
    places: int = 5,
) -> DataFrame:
    """Recommend the top untried restaurants per customer, using closed orders before `holdout_start`.

    Implicit-feedback ALS learns customer embeddings from all customer-restaurant interactions. Each
    customer belongs to a cohort with similar embeddings and to the global cohort. A restaurant's
    score is the share of members who ordered from it, taking the higher of the two cohorts.

    No cross join of customers and restaurants is needed. For a customer who tried t restaurants,
    the best candidates are in the top t + `places` of each cohort's ranking, so the result is exact.
    """
    order_docs_df = Sources.in_folder(spark, source_dir)["order_docs"]
    orders_df = get_closed_orders(
        order_docs_df, "user_key", "restaurant_key", "order_ts"
    )
    interactions_df = materialize(
        orders_df.where(F.col("order_ts") < timestamp_literal(holdout_start))
        .groupBy("user_key", "restaurant_key")
        .agg(F.count("*").alias("orders"))
    )
    members_df = materialize(_assign_cohorts(interactions_df))
    rankings_df = _rank_restaurants_by_cohort(members_df, interactions_df)

    bounds_df = rankings_df.groupBy("circle").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    cutoff_position = F.least(F.col("first") + F.col("tried") + (places - 1), "last")
    positions_df = explode_position_ranges(
        lookup_join(members_df, bounds_df, "circle").withColumn("last", cutoff_position)
    )
    candidates_df = (
        lookup_join(
            positions_df, rankings_df.select("at", "restaurant_key", "share"), "at"
        )
        .groupBy("user_key", "restaurant_key")
        .agg(F.max("share").alias("score"))
        .join(interactions_df, ["user_key", "restaurant_key"], "left_anti")
    )
    score_window = Window.partitionBy("user_key").orderBy(
        F.desc("score"), "restaurant_key"
    )
    ranked_df = candidates_df.withColumn("place", F.row_number().over(score_window))
    top_k_df = ranked_df.where(F.col("place") <= places)
    return top_k_df.select("user_key", "place", "restaurant_key", "score")


def _assign_cohorts(interactions_df: DataFrame) -> DataFrame:
    """Return one row per customer and cohort (`circle`), with their restaurant count (`tried`)."""
    user_counts_df = interactions_df.groupBy("user_key").agg(
        F.count("*").alias("tried")
    )
    users_df = with_row_number(user_counts_df, ["user_key"], "id")
    global_cohort_df = users_df.withColumn("circle", F.lit(_GLOBAL_COHORT))
    num_cohorts = min(math.isqrt(users_df.count()), _MAX_COHORTS)
    if num_cohorts < 2:
        return global_cohort_df

    restaurants_df = with_row_number(
        interactions_df.select("restaurant_key").distinct(), ["restaurant_key"], "item"
    )
    indexed_df = lookup_join(
        lookup_join(interactions_df, users_df, "user_key"),
        restaurants_df,
        "restaurant_key",
    )
    num_blocks = interactions_df.sparkSession.sparkContext.defaultParallelism
    als = ALS(
        rank=_FACTORS, maxIter=6, implicitPrefs=True, alpha=10, userCol="id", seed=0
    )
    model = als.setNumBlocks(num_blocks).fit(
        indexed_df.withColumn("rating", F.log1p("orders"))
    )
    factors_df = materialize(model.userFactors).withColumn(
        "features", array_to_vector("features")
    )
    embeddings_df = Normalizer(inputCol="features", outputCol="taste").transform(
        factors_df
    )
    kmeans = KMeans(
        k=num_cohorts, featuresCol="taste", predictionCol="circle", maxIter=10, seed=0
    )
    clusters_df = (
        kmeans.fit(embeddings_df).transform(embeddings_df).select("id", "circle")
    )
    return users_df.join(clusters_df, "id").unionByName(global_cohort_df)


def explode_position_ranges(ranges_df: DataFrame) -> DataFrame:
    """Explode each `first` to `last` range into positions (`at`), chunking long ranges to avoid skew."""
    chunk_start = F.explode(F.sequence("first", "last", F.lit(_POSITIONS_PER_TASK)))
    chunks_df = ranges_df.select("user_key", "last", chunk_start.alias("start"))
    chunk_end = F.least(F.col("start") + (_POSITIONS_PER_TASK - 1), "last")
    repartitioned_df = chunks_df.repartition("user_key", "start")
    return repartitioned_df.select(
        "user_key", F.explode(F.sequence("start", chunk_end)).alias("at")
    )


def _rank_restaurants_by_cohort(
    members_df: DataFrame, interactions_df: DataFrame
) -> DataFrame:
    """Rank each cohort's restaurants by descending `share`, assigning consecutive positions (`at`)."""
    cohort_sizes_df = members_df.groupBy("circle").agg(F.count("*").alias("members"))
    user_cohorts_df = members_df.groupBy("user_key").agg(
        F.collect_list("circle").alias("circles")
    )
    exploded_df = lookup_join(interactions_df, user_cohorts_df, "user_key").withColumn(
        "circle", F.explode("circles")
    )
    counts_df = lookup_join(
        exploded_df.groupBy("circle", "restaurant_key").count(),
        cohort_sizes_df,
        "circle",
    )
    shares_df = counts_df.select(
        "circle",
        (-F.col("count")).alias("rarity"),
        "restaurant_key",
        (F.col("count") / (F.col("members") + _PRIOR_MEMBERS)).alias("share"),
    )
    return with_row_number(shares_df, ["circle", "rarity", "restaurant_key"], "at")
