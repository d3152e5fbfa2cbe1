"""Exact co-occurrence counts for item pairs found in at least two baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.runtime.scratch import materialize

ITEMS_PER_TILE = 64


def count_frequent_pairs(
    baskets: DataFrame, tile_size: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return pairs `a` < `b` with joint (`baskets`) and per-item (`baskets_a`, `baskets_b`) counts.

    The input has a unique `basket` key and `items`, a sorted array without nulls or duplicates.

    To avoid generating every pair, identical baskets are counted together and each item is excluded
    from the largest basket containing it (`home`), since a repeated pair also occurs in a smaller
    one. A later join checks whether `home` contains the pair too, so a single huge basket generates
    no pairs. The remaining items of large baskets are split into tiles distributed across tasks.
    """
    basket_items = _explode_basket_items(baskets, tile_size)
    item_stats = materialize(
        basket_items.groupBy("item").agg(
            F.max("rank").alias("home"), F.sum("copies").alias("baskets")
        )
    )
    candidate_items = lookup_join(
        basket_items, item_stats.drop("baskets"), "item"
    ).where(F.col("rank") != F.col("home"))
    pairs = _count_pairs_by_tile(candidate_items)
    for side in "ab":
        pairs = lookup_join(
            pairs, item_stats.toDF(side, f"home_{side}", f"baskets_{side}"), side
        )

    # Only the smaller of the two `home` baskets can contain both items.
    pairs = pairs.withColumns(
        {
            "basket": F.least("home_a", "home_b")["basket"],
            "item": F.when(F.col("home_a") <= F.col("home_b"), F.col("b")).otherwise(
                F.col("a")
            ),
        }
    )
    membership_df = basket_items.where("rank.original").select(
        "rank.basket", "item", F.lit(1).alias("at_home")
    )
    pair_count = F.col("baskets") + F.coalesce("at_home", F.lit(0))
    return (
        lookup_join(pairs, membership_df, "basket", "item")
        .select("a", "b", pair_count.alias("baskets"), "baskets_a", "baskets_b")
        .where(F.col("baskets") >= 2)
    )


def _explode_basket_items(baskets: DataFrame, tile_size: int) -> DataFrame:
    """Explode each distinct basket's items, once for the original and once for all duplicates."""
    distinct_baskets = baskets.groupBy("items").agg(
        F.min("basket").alias("basket"), F.count("*").alias("n")
    )
    flagged_df = distinct_baskets.withColumn(
        "original", F.explode(F.array(F.lit(True), F.lit(False)))
    )
    basket_size = F.size("items")
    basket_items = flagged_df.where(F.col("original") | (F.col("n") > 1)).select(
        F.struct(basket_size.alias("size"), "basket", "original").alias("rank"),
        F.when(F.col("original"), 1).otherwise(F.col("n") - 1).alias("copies"),
        F.floor((basket_size - 1) / tile_size).alias("last_tile"),
        "items",
    )
    basket_items = basket_items.select(
        "*", F.posexplode("items").alias("at", "item")
    ).drop("items")
    return basket_items.withColumn("tile", F.floor(F.col("at") / tile_size)).drop("at")


def _count_pairs_by_tile(basket_items: DataFrame) -> DataFrame:
    tile, item = F.col("tile"), F.col("item")
    replicated_df = basket_items.withColumn(
        "other", F.explode(F.sequence(F.lit(0), "last_tile"))
    ).withColumns({"row": F.least(tile, "other"), "column": F.greatest(tile, "other")})
    # Each list collects the items of a single tile, so its length is bounded by the tile size.
    tile_pairs = replicated_df.groupBy("rank", "copies", "row", "column").agg(
        F.collect_list(F.when(tile == F.col("row"), item)).alias("left"),
        F.collect_list(F.when(tile == F.col("column"), item)).alias("right"),
    )
    pairs = tile_pairs.withColumn("a", F.explode("left")).withColumn(
        "b", F.explode("right")
    )
    return pairs.where("a < b").groupBy("a", "b").agg(F.sum("copies").alias("baskets"))
