"""Exact co-occurrence counts for item pairs that meet a minimum support.

Exploding every basket into pairs would let one oversized basket dominate the job. Three
optimizations prevent that without losing any frequent pair:

* Items below the minimum support are pruned first, as are baskets left with a single item.
* Prefix filtering. A pair that shares ``n`` baskets shares one that is not among the ``n - 1``
  largest of either item. So oversized baskets are *deferred* for as many items as that allows:
  they generate no candidate pairs and are only probed for candidates from other baskets.
* The rest of a large basket is split into tiles, so no task holds or explodes a whole basket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    ifnull,
    inline_outer,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tillstar.operators.groups import skew_join
from tillstar.sources.workspace import materialize, materialize_with_metrics

TILE_ITEMS = 200
OVERSIZED_BASKET_THRESHOLD = 2000


def find_frequent_pairs(
    basket_items_df: DataFrame,
    support_df: DataFrame,
    min_support: int,
    tile_items: int = TILE_ITEMS,
    oversized: int = OVERSIZED_BASKET_THRESHOLD,
) -> DataFrame:
    """Return frequent pairs ``a`` < ``b`` with their shared basket count in ``together``.

    ``basket_items_df`` holds distinct rows of ``basket`` and ``item``; ``support_df`` holds each
    ``item`` with its number of ``baskets``.
    """
    frequent_df = basket_items_df.join(
        support_df.where(col("baskets") >= min_support), "item", "left_semi"
    )
    sizes_df = frequent_df.groupBy("basket").agg(count("*").alias("size"))
    large_baskets_df, metrics = materialize_with_metrics(
        sizes_df.where(col("size") > tile_items), largest=F.max("size")
    )
    if metrics["largest"] is None:
        counts_df = _count_pairs(_generate_small_basket_pairs(frequent_df))
    else:
        small_pairs_df = _generate_small_basket_pairs(
            skew_join(frequent_df, large_baskets_df, "basket", "left_anti")
        )
        large_basket_items_df = materialize(
            frequent_df.join(large_baskets_df, "basket")
        )
        if metrics["largest"] <= oversized:
            counts_df = _count_pairs(
                small_pairs_df.union(
                    _generate_tiled_pairs(large_basket_items_df, tile_items)
                )
            )
        else:
            deferred_df = _select_largest_baskets(
                large_basket_items_df.where(col("size") > oversized), min_support - 1
            )
            prefix_df = large_basket_items_df.join(
                deferred_df, ["basket", "item"], "left_anti"
            )
            candidates_df = _count_pairs(
                small_pairs_df.union(_generate_tiled_pairs(prefix_df, tile_items))
            )
            counts_df = _add_deferred_counts(
                candidates_df, deferred_df, large_basket_items_df, min_support
            )
    return counts_df.where(col("together") >= min_support)


def _generate_small_basket_pairs(basket_items_df: DataFrame) -> DataFrame:
    baskets_df = basket_items_df.groupBy("basket").agg(
        collect_list("item").alias("items")
    )
    return (
        baskets_df.where(size("items") > 1)
        .select(explode("items").alias("a"), "items")
        .select("a", explode("items").alias("b"))
        .where(col("a") < col("b"))
    )


def _generate_tiled_pairs(basket_items_df: DataFrame, tile_items: int) -> DataFrame:
    """Generate item pairs by hashing each basket's items into tiles and self-joining the tiles."""
    tiles_df = (
        basket_items_df.withColumn("tiles", ceil(col("size") / tile_items))
        .groupBy("basket", "tiles", pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(collect_list("item").alias("items"))
    )
    high_tile = explode(sequence("tile", col("tiles") - 1))
    low_tile = explode(sequence(lit(0), "tile"))
    join_keys = ["basket", "low", "high"]
    lower_df = tiles_df.select("basket", "tile", high_tile, "items").toDF(
        *join_keys, "low_items"
    )
    upper_df = tiles_df.select("basket", low_tile, "tile", "items").toDF(
        *join_keys, "high_items"
    )
    # Tiles are small in bytes but expensive to explode, so their partitions must not be coalesced.
    num_partitions = int(
        basket_items_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lower_df.repartition(num_partitions, *join_keys)
        .join(upper_df.hint("merge"), join_keys)
        .withColumn("one", explode("low_items"))
        .withColumn("other", explode("high_items"))
        .where((col("low") < col("high")) | (col("one") < col("other")))
        .select(least("one", "other").alias("a"), greatest("one", "other").alias("b"))
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("a", "b").agg(count("*").alias("together"))


def _select_largest_baskets(basket_items_df: DataFrame, max_per_item: int) -> DataFrame:
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked_df = basket_items_df.withColumn("place", row_number().over(size_window))
    return materialize(
        ranked_df.where(col("place") <= max_per_item).select("basket", "item")
    )


def _add_deferred_counts(
    candidates_df: DataFrame,
    deferred_df: DataFrame,
    basket_items_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add to each candidate pair's count the baskets deferred for either item that contain both."""

    def build_lookup_keys(baskets: Column, item_col: str) -> Column:
        return transform(
            baskets,
            lambda basket: struct(basket.alias("basket"), col(item_col).alias("item")),
        )

    item_baskets_df = materialize(
        deferred_df.groupBy("item").agg(collect_list("basket").alias("baskets"))
    )
    a_baskets = ifnull("of_a", array())
    b_baskets = ifnull("of_b", array())
    viable_pairs_df = (
        candidates_df.join(item_baskets_df.toDF("a", "of_a"), "a", "left")
        .join(item_baskets_df.toDF("b", "of_b"), "b", "left")
        .withColumn(
            "open",
            concat(
                build_lookup_keys(a_baskets, "b"),
                build_lookup_keys(array_except(b_baskets, a_baskets), "a"),
            ),
        )
        .where(col("together") + size("open") >= min_support)
    )
    membership_df = basket_items_df.select("basket", "item", lit(True).alias("held"))
    return (
        viable_pairs_df.select("a", "b", "together", inline_outer("open"))
        .join(membership_df, ["basket", "item"], "left")
        .groupBy("a", "b")
        .agg((F.max("together") + count("held")).alias("together"))
    )
