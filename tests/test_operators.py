"""Test that skew-resistant operators match their naive equivalents."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tillstar.operators import groups, ordered
from tillstar.operators.components import cluster_by_shared_values, connected_components
from tillstar.operators.pairs import find_frequent_pairs

pytestmark = pytest.mark.usefixtures("as_if_large")

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@pytest.fixture
def rows(spark):
    """Skewed rows: half share a hot key, a quarter have a null key, most values are null or tied."""
    rng = random.Random(4)
    data = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            row_id,
            (
                None
                if 100 < row_id < 450
                else rng.choice([None, 0, 0, rng.randint(-9, 9)])
            ),
        )
        for row_id in rng.sample(range(600), 600)
    ]
    return spark.createDataFrame(data, "key string, id long, value long")


def test_range_sort_spreads_hot_key_across_partitions(rows):
    counts_df = (
        ordered.range_sort(rows, "key", "id")
        .where("key = 'hot'")
        .groupBy(ordered.SLICE)
        .count()
    )
    assert max(row["count"] for row in counts_df.collect()) < 150


def test_lag_lead_and_running_sums_cross_partition_boundaries(rows):
    sorted_df = ordered.range_sort(rows, "key", "id")
    sorted_df = ordered.number_rows(sorted_df, "number")
    sorted_df = ordered.sum_before(sorted_df, [], "overall", col("value"))
    sorted_df = ordered.sum_before(sorted_df, ["key"], "before", col("value"))
    sorted_df = ordered.last_before(sorted_df, ["key"], "previous", col("value"))
    sorted_df = ordered.first_after(sorted_df, ["key"], "next", col("value"))
    expected = rows.selectExpr(
        "id",
        "row_number() OVER (ORDER BY key, id)",
        f"coalesce(sum(value) OVER (ORDER BY key, id {PRECEDING_ROWS_FRAME}), 0)",
        f"coalesce(sum(value) OVER (PARTITION BY key ORDER BY id {PRECEDING_ROWS_FRAME}), 0)",
        "lag(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id)",
        "lead(value) IGNORE NULLS OVER (PARTITION BY key ORDER BY id)",
    )
    assert_same_rows(
        sorted_df.select("id", "number", "overall", "before", "previous", "next"),
        expected,
    )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_ties_across_partitions_share_rank(rows, group):
    ranked_df = ordered.with_group_rank(rows, group, "rank", by="value", row_id="id")
    partition = "PARTITION BY key" if group else ""
    assert_same_rows(
        ranked_df,
        rows.selectExpr("*", f"rank() OVER ({partition} ORDER BY value DESC)"),
    )


def test_exact_median(rows):
    values_by_key = defaultdict(list)
    for row in rows.dropna(subset="value").collect():
        values_by_key[row.key].append(row.value)
    sizes_df = rows.groupBy("key").agg(F.count("value").alias("size"))
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(ordered.exact_median(rows, "key", "value", sizes_df), expected)


def test_group_aggregates_match_window_functions(rows):
    aggregated_df = groups.with_group_aggregates(
        rows, "key", F.sum("value"), F.min("id")
    )
    window = "OVER (PARTITION BY key)"
    assert_same_rows(
        aggregated_df, rows.selectExpr("*", f"sum(value) {window}", f"min(id) {window}")
    )


def test_last_per_key_keeps_latest_row_including_nulls(rows):
    with_max_id_df = rows.selectExpr("*", "max(id) OVER (PARTITION BY key) AS last")
    expected = with_max_id_df.where("id = last").drop("last")
    assert_same_rows(groups.last_per_key(rows, ["key"], "id"), expected)


def group_by_label(node_labels) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_connected_components_of_chain_star_and_ring(spark):
    chain = [(node, node + 1) for node in range(400)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-3, -3), (-2, -1)]
    actual = connected_components(
        spark.createDataFrame(chain + star + ring, "a long, b long")
    )
    expected = [range(401), range(1000, 1100), range(-3, 0)]
    assert group_by_label(actual.collect()) == set(map(frozenset, expected))


def test_clusters_match_brute_force(spark):
    rng = random.Random(5)

    def random_value():
        return rng.choice([None, str(rng.randrange(150)), str(rng.randrange(150))])

    data = [
        (i, "hot" if i % 3 == 0 and i > 200 else random_value(), random_value())
        for i in range(300)
    ]
    labels = {i: i for i, _, _ in data}
    for left, right in combinations(data, 2):
        if any(a is not None and a == b for a, b in zip(left[1:], right[1:])):
            old_label, new_label = labels[left[0]], labels[right[0]]
            labels = {
                i: new_label if label == old_label else label
                for i, label in labels.items()
            }
    df = spark.createDataFrame(data, "id long, email string, phone string")
    actual = cluster_by_shared_values(df, "id", [col("email"), col("phone")])
    assert group_by_label(actual.select("id", "cluster").collect()) == group_by_label(
        labels.items()
    )


def find_basket_pairs(spark, baskets: list, **limits):
    line_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = spark.createDataFrame(line_items, "basket long, item long")
    support_df = items_df.groupBy("item").agg(F.count("*").alias("baskets"))
    return find_frequent_pairs(items_df, support_df, 3, **limits)


@pytest.mark.parametrize(
    "tile_items, oversized", [(100, 100), (4, 100), (4, 9), (1, 1)]
)
def test_pair_counts_are_exact_with_tiles_and_deferred_baskets(
    spark, tile_items, oversized
):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(60), size)
        for size in [50, 40, 25, 25, 12, 9] + [1, 2, 3, 5] * 15
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= 3]
    assert_same_rows(
        find_basket_pairs(spark, baskets, tile_items=tile_items, oversized=oversized),
        expected,
    )


def test_oversized_baskets_avoid_pair_explosion(spark):
    all_items = range(50_000)
    baskets = [all_items, all_items] + [(item, item + 1) for item in all_items[::2]]
    assert_same_rows(
        find_basket_pairs(spark, baskets),
        [(item, item + 1, 3) for item in all_items[::2]],
    )
