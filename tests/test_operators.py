"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playlake.operators import louvain as louvain_module
from playlake.operators.absorption import compute_absorption
from playlake.operators.baskets import (
    find_similar_items,
    find_frequent_pairs,
    find_frequent_itemsets,
)
from playlake.operators.components import connected_components
from playlake.operators.edit_distance import join_within_distance
from playlake.operators.joins import skew_join, tiled_self_join
from playlake.operators.louvain import louvain
from playlake.operators.minhash import find_similar_sets
from playlake.operators.ordered import (
    with_next,
    with_next_timestamp,
    with_previous,
    with_running_aggregates,
)
from playlake.operators.pagerank import pagerank
from playlake.operators.ranking import rank_by_count
from tests import brute_force
from tests.compare import assert_rows_equal


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def series(spark, rng):
    rows = {
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.randrange(-60, 60),
            rng.choice([0, 1, None]),
        )
        for _ in range(300)
    }
    return spark.createDataFrame(list(rows), "key int, time int, value int")


@pytest.mark.parametrize("slice_size", [1, 7, 1000])
def test_sliced_windows_match_native_window_functions(series, slice_size):
    slice_by = F.floor(F.col("time") / slice_size)
    order_cols = ["time", "value"]
    window = Window.partitionBy("key").orderBy("time", F.asc_nulls_last("value"))
    for sliced_fn, native_fn in ((with_previous, F.lag), (with_next, F.lead)):
        expected = series.select("*", native_fn(F.struct(*order_cols)).over(window))
        assert_rows_equal(
            sliced_fn(series, ["key"], order_cols, slice_by, order_cols), expected
        )

    by_time = window.orderBy("time")
    value = F.col("value")
    running = with_running_aggregates(
        series,
        ["key"],
        ["time"],
        slice_by,
        sums={"total": value},
        maxima={"peak": value},
    )
    assert_rows_equal(
        running,
        series.select(
            "*", F.zeroifnull(F.sum(value).over(by_time)), F.max(value).over(by_time)
        ),
    )

    timestamped = series.withColumn("ts", F.timestamp_seconds("time"))
    next_ts = F.min("ts").over(by_time.rangeBetween(1, Window.unboundedFollowing))
    assert_rows_equal(
        with_next_timestamp(timestamped, ["key"], "ts", slice_by),
        timestamped.select("*", next_ts),
    )


def test_rank_by_count_assigns_consecutive_ranks_by_descending_count(spark):
    counts = spark.range(2000).withColumn("plays", F.floor(100 / (F.col("id") + 1)))
    ranked = rank_by_count(counts, "plays", ["id"], "rank").orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, 2001))
    assert all(a.plays >= b.plays for a, b in pairwise(ranked))


def test_skew_join_matches_native_join_key_semantics(spark):
    df = spark.createDataFrame(
        [(1, -0.0), (2, float("nan")), (3, None), (4, 1.0)], "id int, key double"
    )
    lookup = spark.createDataFrame(
        [(0.0, "zero"), (float("nan"), "nan"), (None, "null")],
        "key double, name string",
    )
    assert_rows_equal(
        skew_join(df, lookup, ["key"]).drop("key"), [(1, "zero"), (2, "nan")]
    )
    assert_rows_equal(
        skew_join(df, lookup, ["key"], "left_anti", nulls_match=True), [(4, 1.0)]
    )
    with pytest.raises(TypeError, match="id"):
        skew_join(df, spark.range(1), ["id"])


def test_tiled_self_join_returns_each_pair_once(spark):
    df = spark.range(40).select((F.col("id") < 39).alias("key"), "id")
    assert_rows_equal(
        tiled_self_join(df, ["key"], "id", tile_size=4).drop("key"),
        combinations(range(39), 2),
    )


@pytest.mark.parametrize("short_size", [0, 5, 64])
def test_frequent_itemsets_are_exact_across_basket_size_thresholds(
    spark, rng, short_size
):
    baskets = [
        sorted(rng.sample(range(14), size)) for size in [1, 2, 3, 4, 5, 5, 6, 9, 14] * 2
    ]
    df = spark.createDataFrame(
        [(b, i) for b, items in enumerate(baskets) for i in items],
        "basket int, item int",
    )
    counts = Counter(
        itemset
        for items in baskets
        for size in (2, 3, 4)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 4
    ]

    assert {len(itemset) for itemset, _ in expected} == {2, 3, 4} and len(
        expected
    ) < len(counts)
    assert_rows_equal(
        find_frequent_itemsets(df, ["basket"], 4, 4, short_size), expected
    )


def test_frequent_pairs_count_oversized_basket_without_pair_explosion(spark):
    oversized = spark.range(300_000).select(
        F.lit(0).alias("basket"), F.col("id").cast("int").alias("item")
    )
    small = spark.createDataFrame(
        [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7), (3, 5), (3, -1)], oversized.schema
    )
    assert_rows_equal(
        find_frequent_pairs(oversized.union(small), ["basket"], 2),
        [(5, 6, 3), (5, 7, 2), (6, 7, 2)],
    )


@pytest.mark.parametrize(
    ("short_size", "giant_size"), [(0, 0), (4, 20), (4, 70), (100, 100)]
)
def test_similar_items_are_exact_across_basket_size_thresholds(
    spark, rng, short_size, giant_size
):
    baskets = [
        set(rng.sample(range(100), size))
        for size in [2, 3, 4] * 8 + [7, 12, 15, 60, 80, 95]
    ]
    df = spark.createDataFrame(
        [(b, i) for b, items in enumerate(baskets) for i in items],
        "basket int, item int",
    )
    basket_ids = {
        item: {b for b, items in enumerate(baskets) if item in items}
        for item in range(100)
    }

    expected = []
    for item, ids in basket_ids.items():
        candidates = [
            (other, len(ids & other_ids), len(ids | other_ids))
            for other, other_ids in basket_ids.items()
            if other != item
        ]
        ranked = sorted(
            (-overlap / union_size, other, overlap)
            for other, overlap, union_size in candidates
            if overlap >= 2
        )
        expected += [
            (item, rank, other, overlap, -score)
            for rank, (score, other, overlap) in enumerate(ranked[:3], 1)
        ]
    assert_rows_equal(
        find_similar_items(df, ["basket"], 2, 3, short_size, giant_size), expected
    )


def test_similar_items_handle_multiple_oversized_baskets_without_pair_explosion(spark):
    df = spark.range(300_000).select(
        (F.col("id") % 3).alias("basket"), F.floor(F.col("id") / 3).alias("item")
    )
    partner_counts = (
        find_similar_items(df, ["basket"], 2, 2)
        .groupBy("partner", "baskets", "similarity")
        .count()
    )
    assert_rows_equal(
        partner_counts, [(0, 3, 1.0, 99_999), (1, 3, 1.0, 99_999), (2, 3, 1.0, 2)]
    )


def test_connected_components_on_long_path_and_star_graph(spark, rng):
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *[(200, leaf) for leaf in range(201, 300)],
        (400, 400),
    ]
    expected = [
        (node, label)
        for node, label in brute_force.components(edges).items()
        if node != label
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, rng, limit):
    texts = list(
        {"".join(rng.choices("abc🎵", k=rng.randrange(10))) for _ in range(300)}
    )
    probes = spark.createDataFrame(
        [(1, text) for text in texts], "key int, probe string"
    )
    actual = join_within_distance(
        probes, probes.toDF("key", "target"), ["key"], "probe", "target", limit
    )
    distances = [(a, b, brute_force.edit_distance(a, b)) for a in texts for b in texts]
    assert_rows_equal(
        actual.drop("key").distinct(), [pair for pair in distances if pair[2] <= limit]
    )


def test_minhash_finds_pairs_at_threshold_and_none_below(spark):
    # Sets 2n and 2n + 1 have 20 items each. They share 15 (Jaccard similarity 0.6), or 14 when n >= 400.
    def make_items(set_id: int) -> range:
        start = set_id // 2 * 100 + set_id % 2 * (5 if set_id < 800 else 6)
        return range(start, start + 20)

    df = spark.createDataFrame(
        [(set_id, i) for set_id in range(1000) for i in make_items(set_id)],
        "owner int, item int",
    )
    actual = find_similar_sets(df, "owner", ["item"], 0.6).collect()
    assert set(actual) <= {(set_id, set_id + 1, 15, 0.6) for set_id in range(0, 800, 2)}
    assert len(actual) == len(set(actual)) >= 392


def test_pagerank_handles_cycle_dangling_node_and_isolated_node(spark):
    edges = {(0, 1): 1, (1, 0): 5, (2, 0): 1, (2, 3): 3}
    edges_df = spark.createDataFrame(
        [(*edge, w) for edge, w in edges.items()],
        "source long, target long, weight long",
    )
    scores = dict(pagerank(spark.range(5).toDF("node"), edges_df).collect())
    assert scores == pytest.approx(
        brute_force.pagerank(list(range(5)), edges), rel=1e-3
    )


def test_louvain_separates_ring_of_cliques(spark):
    cliques = [
        (a, b, 2)
        for start in range(0, 36, 6)
        for a, b in combinations(range(start, start + 6), 2)
    ]
    bridges = [(start, (start + 7) % 36, 1) for start in range(0, 36, 6)]
    nodes = louvain(
        spark.createDataFrame(cliques + bridges, "source int, target int, weight long")
    )
    assert_rows_equal(
        nodes.select("node", "community"),
        [(node, node // 6 * 6 + 5) for node in range(36)],
    )


def test_louvain_iterates_until_level_converges(spark, monkeypatch):
    edges = [(node, node + 1) for node in range(144) if node % 12 < 11] + [
        (node, node + 12) for node in range(132)
    ]
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], "source int, target int, weight long"
    )
    iterations = []
    original_move = louvain_module._move
    monkeypatch.setattr(
        louvain_module,
        "_move",
        lambda *args: iterations.append(args[2] + 1) or original_move(*args),
    )
    community = dict(louvain(edges_df).select("node", "community").collect())

    grid = {edge: 1 for a, b in edges for edge in ((a, b), (b, a))}
    assert max(iterations) > 7
    assert (
        brute_force.modularity(grid, community)
        >= brute_force.modularity(grid, brute_force.louvain(grid)) - 0.05
    )


def test_absorption_matches_hand_computed_values(spark):
    counts = [
        ("a", "a", 1),
        ("a", "b", 66),
        ("a", None, 33),
        ("b", "goal", 1),
        ("b", None, 3),
        ("goal", "a", 2),
    ]
    transitions = spark.createDataFrame(
        counts, "source string, target string, weight long"
    )
    expected = [("a", 100, 1 / 6, 166 / 99), ("b", 4, 0.25, 1.0), ("goal", 2, 1.0, 0.0)]
    assert_rows_equal(compute_absorption(transitions, "goal"), expected)


def test_absorption_handles_long_random_walks_over_many_states(spark):
    cycle_edges = [(f"{state}", f"{(state + 1) % 600}", 9996) for state in range(600)]
    absorbing_edges = [
        (f"{state}", *outcome)
        for state in range(600)
        for outcome in (("goal", 1), (None, 3))
    ]
    transitions = spark.createDataFrame(
        cycle_edges + absorbing_edges, "source string, target string, weight long"
    )
    assert_rows_equal(
        compute_absorption(transitions, "goal"),
        [(f"{state}", 10_000, 0.25, 2500.0) for state in range(600)],
    )
