"""Test the generic operators against brute-force results on multi-partition data."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.rows import silver, collect_sorted_rows
from tillhouse.analytics.assortment import find_duplicate_products
from tillhouse.datasets import PRODUCTS
from tillhouse.operators import quantiles, ranking
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_groups, build_key_filter, lookup_as_of
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.series import fill_gaps
from tillhouse.operators.similarity import compute_cosine_similarities
from tillhouse.runtime import create_local_dataframe
from tillhouse.sources.raw import DataFolder

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def dice():
    return random.Random(3)


def find_reference_components(edges) -> dict:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {
        node: component for node, component in components.items() if len(component) > 1
    }


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return longer[prefix_len + 1 :] in (shorter[prefix_len:], shorter[prefix_len + 1 :])


def assert_duplicate_groups(products) -> None:
    listings = {}
    for product in products.collect():
        name = b" ".join((product.product_name or "").encode().lower().split()).decode()
        if name and product.category and product.weight_gram is not None:
            listings[product.product_id] = (product.category, product.weight_gram, name)
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(listings.items(), 2)
        if left[:2] == right[:2] and within_one_edit(left[2], right[2])
    ]
    expected = sorted(
        (key, min(group), len(group))
        for key, group in find_reference_components(edges).items()
    )
    groups = find_duplicate_products(products)
    assert (
        collect_sorted_rows(groups, "product_id", "group_id", "group_size") == expected
    )
    assert 0.05 * len(listings) < len(expected) < len(listings)


def test_row_numbers_and_running_aggregates_span_partitions(spark, dice):
    rows = sorted((dice.choice([5, dice.randrange(100)]), key) for key in range(500))
    df = create_local_dataframe(
        spark, dice.sample(rows, len(rows)), "amount int, key int"
    ).repartition(5)
    order = [F.asc("amount"), F.asc("key")]
    assert collect_sorted_rows(ranking.number_rows(df, order)) == [
        (*row, row_number) for row_number, row in enumerate(rows, start=1)
    ]

    running_df = ranking.with_running_aggregates(
        df,
        order,
        total=ranking.running_sum(F.col("amount")),
        top=ranking.running_max(F.col("key")),
    )
    amounts, keys = zip(*rows, strict=True)
    totals = [0, *accumulate(amounts[:-1])]
    max_keys = [None, *accumulate(keys[:-1], max)]
    assert collect_sorted_rows(running_df) == list(
        zip(amounts, keys, totals, max_keys, strict=True)
    )


def test_quantiles_from_counts_are_exact(spark, dice):
    groups = {
        size: sorted(dice.choices(range(-3, 9), k=size)) for size in (1, 2, 4, 20, 101)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    distribution = quantiles.compute_distribution(
        create_local_dataframe(spark, rows, "size int, x int"), ["size"], "x"
    )
    medians = distribution.select(
        "size", quantiles.group_median(["size"], "x")
    ).distinct()
    p95 = distribution.groupBy("size").agg(quantiles.percentile("x", 95))
    assert collect_sorted_rows(medians) == [
        (size, statistics.median(xs)) for size, xs in groups.items()
    ]
    assert collect_sorted_rows(p95) == [
        (n, xs[math.ceil(n * 95 / 100) - 1]) for n, xs in groups.items()
    ]


def test_gaps_are_filled_within_given_range(spark):
    series = create_local_dataframe(
        spark, [("a", 2, 7), ("a", 4, 9), (None, 3, 1)], "key string, t int, x int"
    )
    per_key_range_df = fill_gaps(series, ["key"], "t", "x")
    assert collect_sorted_rows(per_key_range_df) == [
        (None, 3, 1),
        ("a", 2, 7),
        ("a", 3, 0),
        ("a", 4, 9),
    ]
    fixed_range_df = fill_gaps(series, ["key"], "t", "x", F.lit(1), F.lit(4))
    assert [x for _, _, x in collect_sorted_rows(fixed_range_df)] == [
        0,
        0,
        1,
        0,
        0,
        7,
        0,
        9,
    ]


def test_as_of_lookup_returns_latest_value_even_if_null(spark, dice):
    days = [date(2023, 12, 1) + timedelta(n) for n in range(150)]
    changes = [
        (key, day, dice.choice([None, *range(5)]))
        for key, count in (("busy", 140), ("calm", 2))
        for day in sorted({days[31], *dice.sample(days, count)})
    ]
    keys = ["busy", "calm", "unlisted", None]
    facts = [(key, day) for key in keys for day in [*days[:70], *days[130:], None]]

    def get_value_as_of(key, day):
        history = [
            value
            for change_key, start, value in changes
            if change_key == key and day and start <= day
        ]
        return history[-1] if history else None

    joined_df = lookup_as_of(
        create_local_dataframe(spark, facts, "key string, day date"),
        create_local_dataframe(spark, changes, "key string, day date, price int"),
        *("key", "day", "price"),
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )


@pytest.mark.parametrize(
    ("copies", "join"), [(3, "BroadcastHashJoin"), (300_000, "SortMergeJoin")]
)
def test_key_filter_broadcasts_only_small_batches(spark, capsys, copies, join):
    batch = spark.range(copies).select((F.col("id") % 3 * 2).alias("id"))
    filtered_df = spark.range(10).transform(build_key_filter(batch, "id"))
    filtered_df.explain()
    assert join in capsys.readouterr().out
    assert collect_sorted_rows(filtered_df) == [(0,), (2,), (4,)]


def test_connected_components_handles_path_and_star_graphs(spark, dice):
    path_nodes = dice.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(800, 900)),
        (7, 7),
        (500, 500),
    ]
    edges += [(dice.randrange(300, 400), dice.randrange(300, 400)) for _ in range(60)]
    actual = connected_components(create_local_dataframe(spark, edges, "a int, b int"))
    assert collect_sorted_rows(actual) == sorted(
        (n, min(group)) for n, group in find_reference_components(edges).items()
    )


def test_duplicate_products_match_brute_force(spark, dice):
    def add_typo(name: str) -> str:
        pos = dice.randrange(len(name) + 1)
        return (
            name[:pos] + dice.choice(["", *"abé😀 "]) + name[pos + dice.randrange(2) :]
        )

    names = [
        "".join(dice.choices("abÉ😀", k=size)) for size in (*range(1, 18), 25, 36, 3000)
    ]
    for _ in range(250):
        names.append(dice.choice([add_typo, str.upper])(add_typo(dice.choice(names))))
    products = [
        {
            "product_id": f"PR{number:04}",
            "product_name": name,
            "category": dice.choice(["Dairy"] * 12 + ["dairy", None]),
            "weight_gram": dice.choice([500] * 12 + [250, None]),
        }
        for number, name in enumerate(
            dice.sample([*names, None, " ", "\t"], len(names) + 3)
        )
    ]
    assert_duplicate_groups(silver(spark, PRODUCTS, products))


def test_duplicate_products_match_brute_force_on_sample_data(spark, medium_dir):
    assert_duplicate_groups(DataFolder(spark, medium_dir).products())


@pytest.mark.parametrize("tile_size", [3, 100])
def test_cosine_similarities_match_brute_force(spark, dice, tile_size):
    vectors = {
        f"p{n}": {feature: dice.uniform(1, 9) for feature in dice.sample(range(30), 4)}
        for n in range(12)
    }
    rows = [
        (name, *entry) for name, weights in vectors.items() for entry in weights.items()
    ]
    df = create_local_dataframe(spark, rows, "name string, feature int, weight double")
    expected = []
    for (left_name, left), (right_name, right) in permutations(
        sorted(vectors.items()), 2
    ):
        if shared_features := left.keys() & right.keys():
            norm_product = math.hypot(*left.values()) * math.hypot(*right.values())
            cosine = (
                sum(left[feature] * right[feature] for feature in shared_features)
                / norm_product
            )
            expected.append(
                (left_name, right_name, pytest.approx(cosine), len(shared_features))
            )
    assert (
        collect_sorted_rows(
            compute_cosine_similarities(df, "name", "feature", "weight", tile_size)
        )
        == expected
    )


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark, dice):
    stratum_sizes = {None: 35, "tiny": 3, "least": 500, "just over": 501, "hot": 60_000}
    rows = [
        (stratum, f"{stratum}{n}")
        for stratum, size in stratum_sizes.items()
        for n in range(size)
    ]

    def draw_sample(seed: int) -> list[tuple]:
        df = create_local_dataframe(
            spark, dice.sample(rows, len(rows)), "stratum string, key string"
        )
        return collect_sorted_rows(
            stratified_sample(df, "stratum", "key", percent=2, least=10, seed=seed)
        )

    sample = draw_sample(42)
    expected_counts = {None: 10, "tiny": 3, "least": 10, "just over": 11, "hot": 1200}
    assert Counter((stratum, weight) for stratum, _, weight in sample) == {
        (stratum, stratum_sizes[stratum] / count): count
        for stratum, count in expected_counts.items()
    }
    assert draw_sample(42) == sample != draw_sample(43)


@pytest.mark.parametrize("hot", [0, 1, 5])
def test_join_groups_matches_left_join_for_any_hot_key_count(spark, hot):
    df = create_local_dataframe(
        spark, [(1,), (1,), (1,), (2,), (3,), (None,)], "key int"
    )
    groups = create_local_dataframe(
        spark, [(1, 3), (2, 1), (4, 1)], "key int, group_size long"
    )
    assert collect_sorted_rows(
        join_groups(df, groups, "key", hot)
    ) == collect_sorted_rows(df.join(groups, "key", "left"))
