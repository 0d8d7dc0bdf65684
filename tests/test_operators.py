"""Test the shared operators against brute-force references, using multiple partitions and skewed data."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from reachmart.operators.audits import Check, count_violations, find_orphans
from reachmart.operators.graphs import connected_components, traverse_chains
from reachmart.operators.joins import lookup
from reachmart.operators.leaderboard import leaderboard
from reachmart.operators.numbering import (
    assign_ids,
    add_row_numbers,
    add_group_row_numbers,
)
from reachmart.operators.overlap import find_overlap_edges
from reachmart.operators.picking import earliest, top_n_per_group, get_latest_records
from reachmart.operators.upsert import upsert
from tests.compare import assert_valid_ids, plans_written, rows
from tests.landed import make_df

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    pairs = [
        (rng.choice(["hot", "hot", f"g{n % 40}"]), n)
        for n in rng.sample(range(5000), 3000)
    ]
    return sorted(pairs), make_df(spark, "g string, n int", pairs).repartition(5)


def reference_row_numbers(pairs: list[tuple]) -> list[tuple]:
    group_offsets = {}
    return [
        (group, n, index - group_offsets.setdefault(group, index) + 1)
        for index, (group, n) in enumerate(pairs)
    ]


def test_row_numbers_are_consecutive_across_partitions(skewed):
    pairs, df = skewed
    numbered_df = add_row_numbers(df, ["g", "n"], "no")
    assert len(numbered_df.inputFiles()) > 1
    assert rows(numbered_df) == [
        (*pair, number) for number, pair in enumerate(pairs, start=1)
    ]
    assert rows(add_group_row_numbers(df, ["g"], ["n"], "no")) == reference_row_numbers(
        pairs
    )
    assert add_row_numbers(df.limit(0), ["n"], "no").isEmpty()


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_group(skewed, n):
    pairs, df = skewed
    assert rows(top_n_per_group(df, ["g"], ["n"], n)) == [
        row for row in reference_row_numbers(pairs) if row[2] <= n
    ]


def test_ids_are_unique_and_independent_of_partitioning(skewed):
    _, df = skewed
    with_ids = assign_ids(df, ["g", "n"], "id", above=70_000).toArrow()
    assert_valid_ids(with_ids, "id")
    assert min(with_ids["id"].to_pylist()) > 70_000
    assert rows(with_ids) == rows(
        assign_ids(df.coalesce(1), ["g", "n"], "id", above=70_000)
    )


def test_deduplication_takes_all_columns_from_the_selected_row(spark):
    versions = [
        ("a", 1, 9, "x"),
        ("a", 2, 1, "y"),
        ("a", 2, 2, None),
        ("a", 2, 2, None),
    ]
    df = make_df(spark, "k string, t int, id int, v string", versions)
    assert rows(get_latest_records(df, ["k"], ["t", "id"])) == [("a", 2, 2, None)]
    assert rows(earliest(df, ["k"], ["t", "id"])) == [("a", 1, 9, "x")]


def test_lookup_enables_aqe_skew_join_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    facts_df = spark.range(100_000, numPartitions=8).withColumn(
        "k", F.expr("if(id % 4 > 0, 0, id)")
    )
    counts_df = facts_df.groupBy("k").count()

    def uses_skew_join(joined_df) -> bool:
        result_df = joined_df.groupBy("k", F.col("id") % 3).agg(F.max("count"))
        result_df.collect()
        return "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup(facts_df, counts_df, ["k"]))
    assert not uses_skew_join(facts_df.join(counts_df, "k"))


@pytest.mark.parametrize(
    "large_group", [0, 22, 1000], ids=["by extremes", "mixed", "by sorting"]
)
def test_leaderboard(spark, large_group):
    rng = random.Random(2)
    groups = {
        "ties": [30, 30, 20, 10, None],
        "all equal": [7] * 25,
        "no values": [None] * 30,
        None: [rng.choice([0, 0, None, rng.randrange(-40, 40)]) for _ in range(400)],
        **{f"{n} values": list(range(n)) for n in (1, 10, 11, 19, 20, 21, 25)},
    }
    entries = [
        (group, entity, value)
        for group, values in groups.items()
        for entity, value in enumerate(values)
    ]
    expected = set()
    for metric_name, sign in (("plain", 1), ("negated", -1)):
        for group, entity, value in (
            entry for entry in entries if entry[2] is not None
        ):
            distinct_values = sorted(
                {sign * other for other in groups[group] if other is not None}
            )
            rank_asc = distinct_values.index(sign * value) + 1
            if min(rank_asc, len(distinct_values) + 1 - rank_asc) <= 10:
                expected.add(
                    (
                        group,
                        entity,
                        metric_name,
                        sign * value,
                        len(distinct_values) + 1 - rank_asc,
                        rank_asc,
                    )
                )
    df = make_df(spark, "g string, e int, v int", entries)
    metrics = {"plain": "v", "negated": -F.col("v")}
    ranked = rows(leaderboard(df, ["g"], ["e"], metrics, large_group=large_group))
    assert (set(ranked), len(ranked)) == (expected, len(expected))


def test_leaderboard_shuffles_once_before_exploding_metrics(spark, tmp_path):
    df = make_df(spark, "g int, e int, v int", [(1, 1, 5), (1, 2, 6)])
    ranked_df = leaderboard(df, ["g"], ["e"], {"a": "v", "b": "e"})
    with plans_written() as plans:
        ranked_df.write.parquet(str(tmp_path / "ranks"))
    after_shuffle, before_shuffle = plans[0].split("- Exchange ")
    assert "posexplode" in after_shuffle and "posexplode" not in before_shuffle


def test_leaderboard_drops_and_logs_overflowing_values(spark, caplog):
    df = make_df(
        spark,
        "g int, e string, v bigint",
        [(1, "fits", 10**14 - 1), (1, "huge", 10**14), (1, "none", None)],
    )
    assert rows(leaderboard(df, ["g"], ["e"], {"clicks": "v"}), "e") == [("fits",)]
    assert "1 rows" in caplog.text and "e='huge', too_large='clicks'" in caplog.text


def test_upsert_applies_nulls_and_preserves_insert_only_and_target_only_columns(spark):
    target_df = make_df(
        spark,
        "k string, id int, rate double, edit int",
        [("both", 1, 0.5, 7), ("old", 2, 0.4, None)],
    )
    source_df = make_df(
        spark, "k string, id int, rate double", [("both", 8, None), ("new", 9, 0.2)]
    )
    merged_df = upsert(target_df, source_df, ["k"], insert_only=["id"])
    assert rows(merged_df) == [
        ("both", 1, None, 7),
        ("new", 9, 0.2, None),
        ("old", 2, 0.4, None),
    ]
    assert rows(upsert(merged_df, source_df, ["k"], ["id"])) == rows(merged_df)
    assert (
        rows(upsert(target_df, source_df, ["k"], ["id"], scope=target_df.select("k")))
        == rows(merged_df)[:2]
    )


def reference_components(edges) -> list[tuple]:
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return sorted((node, min(component)) for node, component in components.items())


def test_connected_components_of_a_long_chain_a_hub_and_a_random_graph(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(150)),
        *[(1500, n) for n in range(1000, 1200)],
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    assert rows(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == reference_components(edges)


def test_traverse_chains_visits_reachable_nodes_and_handles_cycles(spark):
    chains = {
        f"line {n}": dict(pairwise(range(n))) | {900: 0, 901: 902}
        for n in (1, 2, 3, 4, 5, 8, 9, 16, 17, 70)
    }
    chains |= {
        "lasso": dict(pairwise([*range(12), 5])),
        "self": {0: 0},
        "loop elsewhere": {0: 1, 5: 6, 6: 5},
    }
    expected = set()
    for chain, edges in chains.items():
        node = 0
        while node is not None and (chain, node) not in expected:
            expected.add((chain, node))
            node = edges.get(node)
    start_nodes = make_df(
        spark, "chain string, node int", [(chain, 0) for chain in chains]
    )
    edge_rows = [
        (chain, *edge) for chain, edges in chains.items() for edge in edges.items()
    ]
    edges = make_df(spark, "chain string, node int, target int", edge_rows)
    assert rows(traverse_chains(start_nodes, edges)) == sorted(expected)


@pytest.mark.parametrize(
    "crowded", [0, 4, 1000], ids=["all crowded", "mixed", "none crowded"]
)
def test_overlap_components_match_brute_force(spark, crowded):
    rng, baskets = random.Random(4), defaultdict(set)
    for basket in range(260):
        first_item = rng.randrange(120)
        for item in rng.sample(range(first_item, first_item + 9), rng.randrange(1, 8)):
            baskets[item].add(basket)
    baskets |= {duplicate_item: {1, 2, 3} for duplicate_item in range(200, 210)} | {
        300: set()
    }
    for item_baskets in baskets.values():
        item_baskets.add(999)
    pairs = [
        (a, b, len(baskets[a] & baskets[b]))
        for a, b in combinations(sorted(baskets), 2)
    ]
    reference_edges = {
        (a, b)
        for a, b, overlap in pairs
        if overlap >= 2 and 4 * overlap >= len(baskets[a] | baskets[b])
    }
    members_df = make_df(
        spark,
        "item int, basket int",
        [(item, basket) for item in baskets for basket in baskets[item]],
    )
    actual_edges = {
        tuple(sorted(edge))
        for edge in rows(find_overlap_edges(members_df, 2, Fraction(1, 4), crowded))
    }
    assert actual_edges <= reference_edges
    assert reference_components(actual_edges) == reference_components(reference_edges)


def test_items_sharing_two_large_baskets_are_connected_without_emitting_all_pairs(
    spark,
):
    items = range(2000)
    members_df = make_df(
        spark,
        "item int, basket int",
        [(item, basket) for item in items for basket in (-1, -2, item)],
    )
    edges = rows(find_overlap_edges(members_df, 2, Fraction(1, 4)))
    assert len(edges) < 2 * len(items)
    assert reference_components(edges) == [(item, 0) for item in items]


def test_counts_violating_rows_per_check(spark):
    records = [
        ("a", 10.0),
        ("a", -9.9),
        ("A", None),
        (None, -11.0),
        (None, 0.0),
        ("😀😀", 1.0),
    ]
    df = make_df(spark, "k string, v double", records)
    checks = [
        Check("unique", ("k",)),
        Check("unique", ("k", "v")),
        Check("not_null", ("k",)),
    ]
    checks += [Check("length", ("k",), 2), Check("precision", ("v",), 10)]
    assert rows(
        count_violations("t", df, checks),
        "column_name",
        "rule",
        "rows_checked",
        "violations",
    ) == [
        ("k", "length", 6, 0),
        ("k", "not_null", 6, 2),
        ("k", "unique", 6, 2),
        ("k, v", "unique", 6, 0),
        ("v", "precision", 6, 2),
    ]


def test_null_keys_are_not_orphans(spark):
    child_df = make_df(spark, "owner string", [("a",), ("A",), ("A",), (None,)])
    parents = {"owners": make_df(spark, "id string", [("a",), ("a",), (None,)])}
    assert rows(find_orphans({"pets": (child_df, {"owner": "owners"})}, parents)) == [
        ("pets", "owner", "A", 2)
    ]
