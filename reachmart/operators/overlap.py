"""Find items with similar basket sets using an exact Jaccard similarity self-join."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmart.functions.numbers import sum_columns
from reachmart.operators.graphs import connected_components
from reachmart.operators.joins import lookup
from reachmart.operators.numbering import add_group_row_numbers
from reachmart.scratch import materialize

# Baskets with more items than this generate candidate pairs only when smaller baskets could miss a match.
LARGE_BASKET_THRESHOLD = 32

_BLOCK_ITEMS = 256
_PAIR_COLUMNS = ["a", "b", "a_baskets", "b_baskets"]


def find_overlap_edges(
    members: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return edges (``a``, ``b``) that yield the same connected components as the full set of matching pairs.

    ``members`` holds distinct (``item``, ``basket``) rows. Two items match if they share at least
    ``min_shared`` baskets and the Jaccard similarity of their basket sets is at least ``min_jaccard``.

    Three lossless filters avoid expanding large baskets into all pairs. Items with identical basket
    sets are linked to one representative, which replaces them in the search. Items whose basket
    counts differ too much are never paired. An item that needs n shared baskets generates no
    candidates from its n - 1 largest ones (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006): those
    are only used to verify candidates found elsewhere.

    In the remaining large baskets, each item's most likely candidates are verified first. Items connected by the
    resulting edges are not paired again, and each basket's remaining pairs are distributed across tasks in blocks.
    """
    items = _with_representatives(members, min_shared)
    duplicate_item_edges = (
        items.filter(F.col("item") != F.col("stand_in"))
        .select("item", "stand_in")
        .toDF("a", "b")
    )
    members = lookup(
        members,
        items.filter(F.col("item") == F.col("stand_in")).drop("stand_in"),
        ["item"],
    )
    basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    members = materialize(lookup(members, basket_sizes, ["basket"]), "members")

    small_baskets = members.filter(F.col("size") <= large_basket_threshold)
    large_baskets = members.filter(F.col("size") > large_basket_threshold)
    small_basket_pairs = _filter_by_size_ratio(
        _select_pair_side(small_baskets, "a", "basket").join(
            _select_pair_side(small_baskets, "b", "basket"), "basket"
        ),
        min_jaccard,
    )
    small_basket_pairs = (
        small_basket_pairs.filter(F.col("a") < F.col("b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )

    def filter_matching_pairs(pairs: DataFrame) -> DataFrame:
        union_size = F.col("a_baskets") + F.col("b_baskets") - F.col("shared")
        is_similar = (
            F.col("shared") * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        return pairs.filter(is_similar & (F.col("shared") >= min_shared)).select(
            "a", "b"
        )

    if large_baskets.isEmpty():
        return filter_matching_pairs(small_basket_pairs).unionByName(
            duplicate_item_edges
        )

    small_basket_pairs = materialize(small_basket_pairs, "met")
    ranked_baskets = add_group_row_numbers(
        large_baskets, ["item"], [F.desc("size"), F.desc("basket")], "place"
    )
    required_overlap = F.greatest(
        F.ceil(F.col("baskets") * min_jaccard.numerator / min_jaccard.denominator),
        F.lit(min_shared),
    )
    prefix_members = ranked_baskets.filter(F.col("place") >= required_overlap).drop(
        "place"
    )

    def verify_candidates(candidates: DataFrame, how: str) -> DataFrame:
        pairs = materialize(
            _canonicalize_pairs(_filter_by_size_ratio(candidates, min_jaccard)).join(
                small_basket_pairs, _PAIR_COLUMNS, how
            ),
            "proposed",
        )
        return filter_matching_pairs(_add_large_basket_overlap(pairs, large_baskets))

    initial_edges = materialize(
        verify_candidates(
            _generate_candidate_pairs(prefix_members, members), "full_outer"
        ),
        "likely-links",
    )
    remaining_edges = verify_candidates(
        _generate_cross_component_pairs(
            prefix_members, connected_components(initial_edges)
        ),
        "left",
    )
    return initial_edges.unionByName(remaining_edges).unionByName(duplicate_item_edges)


def _with_representatives(members: DataFrame, min_shared: int) -> DataFrame:
    """Return items in at least ``min_shared`` baskets, each with its representative.

    The representative is the minimum item with the same basket set, compared by a 128-bit digest.
    """
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
            for half in ("high", "low")
        ]
    )
    items = members.groupBy("item").agg(
        F.count("*").alias("baskets"), digest.alias("digest")
    )
    items = items.filter(F.col("baskets") >= min_shared)
    representatives = items.groupBy("baskets", "digest").agg(
        F.min("item").alias("stand_in")
    )
    return materialize(
        lookup(items, representatives, ["baskets", "digest"]).drop("digest"), "items"
    )


def _select_pair_side(
    members: DataFrame, side: str, *columns: Column | str
) -> DataFrame:
    return members.select(
        *columns, F.col("item").alias(side), F.col("baskets").alias(f"{side}_baskets")
    )


def _filter_by_size_ratio(pairs: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Keep pairs whose basket counts are close enough to reach ``min_jaccard``."""
    min_count = F.least("a_baskets", "b_baskets")
    max_count = F.greatest("a_baskets", "b_baskets")
    return pairs.filter(
        min_count * min_jaccard.denominator >= max_count * min_jaccard.numerator
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``a`` is the smaller item, then deduplicate."""
    column_swaps = zip(_PAIR_COLUMNS, ["b", "a", "b_baskets", "a_baskets"], strict=True)
    return pairs.selectExpr(
        *[
            f"if(a < b, {column}, {swapped}) AS {column}"
            for column, swapped in column_swaps
        ]
    ).distinct()


def _generate_candidate_pairs(
    prefix_members: DataFrame, members: DataFrame
) -> DataFrame:
    """Pair each item with its basket's least frequent item and with the next item in MinHash signature order."""
    shared_by_item = members.filter(F.col("size") > 1).groupBy("item")
    signatures = shared_by_item.agg(
        F.array(*[F.min(F.xxhash64(F.lit(seed), "basket")) for seed in range(4)]).alias(
            "sketch"
        )
    )
    with_signatures = lookup(prefix_members, signatures, ["item"], "left")
    numbered = add_group_row_numbers(
        with_signatures, ["basket"], ["sketch", "baskets", "item"], "place"
    )
    next_items = _select_pair_side(
        numbered, "b", "basket", (F.col("place") - 1).alias("place")
    )
    adjacent_pairs = _select_pair_side(numbered, "a", "basket", "place").join(
        next_items, ["basket", "place"]
    )
    rarest_items = (
        numbered.groupBy("basket")
        .agg(F.min(F.struct("baskets", "item")).alias("rarest"))
        .select("basket", "rarest.*")
    )
    rarest_item_pairs = lookup(
        _select_pair_side(numbered, "a", "basket"),
        _select_pair_side(rarest_items, "b", "basket"),
        ["basket"],
    ).filter("a != b")
    return adjacent_pairs.select(*_PAIR_COLUMNS).unionByName(
        rarest_item_pairs.select(*_PAIR_COLUMNS)
    )


def _generate_cross_component_pairs(
    prefix_members: DataFrame, components: DataFrame
) -> DataFrame:
    """Pair items from different components within each basket, without enumerating same-component pairs."""
    labelled = lookup(
        prefix_members, components.withColumnRenamed("node", "item"), ["item"], "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "item"))
    numbered = add_group_row_numbers(
        labelled, ["basket"], ["component", "item"], "place"
    )
    end_positions = numbered.groupBy("basket", "component").agg(
        F.max("place").alias("own_end")
    )
    end_positions = lookup(
        end_positions,
        numbered.groupBy("basket").agg(F.max("place").alias("end")),
        ["basket"],
    ).filter("own_end < end")

    def get_block_id(position: Column) -> Column:
        return F.floor(position / _BLOCK_ITEMS)

    later_blocks = F.explode(
        F.sequence(get_block_id(F.col("own_end") + 1), get_block_id(F.col("end")))
    ).alias("block")
    left_df = _select_pair_side(
        lookup(numbered, end_positions, ["basket", "component"]),
        "a",
        "basket",
        "own_end",
        later_blocks,
    )
    right_df = _select_pair_side(
        numbered, "b", "basket", "place", get_block_id(F.col("place")).alias("block")
    )
    return (
        lookup(left_df, right_df, ["basket", "block"])
        .filter("place > own_end")
        .select(*_PAIR_COLUMNS)
    )


def _add_large_basket_overlap(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Add each pair's large-basket overlap to ``shared`` by probing the baskets of its less frequent item."""
    probe_items = pairs.selectExpr("a", "b", "if(a_baskets <= b_baskets, a, b) AS item")
    probes = lookup(
        probe_items, large_baskets.select("item", "basket"), ["item"]
    ).withColumn("item", F.expr("if(item = a, b, a)"))
    matches = lookup(
        probes, large_baskets.select("item", "basket"), ["item", "basket"], "left_semi"
    )
    overlap_counts = matches.groupBy("a", "b").agg(F.count("*").alias("found"))
    return pairs.join(overlap_counts, ["a", "b"], "left").withColumn(
        "shared", sum_columns("shared", "found")
    )
