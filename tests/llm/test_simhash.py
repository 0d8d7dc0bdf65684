from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachmart.llm import queries, simhash
from tests.compare import rows
from tests.landed import make_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_groups(docs: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    distinct = {value for _, value in fingerprints}
    groups = reference_components(
        distinct,
        [(a, b) for a, b in combinations(distinct, 2) if (a ^ b).bit_count() <= 4],
    )

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if doc_id is not None and other in groups[value]
            ),
            default=None,
        )

    return Counter(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )


def test_sample_groups_match_brute_force(spark, small_folder, sample):
    expected = brute_force_groups(sample)
    assert Counter(rows(queries.simhash_groups(spark, small_folder))) == expected
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_shingle_hash_matches_spark_xxhash64(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a É c"))).first()[
        0
    ] == simhash.fingerprint("A\tÉ  c".encode(), 4)


@pytest.mark.parametrize(
    "distance, key_bits",
    [(0, 0), (1, 40), (3, 20), (4, 0), (4, 15), (4, 24), (4, 64), (7, 10)],
)
def test_every_close_pair_has_a_viable_chain_and_shares_its_probe_key(
    distance, key_bits
):
    rng = random.Random(0)
    ring = simhash.SegmentRing(distance)
    probes = ring.probes(key_bits)
    lengths = range(1, ring.segments + 1)
    chains = [
        [(ring.chain(start, n), ring.budget(n)) for n in lengths]
        for start in range(ring.segments)
    ]
    for _ in range(3000):
        diff_bits = sum(
            1 << bit for bit in rng.sample(range(rng.choice([16, 32, 64])), distance)
        )
        viable = [
            all((diff_bits & mask).bit_count() <= budget for mask, budget in chain)
            for chain in chains
        ]
        assert any(viable[start] and not diff_bits & mask for start, mask in probes)


def test_chain_over_budget_is_pruned_even_for_a_close_pair():
    fingerprints = np.array([0, 0b11 << 13], np.uint64)
    pair_counts = [
        sum(
            len(left)
            for left, _ in simhash.SegmentRing(4).close_pairs(
                start, np.zeros(2), fingerprints
            )
        )
        for start in (0, 2)
    ]
    assert pair_counts == [0, 1]


@pytest.mark.parametrize("block_rows", [1024, 16], ids=["whole buckets", "tiles"])
def test_dense_cluster_is_connected_without_emitting_all_pairs(
    spark, many_tasks, block_rows
):
    rng = random.Random(1)
    cluster = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(0, 60, 4), 3)) for _ in range(600)
    }
    noise = {rng.getrandbits(24) for _ in range(300)}
    fingerprints = sorted(cluster | noise)
    close_pairs = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    }
    edges = rows(
        simhash.link_fingerprints(
            make_df(spark, "fingerprint long", zip(fingerprints)), 4, block_rows
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs
    )
    assert len(edges) < len(close_pairs) / 10


def test_handles_edge_case_rows_and_a_large_duplicate_group(spark):
    base_text = prose(1, 400)
    records = [
        *EDGE_CASE_ROWS,
        *[(n, base_text) for n in range(30)],
        *[(n, f"{base_text} {n}") for n in range(30, 60)],
    ]
    docs_df = with_clashing_columns(documents(spark, records))
    expected = brute_force_groups(records)
    assert Counter(rows(simhash.near_duplicate_groups(docs_df))) == expected
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # ID 9008 is shared by two unrelated texts, so it labels two groups.
    assert Counter(rows(deduplicated_df.select("doc_id"))) == Counter(
        [*{(row[2],) for row in expected}, (9008,)]
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
