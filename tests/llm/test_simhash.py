"""Test SimHash clustering and connected components against brute-force reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pytest
import xxhash

from daytally.llm.components import find_connected_components
from daytally.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    simhash_classes,
)
from tests.llm.support import (
    documents,
    generate_edge_case_corpus,
    generate_text,
    reference_connected_components,
)
from tests.support import collect_multiset, make_df


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_simhash_classes(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def test_fingerprints_and_clusters_match_reference_for_edge_cases_and_near_duplicates(
    spark,
):
    original = generate_text(Random(2), 900)
    rows = [
        *generate_edge_case_corpus(),
        *((2 * 10**6 + n, f"{original} edit{n}") for n in range(12)),
    ]
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    clusters = reference_simhash_classes(fingerprints, 3)

    actual = simhash_classes(documents(spark, [*rows, (None, original)])).collect()

    assert len(set(clusters.values())) < len(clusters) - 10
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter((doc_id, fingerprints[doc_id], clusters[doc_id]) for doc_id, _ in rows)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("max_distance", "tile_size"), [(3, 8), (6, 2_048)])
def test_tiled_clustering_matches_brute_force(spark, max_distance, tile_size):
    rng, values = Random(3), [0, 2**64 - 1, 2**63, 2**63 - 1]
    for _ in range(500):
        base = rng.getrandbits(64)
        flipped_bits = rng.sample(
            range(64), rng.randint(max_distance - 1, max_distance + 1)
        )
        values += [base, base ^ sum(1 << bit for bit in flipped_bits)]
    values += [
        values[-1] ^ sum(1 << bit for bit in rng.sample(range(0, 64, 4), 4))
        for _ in range(80)
    ]
    fingerprints = dict(enumerate(values))
    df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        ((n, v - (v >> 63 << 64)) for n, v in fingerprints.items()),
    )

    clusters_df = cluster_fingerprints(df, max_distance, tile_size)

    assert dict(
        collect_multiset(clusters_df, "doc_id", "component_id").elements()
    ) == reference_simhash_classes(fingerprints, max_distance)


def test_connected_components_of_chain_and_star_spanning_partitions(spark):
    edges = [
        *pairwise(range(100, 160)),
        *((7, leaf) for leaf in range(200, 260)),
        (5, 5),
        (-3, 259),
        (259, -3),
    ]
    edges_df = make_df(spark, "one bigint, other bigint", edges).repartition(4)
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_multiset(
        find_connected_components(edges_df, rows_per_task=30), "node", "component"
    ) == Counter(expected.items())


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_schema(spark):
    df = documents(
        spark,
        [
            (4, "a b c d"),
            (3, "A  b c D"),
            (3, "A  b c D"),
            (2, None),
            (1, ""),
            (5, "other text"),
        ],
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == {
        (3, "A  b c D"): 1,
        (1, ""): 1,
        (5, "other text"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert simhash_classes(documents(spark, [])).collect() == []
