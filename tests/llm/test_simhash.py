"""Tests for SimHash clustering against reference fingerprints and an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from skytally.llm import components, queries, simhash
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.frames import frame


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns) or "0",
        2,
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def partition(nodes, edges) -> set[frozenset]:
    clusters = {node: {node} for node in nodes}
    for left, right in edges:
        if clusters[left] is not clusters[right]:
            clusters[left] |= clusters[right]
            clusters.update(dict.fromkeys(clusters[right], clusters[left]))
    return set(map(frozenset, clusters.values()))


def cluster_by_hamming_distance(fingerprints: set[int]) -> set[frozenset]:
    pairs = combinations(fingerprints, 2)
    return partition(
        fingerprints, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4]
    )


def brute_force_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    canonical_ids = {}
    for cluster in cluster_by_hamming_distance({value for _, value in fingerprints}):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in cluster and doc_id is not None
        ]
        canonical_ids.update(dict.fromkeys(cluster, min(ids, default=None)))
    return [(doc_id, value, canonical_ids[value]) for doc_id, value in fingerprints]


def test_clusters_edge_case_rows_and_near_duplicates(spark):
    rows = make_edge_case_documents() + [
        (100 + i, f"{generate_text(900, 1)} {generate_text(i, i)}") for i in range(30)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "fingerprint", "component_id", "label"
    )
    expected = [
        (doc_id, to_signed_int64(value), canonical_id)
        for doc_id, value, canonical_id in brute_force_simhash_clusters(rows)
    ]
    assert_rows_equal(simhash.near_duplicate_groups(docs_df), expected)


def test_dedup_keeps_one_row_per_cluster(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "fingerprint", "leader"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_ids = [1, 4, 5, 6, 7, 7, None, -(2**63), 2**62]
    assert_rows_equal(
        deduped_df.select("doc_id", "fingerprint"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


@given(st.sampled_from([0, 10**7, 10**11]), st.sets(st.integers(0, 63), max_size=4))
def test_near_duplicates_share_a_blocking_key_at_any_corpus_size(
    corpus_size, flipped_bits
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(mask & difference == 0 for mask in simhash.block_masks(corpus_size, 4))


def test_blocking_key_count_grows_with_corpus_size():
    assert [len(simhash.block_masks(10**power, 4)) for power in (5, 8, 10, 11)] == [
        5,
        15,
        35,
        70,
    ]


def test_skewed_bucket_is_tiled_and_reduced_to_spanning_forest(spark):
    rng = random.Random(0)
    fingerprints = {
        to_signed_int64(sum(1 << bit for bit in rng.sample(range(36, 64), 7)))
        for _ in range(600)
    }
    fingerprints |= set(range(256))
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        simhash.find_near_duplicate_links(fingerprints_df, 4, tile_size=16)
    )
    assert partition(fingerprints, edges) == cluster_by_hamming_distance(fingerprints)
    assert len(edges) < 4 * len(fingerprints)


def test_only_outliers_reach_later_rounds_in_heavily_skewed_bucket(spark, monkeypatch):
    rng = random.Random(1)
    probes_per_round = []
    original_meet = simhash._meet

    def spy_meet(probes_df, *args):
        probes_per_round.append(sum(len(row.members) for row in probes_df.collect()))
        return original_meet(probes_df, *args)

    def generate_neighbors(center: int, distance: int, count: int) -> set[int]:
        free_bits = [bit for bit in range(63) if bit % 5]
        return {
            center ^ sum(1 << bit for bit in rng.sample(free_bits, distance))
            for _ in range(count)
        }

    # All share the first block: a dense cluster, sparse neighbors, a second cluster, outlier pairs.
    outliers = sorted(generate_neighbors(0, 25, 20))
    fingerprints = (
        generate_neighbors(0, 2, 900)
        | generate_neighbors(0, 6, 100)
        | generate_neighbors(outliers[0], 2, 50)
        | set(outliers)
    )
    fingerprints |= {
        neighbor for value in outliers for neighbor in generate_neighbors(value, 4, 1)
    }
    monkeypatch.setattr(simhash, "_meet", spy_meet)
    fingerprints_df = frame(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_rows(
        simhash.find_near_duplicate_links(fingerprints_df, 4, tile_size=4)
    )
    assert partition(fingerprints, edges) == cluster_by_hamming_distance(fingerprints)
    assert len(probes_per_round) == 3
    assert max(probes_per_round[1:]) < probes_per_round[0] / 8


def test_connected_components_merge_long_chains_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = [(node, node + 1) for node in range(299) if node % 100 != 99]
    labels = collect_rows(
        components.component_labels(frame(session, edges, "source long, target long"))
    )
    assert sorted(node for node, _ in labels) == list(range(300))
    assert len({(node // 100, label) for node, label in labels}) == 3
    assert all(node // 100 == label // 100 for node, label in labels)


def test_star_contraction_preserves_components_when_edges_exceed_memory_limit(
    monkeypatch,
):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 20)
    edges = np.random.default_rng(0).integers(0, 400, (2, 300))
    contracted = np.hstack(list(components.contract_to_stars(np.hsplit(edges, 30))))
    assert partition(range(400), contracted.T.tolist()) == partition(
        range(400), edges.T.tolist()
    )


@pytest.mark.parametrize("distance", [-1, 64])
def test_rejects_out_of_range_max_distance(distance):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.block_masks(10, distance)


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_simhash_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected_hex)
