"""Tests that shards are balanced and complete, and that linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import documents, edge_case_rows, make_prose
from tests.samples import make_df
from txnflow.llm.sharding import balanced_sharding, shard_documents


def assert_balanced(assignments, num_shards, tolerance):
    sizes, slots = Counter(), defaultdict(list)
    for row in assignments:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert sizes.keys() <= set(range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        abs(sizes[shard] - sizes.total() / num_shards) <= tolerance
        for shard in range(num_shards)
    )


def count_shards_per_text(assignments):
    return Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in assignments}
    )


def test_sharding_balances_sample_corpus_and_colocates_duplicates(spark, medium_dir):
    assignments = balanced_sharding(spark, medium_dir).collect()
    assert_balanced(assignments, 40, max(row.size for row in assignments) / 2)
    assert sum(count > 1 for count in count_shards_per_text(assignments).values()) <= 2


def test_every_edge_case_row_is_assigned_a_slot(spark):
    links_df = make_df(
        spark, "a bigint, b bigint", [(4, 5), (4, 4), (None, 1), (2, 99)]
    )
    assignments = shard_documents(
        documents(spark, edge_case_rows()), 3, links_df
    ).collect()
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert Counter(row[:3] for row in assignments) == expected
    assert_balanced(assignments, 3, max(row.size for row in assignments))


def test_shards_stay_balanced_with_a_skewed_duplicate_group(spark, as_if_large):
    rows = [(n, make_prose(0 if n % 3 == 0 else n // 3 + 1, 10)) for n in range(3000)]
    assignments = shard_documents(documents(spark, rows), 8, max_rounds=3).collect()
    assert len(assignments) == len(rows)
    assert_balanced(assignments, 8, 2 * max(row.size for row in assignments))
    assert (
        sum(count == 1 for count in count_shards_per_text(assignments).values()) > 750
    )


def test_label_propagation_cuts_far_fewer_edges_than_hashing(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 25 * 25 + rng.randrange(25)) for n in range(1000) for _ in range(4)
    ]
    docs_df = documents(spark, [(n, f"text {n:04}") for n in range(1000)])

    def compute_edge_cut_ratio(rounds):
        assignments = shard_documents(
            docs_df, 5, make_df(spark, "a int, b int", edges), rounds
        ).collect()
        assert_balanced(assignments, 5, 50)
        shard_by_doc = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) / len(edges)

    assert compute_edge_cut_ratio(0) > 0.7 and compute_edge_cut_ratio(10) < 0.3


def test_rejects_invalid_shard_count(spark):
    with pytest.raises(ValueError, match="shards"):
        shard_documents(documents(spark, []), 0)
