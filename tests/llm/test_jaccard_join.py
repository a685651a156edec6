"""Tests for the similarity join, with a brute-force all-pairs comparison as the reference."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.texts import documents, edge_case_rows, sample_rows, words
from tests.samples import make_df
from txnflow.llm import buckets, cores
from txnflow.llm.jaccard_join import drop_near_duplicates, similarity_classes
from txnflow.llm.minhash import SimilarityConfig
from txnflow.llm.shingles import build_shingle_sets
from txnflow.llm.tiles import TILE_KEYS


def brute_force_clusters(rows, threshold=0.8, width=5):
    """Return (doc_id, class_id, n_links) for each row by comparing all pairs."""
    word_lists = (re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows)
    shingles = [
        {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))}
        for w in word_lists
    ]
    clusters, link_counts = [{i} for i in range(len(rows))], Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts.update((a, b))
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                clusters = [
                    merged if i in merged else members
                    for i, members in enumerate(clusters)
                ]
    member_ids = (
        [rows[i][0] for i in members if rows[i][0] is not None] for members in clusters
    )
    return [
        (rows[i][0], min(ids, default=None), link_counts[i])
        for i, ids in enumerate(member_ids)
    ]


def make_near_duplicates(seed, count, length=150):
    """Generate variants of a text with up to four words changed. Not all are near duplicates."""
    original = words(seed, length)
    rng = np.random.default_rng(seed)
    edit_positions = (rng.choice(length, rng.integers(5)) for _ in range(count))
    return [
        " ".join(f"new{i}" if i in positions else w for i, w in enumerate(original))
        for positions in edit_positions
    ]


def make_edited_texts(seed, count, length, changed):
    """Generate variants of a text, each with `changed` unique word edits. Omits the original."""
    original = words(seed, length)
    rng = np.random.default_rng(seed + changed)
    edit_positions = (rng.choice(length, changed, replace=False) for _ in range(count))
    return [
        " ".join(
            f"own{changed}.{n}" if i in positions else word
            for i, word in enumerate(original)
        )
        for n, positions in enumerate(edit_positions)
    ]


@pytest.fixture(scope="module")
def rows(small_dir):
    vocab = [f"w{n}" for n in range(400)]
    borderline = [" ".join(vocab[300 : 300 + length]) for length in (44, 54, 67)]
    chain = [" ".join(vocab[start : start + 104]) for start in range(0, 150, 10)]
    short = ["one two", "one  two\n", "One two", "one two three", "onetwo"]
    texts = [
        *borderline,
        *chain,
        *short,
        *make_near_duplicates(1, 250),
        *make_near_duplicates(2, 5, 3000),
    ]
    return [*sample_rows(small_dir), *edge_case_rows(), *enumerate(texts, 5000)]


def test_clusters_and_link_counts_match_brute_force(spark, rows):
    assert Counter(similarity_classes(documents(spark, rows)).collect()) == Counter(
        brute_force_clusters(rows)
    )


def test_splitting_buckets_into_small_blocks_preserves_results(
    spark, rows, as_if_large
):
    result_df = similarity_classes(
        documents(spark, rows), SimilarityConfig(0.7, 3), block_nodes=16
    )
    assert Counter(result_df.collect()) == Counter(brute_force_clusters(rows, 0.7, 3))


@pytest.mark.parametrize("block_nodes", [16, 1000])
def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, rows, block_nodes):
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs, block_nodes=block_nodes)
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()
    # Two unrelated texts share doc_id 5, so two clusters have that id.
    expected = [5, *{class_id for _, class_id, _ in brute_force_clusters(rows)}]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected)


def test_large_near_duplicate_family_is_paired_once_across_bands(spark):
    bands = "transform(sequence(0, 31), band -> if(hash(id, band) % 4 = 0, xxhash64(id), 0))"
    nodes = spark.range(3000).selectExpr(
        "id AS node", "100 AS shingles", f"{bands} AS signature"
    )
    members = buckets.find_shared_buckets(nodes, 128)
    families = buckets.find_families(members)
    assert buckets.assign_bucket_tiles(members, families, 128).count() == 0
    assert (
        buckets.assign_family_tiles(families, expr("node != family"), 128).count()
        < 3020
    )
    tiles = (
        buckets.assign_family_tiles(families, lit(False), 128)
        .groupBy(*TILE_KEYS)
        .count()
    )
    assert tiles.count() == 55 and tiles.where("count > 700").isEmpty()


def test_core_contains_only_variants_close_to_original_text(spark):
    close = make_edited_texts(3, 200, 110, changed=1)
    far = make_edited_texts(3, 10, 110, changed=8)
    members = [(node, 0, text) for node, text in enumerate(close + far)]
    df = make_df(spark, "node bigint, family bigint, text string", members)
    core = cores.find_core_members(df, SimilarityConfig()).collect()
    assert sorted(row.node for row in core) == list(range(len(close)))


def test_core_and_non_core_links_match_brute_force(spark):
    texts = [
        text
        for changed in (1, 2, 3)
        for text in make_edited_texts(4, 120 // changed, 160, changed)
    ]
    rows = list(
        enumerate([*texts, *texts[::7], *make_edited_texts(5, 60, 60, changed=1)])
    )
    rows += rows[:9] * 6
    result_df = similarity_classes(documents(spark, rows), block_nodes=16)
    assert Counter(result_df.collect()) == Counter(brute_force_clusters(rows))


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(n_shared, n_unique):
        texts = [
            " ".join(
                f"{side if i < n_unique else 's'}{pair}.{i}"
                for i in range(n_unique + n_shared)
            )
            for pair in range(2000)
            for side in "ab"
        ]
        similarity = SimilarityConfig(shingle_words=1)
        signatures = similarity.signatures(build_shingle_sets(pa.array(texts), 1))
        values = signatures.view(np.uint16)
        agreement = (values[::2] == values[1::2]).mean(1)
        jaccard = n_shared / (n_shared + 2 * n_unique)
        assert agreement.mean() == pytest.approx(jaccard, abs=0.005)
        assert agreement.var() == pytest.approx(
            jaccard * (1 - jaccard) / values.shape[1], rel=0.15
        )
        return similarity.survivors(signatures, np.arange(4000).reshape(-1, 2).T).shape[
            1
        ]

    assert count_retained_pairs(80, 10) == 2000
    assert count_retained_pairs(40, 30) < 10
