"""Tests that tiered and best-fit packing preserve every token and need little padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.dataset as ds
import pytest

from tests.compare import rows_of
from tests.llm.texts import (
    documents,
    reference_token_ids,
    edge_case_rows,
    sample_rows,
    write_corpus,
)
from txnflow.llm.bpe import BYTE_TOKENIZER, WORD_TOKENIZER, Tokenizer
from txnflow.llm.tiered_packing import (
    fill_windows,
    pack_in_tiers,
    assign_step_groups,
    tiered_packing,
)
from txnflow.llm.token_matrices import (
    to_matrix,
    pack_best_fit,
    pack_matrices,
    write_matrices,
)


def count_tokens_by_position(pieces):
    """Count each (doc_id, position, token id) across pieces given as (doc_id, start, ids)."""
    return Counter(
        (doc, *token) for doc, start, ids in pieces for token in enumerate(ids, start)
    )


def expected_tokens(rows, file, end_id):
    encoded = reference_token_ids(file, (text for _, text in rows))
    return count_tokens_by_position(
        (doc_id, 0, [*ids, end_id]) for (doc_id, _), ids in zip(rows, encoded)
    )


def test_tiered_packing_places_each_token_once_without_gaps(spark, small_dir, setting):
    rows = sample_rows(small_dir) + edge_case_rows()
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    docs = documents(spark, rows).repartition(2)
    pieces = rows_of(
        pack_in_tiers(docs, Tokenizer.load(WORD_TOKENIZER), 1, pool_tokens=60_000)
    )
    actual = (
        (p["doc_id"], p["start"], np.frombuffer(p["ids"], "<u4").tolist())
        for p in pieces
    )
    assert count_tokens_by_position(actual) == expected_tokens(rows, WORD_TOKENIZER, 1)

    windows, n_unfilled = defaultdict(list), 0
    for piece in pieces:
        windows[piece["sequence_id"]].append(piece)
    for window in windows.values():
        *offsets, n_tokens = accumulate(
            (piece["length"] for piece in window), initial=0
        )
        assert [piece["offset"] for piece in window] == offsets and n_tokens <= window[
            0
        ]["tier"]
        n_unfilled += n_tokens < window[0]["tier"]
    assert 2 < n_unfilled <= 6
    groups = {(piece["step_group"], piece["tier"]) for piece in pieces}
    assert len(groups) == len(dict(groups)) and len({tier for _, tier in groups}) >= 3


def test_piece_checksum_is_crc32_of_token_ids(spark, small_dir, tmp_path):
    rows = dict(sample_rows(small_dir))
    ids = {
        i: [*encoded, 1]
        for i, encoded in zip(rows, reference_token_ids(WORD_TOKENIZER, rows.values()))
    }
    pieces = tiered_packing(spark, write_corpus(tmp_path, list(rows.items()))).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert doc_tokens == len(ids[doc_id])
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )


def test_fills_gaps_from_shorter_tiers_and_packs_remainder_in_own_tier():
    assert list(fill_windows([11, 4, 3, 2], tiers=[4, 16])) == [
        (0, 0, 11, 0, 0, 16),
        (1, 0, 4, 0, 11, 16),
        (3, 1, 1, 0, 15, 16),
        (2, 0, 3, 1, 0, 4),
        (3, 0, 1, 1, 3, 4),
    ]


def test_step_groups_have_equal_token_counts_and_balanced_costs():
    rng = np.random.default_rng(1)
    tiers = np.repeat([512, 2048], [640, 325])
    costs = rng.uniform(0.2, 1, len(tiers)) * tiers**2
    groups = assign_step_groups(tiers, costs, 1 << 16)
    assert np.bincount(groups, tiers).tolist() == [1 << 16] * 15 + [5 * 2048]
    long_tier_costs = np.bincount(groups, costs)[5:15]
    assert long_tier_costs.max() < 1.01 * long_tier_costs.min()


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_tree_matches_linear_search(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=400), reverse=True
    )
    free_space = []
    for length, bin_index in zip(lengths, pack_best_fit(lengths, capacity)):
        candidates = [space for space in free_space if space >= length]
        if not candidates:
            free_space.append(capacity)
        assert free_space[bin_index] == min(candidates, default=capacity)
        free_space[bin_index] -= length


@pytest.mark.parametrize("end_id", [50_256, 70_000])
def test_written_matrices_round_trip_all_documents(spark, small_dir, tmp_path, end_id):
    rows = sample_rows(small_dir) + edge_case_rows()
    width = 512
    docs = documents(spark, rows).repartition(2)
    packed = pack_matrices(docs, Tokenizer.load(BYTE_TOKENIZER), end_id, width)
    write_matrices(packed, f"{tmp_path}/m")

    [batch] = ds.dataset(tmp_path / "m").to_table().combine_chunks().to_batches()
    ids, positions, pieces = to_matrix(batch), to_matrix(batch, "position_ids"), []
    for row, row_ids, row_positions in zip(
        batch.to_pylist(), ids.tolist(), positions.tolist()
    ):
        segments, padding = list(pairwise(row["cu_seqlens"])), width - row["n_tokens"]
        assert (
            row_positions
            == [p for a, b in segments for p in range(b - a)] + [0] * padding
        )
        assert row_ids[row["n_tokens"] :] == [end_id] * padding
        pieces += zip(
            row["doc_ids"], row["doc_starts"], (row_ids[a:b] for a, b in segments)
        )
    assert count_tokens_by_position(pieces) == expected_tokens(
        rows, BYTE_TOKENIZER, end_id
    )
    assert all(start % width == 0 for _, start, _ in pieces)
    assert len(set(batch["sequence_id"].to_pylist())) == len(ids)
    assert sum(batch["n_tokens"].to_pylist()) > 0.98 * ids.size
