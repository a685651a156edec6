"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.compare import rows_of, run_duckdb_sql, run_reference_query
from txnflow.operators.bloom import probe_filter, write_filter
from txnflow.reports import estimates


@pytest.fixture(params=["rough_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_accounts_are_within_five_percent(spark, data_dir):
    accounts_by_day = defaultdict(list)
    for row in run_duckdb_sql(data_dir, "FROM received_txns").to_pylist():
        if row["accountid"] and row["transactiondate"]:
            accounts_by_day[row["transactiondate"].date()].append(row["accountid"])

    rows = rows_of(estimates.approx_active_accounts(spark, data_dir))
    assert sorted(row["txn_day"] for row in rows) == sorted(accounts_by_day)
    for row in rows:
        assert row["row_count"] == len(accounts_by_day[row["txn_day"]])
        for window_days in estimates.ACTIVE_WINDOW_DAYS:
            days = [
                day
                for day in accounts_by_day
                if 0 <= (row["txn_day"] - day).days < window_days
            ]
            exact_count = len(set().union(*(accounts_by_day[day] for day in days)))
            assert row[f"accounts_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_quantiles_are_observed_amounts_within_rank_error_bound(spark, data_dir):
    def normalize_label(text):
        return (text or "").strip(" ").lower() or "unknown"

    groups = defaultdict(list)
    for row in run_reference_query(data_dir, "current_transactions"):
        if row["transactionamount"] is not None:
            group_key = normalize_label(row["channel"]), normalize_label(
                row["transactiontype"]
            )
            groups[group_key].append(row["transactionamount"])

    rows = rows_of(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        amounts = sorted(groups[row["channel"], row["transactiontype"]])
        size = len(amounts)
        tolerance = 0.0005 * len(amounts) + 1
        assert row["transactions"] == size
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * size <= max_rank + tolerance


def test_resend_screen_has_no_false_negatives(spark, data_dir):
    stored_ids = {
        row["transactionid"]
        for row in run_reference_query(data_dir, "current_transactions")
    }
    rows_with_id = [
        row
        for row in run_reference_query(data_dir, "decoded_records")
        if row["transactionid"]
    ]
    rows = estimates.approx_resend_screen(spark, data_dir).collect()
    assert len(rows) == len(rows_with_id)
    assert all(row.maybe_stored for row in rows if row.transactionid in stored_ids)
    new_id_flags = {
        r.transactionid: r.maybe_stored
        for r in rows
        if r.transactionid not in stored_ids
    }
    assert sum(new_id_flags.values()) <= 0.01 * len(new_id_flags) + 3


def test_bloom_filter_uses_about_two_bytes_per_id(spark, tmp_path):
    ids_df = spark.range(200_000).selectExpr("id", "md5(string(id)) AS text")
    path = tmp_path / "filter"
    write_filter(ids_df.where("id < 100000"), "text", str(path))
    matched_df = probe_filter(ids_df, "text", str(path), "known").where("known")
    assert matched_df.where("id < 100000").count() == 100_000
    assert matched_df.where("id >= 100000").count() < 500
    assert sum(file.stat().st_size for file in path.glob("*.parquet")) < 250_000
