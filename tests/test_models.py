"""Evaluate models on held-out data and check for leakage of future data."""

import math
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import run_duckdb_sql, run_reference_query
from txnflow.fraud.anomalies import anomaly_scores
from txnflow.fraud.classifier import fraud_classifier
from txnflow.reports.forecast import daily_volume_forecast
from txnflow.reports.segments import account_segments
from txnflow.streaming.scoring import stream_fraud_scoring

APRIL = datetime(2024, 4, 1, tzinfo=UTC)


def roc_auc(scores_pdf, score_col, data_dir):
    labeled_pdf = scores_pdf.merge(
        pd.DataFrame(run_reference_query(data_dir, "verdicts"))
    )
    num_positives = labeled_pdf.is_fraud.sum()
    num_negatives = (~labeled_pdf.is_fraud).sum()
    assert min(num_positives, num_negatives) >= 40
    rank_sum = labeled_pdf[score_col].rank()[labeled_pdf.is_fraud].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def write_modified_dataset(data_dir, output_dir, **table_queries):
    for name, sql in table_queries.items():
        pq.write_table(run_duckdb_sql(data_dir, sql), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("size", ["medium_dir", "large_dir"])
def test_classifier_meets_auc_threshold_on_holdout_period(spark, request, size):
    data_dir = request.getfixturevalue(size)
    scores_pdf = fraud_classifier(spark, data_dir).toPandas()
    assert roc_auc(scores_pdf, "fraud_probability", data_dir) >= 0.8


def test_classifier_scores_all_holdout_transactions_without_label_leakage(
    spark, rough_dir, tmp_path
):
    modified_dir = write_modified_dataset(
        rough_dir,
        tmp_path,
        received_txns="SELECT * REPLACE ('x' AS gender) FROM received_txns",
        fraud_reviews="""SELECT * REPLACE (is_fraud <> (reviewed_at >= '2024-04-01') AS is_fraud)
                         FROM fraud_reviews""",
    )
    scores, modified_scores = (
        dict(fraud_classifier(spark, data_dir).drop("accountid").collect())
        for data_dir in (rough_dir, modified_dir)
    )
    dated_txns = [
        row
        for row in run_reference_query(rough_dir, "current_transactions")
        if row["transactiondate"]
    ]
    assert scores.keys() == {
        r["transactionid"] for r in dated_txns if r["transactiondate"] >= APRIL
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores == pytest.approx(modified_scores)


def test_streaming_scores_meet_auc_threshold_on_unseen_labels(spark, medium_dir):
    scores_pdf = stream_fraud_scoring(spark, medium_dir).toPandas()
    records = run_reference_query(medium_dir, "decoded_records")
    assert len(scores_pdf) == sum(
        bool(r["transactionid"]) and not r["fault"] for r in records
    )
    train_sql = "SELECT * FROM fraud_reviews WHERE reviewed_at < '2024-05-01' AND is_fraud IS NOT NULL"
    is_unseen = ~scores_pdf.transactionid.isin(
        run_duckdb_sql(medium_dir, train_sql)["transactionid"].to_pylist()
    )
    assert roc_auc(scores_pdf[is_unseen], "fraud_probability", medium_dir) >= 0.8


def test_unsupervised_anomaly_scores_meet_auc_threshold(spark, large_dir):
    assert (
        roc_auc(anomaly_scores(spark, large_dir).toPandas(), "anomaly_score", large_dir)
        >= 0.7
    )


def test_flags_exactly_top_one_percent_of_anomaly_scores(spark, rough_dir, as_if_large):
    rows = anomaly_scores(spark, rough_dir).collect()
    rows.sort(key=lambda row: (-row.anomaly_score, row.transactionid))
    num_flagged = math.ceil(len(rows) / 100)
    assert len(rows) == len(run_reference_query(rough_dir, "current_transactions"))
    assert [row.is_flagged for row in rows] == [
        rank < num_flagged for rank in range(len(rows))
    ]
    assert all(math.isfinite(row.anomaly_score) for row in rows)


@pytest.mark.parametrize("size", ["small_dir", "large_dir"])
def test_segments_form_compact_non_empty_clusters(spark, request, size):
    accounts_pdf = account_segments(spark, request.getfixturevalue(size)).toPandas()
    features = accounts_pdf[["online_share", "atm_share"]].join(
        np.log1p(accounts_pdf[["transactions", "mean_amount"]])
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(accounts_pdf.segment_no).mean()
    sq_dists = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (sq_dists.argmin(axis=1) == accounts_pdf.segment_no).mean() >= 0.95
    assert (
        sq_dists[accounts_pdf.index, accounts_pdf.segment_no].sum()
        <= 0.6 * scaled_features.size
    )


def test_forecast_is_accurate_without_target_leakage(spark, large_dir, tmp_path):
    mask_sql = (
        "SELECT * REPLACE (if(transactiondate < '2024-04-01', channel, '') AS channel)"
    )
    masked_dir = write_modified_dataset(
        large_dir, tmp_path, received_txns=f"{mask_sql} FROM received_txns"
    )
    daily_pdf, masked_pdf = (
        daily_volume_forecast(spark, data_dir).orderBy("channel", "txn_day").toPandas()
        for data_dir in (large_dir, masked_dir)
    )
    dated_txns = [
        row
        for row in run_reference_query(large_dir, "current_transactions")
        if row["transactiondate"]
    ]
    counts = Counter(
        (row["channel"], row["transactiondate"].date()) for row in dated_txns
    )
    assert list(daily_pdf.actual) == [
        counts[key] for key in zip(daily_pdf.channel, daily_pdf.txn_day)
    ]
    assert list(daily_pdf.forecast) == pytest.approx(list(masked_pdf.forecast))
    for _, channel_pdf in daily_pdf.groupby("channel"):
        assert len(channel_pdf) == 14
        assert (
            channel_pdf.forecast - channel_pdf.actual
        ).abs().sum() <= 0.12 * channel_pdf.actual.sum()


@pytest.mark.parametrize(
    "model", [fraud_classifier, stream_fraud_scoring, anomaly_scores, account_segments]
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
