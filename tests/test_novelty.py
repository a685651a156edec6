"""Tests for per-account novelty features: ties, missing values, corrections and shuffles."""

import re

import pytest

from tests.samples import at, store
from txnflow.fraud.features import NOVELTY_FLAGS, novelty_features
from txnflow.operators.ordering import SLICE_ROWS_SETTING


@pytest.mark.parametrize("slice_rows", [2, 1000])
def test_handles_ties_missing_values_and_duplicate_ids(
    spark, tmp_path, setting, slice_rows
):
    def make_txn(txn_id, hours, **overrides):
        return {
            "transactionid": txn_id,
            "transactiondate": at(hours=hours),
            **overrides,
        }

    setting(SLICE_ROWS_SETTING, slice_rows)
    store(
        spark,
        make_txn("corrected", -1, deviceid="D2"),
        make_txn(None, -1),
        make_txn("", -1),
        make_txn("no account", -1, accountid=None),
        make_txn("empty account", -1, accountid=""),
        make_txn("no date", -1, transactiondate=None),
        make_txn("first", 0),
        make_txn("twin", 0),
        make_txn("usual", 1, arrival_id=100),
        make_txn("phone", 1, arrival_id=100, deviceid="D2", location="M1"),
        make_txn("gaps", 2, deviceid="", ipaddress=None, merchantid="M2"),
        make_txn("corrected", 3, deviceid="D2"),
        make_txn("other", 3, accountid="A2"),
    ).write.parquet(str(tmp_path / "received_txns.parquet"))

    assert sorted(novelty_features(spark, str(tmp_path)).collect()) == [
        ("corrected", "A1", False, False, False, False, 2),
        ("first", "A1", True, True, True, True, 0),
        ("gaps", "A1", None, None, True, False, 2),
        ("other", "A2", True, True, True, True, 0),
        ("phone", "A1", True, False, False, True, 1),
        ("twin", "A1", True, True, True, True, 0),
        ("usual", "A1", False, False, False, False, 1),
    ]


def test_novelty_values_are_reduced_before_shuffle_and_not_used_as_join_keys(
    spark, small_dir, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    novelty_features(spark, small_dir).explain()
    plan = capsys.readouterr().out
    (join_node,) = re.findall(r"\w+Join .*", plan)
    assert not any(field in join_node for field in NOVELTY_FLAGS)
    # First-seen devices are materialized, so the plan shows only the other three fields.
    assert len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)) == 3
